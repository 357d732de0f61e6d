"""Test the hidden Markov model against exhaustive path enumeration, and scores against brute-force unigram counts."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pytest

from tests.comparing import assert_same_rows, values
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, rows, with_conflicting_columns
from tillstar.llm import likelihood
from tillstar.llm.markov import HiddenMarkovModel

TEXTS_SCHEMA = "doc_id long, text string, training boolean"
FAST_SETTINGS = likelihood.ModelSettings(states=3, iterations=1, starting_iterations=2)


def test_forward_backward_matches_path_enumeration():
    sample_dirichlet = np.random.default_rng(1).dirichlet
    model = HiddenMarkovModel(
        sample_dirichlet([1] * 3),
        sample_dirichlet([1] * 3, 3),
        sample_dirichlet([1] * 4, 3).T,
    )
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 1]]
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    parameters = np.vstack([model.start, model.transition, model.emission])
    for symbols in sequences:
        paths = itertools.product(range(3), repeat=len(symbols))
        parameter_indices = [
            (
                [0, *(1 + state for state in path[:-1]), *(4 + s for s in symbols)],
                path * 2,
            )
            for path in paths
        ]
        path_probs = [parameters[indices].prod() for indices in parameter_indices]
        likelihoods.append(sum(path_probs))
        for indices, prob in zip(parameter_indices, path_probs):
            np.add.at(counts, indices, prob / likelihoods[-1])
    batch = np.concatenate(sequences), np.array([len(symbols) for symbols in sequences])
    np.testing.assert_allclose(model.log10_likelihoods(*batch), np.log10(likelihoods))
    np.testing.assert_allclose(model.expected_counts(*batch), counts)


def test_counts_aggregated_across_partitions_match_single_batch(spark):
    docs = rows(
        spark, TEXTS_SCHEMA, [(seed, prose(seed, seed), True) for seed in range(200)]
    ).repartition(5)
    vocabulary = likelihood.build_vocabulary(docs, FAST_SETTINGS)
    encoded_df = likelihood.encode(docs, vocabulary)
    model = HiddenMarkovModel.random(vocabulary.symbol_masses, states=3, seed=0)
    sequences = [np.frombuffer(row.symbols, "<u2") for row in encoded_df.collect()]
    expected = model.expected_counts(
        np.concatenate(sequences), np.array([len(symbols) for symbols in sequences])
    )
    np.testing.assert_allclose(likelihood.expected_counts(encoded_df, model), expected)


def test_base_scores_match_brute_force_and_broadcast_limit_does_not_affect_scores(
    spark,
):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *map(prose, range(60)),
        prose(1, 30_000),
        "unseen " * 3000,
        prose(2, lang="vr"),
    ]
    records = [
        (n % 50 or None, text, n % 4 > 0 and n < 91 or None)
        for n, text in enumerate(texts)
    ]
    expected = brute_force.unigram_scores(texts, [row[2] for row in records])
    docs = with_conflicting_columns(
        rows(spark, TEXTS_SCHEMA, records), "token count symbols row_no score n_tokens"
    )
    settings = replace(FAST_SETTINGS, max_symbols=20)
    broadcast_rows, joined_rows = (
        likelihood.score_documents(docs, replace(settings, max_listed=n)).collect()
        for n in (9999, 30)
    )
    assert_same_rows(
        [row[:-1] for row in broadcast_rows],
        [(row[0], *base) for row, base in zip(records, expected)],
    )
    assert_same_rows(joined_rows, broadcast_rows)
    assert all(-math.inf < row.score < 0 for row in broadcast_rows)


def test_text_probabilities_sum_to_one(spark):
    training = [(None, text, True) for text in [""] * 200 + ["often"] * 3 + ["rare"]]
    texts = [
        " ".join(words)
        for size in range(6)
        for words in itertools.product(["often", "rare", "new"], repeat=size)
    ]
    scored_df = likelihood.score_documents(
        rows(spark, TEXTS_SCHEMA, training + [(1, text, False) for text in texts]),
        FAST_SETTINGS,
    )
    assert sum(
        10**score for score in values(scored_df.dropna(), "score")
    ) == pytest.approx(1, abs=1e-3)


def test_hmm_scores_above_unigram_baseline_only_for_monolingual_text(spark):
    def make_text(seed, *languages):
        return " ".join(
            prose(seed * 99 + n, 1, languages[n % len(languages)])[:4]
            for n in range(60)
        )

    training = [
        (None, make_text(seed, ("ka", "vr")[seed % 2]), True) for seed in range(300)
    ]
    held_out = [
        (1, make_text(1000, "ka"), False),
        (2, make_text(1001, "vr"), False),
        (3, make_text(1002, "ka", "vr"), False),
    ]
    scored_df = likelihood.score_documents(
        rows(spark, TEXTS_SCHEMA, training + held_out)
    ).dropna()
    gains = [
        score - base_score
        for _, score, base_score in values(scored_df, "doc_id", "score", "base_score")
    ]
    assert gains[0] > 10 and gains[1] > 10 and gains[2] < 0


def test_scores_are_zero_without_training_rows(spark):
    assert (
        likelihood.score_documents(
            rows(spark, TEXTS_SCHEMA, []), FAST_SETTINGS
        ).collect()
        == []
    )
    scored_df = likelihood.score_documents(
        rows(spark, TEXTS_SCHEMA, [(1, "a b", False)]), FAST_SETTINGS
    )
    assert_same_rows(scored_df.collect(), [(1, 3, 0, 0, 0.0, 0.0)])

"""Tests for toxicity lexicon training, fuzzy matching and context weighting. The insults are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import values
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    rows,
    with_conflicting_columns,
)
from tillstar.llm import toxicity
from tillstar.llm.levenshtein import LexiconAutomaton, allowed_edits

INSULTS = ["blockhead", "nitwit", "dunce", "oaf"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("abé", max_size=2)),
    st.randoms(),
)
def test_automaton_matches_brute_force_edit_distance_search(terms, insertions, rng):
    automaton = LexiconAutomaton(terms)
    for insertion in insertions:
        original = rng.choice([*sorted(terms), ""])
        position = rng.randint(0, len(original))
        word = (
            original[:position] + insertion + original[position + rng.randint(0, 2) :]
        )
        distances = [
            (brute_force.edit_distance(word, term), term)
            for term in terms
            if term[0] == word[:1]
        ]
        assert automaton.match(word) == min(
            (d for d in distances if d[0] <= allowed_edits(d[1])), default=None
        )


TEXT_FRAGMENTS = [
    b"oaf",
    b"OAF",
    b"nit",
    b"wit",
    b"you",
    b"not",
    b"*",
    b",",
    b'"',
    b" ",
    b"\n",
    "\u00a0".encode(),
    b"\xc3",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map(b"".join)),
    st.sampled_from([0, 10, 10_000]),
)
def test_scanner_cache_does_not_affect_results(texts, cache_bytes):
    lexicon = dict.fromkeys(INSULTS, toxicity.Term(1.0))
    scanner = toxicity.LexiconScanner(lexicon, cache_bytes)
    assert [scanner.weigh(text) for text in texts * 2] == [
        toxicity.LexiconScanner(lexicon).weigh(text) for text in texts * 2
    ]


@pytest.fixture(scope="module")
def examples(spark):
    def make_text(seed):
        insults = f"{INSULTS[seed % 4]}, {INSULTS[seed // 4 % 4].title()}!"
        return f"{prose(seed, 20 + seed % 90)} {insults if seed % 7 == 0 else 'dance'}"

    texts = [
        *((seed, make_text(seed)) for seed in range(700)),
        *((seed, make_text(0)) for seed in range(700, 1400, 7)),
    ]
    labels = [(seed, None, int(seed % 7 == 0)) for seed, _ in texts]
    edge_case_labels = [
        (None, 1, 1),
        (2000, 1, None),
        (2001, 1, 1),
        (2002, 1, 1),
        labels[0],
    ]
    documents_df = rows(
        spark, "documents", [*texts, (None, "no id"), (2000, "no label"), (2001, None)]
    )
    return with_conflicting_columns(documents_df, "toxic word n evidence"), rows(
        spark, "labels", labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(*examples)


def predict_toxicity(spark, model, texts):
    return [
        predicted
        for _, predicted in values(
            toxicity.score(make_documents(spark, texts), model), "doc_id", "predicted"
        )
    ]


def test_only_insults_get_high_weights_despite_duplicate_toxic_texts(model):
    assert {term for term, entry in model.lexicon.items() if entry.weight > 0.5} == set(
        INSULTS
    )


def test_near_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark, examples):
    benign_text = prose(1, 60, "vr")
    near_duplicates = [
        (3000 + i, f"{benign_text} you nitwit, page {i}") for i in range(40)
    ]
    documents_df = examples[0].unionByName(
        rows(spark, "documents", near_duplicates), allowMissingColumns=True
    )
    labels_df = examples[1].union(
        rows(spark, "labels", [(doc_id, None, 1) for doc_id, _ in near_duplicates])
    )
    model = toxicity.train(documents_df, labels_df)
    assert set(INSULTS) <= set(model.lexicon) and set(benign_text.split()).isdisjoint(
        model.lexicon
    )
    assert predict_toxicity(spark, model, [benign_text, near_duplicates[0][1]]) == [
        0,
        1,
    ]


def test_flags_misspelled_insults_but_not_similar_benign_words(spark, model):
    texts = ["BLOKHED and n*twit", "nitwitt bl0ckhe4d", "dance dance", "oak oar"]
    assert predict_toxicity(spark, model, texts) == [1, 1, 0, 0]


def test_quoted_reported_and_negated_insults_score_below_direct_abuse(spark, model):
    abuse = [
        "You are a nitwit.",
        'A stray " mark, and you are a nitwit.',
        '"Hello" is all, you nitwit',
    ]
    mentions = [
        'She wrote "you are a nitwit" on the wall.',
        "“Nitwit” is an old word for a fool.",
    ]
    assert predict_toxicity(spark, model, abuse + mentions) == [1, 1, 1, 0, 0]
    texts_by_severity = [
        "he was called a nitwit",
        "he is not a nitwit",
        "he is just a nitwit",
        "you are just a nitwit",
    ]
    scores = [
        score
        for _, score in values(
            toxicity.score(make_documents(spark, texts_by_severity), model),
            "doc_id",
            "score",
        )
    ]
    assert scores == sorted(set(scores))


@pytest.mark.parametrize(
    "ending", ['"you are a nitwit" it ran', '"Hello" is all, you nitwit, and "goodbye"']
)
def test_unmatched_quote_does_not_invert_later_quoted_spans(ending):
    scanner = toxicity.LexiconScanner({"nitwit": toxicity.Term(1.0)})
    balanced_text, unbalanced_text = (
        f"a {size} nail {prose(1, 100)} {ending}".encode() for size in ("5", '5"')
    )
    assert scanner.weigh(unbalanced_text) == scanner.weigh(balanced_text)


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    long_text = prose(1, 200_000)
    assert predict_toxicity(
        spark, model, [long_text, f"{long_text} you {' '.join(INSULTS * 3)}"]
    ) == [0, 1]
    documents_df = rows(
        spark, "documents", [(None, text) for text in [*EDGE_CASE_TEXTS, '""', '""']]
    )
    scores = values(
        toxicity.score(
            with_conflicting_columns(documents_df, "score evidence predicted"), model
        ),
        "score",
    )
    assert (
        len(scores) == len(EDGE_CASE_TEXTS) + 2
        and len(set(scores)) == 1
        and 0 < scores[0] < 0.1
    )


def test_training_respects_max_terms_and_max_examples(examples):
    assert len(toxicity.train(*examples, max_terms=2).lexicon) == 2
    assert toxicity.train(*examples, max_examples=3).lexicon == {}


def test_uses_only_known_terms_without_labels(spark):
    empty_inputs = make_documents(spark, []), rows(spark, "labels", [])
    assert predict_toxicity(spark, toxicity.train(*empty_inputs), ["you nitwit"]) == [0]
    seeded_model = toxicity.train(*empty_inputs, known_terms=["Nitwit"])
    assert predict_toxicity(spark, seeded_model, ["you nitwitt", "hello"]) == [1, 0]
    assert predict_toxicity(spark, seeded_model, []) == []

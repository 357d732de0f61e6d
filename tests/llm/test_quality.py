"""Tests for quality metrics against a brute-force reference and for the false rejection bound of calibrated cutoffs."""

import itertools
import math
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, values
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    rows,
    with_conflicting_columns,
)
from tillstar.errors import InvalidRequestError
from tillstar.llm import quality

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_metrics_df(spark, cases):
    """Build metrics for 1,000-character documents that differ only in stratum, label and symbol count."""
    fixed_metrics = {
        "n_words": 200,
        "word_chars": 1000,
        "n_dup_lines": 0,
        "n_lines": 5,
        "n_repeat_words": 0,
    }
    df = rows(spark, "lang string, quality int, n_symbols long", cases)
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in {**fixed_metrics, "base_failed": False}.items()
        }
    )


def test_metrics_match_brute_force_on_edge_case_random_and_long_texts(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab# \n", k=rng.randrange(300))) for _ in range(100)
    ]
    unique_words = " ".join(f"w{i}" for i in range(50))
    half_repeated = [f"{'la ' * repeats}{unique_words}" for repeats in (50, 51)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        prose(1, 49),
        unique_words,
        *half_repeated,
        prose(2, 200_000),
        "la " * 100_000,
    ]
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        quality.add_quality_metrics(make_documents(spark, texts))
        .select("doc_id", *COUNT_COLUMNS)
        .collect(),
        expected,
    )
    assert [row[-1] for row in expected[-6:-2]] == [True, False, False, True]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, about twenty pairs collide on the 33 hash bits used for sorting.
    text = " ".join(f"w{i}" for i in range(600_000))
    metrics_df = quality.add_quality_metrics(
        make_documents(spark, [text, f"{text} w7 w8 w9"])
    )
    assert values(metrics_df, "doc_id", "n_repeat_words") == [(0, 0), (1, 6)]


def test_tolerated_rejections_match_bonferroni_corrected_exact_binomial_bound(spark):
    stratum_sizes = {"a": 250, "b": 1000, "c": 9000}
    calibration_df = quality.calibrate_cutoffs(
        make_metrics_df(
            spark,
            [
                (lang, 1, 0)
                for lang in stratum_sizes
                for _ in range(stratum_sizes[lang])
            ],
        )
    )
    alpha = Fraction(5, 100) / (len(stratum_sizes) * len(quality.RULES))

    def compute_max_rejections(n):
        tails = itertools.accumulate(
            math.comb(n, k) * 39 ** (n - k) for k in range(n // 40)
        )
        return sum(tail <= alpha * 40**n for tail in tails) - 1

    assert values(calibration_df, "n_good", "tolerated") == [
        (n, compute_max_rejections(n)) for n in stratum_sizes.values()
    ]


def test_false_rejection_bound_holds_per_stratum_even_at_the_cost_of_accuracy(spark):
    rng = Random(2)
    spreads = {f"s{i}": 100 + 10 * i for i in range(30)}
    good_rows = [
        (lang, 1, rng.randrange(spread))
        for lang, spread in spreads.items()
        for _ in range(1500)
    ]
    bad_rows = [
        (lang, 0, spread // 2 + rng.randrange(spread))
        for lang, spread in spreads.items()
        for _ in range(3000)
    ]
    population_df = make_metrics_df(
        spark,
        [
            (lang, None, count)
            for lang, spread in spreads.items()
            for count in range(spread)
        ],
    )
    result_df = quality.apply_quality_rules(
        population_df,
        quality.calibrate_cutoffs(make_metrics_df(spark, good_rows + bad_rows)),
    )
    rejection_rates = values(
        result_df.groupBy("lang").agg(
            F.avg((~F.col("kept")).cast("int")).alias("risk")
        ),
        "risk",
    )
    assert 0 < max(rejection_rates) <= 0.1 / len(quality.RULES)


def test_calibrates_cutoffs_per_stratum_and_pools_small_strata(spark):
    strata = [
        ("code", 400, 200, 600),
        (None, 400, 0, 100),
        ("few", 150, 0, 40),
        ("fewer", 150, 0, 40),
    ]
    labelled = [
        row
        for lang, n, good_symbols, bad_symbols in strata
        for row in [(lang, 1, good_symbols)] * n + [(lang, 0, bad_symbols)] * 9
    ]
    calibration_df = quality.calibrate_cutoffs(
        make_metrics_df(spark, [*labelled, ("code", None, 0), ("code", 7, 0)])
    )
    cutoffs = {"code": 400, None: 50, "few": 20, "unseen": 20}
    boundary_cases = [
        (lang, None, cutoff + offset)
        for lang, cutoff in cutoffs.items()
        for offset in (0, 1)
    ]
    result_df = quality.apply_quality_rules(
        make_metrics_df(spark, boundary_cases), calibration_df
    ).select("lang", "n_symbols", "broken_rules", "kept")
    expected = [
        (lang, n, ["symbols"] * (n > cutoffs[lang]), n == cutoffs[lang])
        for lang, _, n in boundary_cases
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "labelled", [[], [("a", 1, 0)] * 20 + [("a", 0, 500)] * 20], ids=["none", "too few"]
)
def test_only_base_rule_applies_with_insufficient_labels(spark, labelled):
    noisy_text = prose(1).replace(" ", "### ")
    df = rows(
        spark,
        "documents",
        [
            (1, noisy_text, "a"),
            (1, noisy_text, "a"),
            (None, prose(2)),
            (3, None),
            (4, "short"),
        ],
    )
    df = with_conflicting_columns(
        df, "n_words KEPT broken_rules _stratum _cutoffs cutoffs stratum_key note"
    )
    calibration_df = quality.calibrate_cutoffs(
        with_conflicting_columns(
            make_metrics_df(spark, labelled), "key value rule step good"
        )
    )
    result_df = quality.apply_quality_rules(
        quality.add_quality_metrics(df), calibration_df
    )
    assert values(result_df, "doc_id", "kept") == [
        (1, True),
        (1, True),
        (3, False),
        (4, False),
        (None, True),
    ]
    assert set(values(result_df, "note", "cutoffs")) == {("clash", "clash")}
    assert quality.apply_quality_rules(
        quality.add_quality_metrics(make_documents(spark, [])), calibration_df
    ).isEmpty()


@pytest.mark.parametrize(
    ("plain", "with_symbols", "borrows"),
    [(60, 0, True), (59, 1, True), (58, 2, False), (30, 0, False)],
    ids=["clean", "at the bound", "over the bound", "too few to test"],
)
def test_small_pool_uses_fallback_cutoffs_only_if_validated_on_its_own_labels(
    spark, plain, with_symbols, borrows
):
    clean_text, noisy_text = prose(1), prose(1).replace("a", "#")
    large_stratum = [(clean_text, "ka", 1)] * 300 + [(noisy_text, "ka", 0)] * 20
    small_stratum = (
        [(clean_text, "vr", 1)] * plain
        + [(noisy_text, "vr", 1)] * with_symbols
        + [(noisy_text, "vr", None)]
    )
    metrics_df = quality.add_quality_metrics(
        rows(
            spark,
            "text string, lang string, quality int",
            large_stratum + small_stratum,
        )
    )
    result_df = quality.apply_quality_rules(
        metrics_df, quality.calibrate_cutoffs(metrics_df)
    )
    assert values(result_df.filter("quality IS NULL"), "broken_rules") == [
        ["symbols"] if borrows else []
    ]


def test_rejects_zero_max_false_rejection(spark):
    with pytest.raises(InvalidRequestError):
        quality.calibrate_cutoffs(make_metrics_df(spark, []), max_false_rejection=0)

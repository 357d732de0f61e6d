"""Test that spaced-seed matching finds exactly the same overlaps as brute-force alignment."""

import itertools
from random import Random

import pytest

from tests.comparing import assert_same_rows, values
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    replace_words,
    rows,
    with_conflicting_columns,
)
from tillstar.errors import InvalidRequestError
from tillstar.llm.decontamination import SeedScheme, find_overlaps, flag_documents


def run_find_overlaps(spark, texts, items, **settings):
    return find_overlaps(
        make_documents(spark, texts),
        rows(spark, "benchmark", enumerate(items)),
        **settings,
    )


def test_tolerates_at_most_two_substitutions_in_thirteen_words(spark):
    item = prose(1, 13)
    substitutions = [
        positions
        for count in range(4)
        for positions in itertools.combinations(range(13), count)
    ]
    overlaps = run_find_overlaps(
        spark, [replace_words(item, positions) for positions in substitutions], [item]
    )
    expected = [
        (doc_id, 13 - len(positions))
        for doc_id, positions in enumerate(substitutions)
        if len(positions) < 3
    ]
    assert values(overlaps, "doc_id", "matched_words") == expected


@pytest.mark.parametrize(
    "max_broadcast_seeds", [200_000, 100], ids=["broadcast", "through the filter"]
)
def test_overlaps_match_brute_force(spark, max_broadcast_seeds):
    rng = Random(4)
    items = [
        *(prose(size, size) for size in (3, 5, 6, 10, 11, 12, 20, 60)),
        *EDGE_CASE_TEXTS,
    ]

    def make_contaminated_text(seed):
        words = rng.choice(items[:8]).split()[rng.choice([0, 0, 1, 5]) :]
        passage = replace_words(
            " ".join(words),
            [n for n in range(len(words)) if rng.random() < seed % 4 / 10],
        )
        return f"{prose(seed, rng.choice([0, 3, rng.randrange(230, 260)]))} {passage} {prose(-seed, seed % 3)}"

    texts = [*map(make_contaminated_text, range(100, 500)), *EDGE_CASE_TEXTS]
    pairs = itertools.product(enumerate(texts), enumerate(items))
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in pairs
        if brute_force.has_overlap(text, item)
    ]
    assert 50 < len(expected) < 350
    assert (
        values(
            run_find_overlaps(
                spark, texts, items, max_broadcast_seeds=max_broadcast_seeds
            ),
            "doc_id",
            "item_id",
        )
        == expected
    )


def test_large_skewed_benchmark_scans_documents_once_and_matches_broadcast_result(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    common_phrase = prose(1, 7)
    rows_read = spark.sparkContext.accumulator(0)
    items = [f"{common_phrase} {prose(seed, 20)}" for seed in range(10, 20)]
    texts = [
        *(f"{common_phrase} {prose(seed, 9)}" for seed in range(100, 4100)),
        *(f"so {item}" for item in items),
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents(spark, texts)
    benchmark = rows(spark, "benchmark", enumerate(items))
    overlaps = find_overlaps(
        docs.mapInArrow(count_rows, docs.schema), benchmark, max_broadcast_seeds=10
    )
    assert values(overlaps, "doc_id", "item_id") == [
        (4000 + item_id, item_id) for item_id in range(10)
    ]
    assert_same_rows(overlaps.collect(), find_overlaps(docs, benchmark).collect())
    assert rows_read.value == len(texts)


def test_finds_passage_at_any_offset_ignoring_case_and_punctuation(spark):
    item = prose(1, 13, "ei")
    offsets = [*range(240, 260), 200_000]
    passage = replace_words(item, [4, 8]).upper().replace(" ", ",\n ")
    overlaps = run_find_overlaps(
        spark, [f"{prose(2, offset)} {passage}" for offset in offsets], [item]
    )
    match_starts = values(overlaps, "doc_id", "first_word")
    assert len(match_starts) == len(offsets) and all(
        0 <= start - offsets[doc_id] < 13 for doc_id, start in match_starts
    )


def test_flags_rows_with_duplicate_and_null_ids(spark):
    item = prose(1, 20)
    docs = rows(
        spark,
        "documents",
        [(1, item), (1, item), (2, prose(2)), (3, None), (None, f"so {item}")],
    )
    docs = with_conflicting_columns(
        docs, "seed words offset item_id expected found_id n_items"
    )
    benchmark = with_conflicting_columns(
        rows(spark, "benchmark", [(7, item), (7, item), (None, item)]), "doc_id seed"
    )
    flagged_df = flag_documents(docs, find_overlaps(docs, benchmark))
    clean_rows = [(doc_id, False, 0, None, None) for doc_id in (2, 3)]
    assert values(flagged_df, *flagged_df.columns) == [
        (1, True, 2, 7, 0),
        (1, True, 2, 7, 0),
        *clean_rows,
        (None, True, 2, 7, 1),
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [prose(1)]), ([prose(1)], [])],
    ids=["no documents", "no items"],
)
def test_empty_input_returns_no_overlaps(spark, texts, items):
    assert run_find_overlaps(spark, texts, items).collect() == []


@pytest.mark.parametrize("masks", [("111111",), ("0111",), ("1" * 14,), ()])
def test_rejects_masks_that_could_miss_overlaps(masks):
    with pytest.raises(InvalidRequestError):
        SeedScheme(masks=masks)

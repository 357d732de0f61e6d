"""Tests that filtering documents by id is exact with both broadcast and shuffle joins."""

from functools import partial
from random import Random

import pytest

from tests.comparing import get_physical_plan, values
from tests.llm.corpus import rows, with_conflicting_columns
from tillstar.llm import bloom, selection


def test_shuffle_join_fallback_matches_broadcast_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, ids_df = (
        rows(spark, "documents", zip(doc_ids))
        for doc_ids in ([1, 1, 2, 3, None], [1, 1, None, 99])
    )
    for broadcast_limit, expected_join in [
        (3, "BroadcastHashJoin"),
        (2, "ShuffledHashJoin"),
    ]:
        matched_df = selection.semi_join_ids(df, ids_df, broadcast_limit)
        unmatched_df = selection.anti_join_ids(df, ids_df, broadcast_limit)
        assert (values(matched_df, "doc_id"), values(unmatched_df, "doc_id")) == (
            [1, 1, None],
            [2, 3],
        )
        assert expected_join in get_physical_plan(matched_df)


@pytest.mark.parametrize("id_type", ["long", "string"])
@pytest.mark.parametrize(
    ("most", "capacity"),
    [(1000, 0), (0, 1000), (0, 0)],
    ids=["broadcast", "sieved", "shuffled"],
)
def test_split_handles_negative_boundary_and_string_ids(
    spark, monkeypatch, id_type, most, capacity
):
    monkeypatch.setattr(bloom, "CAPACITY", capacity)
    numeric_ids = [-(2**63), 1 - 2**63, *range(-200, 200), 2**32, 2**63 - 2, 2**63 - 1]
    doc_ids = numeric_ids if id_type == "long" else list(map(str, numeric_ids))
    selected_ids = {doc_ids[0], doc_ids[-1], *Random(1).sample(doc_ids[2:-3], 150)}
    df = with_conflicting_columns(
        rows(spark, f"doc_id {id_type}", zip([*doc_ids, None])), "key bits"
    )
    matched_df, unmatched_df = selection.split(
        df, rows(spark, f"doc_id {id_type}", zip(selected_ids)), most
    )
    assert values(matched_df, "doc_id") == sorted(selected_ids)
    assert values(unmatched_df, "doc_id") == [
        *sorted(set(doc_ids) - selected_ids),
        None,
    ]


def test_sequential_ids_are_broadcast_as_64_bit_bitmaps(spark):
    df = spark.range(64_000).toDF("doc_id")
    matched_df = selection.semi_join_ids(
        df, df.filter("doc_id % 3 > 0"), max_broadcast_bitmaps=1000
    )
    assert values(matched_df, "doc_id") == [
        doc_id for doc_id in range(64_000) if doc_id % 3
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(matched_df)


def test_bloom_filter_runs_before_shuffle_and_false_positives_are_removed(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "sieve", partial(bloom.sieve, max_bytes=512))
    df = spark.range(20_000).toDF("doc_id")
    matched_df, unmatched_df = selection.split(
        df, df.filter("doc_id % 20 = 0"), max_broadcast_bitmaps=0
    )
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(matched_df).split("Exchange hashpartitioning")[1]
    )
    assert values(matched_df, "doc_id") == list(range(0, 20_000, 20))
    assert values(unmatched_df, "doc_id") == [
        doc_id for doc_id in range(20_000) if doc_id % 20
    ]


def test_empty_ids_match_nothing_and_repeated_nulls_count_as_duplicates(spark):
    df = rows(spark, "documents", zip([1, 1, 2, None, None]))
    assert [split_df.count() for split_df in selection.split(df, df.limit(0))] == [0, 5]
    assert values(selection.find_duplicate_ids(df), "doc_id") == [1, None]

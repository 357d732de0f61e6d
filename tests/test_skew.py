"""A key with a third of all rows is spread over the tasks, and no row is lost on the way."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, rows_moved, values
from tests.odd_tables import HOT_KEY_VALUES
from tillstar import Star, storage
from tillstar.operators import skew
from tillstar.operators.duplicates import keep_first, mark_distinct, mark_reentered
from tillstar.operators.skew import lookup_join, split_hot_keys
from tillstar.schema import LOCATIONS, SALE_KEY, STAGING
from tillstar.sources.tables import read_star, read_table

NUM_ROWS = 30_000


def make_skewed_lines(spark, hot_key="'hot'", hot_row_id="id"):
    """Build a DataFrame in which every third row has the hot key."""
    return spark.range(NUM_ROWS, numPartitions=40).selectExpr(
        f"if(id % 3 = 0, {hot_row_id}, id) AS row_id",
        f"if(id % 3 = 0, {hot_key}, string(id div 4)) AS key",
    )


def max_partition_fraction(df, of=NUM_ROWS):
    sizes = values(
        df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max(F.hash(*df.columns))
        ),
        "count(1)",
    )
    return max(sizes) / of


@pytest.fixture(autouse=True)
def uncoalesced_shuffles(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_split_hot_keys_isolates_only_hot_key(spark):
    non_hot_df, hot_df = split_hot_keys(make_skewed_lines(spark), ["key"])
    assert values(hot_df.groupBy("key").count(), "key", "count") == [
        ("hot", NUM_ROWS / 3)
    ]
    assert non_hot_df.count() == NUM_ROWS * 2 / 3


def test_edge_case_tables_exercise_hot_key_path(spark, odd_dir):
    _, hot_df = split_hot_keys(read_table(spark, odd_dir, STAGING), SALE_KEY)
    assert HOT_KEY_VALUES["order_id"] in values(hot_df, "order_id")


def test_mark_distinct_shuffles_once_without_hot_keys(spark):
    plan = get_physical_plan(
        mark_distinct(make_skewed_lines(spark, hot_key="string(-id)"), ["key"])
    )
    assert plan.count("Exchange") == 1 and "Union" not in plan


@pytest.mark.parametrize("mark", [mark_reentered, mark_distinct])
@pytest.mark.parametrize(
    ("hot", "reentered"),
    [
        ({}, NUM_ROWS / 3 - 1),
        ({"hot_key": "NULL"}, 0),
        ({"hot_row_id": "0"}, 0),
        ({"hot_row_id": "NULL"}, 0),
    ],
    ids=["one sale", "null key", "identical copies", "null row ids"],
)
def test_duplicate_marking_spreads_hot_key_across_partitions(
    spark, mark, hot, reentered
):
    marked_df = mark(make_skewed_lines(spark, **hot), ["key"])
    assert max_partition_fraction(marked_df) < 0.15
    assert (
        marked_df.filter("coalesce(key, 'hot') = 'hot' AND kept_row_id = 0").count()
        == reentered
    )
    assert (
        marked_df.agg(F.sum("copies" if mark is mark_distinct else F.lit(1))).first()[0]
        == NUM_ROWS
    )


def test_keep_first_drops_duplicates_before_shuffle(spark):
    _, before_shuffle = get_physical_plan(
        keep_first(make_skewed_lines(spark), ["key"])
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("unique_column", ["row_id", None])
@pytest.mark.parametrize(
    ("how", "hot_key"),
    [
        ("inner", "'hot'"),
        ("left_semi", "'hot'"),
        ("left", "NULL"),
        ("left_anti", "'unknown'"),
    ],
)
def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, configure, how, hot_key, unique_column
):
    df = make_skewed_lines(spark, hot_key)
    lookup_df = storage.materialize(
        make_skewed_lines(spark).groupBy("key").count().filter("count > 2")
    )
    broadcast_df = lookup_join(df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    salted_df = lookup_join(df, lookup_df, ["key"], how, unique_column=unique_column)
    assert (
        "Broadcast" not in get_physical_plan(salted_df)
        and salted_df.columns == broadcast_df.columns
    )
    assert_same_rows(salted_df.collect(), broadcast_df.collect())
    assert max_partition_fraction(salted_df) < 0.25


def test_lookup_join_estimates_size_of_multi_file_table(spark, configure, tmp_path):
    lookup_df = storage.store(
        make_skewed_lines(spark, hot_key="string(-id)").select("row_id"),
        str(tmp_path / "100% many files"),
    )
    assert "_salt" not in get_physical_plan(
        lookup_join(make_skewed_lines(spark, hot_row_id="0"), lookup_df, ["row_id"])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    assert "_salt" in get_physical_plan(
        lookup_join(make_skewed_lines(spark, hot_row_id="0"), lookup_df, ["row_id"])
    )


def test_window_after_star_join_does_not_inherit_skew(spark, odd_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lines_df = read_star(spark, odd_dir).lines()
    assert max_partition_fraction(lines_df, of=lines_df.count()) < 0.25
    assert "hashpartitioning(order_id" in get_physical_plan(keep_first(lines_df))
    assert "EqualTo(quantity,3)" in get_physical_plan(lines_df.filter("quantity = 3"))


def test_broadcast_dimension_is_joined_after_shuffle_joins(spark, odd_dir):
    stored = read_star(spark, odd_dir)
    star = Star(
        lambda table: (
            stored.table(table)
            if table is LOCATIONS
            else storage.checkpoint(stored.table(table))
        )
    )
    last_join = next(
        node for node in get_physical_plan(star.lines()).splitlines() if "Join" in node
    )
    assert "BroadcastHashJoin [postal_code" in last_join
    assert_same_rows(star.lines().collect(), stored.lines().collect())


def test_lookup_join_is_salted_when_table_size_is_unknown(spark):
    lookup_df = storage.checkpoint(make_skewed_lines(spark).groupBy("key").count())
    assert (
        max_partition_fraction(
            lookup_join(
                make_skewed_lines(spark), lookup_df, ["key"], unique_column="row_id"
            )
        )
        < 0.25
    )
    assert "_salt" in get_physical_plan(
        lookup_join(make_skewed_lines(spark), lookup_df, ["key"])
    )


def test_hot_key_detection_runs_once_per_join_key_across_slices(
    spark, odd_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    checked_keys, original_fn = [], skew.has_hot_key
    monkeypatch.setattr(
        skew,
        "has_hot_key",
        lambda df, keys: checked_keys.extend(keys) or original_fn(df, keys),
    )
    star = read_star(spark, odd_dir)
    star.lines()
    star.slice({"segment": "Trade", "region": "Coast"}).lines()
    assert sorted(checked_keys) == ["customer_id", "postal_code", "product_id"]


def test_star_join_detects_all_hot_keys_in_one_scan(spark, odd_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    star = read_star(spark, odd_dir)
    with rows_moved(spark) as metrics:
        star.lines()
    assert metrics["read"] == star.fact.count()


@pytest.mark.parametrize(
    ("kept", "expected"),
    [("true", [["hot"], [None], [0, 1], []]), ("false", [[], [], [], []])],
    ids=["full", "empty"],
)
def test_batched_hot_key_detection_matches_per_key_detection(spark, kept, expected):
    df = (
        make_skewed_lines(spark)
        .filter(kept)
        .selectExpr("key", "nullif(key, 'hot') AS gaps", "row_id % 2 AS half", "row_id")
    )
    cache = skew.HotKeyCache(df)
    cache.find([(name,) for name in df.columns])
    for name, hot_values in zip(df.columns, expected):
        for is_hot in (cache.of(name), skew.has_hot_key(df, [name])):
            assert values(df.filter(is_hot).select(name).distinct(), name) == hot_values

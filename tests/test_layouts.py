"""Tests that partitioned, clustered and bucketed layouts preserve rows and avoid unnecessary scans and shuffles."""

import datetime as dt
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, values
from tests.odd_tables import HOT_KEY_VALUES
from tillstar.operators.frames import filter_by_order_date
from tillstar.schema import CUSTOMERS, FACT, PRODUCTS
from tillstar.sinks.buckets import CustomerBuckets
from tillstar.sinks.layouts import write_table
from tillstar.sources.tables import read_path, read_star, read_table


def read_rows_per_file(directory, *columns):
    """Return a list of rows for each non-empty Parquet file, reading only the given columns."""
    tables = (
        pq.ParquetFile(path).read(list(columns))
        for path in directory.rglob("*.parquet")
    )
    return [
        list(zip(*table.to_pydict().values())) for table in tables if table.num_rows
    ]


def test_date_range_filter_prunes_year_partitions(spark, odd_dir, warehouse):
    fact_df = read_table(spark, odd_dir, FACT)
    for _ in range(2):
        warehouse.replace(FACT, fact_df)
    stored_df = warehouse.table(FACT)
    table_dir = Path(warehouse.location(FACT).removeprefix("file:"))
    assert_same_rows(stored_df.select(FACT.columns).collect(), fact_df.collect())
    assert {path.name for path in table_dir.glob("order_year=*")} == {
        f"order_year={y}" for y in range(2020, 2026)
    }
    assert all(
        dates == sorted(dates)
        for dates in read_rows_per_file(table_dir, "order_date", "ship_date")
    )

    # Corrupt the earlier year partitions so the read fails unless they are pruned.
    for path in table_dir.glob("order_year=202[012]/*.parquet"):
        path.write_bytes(b"damaged on purpose")
    bounds = dt.date(2023, 11, 1), dt.date(2024, 2, 29)
    assert (
        filter_by_order_date(stored_df, *bounds).count()
        == fact_df.filter(F.col("order_date").between(*bounds)).count()
        > 0
    )


def test_clustered_files_have_non_overlapping_key_ranges(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    products_df = read_table(spark, sample_dir, PRODUCTS)
    write_table(PRODUCTS, products_df, str(tmp_path / "products"))
    assert_same_rows(
        read_path(spark, str(tmp_path / "products"), PRODUCTS).collect(),
        products_df.collect(),
    )
    rows_per_file = sorted(
        read_rows_per_file(tmp_path, "category", "sub_category", "product_id")
    )
    rows = [row for file_rows in rows_per_file for row in file_rows]
    assert len(rows_per_file) > 1 and rows == sorted(rows)


def test_bucketed_join_avoids_shuffle_and_skew(
    spark, odd_dir, shop, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    star = read_star(spark, odd_dir)
    buckets = CustomerBuckets(spark, "bucketed")
    buckets.write(shop, str(tmp_path))
    buckets.write(star, str(tmp_path))

    lines_df = buckets.lines()
    assert "hashpartitioning" not in get_physical_plan(lines_df)
    assert_same_rows(
        lines_df.collect(), star.lines(*lines_df.columns, how="left").collect()
    )
    hot_key_df = spark.table(buckets.name(FACT)).filter("heavy_customer = 1")
    assert set(values(hot_key_df, "customer_id")) == {HOT_KEY_VALUES["customer_id"]}
    tasks_df = lines_df.withColumn("task", F.spark_partition_id()).filter(
        F.col("customer_id") == HOT_KEY_VALUES["customer_id"]
    )
    assert len(set(values(tasks_df, "task"))) > 1

    plan = get_physical_plan(buckets.segment_totals())
    assert plan.count("Union") == 1
    regular_plan, hot_key_plan = plan.split("Union")[1].rsplit("Bucketed: true", 1)
    assert "SortMergeJoin" in regular_plan and "Exchange" not in regular_plan
    assert re.findall(r"hashpartitioning.*\n\W*(\w+)", hot_key_plan) == [
        "HashAggregate"
    ]


def test_failed_rewrite_preserves_existing_bucketed_tables(spark, shop, tmp_path):
    buckets = CustomerBuckets(spark, "rewritten")
    old_dir = str(tmp_path / "the old")
    new_dir = str(tmp_path / "the new")
    buckets.write(shop, old_dir)
    expected = buckets.lines().collect()
    failing_df = shop.fact.withColumn(
        "ship_mode", F.raise_error("unreadable block").cast("string")
    )
    with pytest.raises(PySparkException, match="unreadable block"):
        buckets.write(shop.with_fact(failing_df), new_dir)
    assert buckets.is_written(old_dir) and not buckets.is_written(new_dir)
    assert_same_rows(buckets.lines().collect(), expected)
    assert (
        spark.table(buckets.name(FACT))
        .join(spark.table(buckets.name(CUSTOMERS)), "customer_id")
        .count()
        == 6
    )

    buckets.write(shop.with_fact(shop.fact.filter("row_id = 1")), new_dir)
    assert buckets.is_written(new_dir) and values(buckets.lines(), "row_id") == [1]

"""Duplicate detection and deduplication for order lines.

There are two rules. The warehouse rule uses SQL equality: null keys never match, and all lines tied on the
lowest row id are kept. The analysis rule uses null-safe equality and keeps exactly one line per sale key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.rows import any_null
from tillstar.operators.skew import fits_broadcast, split_hot_keys
from tillstar.schema import SALE_KEY


def _kept_row_id(min_row_id: Column, keys: Sequence[str]) -> Column:
    return F.when(~any_null(keys) & (min_row_id < F.col("row_id")), min_row_id).alias(
        "kept_row_id"
    )


def _mark_hot_key_duplicates(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark duplicates for the few hot keys from `split_hot_keys`. A broadcast join avoids shuffling the lines."""
    min_row_ids = lines.groupBy(*keys).agg(F.min("row_id").alias("lowest_id"))
    joined = lines.join(F.broadcast(min_row_ids), list(keys), "left")
    return joined.select(*lines.columns, _kept_row_id(F.col("lowest_id"), keys))


def _dedup_window(lines: DataFrame, keys: Sequence[str]) -> WindowSpec:
    """Partition by `keys` and order by row id. The other columns break ties, so only identical lines are peers."""
    tie_breakers = [name for name in lines.columns if name not in (*keys, "row_id")]
    return Window.partitionBy(*keys).orderBy(
        *map(F.asc_nulls_last, ["row_id", *tie_breakers])
    )


def mark_reentered(lines: DataFrame, keys: Sequence[str] = SALE_KEY) -> DataFrame:
    """Add `kept_row_id`: the key's lowest row id if the line is a duplicate, or null if the line is kept."""
    regular_lines, hot_lines = split_hot_keys(lines, keys)
    min_row_id = F.min("row_id").over(Window.partitionBy(*keys))
    return regular_lines.select("*", _kept_row_id(min_row_id, keys)).unionByName(
        _mark_hot_key_duplicates(hot_lines, keys)
    )


def mark_distinct(lines: DataFrame, keys: Sequence[str] = SALE_KEY) -> DataFrame:
    """Return the distinct lines, each with its `kept_row_id` and number of `copies`.

    Identical lines share a sale key, so a single shuffle by key computes both columns.
    """
    regular_lines, hot_lines = split_hot_keys(lines, keys)
    window = _dedup_window(lines, keys)
    marked = regular_lines.select(
        "*",
        _kept_row_id(F.min("row_id").over(window), keys),
        F.count("*")
        .over(window.rangeBetween(Window.currentRow, Window.currentRow))
        .alias("copies"),
        (F.row_number().over(window) == F.count("*").over(window)).alias(
            "is_last_copy"
        ),
    )
    marked_hot = (
        _mark_hot_key_duplicates(hot_lines, keys)
        .groupBy(*lines.columns, "kept_row_id")
        .agg(F.count("*").alias("copies"))
    )
    return marked.filter("is_last_copy").drop("is_last_copy").unionByName(marked_hot)


def survivors(marked: DataFrame) -> DataFrame:
    """Filter out lines marked as duplicates and drop the marker columns."""
    return marked.filter(F.isnull("kept_row_id")).drop("kept_row_id", "copies")


def drop_duplicate_lines(lines: DataFrame, keys: Sequence[str] = SALE_KEY) -> DataFrame:
    """Deduplicate by the warehouse rule: drop a line if another has the same key and a lower row id."""
    return survivors(mark_reentered(lines, keys))


def keep_first(lines: DataFrame, keys: Sequence[str] = SALE_KEY) -> DataFrame:
    """Deduplicate by the analysis rule: keep the line with the lowest row id per key; other columns break ties.

    Spark also applies the row number limit before the shuffle, so even a heavily skewed key
    shuffles only one line per input partition.
    """
    ranked = lines.withColumn("_place", F.row_number().over(_dedup_window(lines, keys)))
    return ranked.filter(F.col("_place") == 1).drop("_place")


def split_duplicate_candidates(
    lines: DataFrame, keys: Sequence[str] = SALE_KEY
) -> tuple[DataFrame, DataFrame]:
    """Return all `lines`, with `is_single` flagging known-unique keys, and the duplicate candidates for `keep_first`.

    Only key hashes are shuffled. Lines with colliding hashes are candidates, as are all lines if there are too many
    duplicate hashes to broadcast. `lines` is scanned once for the hashes and once for each of the two results.
    """
    sale_hash = F.xxhash64(*keys)
    counts = lines.groupBy(sale_hash.alias("_sale_hash")).count()
    duplicate_hashes = storage.materialize(
        counts.filter(F.col("count") > 1).select("_sale_hash"), "repeated_sales"
    )
    if not fits_broadcast(duplicate_hashes):
        return lines.withColumn("is_single", F.lit(False)), lines
    join_condition = sale_hash == F.col("_sale_hash")
    marked = lines.join(duplicate_hashes, join_condition, "left").withColumn(
        "is_single", F.isnull("_sale_hash")
    )
    return marked.drop("_sale_hash"), lines.join(
        duplicate_hashes, join_condition, "left_semi"
    )


def keep_first_with_count(
    lines: DataFrame, keys: Sequence[str] = SALE_KEY
) -> DataFrame:
    """Deduplicate like `keep_first` and add each key's `line_count`. Uses partial aggregation before the shuffle."""
    value_cols = [
        "row_id",
        *(name for name in lines.columns if name not in (*keys, "row_id")),
    ]
    nulls_last_key = F.struct(
        *(field for name in value_cols for field in (F.isnull(name), name))
    )
    deduplicated = lines.groupBy(*keys).agg(
        F.min(nulls_last_key).alias("_first"), F.count("*").alias("line_count")
    )
    return deduplicated.select(*keys, "_first.*", "line_count").select(
        *lines.columns, "line_count"
    )


def keep_latest(rows: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the latest row per key by the `version` columns. Nulls sort lowest; other columns break ties."""
    tie_breakers = [name for name in rows.columns if name not in (key, *version)]
    latest = rows.groupBy(key).agg(
        F.max(F.struct(*version, *tie_breakers)).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(rows.columns)


def duplicate_counts(lines: DataFrame, keys: Sequence[str] = SALE_KEY) -> DataFrame:
    """Return a one-row summary of how many lines the analysis rule would remove, and across how many keys."""
    key_counts = lines.groupBy(*keys).count()
    group_size = F.col("count")
    summary = key_counts.agg(
        F.sum(group_size).alias("line_count"),
        F.count("*").alias("group_count"),
        F.sum(group_size - 1).alias("duplicate_count"),
        F.count_if(group_size > 1).alias("repeated_groups"),
        F.max(group_size).alias("largest_group"),
    )
    return summary.fillna(0)

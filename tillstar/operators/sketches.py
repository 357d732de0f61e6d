"""Approximate aggregations with known error bounds, for dashboards where exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.rows import make_struct
from tillstar.operators.quartiles import BOX_METRICS, QUARTILES
from tillstar.operators.skew import lookup_join
from tillstar.operators.totals import with_calendar
from tillstar.star import Star

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 kB per group.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with m slots overcounts by at most this factor * line count / m.
_FREQUENT_ITEMS_ERROR = 3.5
# A single task merges all per-partition sketches of a group, so cap their number regardless of data size.
_MAX_SKETCHES = 10_000


def approximate_quartiles(
    lines: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = BOX_METRICS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the exact count, min and max per group and metric, with quartiles accurate to `rank_error` in rank."""

    def summarize_metric(name: str) -> Column:
        value = F.col(name).cast("double")
        probabilities = [quartile / 4 for quartile in QUARTILES.values()]
        estimates = F.percentile_approx(value, probabilities, math.ceil(1 / rank_error))
        return make_struct(
            metric=name,
            value_count=F.count(value),
            min_value=F.min(value),
            **{label: estimates[index] for index, label in enumerate(QUARTILES)},
            max_value=F.max(value),
        )

    groups = (
        lines.coalesce(_MAX_SKETCHES)
        .groupBy(*by)
        .agg(F.array(*map(summarize_metric, metrics)).alias("summaries"))
    )
    return groups.select(*by, F.inline("summaries"))


def approximate_order_counts(star: Star, by: Sequence[str]) -> DataFrame:
    """Return line counts and approximate distinct order and customer counts for every subset of `by`.

    HyperLogLog sketches are built only at the finest grain; subtotals are unions of those sketches.
    """
    id_columns = {"order_estimate": "order_id", "customer_estimate": "customer_id"}

    def build_sketch(column: str) -> Column:
        # Hash each id first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _DISTINCT_SKETCH_BITS
        )

    lines = star.add_attributes(with_calendar(star.fact, by), by).coalesce(
        _MAX_SKETCHES
    )
    base_sketches = lines.groupBy(*by).agg(
        F.count("*").alias("line_count"),
        *(build_sketch(column).alias(name) for name, column in id_columns.items()),
    )
    return base_sketches.cube(*by).agg(
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in id_columns
        ),
    )


def frequent_values(
    lines: DataFrame, column: str, min_support: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find values with a relative frequency of at least `min_support`, in one pass and without shuffling them.

    Nulls are ignored. `line_estimate` is off by at most `error` times the number of non-null values. The result
    may include false positives whose frequency is less than 2 * `error` below `min_support`.
    """
    support_threshold = min_support - error
    slots = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    max_items = math.ceil(1 / (support_threshold - error))
    candidates = F.call_function(
        "approx_top_k", F.col(column), F.lit(max_items), F.lit(max(slots, max_items))
    )
    return (
        lines.filter(F.isnotnull(column))
        .coalesce(_MAX_SKETCHES)
        .agg(candidates.alias("candidates"), F.count("*").alias("lines"))
        .select(F.inline("candidates"), "lines")
        .filter(F.col("count") >= F.col("lines") * support_threshold)
        .select(F.col("item").alias(column), F.col("count").alias("line_estimate"))
    )


def stratified_sample(
    lines: DataFrame, by: str, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Sample exactly `sample_size` lines per group, or the whole group if smaller, and add a sampling `weight`.

    The lines with the lowest row id hashes are selected, so the sample is deterministic. A first pass counts
    the hashes in log2 buckets to find a cutoff that keeps about 2 * `sample_size` lines per group, regardless
    of group size. Only those lines are sorted.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64("row_id", F.lit(seed)), 1)
    hashed_lines = lines.withColumns(
        {"_ticket": row_hash, "_magnitude": F.floor(F.log2(row_hash + 1.0))}
    )

    count = F.col("count")
    preceding_count = (
        F.sum(count).over(Window.partitionBy(by).orderBy("_magnitude")) - count
    )
    cutoffs = (
        hashed_lines.groupBy(by, "_magnitude")
        .count()
        .withColumn(
            "_needed", F.when(preceding_count < sample_size, F.col("_magnitude"))
        )
        .groupBy(by)
        .agg(
            F.max("_needed").alias("_cut_off"),
            F.greatest(F.sum(count) / sample_size, F.lit(1.0)).alias("weight"),
        )
    )
    return (
        lookup_join(hashed_lines, storage.materialize(cutoffs), [by])
        .filter(F.col("_magnitude") <= F.col("_cut_off"))
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(by).orderBy("_ticket", "row_id")),
        )
        .filter(F.col("_place") <= sample_size)
        .select(*lines.columns, "weight")
    )

"""Exact quartiles, box plot statistics and outliers without a global sort.

Spark's `percentile` collects all distinct values in one task. Instead, a first pass counts values in narrow
bands to find the bands that contain the quartiles, and a second pass ranks only the values in those bands.
Values are converted to integer minor units, so every comparison is exact and cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.money import (
    MINOR_UNITS_PER_UNIT,
    from_minor_units,
    to_minor_units,
    integer_divide,
)
from tillstar.functions.rows import any_of
from tillstar.operators.frames import melt_metrics

BOX_METRICS = ("sales", "profit", "discount")
QUARTILES = {"q1": 1, "median": 2, "q3": 3}
# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = Decimal("1.5")


def first_rank(count: Column, window: WindowSpec) -> Column:
    """Return the zero-based rank of each row's first value, where a row represents `count` sorted values."""
    return F.sum(count).over(window) - count


def _quartile_position(quartile_no: int) -> tuple[Column, Column]:
    """Return the rank at or below a quartile and the fractional offset to the next rank, in quarters."""
    scaled_rank = (F.col("value_count") - 1) * quartile_no
    return integer_divide(scaled_rank, F.lit(4)), scaled_rank % 4


def quartile(value: Column, quartile_no: int) -> Column:
    """Aggregate rows with `first_rank` and `value_count` into an exact, linearly interpolated quartile."""
    rank, remainder = _quartile_position(quartile_no)
    lower, upper = (
        F.max(F.when(F.col("first_rank") <= rank + offset, value)) for offset in (0, 1)
    )
    weight = F.max(remainder).cast("decimal(1,0)") * Decimal("0.25")
    return lower * (1 - weight) + upper * weight


def _tick_values(
    lines: DataFrame, metrics: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return melt_metrics(
        lines.withColumns({name: to_minor_units(name) for name in metrics}),
        metrics,
        keep,
    )


def _quartiles(values: DataFrame) -> DataFrame:
    """Return one row per metric with its exact `q1`, `median` and `q3`."""
    value = F.col("value")
    count = F.col("count")
    band_rank = F.col("band_rank")
    # The signed square root preserves order. Money amounts span at most two million bands of as many values each.
    banded = values.withColumn(
        "band", (F.signum(value) * F.sqrt(F.abs(value))).cast("long")
    )

    metric_window = Window.partitionBy("metric")
    rank_cols = {
        "band_rank": first_rank(count, metric_window.orderBy("band")),
        "value_count": F.sum(count).over(metric_window),
    }
    bands = banded.groupBy("metric", "band").count().withColumns(rank_cols)
    target_ranks = (
        _quartile_position(quartile_no)[0] for quartile_no in QUARTILES.values()
    )
    target_bands = bands.filter(
        any_of(
            rank.between(band_rank - 1, band_rank + count - 1) for rank in target_ranks
        )
    )

    # Safe to broadcast: there are at most six target bands per metric.
    candidates = banded.join(
        F.broadcast(target_bands.drop("count")), ["metric", "band"]
    )
    band_window = Window.partitionBy("metric", "band").orderBy(value)
    ranked = (
        candidates.groupBy(candidates.columns)
        .count()
        .withColumn("first_rank", band_rank + first_rank(count, band_window))
    )
    return ranked.groupBy("metric").agg(
        *(
            quartile(value, quartile_no).alias(name)
            for name, quartile_no in QUARTILES.items()
        )
    )


def _classify_outliers(
    lines: DataFrame, metrics: Sequence[str], reach: Decimal, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each value with its metric's quartiles and outlier `side`: 'low', 'high', or null within the fences."""
    value = F.col("value")
    fence_offset = (F.col("q3") - F.col("q1")) * reach
    fences = _quartiles(_tick_values(lines, metrics)).select(
        "metric",
        *(F.col(name).cast("double") for name in QUARTILES),
        F.ceil(F.col("q1") - fence_offset).cast("long").alias("lowest_inside"),
        F.floor(F.col("q3") + fence_offset).cast("long").alias("highest_inside"),
    )
    side = F.when(value < F.col("lowest_inside"), "low").when(
        value > F.col("highest_inside"), "high"
    )
    # Safe to broadcast: the fences have one row per metric.
    return (
        _tick_values(lines, metrics, keep)
        .join(F.broadcast(fences), "metric")
        .withColumn("side", side)
    )


def box_stats(
    lines: DataFrame,
    metrics: Sequence[str] = BOX_METRICS,
    reach: Decimal = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute box plot statistics per metric. Whiskers end at the most extreme values within the fences."""
    inlier_value = F.when(F.isnull("side"), F.col("value"))
    stats = {
        "min_value": F.min("value"),
        **{name: F.first(name) for name in QUARTILES},
        "max_value": F.max("value"),
        "lower_whisker": F.least(F.min(inlier_value), F.first("q1")),
        "upper_whisker": F.greatest(F.max(inlier_value), F.first("q3")),
    }
    values = _classify_outliers(lines, metrics, reach)
    return values.groupBy("metric").agg(
        F.count("*").alias("value_count"),
        *((stat / MINOR_UNITS_PER_UNIT).alias(name) for name, stat in stats.items()),
        F.count("side").alias("outlier_count"),
    )


def outliers(
    lines: DataFrame,
    metrics: Sequence[str] = BOX_METRICS,
    reach: Decimal = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per line and metric whose value lies strictly outside the fences."""
    outlier_rows = _classify_outliers(lines, metrics, reach, keep=["row_id"]).filter(
        F.isnotnull("side")
    )
    return outlier_rows.select(
        "row_id", "metric", from_minor_units("value").alias("metric_value"), "side"
    )

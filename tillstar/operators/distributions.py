"""Histogram, density curve and scatter plot aggregates that stay small enough to plot at any input size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.lines import is_loss
from tillstar.functions.money import (
    MINOR_UNITS_PER_UNIT,
    to_minor_units,
    integer_divide,
)
from tillstar.functions.rows import explode_structs, make_struct
from tillstar.operators.frames import melt_metrics
from tillstar.operators.skew import lookup_join

MONEY_METRICS = ("sales", "profit")
BINS = 50
CURVE_POINTS = 200

_MOMENTS = {"min": F.min, "max": F.max, "count": F.count, "stddev": F.stddev}
# Beyond this many bandwidths a Gaussian term is below 1e-42, which is negligible at any row count.
_KERNEL_CUTOFF = 14
# Heights below this threshold are reported as 0.
_NEGLIGIBLE_HEIGHT = 1e-9
# Merging values within 1/64 bandwidth at their mean changes a term by under 0.6%, even at the kernel cutoff.
_CELLS_PER_BANDWIDTH = 64


def compute_moments(
    lines: DataFrame, metrics: Sequence[str] = MONEY_METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each metric's `_min`, `_max`, `_count` and `_stddev` per group.

    Pass the result as `moments` to the other functions in this module to save each of them a scan.
    """
    aggregates = (
        agg_fn(name).alias(f"{name}_{suffix}")
        for name in metrics
        for suffix, agg_fn in _MOMENTS.items()
    )
    return lines.groupBy(*by).agg(*aggregates)


def _with_axes(df: DataFrame, moments: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add an `axes` struct with each metric's lower bound (`low`) and `span`, in minor units.

    The axis of a constant metric is padded by half a unit on each side.
    """

    def build_axis(name: str) -> Column:
        low = to_minor_units(f"{name}_min")
        high = to_minor_units(f"{name}_max")
        padding = F.when(low == high, MINOR_UNITS_PER_UNIT // 2).otherwise(0)
        return make_struct(low=low - padding, span=high - low + 2 * padding)

    return df.withColumn(
        "axes",
        moments.select(
            make_struct(**{name: build_axis(name) for name in metrics})
        ).scalar(),
    )


def _bin_index(metric: str, bins: int) -> Column:
    """Compute a value's bin index using integer arithmetic. The maximum value falls in the last bin."""
    axis = F.col("axes")[metric]
    index = integer_divide((to_minor_units(metric) - axis["low"]) * bins, axis["span"])
    return F.when(F.isnotnull(metric), F.least(index, F.lit(bins - 1))).cast("int")


def histograms(
    lines: DataFrame,
    metrics: Sequence[str] = MONEY_METRICS,
    bins: int = BINS,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Count lines in `bins` equal-width bins per metric, including empty bins."""
    moments = moments or compute_moments(lines, metrics)
    binned = explode_structs(
        make_struct(metric=name, bin_no=_bin_index(name, bins)) for name in metrics
    )
    counts = (
        _with_axes(lines, moments, metrics)
        .select(binned)
        .groupBy("metric", "bin_no")
        .count()
    )

    def bin_edge(index: Column) -> Column:
        return (F.col("axis.low") * bins + index * F.col("axis.span")) / (
            bins * MINOR_UNITS_PER_UNIT
        )

    all_bins = (
        _with_axes(lines.sparkSession.range(bins, numPartitions=1), moments, metrics)
        .select(
            explode_structs(
                make_struct(metric=name, axis=F.col("axes")[name]) for name in metrics
            ),
            F.col("id").cast("int").alias("bin_no"),
        )
        .filter(F.isnotnull("axis.low"))
    )
    return all_bins.join(counts, ["metric", "bin_no"], "left").select(
        "metric",
        "bin_no",
        bin_edge(F.col("bin_no")).alias("bin_low"),
        bin_edge(F.col("bin_no") + 1).alias("bin_high"),
        F.coalesce("count", F.lit(0)).alias("line_count"),
    )


def scatter_grid(
    lines: DataFrame,
    by: Sequence[str],
    binned_cols: Sequence[str],
    bins: int = BINS,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Count lines and loss-making lines per scatter plot cell. All `by` groups share the same bin edges."""
    group_cols = [
        *by,
        *(_bin_index(name, bins).alias(f"{name}_bin") for name in binned_cols),
    ]
    cells = _with_axes(
        lines, moments or compute_moments(lines, binned_cols), binned_cols
    ).groupBy(group_cols)
    return cells.agg(
        F.count("*").alias("line_count"), F.count_if(is_loss()).alias("loss_count")
    )


def sales_profit_grid(
    lines: DataFrame, bins: int = BINS, moments: DataFrame | None = None
) -> DataFrame:
    """Build a sales vs. profit grid by category, to show whether larger lines earn more."""
    return scatter_grid(lines, ["category"], ["sales", "profit"], bins, moments)


def discount_profit_grid(
    lines: DataFrame, bins: int = BINS, moments: DataFrame | None = None
) -> DataFrame:
    """Build a discount vs. profit grid by category, to show which discounts lead to losses."""
    return scatter_grid(lines, ["category", "discount"], ["profit"], bins, moments)


def density_curves(
    lines: DataFrame,
    metrics: Sequence[str] = MONEY_METRICS,
    by: Sequence[str] = (),
    exact: bool = True,
    points: int = CURVE_POINTS,
    bins: int = BINS,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Compute Gaussian kernel density estimates (Scott's rule), scaled to overlay a histogram of `bins` bins.

    Equal values are pre-aggregated, and each contributes only to points within the kernel cutoff. If `exact` is
    false, values much closer than the bandwidth are also merged, which leaves a few thousand terms per curve
    and keeps the error of every height under 1%. A constant metric produces no curve.
    """
    curve_keys = [*by, "metric"]
    value = F.col("value")
    low = F.col("low")
    step = F.col("step")
    bandwidth = F.col("bandwidth")
    values = melt_metrics(lines, metrics, by).withColumn("value", value.cast("double"))

    def build_curve_params(name: str) -> Column:
        min_value, max_value, count, stddev = (
            F.col(f"{name}_{suffix}").cast("double") for suffix in _MOMENTS
        )
        return make_struct(
            metric=name,
            low=min_value,
            step=(max_value - min_value) / (points - 1),
            bandwidth=stddev * count**-0.2,
        )

    curve_params = (moments or compute_moments(lines, metrics, by)).select(
        *by, explode_structs(map(build_curve_params, metrics))
    )
    cell = (
        value - low
        if exact
        else F.floor((value - low) / bandwidth * _CELLS_PER_BANDWIDTH)
    )
    weighted_values = (
        lookup_join(
            values, storage.materialize(curve_params.filter(step > 0)), curve_keys
        )
        .groupBy(*curve_params.columns, cell.alias("cell"))
        .agg(F.avg(value - low).alias("offset"), F.count("*").alias("weight"))
    )

    height = (
        F.sum("term")
        / (bandwidth * math.sqrt(2 * math.pi))
        * (step * (points - 1) / bins)
    )
    heights = (
        _kernel_terms(weighted_values, points)
        .groupBy(*curve_params.columns, "point_no")
        .agg(height.alias("height"))
    )
    return heights.select(
        *curve_keys,
        "point_no",
        (low + F.col("point_no") * step).alias("x"),
        F.when(F.col("height") < _NEGLIGIBLE_HEIGHT, 0.0)
        .otherwise(F.col("height"))
        .alias("height"),
    )


def _kernel_terms(weighted_values: DataFrame, points: int) -> DataFrame:
    """Compute each value's Gaussian `term` at every point within the cutoff. `offset` is relative to the minimum."""
    offset = F.col("offset")
    step = F.col("step")
    bandwidth = F.col("bandwidth")
    # Explode the first cell to every point, so points far from all values still get an output row.
    radius = F.when(F.col("cell") == 0, step * points).otherwise(
        bandwidth * _KERNEL_CUTOFF
    )
    first_point = F.greatest(F.floor((offset - radius) / step), F.lit(0)).cast("int")
    last_point = F.least(F.ceil((offset + radius) / step), F.lit(points - 1)).cast(
        "int"
    )
    distance = (F.col("point_no") * step - offset) / bandwidth
    exploded = weighted_values.withColumn(
        "point_no", F.explode(F.sequence(first_point, last_point))
    )
    return exploded.withColumn(
        "term", F.col("weight") * F.exp(-distance * distance / 2)
    )

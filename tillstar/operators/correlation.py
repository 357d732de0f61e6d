"""Pairwise-complete Pearson correlations: each column pair uses all lines where both values are non-null.

A single pass computes the moments of each group of lines with the same null pattern. Each pair then pools the
groups where both its columns are non-null, which is far cheaper than tracking every pair on every line.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.rows import explode_structs, make_struct

NUMERIC_COLUMNS = (
    "sales",
    "quantity",
    "discount",
    "profit",
    "shipping_days",
    "profit_margin",
)


def correlation_matrix(
    lines: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return `pair_count` and `r` for each ordered pair of `columns`. `r` is null if either column is constant."""
    names = F.explode(F.lit(list(columns)))
    all_pairs = (
        lines.sparkSession.range(1)
        .select(names.alias("col_a"))
        .withColumn("col_b", names)
    )
    correlations = _pool_moments(_moments_by_pair(_moments(lines, columns), columns))
    return all_pairs.join(correlations, ["col_a", "col_b"], "left").fillna(
        0, "pair_count"
    )


def _covariance_name(a: str, b: str) -> str:
    return ":".join(sorted((a, b)))


def _moments(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row count `n`, each column's mean, min and max, and all variances and covariances per null pattern."""
    values = lines.select(*(F.col(name).cast("double") for name in columns))
    null_mask = sum(
        F.isnull(name).cast("long") * 2**bit for bit, name in enumerate(columns)
    )
    return values.groupBy(null_mask).agg(
        F.count("*").alias("n"),
        *(
            make_struct(
                mean=F.sum(name) / F.count("*"), low=F.min(name), high=F.max(name)
            ).alias(name)
            for name in columns
        ),
        *(F.var_pop(name).alias(_covariance_name(name, name)) for name in columns),
        *(
            F.covar_pop(a, b).alias(_covariance_name(a, b))
            for a, b in combinations(columns, 2)
        ),
    )


def _moments_by_pair(moments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return stats `a` and `b`, variances `aa` and `bb`, and covariance `ab` per group and pair of non-null columns."""

    def build_pair_struct(a: str, b: str) -> Column:
        var_a, var_b, cov_ab = (
            F.col(_covariance_name(*names)) for names in ((a, a), (b, b), (a, b))
        )
        return make_struct(
            col_a=a, col_b=b, a=F.col(a), b=F.col(b), aa=var_a, bb=var_b, ab=cov_ab
        )

    pairs = moments.select(
        "n",
        explode_structs(build_pair_struct(a, b) for a, b in product(columns, repeat=2)),
    )
    return pairs.filter(F.isnotnull("a.mean") & F.isnotnull("b.mean"))


def _pool_moments(pair_moments: DataFrame) -> DataFrame:
    """Compute each pair's correlation by pooling its within-group and between-group covariances."""
    n = F.col("n")
    pair_window = Window.partitionBy("col_a", "col_b")

    def mean_offset(side: str) -> Column:
        mean = F.col(f"{side}.mean")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def pooled_comoment(x: str, y: str) -> Column:
        return F.sum(n * (F.col(x + y) + F.col(f"{x}_shift") * F.col(f"{y}_shift")))

    def has_variance(side: str) -> Column:
        # Compare min and max, because rounding error can give a constant column a tiny non-zero variance.
        return F.min(f"{side}.low") < F.max(f"{side}.high")

    r = F.try_divide(
        pooled_comoment("a", "b"),
        F.sqrt(pooled_comoment("a", "a") * pooled_comoment("b", "b")),
    )
    clamped_r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    return (
        pair_moments.withColumns(
            {"a_shift": mean_offset("a"), "b_shift": mean_offset("b")}
        )
        .groupBy("col_a", "col_b")
        .agg(
            F.sum(n).alias("pair_count"),
            F.when(has_variance("a") & has_variance("b"), clamped_r).alias("r"),
        )
    )

"""Single-pass data profiling: table shape, column types and missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.rows import make_struct


def _count_non_missing(name: str, data_type: str) -> Column:
    # Raw column names may contain dots, which Spark parses as nested fields unless the name is quoted.
    value = F.col("`" + name.replace("`", "``") + "`")
    return F.count(
        F.nanvl(value, F.lit(None)) if data_type in ("float", "double") else value
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, type and non-null count, plus the table shape. NaN counts as null."""
    column_stats = (
        make_struct(
            column_name=name,
            column_no=position,
            data_type=dtype,
            non_null_count=_count_non_missing(name, dtype),
        )
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    )
    counts = rows.agg(
        F.array(*column_stats).alias("columns"), F.count("*").alias("row_count")
    )
    return counts.select(
        F.inline("columns"), "row_count", F.lit(len(rows.columns)).alias("column_count")
    )


def incomplete_columns(profile: DataFrame) -> DataFrame:
    """Return the null count and null share of each column in a `column_profile` that has missing values."""
    null_count = F.col("row_count") - F.col("non_null_count")
    return profile.filter(null_count > 0).select(
        "column_name",
        null_count.alias("null_count"),
        (null_count / F.col("row_count")).alias("null_share"),
    )

"""DataFrame helpers shared across reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.lines import line_margin, shipping_days
from tillstar.functions.rows import explode_structs, make_struct
from tillstar.schema import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def constant_rows(spark: SparkSession, records: Iterable[Column]) -> DataFrame:
    """Build a small DataFrame of literal rows, such as labels that a report shows even without data."""
    return spark.range(1, numPartitions=1).select(explode_structs(records))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in table.schema)
    )


def conform_to_table(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the columns of `df` to match the schema of `table`."""
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in table.schema)
    )


def melt_metrics(
    lines: DataFrame, metrics: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: one row of `id_cols`, `metric` and `value` per non-null value."""
    return lines.unpivot(list(id_cols), list(metrics), "metric", "value").filter(
        F.isnotnull("value")
    )


def melt_totals(totals: DataFrame, *id_cols: str | Column) -> DataFrame:
    """Unpivot each totals row into two rows for bar charts: `metric` 'Sales' and 'Profit', with an `amount`."""
    sales = make_struct(metric="Sales", amount=F.col("total_sales"))
    profit = make_struct(metric="Profit", amount=F.col("total_profit"))
    return totals.select(*id_cols, explode_structs([sales, profit]))


def top_n(df: DataFrame, n: int, *order_by: str | Column) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, numbered by `rank_no`. Each task emits at most `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_line_metrics(lines: DataFrame) -> DataFrame:
    """Add `shipping_days` and `profit_margin` to order lines."""
    return lines.withColumns(
        {"shipping_days": shipping_days(), "profit_margin": line_margin()}
    )


def filter_by_order_date(
    lines: DataFrame, start_date: dt.date | None, end_date: dt.date | None
) -> DataFrame:
    """Filter lines to an inclusive order date range. Either bound may be None.

    Spark does not infer a year from a date filter, so also filter on `order_year`, if present, for partition pruning.
    """
    has_order_year = "order_year" in lines.columns
    if start_date:
        lines = lines.filter(F.col("order_date") >= start_date)
        lines = (
            lines.filter(F.col("order_year") >= start_date.year)
            if has_order_year
            else lines
        )
    if end_date:
        lines = lines.filter(F.col("order_date") <= end_date)
        lines = (
            lines.filter(F.col("order_year") <= end_date.year)
            if has_order_year
            else lines
        )
    return lines

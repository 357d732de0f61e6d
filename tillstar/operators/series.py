"""Time series operators. All windows run on daily or monthly aggregates, never on individual order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillstar.functions.money import as_total, divide_or_zero


def fill_months(
    monthly: DataFrame, keys: Sequence[str], date_range: Column | None = None
) -> DataFrame:
    """Fill in the missing months of each series of monthly totals, with 0 in the numeric columns of added rows.

    Each series covers `date_range`, a struct of `first` and `last` dates, or by default its own first through
    last month. Each row is exploded into the missing months that follow it, so the totals are computed only once.
    """
    month = F.col("month_end")
    window = Window.partitionBy(*keys).orderBy(month)
    start_date, end_date = (
        (month, month)
        if date_range is None
        else (date_range["first"], date_range["last"])
    )
    bounds = {
        "_from": F.when(F.lag(month).over(window).isNull(), start_date).otherwise(
            month
        ),
        "_through": F.coalesce(F.add_months(F.lead(month).over(window), -1), end_date),
    }
    months = F.sequence(
        F.trunc("_from", "month"),
        F.trunc("_through", "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    filled_month = F.last_day("_month")
    value_columns = (
        F.when(filled_month == month, F.col(field.name))
        .otherwise(
            F.lit(0 if isinstance(field.dataType, NumericType) else None).cast(
                field.dataType
            )
        )
        .alias(field.name)
        for field in monthly.schema
        if field.name not in (*keys, "month_end")
    )
    exploded = monthly.withColumns(bounds).withColumn("_month", F.explode(months))
    return exploded.select(*keys, *value_columns, filled_month.alias("month_end"))


def with_year_to_date(
    series: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Add `sales_ytd` to daily or monthly totals. Each window partition covers one year, so at most 366 rows."""
    ytd_window = Window.partitionBy(*keys, F.year(date_column)).orderBy(date_column)
    return series.withColumn(
        "sales_ytd", as_total(F.sum("total_sales").over(ytd_window))
    )


def with_previous_month(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `sales_previous_month` and `sales_growth_mom` to monthly totals. The series must have no gaps."""
    previous_sales = F.col("sales_previous_month")
    window = Window.partitionBy(*keys).orderBy("month_end")
    lagged = series.withColumn(
        "sales_previous_month", F.lag("total_sales").over(window)
    )
    return lagged.withColumn(
        "sales_growth_mom",
        divide_or_zero(F.col("total_sales") - previous_sales, previous_sales),
    )

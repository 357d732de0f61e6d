"""Standard sales and profit reports. Each takes a `Star`; wrap denormalized lines with `Star.flat`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.lines import month_end
from tillstar.functions.money import safe_divide, rounded_percent, total
from tillstar.operators.frames import melt_totals, top_n
from tillstar.operators.series import fill_months
from tillstar.operators.totals import totals
from tillstar.star import Star

AMOUNTS = ("total_sales", "total_profit")


def _margin_percent() -> Column:
    return rounded_percent("total_profit", "total_sales").alias("profit_margin_pct")


def _sales_sort_order(label: str) -> tuple[Column, Column]:
    return F.desc("total_sales"), F.asc(label)


def amounts_by(star: Star, label: str) -> DataFrame:
    """Aggregate sales and profit by the `label` column."""
    return totals(star, [label]).select(label, *AMOUNTS)


def sales_ranking(star: Star, label: str) -> DataFrame:
    """Aggregate sales and profit by the `label` column, sorted by sales descending."""
    return amounts_by(star, label).orderBy(*_sales_sort_order(label))


def category_financials(star: Star) -> DataFrame:
    """Return sales, profit, margin and distinct order count per category, sorted by sales descending."""
    category_totals = totals(star, ["category"], count_orders=True)
    report = category_totals.select(
        "category", *AMOUNTS, _margin_percent(), "total_orders"
    )
    return report.orderBy(*_sales_sort_order("category"))


def load_verification(star: Star) -> DataFrame:
    """Return row count, sales, profit and margin per category, to reconcile against the source after a load."""
    row_count = F.col("line_count").alias("total_rows")
    report = totals(star, ["category"]).select(
        "category", row_count, *AMOUNTS, _margin_percent()
    )
    return report.orderBy(*_sales_sort_order("category"))


def category_summary(star: Star) -> DataFrame:
    """Return sales and profit per category in long format, with the category's unrounded margin on each row."""
    margin = (100 * safe_divide("total_profit", "total_sales")).alias(
        "profit_margin_pct"
    )
    melted = melt_totals(amounts_by(star, "category"), "category", margin)
    return melted.select("category", "metric", "amount", "profit_margin_pct")


def monthly_trend(star: Star) -> DataFrame:
    """Return monthly sales and profit from the first order through the last, zero-filling empty months."""
    filtered_star = star.with_fact(star.fact.filter(F.isnotnull("order_date")))
    return fill_months(amounts_by(filtered_star, "month_end"), keys=[]).select(
        "month_end", *AMOUNTS
    )


def monthly_detail(lines: DataFrame) -> DataFrame:
    """Aggregate denormalized lines by category, sub-category, state and month, with the month end as `order_date`.

    The result can replace the lines as input to any sales and profit report grouped by those columns.
    """
    grouped = lines.groupBy(
        "category", "sub_category", "state", month_end().alias("order_date")
    )
    return grouped.agg(total("sales").alias("sales"), total("profit").alias("profit"))


def best_selling(star: Star, label: str, count: int = 10) -> DataFrame:
    """Return the top `count` values of `label` by sales. Ties are broken by `label` ascending."""
    return top_n(amounts_by(star, label), count, *_sales_sort_order(label)).select(
        label, "rank_no", *AMOUNTS
    )


def least_profitable(star: Star, label: str, count: int = 5) -> DataFrame:
    """Return the bottom `count` values of `label` by profit, whether or not the profit is negative."""
    return top_n(amounts_by(star, label), count, "total_profit", label).select(
        label, "rank_no", *AMOUNTS
    )


def with_ranks(group_totals: DataFrame) -> DataFrame:
    """Add `sales_rank` and `profit_rank` to a small set of group totals, such as state totals. Ties share a rank."""
    rank_cols = {
        f"{name}_rank": F.rank().over(Window.orderBy(F.desc(f"total_{name}")))
        for name in ("sales", "profit")
    }
    return group_totals.withColumns(rank_cols)


def state_summary(star: Star) -> DataFrame:
    """Aggregate sales and profit by state."""
    return amounts_by(star, "state")


def state_leaders(star: Star) -> DataFrame:
    """Rank all states by sales and by profit."""
    return with_ranks(state_summary(star))

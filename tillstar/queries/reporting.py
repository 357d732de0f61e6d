"""Standard sales and profit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import reports
from tillstar.queries.sql_parts import (
    AMOUNTS,
    MARGIN,
    MARGIN_PERCENT,
    WITH_LOCATIONS,
    WITH_PRODUCTS,
    month_ends,
)
from tillstar.sources.tables import read_star


def category_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, margin and distinct order count per product category, highest sales first."""
    return reports.category_financials(read_star(spark, data_dir))


CATEGORY_FINANCIALS_SQL = f"""
SELECT category, {AMOUNTS}, {MARGIN_PERCENT}, count(DISTINCT order_id) AS total_orders
FROM {WITH_PRODUCTS} GROUP BY category ORDER BY total_sales DESC
"""


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, sales, profit and margin per category, to reconcile with the source after a load."""
    return reports.load_verification(read_star(spark, data_dir))


LOAD_VERIFICATION_SQL = f"""
SELECT category, count(*) AS total_rows, {AMOUNTS}, {MARGIN_PERCENT}
FROM {WITH_PRODUCTS} GROUP BY category ORDER BY total_sales DESC
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per category in long format for charts, with the unrounded margin."""
    return reports.category_summary(read_star(spark, data_dir))


CATEGORY_SUMMARY_SQL = f"""
SELECT category, unnest(['Sales', 'Profit']) AS metric, unnest([total_sales, total_profit]) AS amount,
    profit_margin_pct
FROM (SELECT category, {AMOUNTS}, 100 * {MARGIN} AS profit_margin_pct FROM {WITH_PRODUCTS} GROUP BY category)
"""


def subcategory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per sub-category, highest sales first, to identify unprofitable ones."""
    return reports.sales_ranking(read_star(spark, data_dir), "sub_category")


SUBCATEGORY_SUMMARY_SQL = f"""
SELECT sub_category, {AMOUNTS} FROM {WITH_PRODUCTS} GROUP BY sub_category ORDER BY total_sales DESC
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per calendar month, including months with no orders."""
    return reports.monthly_trend(read_star(spark, data_dir))


MONTHLY_TREND_SQL = f"""
SELECT month_end, {AMOUNTS}
FROM {month_ends("fact_sales")} LEFT JOIN fact_sales ON last_day(order_date) = month_end GROUP BY month_end
"""


def _ranking_sql(label: str, lines: str, order_by: str, count: int) -> str:
    return f"""
SELECT {label}, row_number() OVER (ORDER BY {order_by}, {label})::INT AS rank_no, {AMOUNTS}
FROM {lines} GROUP BY {label} ORDER BY rank_no LIMIT {count}
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales, grouped by product name, with their profit."""
    return reports.best_selling(read_star(spark, data_dir), "product_name")


TOP_PRODUCTS_SQL = _ranking_sql("product_name", WITH_PRODUCTS, "sum(sales) DESC", 10)


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per state."""
    return reports.state_summary(read_star(spark, data_dir))


STATE_SUMMARY_SQL = f"SELECT state, {AMOUNTS} FROM {WITH_LOCATIONS} GROUP BY state"


def top_states_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the highest sales."""
    return reports.best_selling(read_star(spark, data_dir), "state")


TOP_STATES_BY_SALES_SQL = _ranking_sql("state", WITH_LOCATIONS, "sum(sales) DESC", 10)


def bottom_states_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five states with the lowest profit."""
    return reports.least_profitable(read_star(spark, data_dir), "state")


BOTTOM_STATES_BY_PROFIT_SQL = _ranking_sql("state", WITH_LOCATIONS, "sum(profit)", 5)


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per state, with a rank for each measure."""
    return reports.state_leaders(read_star(spark, data_dir))


STATE_LEADERS_SQL = f"""
SELECT state, {AMOUNTS}, rank() OVER (ORDER BY sum(sales) DESC)::INT AS sales_rank,
    rank() OVER (ORDER BY sum(profit) DESC)::INT AS profit_rank
FROM {WITH_LOCATIONS} GROUP BY state
"""

"""Queries for the dashboard visuals, computed from the live star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import measures
from tillstar.operators.cube import cube
from tillstar.queries.sql_parts import (
    FACT_LIST,
    HEADLINE_MEASURES,
    STAR_JOIN,
    WITH_CUSTOMERS,
    WITH_LOCATIONS,
    WITH_PRODUCTS,
    month_ends,
    ratio,
    total,
)
from tillstar.schema import FACT
from tillstar.sources.tables import read_star

_GROWTH = f"coalesce({ratio('total_sales - sales_previous_month', 'sales_previous_month')}, 0) AS sales_growth_mom"


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight measures by category and month, for trade customers in two regions since March 2021."""
    return measures.evaluate(
        read_star(spark, data_dir),
        [*measures.HEADLINE_MEASURES, *measures.TIME_MEASURES],
        by=["category", "month_end"],
        filters={"segment": "Trade", "region": ["Coast", "Lakes"]},
        since=dt.date(2021, 3, 1),
    )


DASHBOARD_MEASURES_SQL = f"""
WITH lines AS (
    SELECT *, last_day(order_date) AS month_end FROM {STAR_JOIN}
    WHERE segment = 'Trade' AND region IN ('Coast', 'Lakes')),
months AS {month_ends("fact_sales", first="least(min(order_date), DATE '2021-03-01')")},
grid AS (SELECT category, unnest((SELECT list(month_end) FROM months)) AS month_end FROM lines GROUP BY category),
series AS (
    SELECT category, month_end, {HEADLINE_MEASURES} FROM grid LEFT JOIN lines USING (category, month_end)
    GROUP BY ALL),
compared AS (
    SELECT *,
        sum(total_sales) OVER (PARTITION BY category, year(month_end) ORDER BY month_end)::DECIMAL(22, 4)
            AS sales_ytd,
        lag(total_sales, 1, 0) OVER (PARTITION BY category ORDER BY month_end) AS sales_previous_month
    FROM series)
SELECT *, {_GROWTH} FROM compared WHERE month_end >= '2021-03-01'
"""


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: total sales, profit, orders, margin and average order value."""
    return measures.evaluate(read_star(spark, data_dir))


KPI_CARDS_SQL = f"SELECT {HEADLINE_MEASURES} FROM fact_sales"


def sales_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date sales per region and day."""
    return measures.evaluate(
        read_star(spark, data_dir),
        ["total_sales", "sales_ytd"],
        ["region", "order_date"],
    )


SALES_YTD_SQL = f"""
SELECT region, order_date, {total("sales")} AS total_sales,
    sum(sum(sales)) OVER (PARTITION BY region, year(order_date) ORDER BY order_date)::DECIMAL(22, 4) AS sales_ytd
FROM {WITH_LOCATIONS} GROUP BY region, order_date
"""


def sales_growth_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute previous-month sales and month-over-month growth per sub-category."""
    measure_names = ["total_sales", "sales_previous_month", "sales_growth_mom"]
    return measures.evaluate(
        read_star(spark, data_dir), measure_names, by=["sub_category", "month_end"]
    )


SALES_GROWTH_MOM_SQL = f"""
WITH lines AS (SELECT *, last_day(order_date) AS month_end FROM {WITH_PRODUCTS}),
months AS {month_ends("fact_sales")},
grid AS (SELECT sub_category, unnest((SELECT list(month_end) FROM months)) AS month_end FROM lines GROUP BY 1),
series AS (
    SELECT sub_category, month_end, {total("sales")} AS total_sales,
        lag({total("sales")}) OVER (PARTITION BY sub_category ORDER BY month_end) AS sales_previous_month
    FROM grid LEFT JOIN lines USING (sub_category, month_end) GROUP BY sub_category, month_end)
SELECT *, {_GROWTH} FROM series
"""


def slice_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill through to the fact rows for gadgets sold to trade customers and institutions."""
    filters = {"segment": ["Trade", "Institution"], "category": "Gadgets"}
    return read_star(spark, data_dir).slice(filters).lines(*FACT.columns)


SLICE_FACT_SQL = f"""
SELECT {FACT_LIST} FROM {WITH_CUSTOMERS} JOIN dim_products USING (product_id)
WHERE segment IN ('Trade', 'Institution') AND category = 'Gadgets'
"""


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of the headline measures over year, segment, region and category, with all subtotals."""
    return cube(
        read_star(spark, data_dir), ["order_year", "segment", "region", "category"]
    )


MEASURE_CUBE_SQL = f"""
SELECT year(order_date)::INT AS order_year, segment, region, category, {HEADLINE_MEASURES}
FROM {STAR_JOIN.replace("JOIN", "LEFT JOIN")}
GROUP BY CUBE (order_year, segment, region, category)
HAVING count(*) > 0
    AND (grouping(segment) = 1 OR segment IS NOT NULL)
    AND (grouping(region) = 1 OR region IS NOT NULL)
    AND (grouping(category) = 1 OR category IS NOT NULL)
"""


def customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline measures and the first and last order dates per customer, for upsell analysis."""
    return measures.evaluate(
        read_star(spark, data_dir),
        [*measures.HEADLINE_MEASURES, "first_order_date", "last_order_date"],
        by=["customer_id", "customer_name", "segment"],
    )


CUSTOMER_MEASURES_SQL = f"""
SELECT customer_id, customer_name, segment, {HEADLINE_MEASURES},
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM {WITH_CUSTOMERS} GROUP BY ALL
"""

"""Exports, storage layouts and SQL views that serve the star schema to downstream consumers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.operators.frames import filter_by_order_date, union_all
from tillstar.operators.totals import totals
from tillstar.queries.sql_parts import AMOUNTS, LINE_LIST, STAR_JOIN
from tillstar.queries.workspace import create_scratch_warehouse
from tillstar.schema import FACT, LOCATIONS, PRODUCTS, Table
from tillstar.sinks import export
from tillstar.sinks.buckets import CustomerBuckets
from tillstar.sinks.layouts import FILTER_COLUMNS
from tillstar.sources.tables import read_star, read_table
from tillstar.star import Star


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized star schema to CSV with report headers, then read it back."""
    output_dir = storage.unique_scratch_path(spark, "export")
    export.export_report(read_star(spark, data_dir), output_dir)
    return export.read_report(spark, output_dir)


EXPORT_REPORT_CSV_SQL = f"SELECT {LINE_LIST} FROM {STAR_JOIN}"


def write_fact_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact and customer tables with matching bucketing, then aggregate them by segment."""
    buckets = CustomerBuckets(spark, storage.unique_name("tillstar"))
    buckets.write(
        read_star(spark, data_dir), storage.unique_scratch_path(spark, "by_customer")
    )
    return buckets.segment_totals()


WRITE_FACT_BY_CUSTOMER_SQL = f"""
SELECT segment, count(DISTINCT customer_id) AS customer_count, count(*) AS line_count, {AMOUNTS}
FROM fact_sales LEFT JOIN dim_customers USING (customer_id) GROUP BY segment
"""


def write_fact_by_year(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2023, 11, 1),
    last: dt.date = dt.date(2024, 2, 29),
) -> DataFrame:
    """Write the fact table organized by order date, then query it for daily totals from `first` through `last`."""
    fact_df = create_scratch_warehouse(spark, data_dir).replace(
        FACT, read_table(spark, data_dir, FACT)
    )
    daily_df = totals(
        Star.flat(filter_by_order_date(fact_df, first, last)),
        ["order_date"],
        total_quantity=F.col("quantity"),
    )
    return daily_df.select(
        "order_date", "line_count", "total_sales", "total_profit", "total_quantity"
    )


WRITE_FACT_BY_YEAR_SQL = f"""
SELECT order_date, count(*) AS line_count, {AMOUNTS}, sum(quantity)::BIGINT AS total_quantity
FROM fact_sales WHERE order_date BETWEEN '2023-11-01' AND '2024-02-29' GROUP BY order_date
"""


def write_clustered_dimensions(
    spark: SparkSession, data_dir: str, category: str = "Gadgets", region: str = "Lakes"
) -> DataFrame:
    """Write products clustered by category and locations by region, then read back `category` and `region`."""
    filter_values = {PRODUCTS: category, LOCATIONS: region}
    source_dfs = {table: read_table(spark, data_dir, table) for table in filter_values}
    stored_dfs = create_scratch_warehouse(spark, data_dir).replace_all(source_dfs)

    def filter_dimension(table: Table) -> DataFrame:
        group_col, subgroup_col = map(F.col, FILTER_COLUMNS[table])
        return (
            stored_dfs[table]
            .filter(group_col == filter_values[table])
            .select(
                F.lit(table.name).alias("table_name"),
                F.col(table.key).cast("string").alias("key_value"),
                group_col.alias("group_name"),
                subgroup_col.alias("subgroup_name"),
            )
        )

    return union_all(map(filter_dimension, filter_values))


WRITE_CLUSTERED_DIMENSIONS_SQL = """
SELECT 'dim_products' AS table_name, product_id AS key_value, category AS group_name, sub_category AS subgroup_name
FROM dim_products WHERE category = 'Gadgets'
UNION ALL SELECT 'dim_locations', postal_code::VARCHAR, region, state FROM dim_locations WHERE region = 'Lakes'
"""

# Uses portable SQL so that it runs on both Spark and DuckDB.
STAR_SQL_VIEWS_SQL = f"""
SELECT region, segment, category, count(*) AS line_count, CAST(sum(sales) AS DECIMAL(22, 4)) AS total_sales,
    CAST(sum(profit) AS DECIMAL(22, 4)) AS total_profit, count(DISTINCT order_id) AS total_orders
FROM {STAR_JOIN}
GROUP BY region, segment, category
"""


def star_sql_views(
    spark: SparkSession, data_dir: str, question: str = STAR_SQL_VIEWS_SQL
) -> DataFrame:
    """Register the star schema as SQL views and run a query, by default totals by region, segment and category."""
    return read_star(spark, data_dir).sql(question)

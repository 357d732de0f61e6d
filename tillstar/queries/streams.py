"""Queries that run each streaming job over all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries.sql_parts import (
    AMOUNTS,
    FACT_LIST,
    HEADLINE_MEASURES,
    OUT_OF_RANGE,
    PARSED_LINES,
    WITH_LOCATIONS,
    total,
)
from tillstar.schema import CUSTOMERS, FACT
from tillstar.sources.tables import read_star, table_path
from tillstar.storage import unique_scratch_path
from tillstar.streaming.intake import CsvIngestion, LineDeduplication
from tillstar.streaming.job import StreamJob, read_stream
from tillstar.streaming.merges import CustomerUpsert, FactMerge
from tillstar.streaming.totals import ArrivalQuality, DailySales, LiveMeasures

_DELIVERIES = """
deliveries AS (
    SELECT DISTINCT * REPLACE (
        trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
        trim(product_id, ' ') AS product_id, coalesce(postal_code, 99999) AS postal_code)
    FROM staging_feed)"""


def _is_latest(key: str) -> str:
    return f"row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, feed_id DESC) = 1"


def _process_available(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        read_stream(job.spark, table_path(data_dir, job.source), job.source)
    )


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV lines into staging exactly once and return per-file totals of the stored lines."""
    return _process_available(
        CsvIngestion(spark, unique_scratch_path(spark, "csv_intake")), data_dir
    )


STREAM_CSV_INTAKE_SQL = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) FILTER (reason IS NULL) AS accepted_lines, count(reason) AS rejected_lines,
    {total("if(reason IS NULL, sales, 0)")} AS total_sales, {total("if(reason IS NULL, profit, 0)")} AS total_profit
FROM checked GROUP BY file_name
"""


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines in the feed and report the `row_id` retained for each sale."""
    return _process_available(
        LineDeduplication(spark, unique_scratch_path(spark, "deduplication")), data_dir
    )


STREAM_DEDUP_LINES_SQL = f"""
WITH {_DELIVERIES},
compared AS (
    SELECT *, min(row_id) OVER (PARTITION BY order_id, customer_id, product_id, sales) AS kept_row_id
    FROM deliveries WHERE COLUMNS(['row_id', 'order_id', 'customer_id', 'product_id', 'sales']) IS NOT NULL)
SELECT order_id, customer_id, product_id, sales, kept_row_id, count(*) AS delivery_count,
    count(*) FILTER (row_id > kept_row_id) AS dropped_count
FROM compared GROUP BY ALL
"""


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the feed and return the updated customer dimension."""
    job = CustomerUpsert(
        spark, unique_scratch_path(spark, "customers"), table_path(data_dir, CUSTOMERS)
    )
    return _process_available(job, data_dir)


STREAM_CUSTOMER_UPSERT_SQL = f"""
WITH {_DELIVERIES},
latest AS (
    SELECT customer_id, customer_name, segment, feed_id AS last_feed_id FROM deliveries
    WHERE COLUMNS(['customer_id', 'customer_name', 'segment']) IS NOT NULL QUALIFY {_is_latest("customer_id")})
FROM latest UNION ALL SELECT *, NULL FROM dim_customers ANTI JOIN latest USING (customer_id)
"""


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected order lines from the feed and return the updated fact table."""
    job = FactMerge(
        spark, unique_scratch_path(spark, "fact"), table_path(data_dir, FACT)
    )
    return _process_available(job, data_dir)


STREAM_FACT_MERGE_SQL = f"""
WITH {_DELIVERIES},
latest AS (
    SELECT {FACT_LIST} FROM (SELECT {FACT_LIST}, landed_at, feed_id FROM deliveries)
    WHERE COLUMNS(* EXCLUDE (customer_id, product_id)) IS NOT NULL AND NOT ({OUT_OF_RANGE})
    QUALIFY {_is_latest("row_id")})
FROM latest UNION ALL FROM fact_sales ANTI JOIN latest USING (row_id)
"""


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily and year-to-date sales, accounting for late-arriving rows and corrections."""
    return _process_available(
        DailySales(spark, unique_scratch_path(spark, "daily_sales")), data_dir
    )


STREAM_DAILY_SALES_SQL = f"""
WITH latest AS (
    FROM staging_feed WHERE COLUMNS(['row_id', 'order_date', 'sales', 'profit']) IS NOT NULL
    QUALIFY {_is_latest("row_id")})
SELECT order_date, count(*) AS line_count, {AMOUNTS},
    sum(sum(sales)) OVER (PARTITION BY year(order_date) ORDER BY order_date)::DECIMAL(22, 4) AS sales_ytd
FROM latest GROUP BY order_date
"""


def stream_arrival_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed quality: duplicate deliveries, late rows, missing postal codes and range violations."""
    return _process_available(
        ArrivalQuality(spark, unique_scratch_path(spark, "arrivals")), data_dir
    )


STREAM_ARRIVAL_QUALITY_SQL = f"""
SELECT landed_at::DATE AS landed_date, count(*) AS row_count, count(DISTINCT feed_id) AS delivery_count,
    count(DISTINCT feed_id) FILTER (landed_at::DATE - order_date > 7) AS late_count,
    count(DISTINCT feed_id) FILTER (postal_code IS NULL) AS missing_postal_count,
    count(DISTINCT feed_id) FILTER ({OUT_OF_RANGE}) AS range_violation_count
FROM staging_feed GROUP BY landed_date
"""


def stream_dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard KPIs per region and category as fact rows arrive."""
    job = LiveMeasures(
        spark, unique_scratch_path(spark, "measures"), read_star(spark, data_dir)
    )
    return _process_available(job, data_dir)


STREAM_DASHBOARD_MEASURES_SQL = f"""
SELECT region, category, {HEADLINE_MEASURES}
FROM {WITH_LOCATIONS} JOIN dim_products USING (product_id) GROUP BY region, category
"""

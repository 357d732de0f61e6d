"""Queries that prepare the star schema for analysis and write the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar import storage
from tillstar.plans import executive, exploration
from tillstar.queries.sql_parts import AMOUNTS, LINE_LIST, STAR_JOIN, month_ends, ratio
from tillstar.sources.tables import read_star


def analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized star schema with shipping days and profit margin, deduplicated by sale."""
    return exploration.prepare_frame(read_star(spark, data_dir)).lines


ANALYSIS_FRAME_SQL = f"""
SELECT DISTINCT ON (order_id, customer_id, product_id, sales)
    {LINE_LIST}, (ship_date - order_date)::INT AS shipping_days, {ratio("profit", "sales")} AS profit_margin
FROM {STAR_JOIN} ORDER BY row_id
"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for every chart in the exploratory analysis and return the sales and profit summary sections."""
    report = exploration.explore(
        read_star(spark, data_dir), storage.unique_scratch_path(spark, "exploration")
    )
    return exploration.summed_sections(report)


EXPLORATION_REPORT_SQL = f"""
WITH frame AS ({ANALYSIS_FRAME_SQL}),
sections(section_name, label, total_sales, total_profit) AS (
    SELECT 'category', category, {AMOUNTS} FROM frame GROUP BY 2
    UNION ALL SELECT 'sub_category', sub_category, {AMOUNTS} FROM frame GROUP BY 2
    UNION ALL (SELECT 'top_product', product_name, {AMOUNTS} FROM frame GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL (SELECT 'top_state', state, {AMOUNTS} FROM frame GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL (SELECT 'bottom_state', state, {AMOUNTS} FROM frame GROUP BY 2 ORDER BY 4, 2 LIMIT 5)
    UNION ALL SELECT 'month', month_end::VARCHAR, {AMOUNTS}
        FROM {month_ends("frame")} LEFT JOIN frame ON last_day(order_date) = month_end GROUP BY 2)
SELECT section_name, label, unnest(['Sales', 'Profit']) AS metric, unnest([total_sales, total_profit]) AS amount
FROM sections
"""


def executive_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ten key findings with their supporting metrics."""
    return executive.write_findings(
        read_star(spark, data_dir), storage.unique_scratch_path(spark, "findings")
    )

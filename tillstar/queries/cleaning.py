"""Queries that clean, deduplicate and audit the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import cleaning, duplicates
from tillstar.plans import staging
from tillstar.queries.sql_parts import (
    SALE_KEY_MATCH,
    STAGING_LIST,
    TRIMMED_COLUMNS,
    load_stage_ctes,
    title_case,
)
from tillstar.queries.workspace import create_scratch_warehouse
from tillstar.schema import STAGING
from tillstar.sources.tables import read_table


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize and deduplicate the staging table, then store and return the result."""
    return staging.clean_staging(create_scratch_warehouse(spark, data_dir, STAGING))


CLEAN_STAGING_SQL = f"WITH {load_stage_ctes()} SELECT * FROM cleaned"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each standardization rule changes, and the distinct values before and after."""
    return cleaning.audit_rules(read_table(spark, data_dir, STAGING))


CLEANING_AUDIT_SQL = "UNION ALL".join(
    f"""
SELECT '{name}' AS column_name, '{rule}' AS rule_name, count(*) FILTER (raw IS DISTINCT FROM fixed) AS changed_lines,
    count(DISTINCT raw) AS distinct_before, count(DISTINCT fixed) AS distinct_after
FROM (SELECT {name} AS raw, {cleaned_expr} AS fixed FROM staging_sales)
"""
    for name, rule, cleaned_expr in [
        *((name, "trim", f"trim({name}, ' ')") for name in TRIMMED_COLUMNS),
        ("postal_code", "fill", "coalesce(postal_code, 99999)"),
        *(
            (name, "title_case", title_case(name))
            for name in ("category", "sub_category")
        ),
    ]
)


def dedup_lowest_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staging deduplicated by lowest `row_id`, and return each removed line with its `kept_row_id`."""
    _, duplicates_df = staging.deduplicate_staging(
        create_scratch_warehouse(spark, data_dir, STAGING)
    )
    return duplicates_df


DEDUP_LOWEST_ID_SQL = f"""
SELECT * FROM (
    SELECT row_id, order_id, customer_id, product_id, sales,
        (SELECT min(earlier.row_id) FROM staging_sales earlier WHERE {SALE_KEY_MATCH}) AS kept_row_id
    FROM staging_sales line)
WHERE kept_row_id < row_id
"""


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate lines, matching on order, customer, product and sales."""
    return duplicates.duplicate_counts(read_table(spark, data_dir, STAGING))


COUNT_DUPLICATES_SQL = """
SELECT coalesce(sum(n), 0)::BIGINT AS line_count, count(*) AS group_count,
    coalesce(sum(n - 1), 0)::BIGINT AS duplicate_count, count(*) FILTER (n > 1) AS repeated_groups,
    coalesce(max(n), 0) AS largest_group
FROM (SELECT count(*) AS n FROM staging_sales GROUP BY order_id, customer_id, product_id, sales)
"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one line per order, customer, product and sales, as used when analyzing uncleaned input."""
    return duplicates.keep_first(read_table(spark, data_dir, STAGING))


DEDUP_KEEP_FIRST_SQL = f"""
SELECT DISTINCT ON (order_id, customer_id, product_id, sales) * FROM staging_sales ORDER BY {STAGING_LIST}
"""

"""Data quality checks that validate an extract and the star schema against the schema's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import checks, profiling
from tillstar.operators.cleaning import clean
from tillstar.operators.frames import union_all, with_line_metrics
from tillstar.queries.sql_parts import load_stage_ctes, total
from tillstar.schema import (
    DIMENSIONS,
    STAGING,
    STAGING_COLUMNS,
    STAR_TABLES,
    TYPES,
    WIDTHS,
    Table,
)
from tillstar.session import run_in_parallel
from tillstar.sources.tables import read_star, read_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of an extract."""
    return checks.null_violations(read_table(spark, data_dir, STAGING))


CHECK_NOT_NULL_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS null_count, min(row_id) AS first_row_id, count(*) = 0 AS passed
FROM staging_sales WHERE {name} IS NULL
""" for name in STAGING_COLUMNS if name not in ("year", "postal_code"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the staging table and the four star schema tables."""

    def find_violations(table: Table) -> DataFrame:
        violations_df = checks.primary_key_violations(
            read_table(spark, data_dir, table), table.key
        )
        return violations_df.select(F.lit(table.name).alias("table_name"), "*")

    return union_all(run_in_parallel(spark, find_violations, [STAGING, *STAR_TABLES]))


CHECK_PRIMARY_KEY_SQL = "UNION ALL".join(f"""
SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS key_value, count(*) AS row_count,
    count(DISTINCT whole_row) AS variant_count
FROM {table.name} whole_row GROUP BY {table.key} HAVING count(*) > 1 OR {table.key} IS NULL
""" for table in (STAGING, *STAR_TABLES))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table, with the sales that inner joins would drop."""
    return checks.foreign_key_violations(read_star(spark, data_dir))


CHECK_FOREIGN_KEYS_SQL = "UNION ALL".join(f"""
SELECT '{table.key}' AS column_name, {table.key}::VARCHAR AS key_value, count(*) AS line_count,
    {total("sales")} AS total_sales, min(row_id) AS first_row_id
FROM fact_sales ANTI JOIN {table.name} USING ({table.key}) WHERE {table.key} IS NOT NULL GROUP BY {table.key}
""" for table in DIMENSIONS)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range sales, quantity and discount values in an extract."""
    return checks.range_violations(read_table(spark, data_dir, STAGING))


CHECK_RANGES_SQL = "UNION ALL".join(
    f"""
SELECT row_id, order_id, '{name}' AS column_name, {name}::DECIMAL(14, 4) AS bad_value
FROM staging_sales WHERE {name} {condition}
"""
    for name, condition in {
        "sales": "< 0",
        "quantity": "<= 0",
        "discount": "NOT BETWEEN 0 AND 1",
    }.items()
)


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in an extract that exceed their column's maximum length in the star schema."""
    return checks.length_violations(read_table(spark, data_dir, STAGING))


CHECK_LENGTHS_SQL = "UNION ALL".join(f"""
SELECT row_id, '{name}' AS column_name, length(rtrim({name}, ' '))::INT AS text_length, {width} AS max_length
FROM staging_sales WHERE text_length > max_length
""" for name, width in WIDTHS.items())


def check_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, postal codes and products with conflicting attributes in a cleaned extract."""
    return checks.key_conflicts(clean(read_table(spark, data_dir, STAGING)))


CHECK_KEY_CONFLICTS_SQL = f"WITH {load_stage_ctes()}" + "UNION ALL".join(f"""
SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS key_value,
    count(DISTINCT [{", ".join(table.attributes)}]) AS variant_count, count(*) AS line_count
FROM cleaned WHERE {table.key} IS NOT NULL GROUP BY {table.key} HAVING variant_count > 1
""" for table in DIMENSIONS)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an extract's row and column counts, and each column's data type and non-null count."""
    return profiling.column_profile(read_table(spark, data_dir, STAGING))


PROFILE_COLUMNS_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, {position} AS column_no, '{TYPES[name].simpleString()}' AS data_type,
    count({name}) AS non_null_count, count(*) AS row_count, 22 AS column_count
FROM staging_sales
""" for position, name in enumerate(STAGING_COLUMNS, start=1))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with nulls in a raw extract, including the derived shipping days and margin."""
    lines_df = with_line_metrics(read_table(spark, data_dir, STAGING))
    return profiling.incomplete_columns(profiling.column_profile(lines_df))


MISSING_VALUES_SQL = """
WITH lines AS (
    SELECT *, ship_date - order_date AS shipping_days, profit / nullif(sales, 0) AS profit_margin
    FROM staging_sales)
SELECT column_name, null_count, null_count / (SELECT count(*) FROM lines) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM lines) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""

"""Queries that load an extract into the star schema and reconcile the results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import LoadPausedError
from tillstar.operators import dimensions, screening
from tillstar.operators.cleaning import clean
from tillstar.plans import loads
from tillstar.plans.staging import reset_tables
from tillstar.queries.sql_parts import (
    AMOUNTS,
    FACT_LIST,
    MISSING_REQUIRED,
    LINE_LIST,
    OUT_OF_RANGE,
    EXCEEDS_WIDTH,
    WITH_PRODUCTS,
    latest_rows,
    load_stage_ctes,
)
from tillstar.queries.workspace import create_scratch_warehouse
from tillstar.schema import (
    CUSTOMERS,
    DIMENSIONS,
    FACT,
    LOCATIONS,
    PRODUCTS,
    STAGING,
    STAR_TABLES,
    WORKBOOK_FILES,
    Table,
)
from tillstar.sources.tables import read_star, read_table, table_path

log = logging.getLogger(__name__)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse to five empty, typed tables and return their column metadata."""
    return reset_tables(
        create_scratch_warehouse(spark, data_dir, STAGING, *STAR_TABLES, catalog=True)
    )


CREATE_TABLES_SQL = "UNION ALL".join(f"""
SELECT '{table.name}' AS table_name, column_name, (row_number() OVER ())::INT AS column_no,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM {table.name}) AS rows_before, 0::BIGINT AS rows_after
FROM (DESCRIBE {table.name})
""" for table in (STAGING, *STAR_TABLES))


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema from the staging table and return the join of the written tables."""
    warehouse = create_scratch_warehouse(spark, data_dir, catalog=True)
    return loads.build_star(
        warehouse, read_table(spark, data_dir, STAGING), allow_empty=True
    ).lines()


BUILD_STAR_SQL = f"""
WITH {load_stage_ctes()}
SELECT {LINE_LIST} FROM (SELECT {FACT_LIST} FROM loaded)
{" ".join(f"JOIN {latest_rows(table, 'loaded')} USING ({table.key})" for table in DIMENSIONS)}
"""


def refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the existing star schema from staging and count inserts, updates and deletes per table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_TABLES)
    existing_star = warehouse.star()
    refreshed_star = loads.refresh_star(
        warehouse, read_table(spark, data_dir, STAGING), allow_empty=True
    )
    return dimensions.compare_stars(existing_star, refreshed_star)


def _refreshed_table_sql(table: Table) -> str:
    if table is FACT:
        return f"SELECT {FACT_LIST} FROM loaded"
    return f"FROM {table.name} ANTI JOIN loaded USING ({table.key}) UNION ALL FROM {latest_rows(table, 'loaded')}"


REFRESH_STAR_SQL = f"WITH {load_stage_ctes()}" + "UNION ALL".join(f"""
SELECT '{table.name}' AS table_name, count(was.{table.key}) AS rows_before, count(now.{table.key}) AS rows_after,
    count(*) FILTER (was.{table.key} IS NULL) AS inserted,
    count(*) FILTER (was.{table.key} = now.{table.key} AND was IS DISTINCT FROM now) AS updated,
    count(*) FILTER (now.{table.key} IS NULL) AS deleted
FROM {table.name} was FULL JOIN ({_refreshed_table_sql(table)}) now ON was.{table.key} = now.{table.key}
""" for table in STAR_TABLES)


def resume_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: pause a refresh after the dimensions step, resume it and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_TABLES)
    staging_df = read_table(spark, data_dir, STAGING)
    try:
        loads.refresh_star(
            warehouse,
            staging_df,
            load_id="drill",
            stop_after="dimensions",
            allow_empty=True,
        )
    except LoadPausedError as exc:
        log.info("%s; the previous star is still the current one", exc)
    loads.refresh_star(warehouse, staging_df, load_id="drill", allow_empty=True)
    return warehouse.table(FACT).select(FACT.columns)


RESUME_STAR_REFRESH_SQL = f"WITH {load_stage_ctes()} SELECT {FACT_LIST} FROM loaded"


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table only if all constraints pass, and return the violation count per rule."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    try:
        return loads.load_strictly(
            warehouse, read_table(spark, data_dir, STAGING), allow_empty=True
        )
    except loads.ConstraintViolation as exc:
        log.info("%s", exc)
        return exc.report


STRICT_LOAD_GATE_SQL = f"""
WITH {load_stage_ctes()},
counts(rule_name, violations) AS (
    SELECT 'required', count(*) FROM cleaned WHERE {MISSING_REQUIRED}
    UNION ALL SELECT 'range', count(*) FROM cleaned WHERE {OUT_OF_RANGE}
    UNION ALL SELECT 'width', count(*) FROM cleaned WHERE {EXCEEDS_WIDTH}
    UNION ALL SELECT 'primary_key', count(row_id) FROM (SELECT row_id FROM cleaned GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'customer_conflict', count(customer_id) FROM (
        SELECT customer_id FROM cleaned GROUP BY 1 HAVING count(DISTINCT [customer_name, segment]) > 1)
    UNION ALL SELECT 'location_conflict', count(*) FROM (
        SELECT postal_code FROM cleaned GROUP BY 1 HAVING count(DISTINCT [city, state, country, region]) > 1))
SELECT *, max(violations) OVER () = 0 AS load_allowed FROM counts
"""


def workbooks_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks on top of the existing dimensions and return verification totals by category."""
    warehouse = create_scratch_warehouse(spark, data_dir, *DIMENSIONS, catalog=True)
    return loads.load_workbooks(
        warehouse, table_path(data_dir, WORKBOOK_FILES), allow_empty=True
    )


def _upsert(
    spark: SparkSession, data_dir: str, dimension: Table, strict: bool
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, dimension)
    return loads.upsert_dimension(
        warehouse, read_table(spark, data_dir, STAGING), dimension, strict
    )


def _upsert_sql(table: Table) -> str:
    return f"""
WITH {load_stage_ctes()}
SELECT {", ".join(f"coalesce(incoming.{name}, standing.{name}) AS {name}" for name in table.columns)},
    CASE WHEN incoming.{table.key} IS NULL THEN 'kept' WHEN standing.{table.key} IS NULL THEN 'inserted'
         WHEN standing = incoming THEN 'unchanged' ELSE 'updated' END AS outcome
FROM {table.name} standing
FULL JOIN {latest_rows(table, "cleaned")} incoming ON standing.{table.key} = incoming.{table.key}
"""


def upsert_customers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert staged customers into the customer dimension, using their latest name and segment."""
    return _upsert(spark, data_dir, CUSTOMERS, strict)


UPSERT_CUSTOMERS_SQL = _upsert_sql(CUSTOMERS)


def upsert_locations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert staged locations into the location dimension, with one placeholder row for missing postal codes."""
    return _upsert(spark, data_dir, LOCATIONS, strict)


UPSERT_LOCATIONS_SQL = _upsert_sql(LOCATIONS)


def upsert_products(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert staged products into the product dimension, using their latest name and categories."""
    return _upsert(spark, data_dir, PRODUCTS, strict)


UPSERT_PRODUCTS_SQL = _upsert_sql(PRODUCTS)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging row counts, sales and profit by load outcome: loaded, deduplicated or rejected."""
    return screening.reconcile(read_table(spark, data_dir, STAGING))


LOAD_RECONCILIATION_SQL = f"WITH {load_stage_ctes()}" + "UNION ALL".join(
    f"\nSELECT '{outcome}' AS outcome, count(*) AS line_count, {AMOUNTS} FROM ({subquery})\n"
    for outcome, subquery in {
        "duplicate": "FROM standard EXCEPT ALL FROM cleaned",
        "repeat": "FROM cleaned EXCEPT ALL SELECT DISTINCT * FROM cleaned",
        "broken_rule": "FROM cleaned EXCEPT FROM sound",
        "shared_row_id": "FROM sound EXCEPT FROM loaded",
        "loaded": "FROM loaded",
    }.items()
)


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how historical totals would move between categories if the extract overwrote the product dimension."""
    incoming_df = dimensions.build_dimension(
        clean(read_table(spark, data_dir, STAGING)), PRODUCTS
    )
    return dimensions.restate_categories(read_star(spark, data_dir), incoming_df)


CATEGORY_RESTATEMENT_SQL = f"""
WITH {load_stage_ctes()}
SELECT dim_products.category AS old_category, coalesce(incoming.category, dim_products.category) AS new_category,
    count(DISTINCT product_id) AS product_count, count(*) AS line_count, {AMOUNTS}
FROM {WITH_PRODUCTS} LEFT JOIN {latest_rows(PRODUCTS, "cleaned")} incoming USING (product_id)
GROUP BY ALL
"""

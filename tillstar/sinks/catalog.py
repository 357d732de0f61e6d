"""Typed external catalog tables for SQL clients and dashboards.

Readers query a view over a versioned table, such as `fact_sales__7`. The next version is fully registered first, and
then a single statement repoints the view, so readers never see a missing view or a table that is still empty.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from tillstar.errors import InvalidRequestError
from tillstar.schema import Table
from tillstar.sinks.layouts import YEAR_COLUMN
from tillstar.sources.tables import read_path


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    if not re.fullmatch(r"\w+", database):
        raise InvalidRequestError(
            f"a database name takes letters, digits and '_', unlike '{database}'"
        )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(folder)}"
    )


def _describe(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def table_location(spark: SparkSession, name: str) -> str:
    return _describe(spark, name)["location"]


def versioned_name(name: str, version: int) -> str:
    return f"{name}__{version}"


def current_version(spark: SparkSession, name: str) -> int:
    """Return the table version that view `name` points to, or 0 if it is not a view over a versioned table."""
    version_match = spark.catalog.tableExists(name) and re.search(
        r"__(\d+)$", _describe(spark, name).get("view_text", "")
    )
    return int(version_match[1]) if version_match else 0


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog if it exists, leaving its files in place."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise InvalidRequestError(
            f"{name} is not an external table, so dropping it would delete its data"
        )
    spark.sql(f"DROP TABLE {name}")


def switch_version(spark: SparkSession, name: str, version: int) -> None:
    """Point view `name` at the given table version. The previous version stays registered for in-flight queries."""
    definition = f"VIEW {name} AS SELECT * FROM {versioned_name(name, version)}"
    if current_version(spark, name):
        spark.sql(f"ALTER {definition}")
        drop_table(spark, versioned_name(name, max(version - 2, 0)))
    else:
        drop_table(spark, name)
        spark.sql(f"CREATE {definition}")


def declare_table(spark: SparkSession, database: str, table: Table, path: str) -> None:
    """Register the files at `path` as the current version of `table` in `database`, using its declared schema."""
    name = f"{database}.{table.name}"
    version = current_version(spark, name) + 1
    target = versioned_name(name, version)
    is_partitioned_by_year = YEAR_COLUMN in read_path(spark, path, table).columns
    partition_clause = (
        f"PARTITIONED BY ({YEAR_COLUMN} INT)" if is_partitioned_by_year else ""
    )
    # A previous attempt may already have created this version.
    drop_table(spark, target)
    spark.sql(
        f"CREATE TABLE {target} ({table.schema.toDDL()}) USING parquet {partition_clause} LOCATION {_sql_string_literal(path)}"
    )
    if is_partitioned_by_year:
        spark.catalog.recoverPartitions(target)
    switch_version(spark, name, version)

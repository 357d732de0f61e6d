"""Temporary views that expose the star schema tables to SQL by name, without copying data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import Table

# Holds the root of the warehouse backing the session's views, if any. Loads of that warehouse refresh the views.
_WAREHOUSE_CONF_KEY = "spark.tillstar.viewedWarehouse"


def show(
    spark: SparkSession, tables: Mapping[Table, DataFrame], warehouse_root: str = ""
) -> None:
    """Register each DataFrame in `tables`, unchanged, as a temporary view."""
    for table, df in tables.items():
        df.createOrReplaceTempView(table.name)
    spark.conf.set(_WAREHOUSE_CONF_KEY, warehouse_root)


def are_registered_for(spark: SparkSession, warehouse_root: str) -> bool:
    return spark.conf.get(_WAREHOUSE_CONF_KEY, "") == warehouse_root


def register_live_view(spark: SparkSession, table: Table, path: str) -> None:
    """Register a view that re-lists the files at `path` on every query. At least one file must exist."""
    columns = ", ".join(
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in table.schema
    )
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {table.name} AS SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
    )

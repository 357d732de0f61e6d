"""Read Parquet tables stored as `<folder>/<table name>.parquet`, each a single file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar import storage
from tillstar.schema import STAR_TABLES, Table
from tillstar.session import run_in_parallel
from tillstar.sinks import views
from tillstar.star import Star

TABLE_SUFFIX = ".parquet"


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}{TABLE_SUFFIX}"


def is_table_path(path: str) -> bool:
    return path.rstrip("/").endswith(TABLE_SUFFIX)


def read_path(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the table at `path`, returning its declared columns followed by any partition columns."""
    return spark.read.schema(table.schema).parquet(storage.require_path(spark, path))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_path(spark, table_path(folder, table), table)


def read_star(spark: SparkSession, folder: str) -> Star:
    def register_live_views() -> SparkSession:
        tables = {table: read_table(spark, folder, table) for table in STAR_TABLES}
        empty_tables = {
            table: df for table, df in tables.items() if not df.inputFiles()
        }
        views.show(spark, empty_tables)
        tables_with_files = tables.keys() - empty_tables.keys()
        run_in_parallel(
            spark,
            lambda table: views.register_live_view(
                spark, table, table_path(folder, table)
            ),
            tables_with_files,
        )
        return spark

    return Star(
        lambda table: read_table(spark, folder, table),
        register_live=register_live_views,
    )

"""Load extracts into the staging table and clean it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillstar.errors import DataValidationError
from tillstar.functions.rows import make_struct
from tillstar.operators.cleaning import clean
from tillstar.operators.conforming import cast_to_schema, normalize_columns
from tillstar.operators.duplicates import mark_reentered
from tillstar.operators.frames import constant_rows, empty_table
from tillstar.operators.skew import lookup_join
from tillstar.schema import SALE_KEY, STAGING, STAR_TABLES, Table, schema_of
from tillstar.session import run_in_parallel
from tillstar.sinks.layouts import TableSplit
from tillstar.sinks.warehouse import WarehouseLoad, Warehouse
from tillstar.sources import csv_files, text_files, workbooks
from tillstar.sources.csv_files import CSV_QUARANTINE, CsvLayout
from tillstar.sources.tables import is_table_path, read_path

DUPLICATE_LINES = Table(
    "reentered_lines", schema_of(["row_id", *SALE_KEY], kept_row_id=LongType())
)

_UNPARSED_LINES = Table(
    "unparsed_lines", StructType([*CSV_QUARANTINE.schema, *text_files.POSITION_SCHEMA])
)
_LINES_AFTER_FIRST = Table("lines_after_first", STAGING.schema)


def create_tables(warehouse: Warehouse) -> None:
    """Replace staging and the four star schema tables with empty, typed tables."""
    warehouse.replace_all(
        {
            table: empty_table(warehouse.spark, table)
            for table in (STAGING, *STAR_TABLES)
        }
    )


def reset_tables(warehouse: Warehouse) -> DataFrame:
    """Run `create_tables`, and return each column with its data type and its table's row counts before and after."""

    def count_rows() -> list[int]:
        locations = warehouse.locations()
        return run_in_parallel(
            spark,
            lambda table: (
                warehouse.table(table).count() if table.name in locations else 0
            ),
            tables,
        )

    spark = warehouse.spark
    tables = (STAGING, *STAR_TABLES)
    counts_before = count_rows()
    create_tables(warehouse)
    columns = (
        make_struct(
            table_name=table.name,
            column_name=name,
            column_no=position,
            data_type=dtype,
            was=before,
            now=after,
        )
        for table, before, after in zip(tables, counts_before, count_rows())
        for position, (name, dtype) in enumerate(warehouse.table(table).dtypes, start=1)
    )
    count_columns = {
        "rows_before": F.col("was").cast("long"),
        "rows_after": F.col("now").cast("long"),
    }
    return constant_rows(spark, columns).withColumns(count_columns).drop("was", "now")


def stage_rows(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Overwrite staging with rows from any reader, normalizing column names and casting to the staging schema."""
    return warehouse.replace(STAGING, cast_to_schema(normalize_columns(df)))


def stage_csv(
    warehouse: Warehouse,
    path: str,
    strict: bool = False,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Overwrite staging with the contents of CSV exports, and return the stored table.

    Unreadable lines and files are quarantined. With `strict`, any such line or file fails the job instead,
    leaving staging unchanged.
    """
    load = warehouse.begin()
    staging = store_csv(load, path, strict, layout)
    load.publish()
    return staging


def clean_staging(warehouse: Warehouse) -> DataFrame:
    """Atomically overwrite staging with its cleaned lines, and return the stored table."""
    return warehouse.replace(STAGING, clean(warehouse.table(STAGING)))


def deduplicate_staging(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Remove duplicate lines from staging, and return the deduplicated table and the removed duplicates."""
    load = warehouse.begin()
    split = TableSplit(STAGING, DUPLICATE_LINES, marker="kept_row_id")
    deduplicated_df, duplicates_df = load.store_split(
        split, lambda: mark_reentered(warehouse.table(STAGING))
    )
    load.publish()
    return deduplicated_df, duplicates_df


def store_csv(
    load: WarehouseLoad,
    path: str,
    strict: bool = False,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Run the 'stage' step of a load for CSV exports, quarantining invalid lines."""
    spark = load.warehouse.spark
    with load.step("stage"):
        if layout == CsvLayout() and not is_table_path(path):
            staging, rejected_df = _store_in_one_scan(load, path)
        else:
            split = TableSplit(STAGING, CSV_QUARANTINE)
            staging, rejected_df = load.store_split(
                split, lambda: csv_files.read_records(spark, path, layout)
            )
        if strict and not rejected_df.isEmpty():
            raise DataValidationError(
                f"nothing was loaded, because {csv_files.describe_rejections(rejected_df)}"
            )
    return staging


def _store_in_one_scan(load: WarehouseLoad, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse and stage the files in a single scan, to avoid copying valid lines as text or joining them.

    Headers fail to parse and are stored with the malformed lines. Only those lines are assigned line numbers, after
    the scan. If a file's first line does parse, it is still treated as the header and removed from staging.
    """
    spark = load.warehouse.spark
    split = TableSplit(STAGING, _UNPARSED_LINES)
    staging, unparsed_df = load.store_split(
        split, lambda: csv_files.parse_scan(text_files.scan_lines(spark, path))
    )
    parsed_df = read_path(spark, load.location(STAGING), split.both)
    split_offsets = text_files.compute_split_offsets(
        parsed_df.unionByName(unparsed_df, allowMissingColumns=True)
    )

    def build_quarantine_rows() -> DataFrame:
        rejected_df = csv_files.filter_data_lines(
            text_files.with_line_numbers(unparsed_df, split_offsets)
        )
        return rejected_df.unionByName(
            csv_files.get_skipped_files(spark, path), allowMissingColumns=True
        )

    first_lines = text_files.get_first_line_positions(split_offsets)
    if not first_lines.join(unparsed_df, first_lines.columns, "left_anti").isEmpty():
        load.store(
            _LINES_AFTER_FIRST,
            lambda: lookup_join(
                parsed_df, first_lines, first_lines.columns, "left_anti"
            ),
        )
        staging = load.include(STAGING, load.location(_LINES_AFTER_FIRST))
        load.leave_out(_LINES_AFTER_FIRST)
    load.leave_out(_UNPARSED_LINES)
    return staging, load.store(CSV_QUARANTINE, build_quarantine_rows)


def store_workbooks(
    load: WarehouseLoad, source: str | DataFrame, sheet: str, table: Table = STAGING
) -> tuple[DataFrame, DataFrame]:
    """Run the 'stage' step for workbooks. Return the rows written to `table` and the quarantined files and rows."""

    def parse_and_validate() -> DataFrame:
        files = (
            workbooks.read_workbook_files(load.warehouse.spark, source)
            if isinstance(source, str)
            else source
        )
        return workbooks.validate_rows(workbooks.parse_workbooks(files, sheet))

    with load.step("stage"):
        return load.store_split(
            TableSplit(table, workbooks.WORKBOOK_QUARANTINE), parse_and_validate
        )

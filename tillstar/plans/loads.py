"""Load the star schema from an extract, CSV exports or workbooks.

Every load runs the steps 'validate', 'dimensions', 'fact' and 'publish'. File-based loads run 'stage'
first, and 'join layout' runs last if the warehouse has a catalog. Pass a `load_id` to make a load
resumable after a failure.

A load overwrites the fact table, so any load that would leave it empty is rejected unless `allow_empty`
is set. A rejected load makes no changes visible to readers.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillstar import storage
from tillstar.errors import DataValidationError
from tillstar.operators import reports
from tillstar.operators.cleaning import clean
from tillstar.operators.dimensions import build_dimension, upsert
from tillstar.operators.frames import empty_table
from tillstar.operators.screening import (
    constraint_report,
    reject_duplicate_row_ids,
    validate_extract,
    find_duplicate_row_ids,
)
from tillstar.operators.skew import fits_broadcast
from tillstar.plans.staging import store_csv, store_workbooks
from tillstar.schema import (
    DIMENSIONS,
    FACT,
    STAGING_COLUMNS,
    STAR_TABLES,
    Table,
    schema_of,
)
from tillstar.sinks.buckets import CustomerBuckets
from tillstar.sinks.layouts import HashPartition, TableSplit
from tillstar.sinks.warehouse import WarehouseLoad, Warehouse
from tillstar.sources.csv_files import CsvLayout
from tillstar.sources.workbooks import DATA_SHEET
from tillstar.star import Star

VALIDATED_LINES = Table(
    "screened_lines", schema_of(STAGING_COLUMNS, reason=StringType())
)
LOADABLE_LINES = Table("loadable_lines", schema_of(STAGING_COLUMNS))
REJECTED_LINES = Table("rejected_lines", VALIDATED_LINES.schema)

_MAX_REPORTED_WORKBOOKS = 20


class ConstraintViolation(DataValidationError):
    """Raised when an extract violates constraints in a strict load. `report` holds the violation count per rule."""

    def __init__(self, report: DataFrame, violations: dict[str, int]):
        counts = ", ".join(f"{rule} ({count})" for rule, count in violations.items())
        super().__init__(
            f"nothing was loaded, because the extract breaks these rules: {counts}"
        )
        self.report = report


class InvalidWorkbooks(DataValidationError):
    """Raised when a strict load finds invalid workbooks. `report` holds the `file_name` and `reason` for each."""

    def __init__(self, report: DataFrame):
        first_rows = report.orderBy("file_name").take(_MAX_REPORTED_WORKBOOKS + 1)
        names = ", ".join(
            f"{row.file_name} ({row.reason})"
            for row in first_rows[:_MAX_REPORTED_WORKBOOKS]
        )
        suffix = " and others" if len(first_rows) > _MAX_REPORTED_WORKBOOKS else ""
        super().__init__(
            f"nothing was loaded, because these workbooks are unsound: {names}{suffix}"
        )
        self.report = report


def build_star(
    warehouse: Warehouse,
    staging: DataFrame,
    load_id: str | None = None,
    stop_after: str | None = None,
    *,
    allow_empty: bool = False,
) -> Star:
    """Rebuild all four star schema tables from the extract, overwriting any existing data."""
    return _load_star(
        warehouse.begin(load_id, stop_after), staging, allow_empty, accumulate=False
    )


def refresh_star(
    warehouse: Warehouse,
    staging: DataFrame,
    load_id: str | None = None,
    stop_after: str | None = None,
    *,
    allow_empty: bool = False,
) -> Star:
    """Upsert the extract into the existing dimensions and overwrite the fact table with its lines."""
    return _load_star(
        warehouse.begin(load_id, stop_after), staging, allow_empty, accumulate=True
    )


def load_strictly(
    warehouse: Warehouse,
    staging: DataFrame,
    load_id: str | None = None,
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Refresh the star schema if the cleaned extract satisfies every constraint, and return the constraint report.

    Otherwise raise `ConstraintViolation` before anything is written to the warehouse.
    """
    report = storage.checkpoint(constraint_report(staging))
    violations = {
        rule.rule_name: rule.violations
        for rule in report.filter(F.col("violations") > 0).collect()
    }
    if violations:
        raise ConstraintViolation(report, violations)
    refresh_star(warehouse, staging, load_id, allow_empty=allow_empty)
    return report


def set_up_from_csv(
    warehouse: Warehouse,
    path: str,
    strict: bool = False,
    load_id: str | None = None,
    *,
    layout: CsvLayout = CsvLayout(),
    allow_empty: bool = False,
) -> DataFrame:
    """Rebuild staging and the star schema from CSV exports, and return the category report for the stored tables."""
    load = warehouse.begin(load_id)
    star = _load_star(
        load,
        store_csv(load, path, strict, layout),
        allow_empty,
        accumulate=False,
        bucketed=True,
    )
    return reports.category_financials(star)


def load_workbooks(
    warehouse: Warehouse,
    workbooks: str | DataFrame,
    sheet: str = DATA_SHEET,
    load_id: str | None = None,
    *,
    strict: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Stage workbooks, refresh the star schema, and return the verification report for the stored tables.

    `workbooks` is a path or a DataFrame with `file_name` and `content` columns. Invalid files and rows with
    unparseable values are quarantined. With `strict`, any such file or row raises `InvalidWorkbooks` instead.
    """
    load = warehouse.begin(load_id)
    staging, rejected_df = store_workbooks(load, workbooks, sheet)
    if strict and not rejected_df.isEmpty():
        raise InvalidWorkbooks(rejected_df.select("file_name", "reason").distinct())
    return reports.load_verification(
        _load_star(load, staging, allow_empty, accumulate=True, bucketed=True)
    )


def upsert_dimension(
    warehouse: Warehouse, staging: DataFrame, dimension: Table, strict: bool = False
) -> DataFrame:
    """Upsert an extract into one dimension table, and return the merged rows with the `outcome` for each key.

    The returned rows are also stored alongside the dimension as `<name>_outcomes`. With `strict`, an extract
    with conflicting attributes for the same key is rejected.
    """
    outcomes_table = Table(
        f"{dimension.name}_outcomes", schema_of(dimension.columns, outcome=StringType())
    )
    incoming_df = build_dimension(clean(staging), dimension, strict)
    load = warehouse.begin()
    merged_df = load.store(
        outcomes_table,
        lambda: upsert(
            _read_table_or_empty(warehouse, dimension), incoming_df, dimension
        ),
    )
    load.store(dimension, lambda: merged_df)
    load.publish()
    return merged_df


def _read_table_or_empty(warehouse: Warehouse, table: Table) -> DataFrame:
    return (
        warehouse.table(table)
        if table.name in warehouse.locations()
        else empty_table(warehouse.spark, table)
    )


def _quarantine_rejected_lines(
    load: WarehouseLoad, validated_df: DataFrame
) -> DataFrame:
    """Quarantine the rejected lines and return the valid ones, which feed the dimensions and the fact table.

    If the duplicate ID join needs a shuffle, materialize the valid lines so it runs only once. A broadcast join
    is cheaper than writing that copy.
    """
    duplicate_ids = find_duplicate_row_ids(validated_df)
    flagged_df = reject_duplicate_row_ids(validated_df, duplicate_ids)
    if fits_broadcast(duplicate_ids):
        load.store(REJECTED_LINES, lambda: flagged_df.filter(F.isnotnull("reason")))
        return flagged_df.filter(F.isnull("reason"))
    loadable_df, _ = load.store_split(
        TableSplit(LOADABLE_LINES, REJECTED_LINES), lambda: flagged_df
    )
    load.leave_out(LOADABLE_LINES)
    return loadable_df


def _first_hash_partition(validated_df: DataFrame) -> HashPartition:
    """Return the valid lines in the first file of `validated_df`, which is stored hash-partitioned by sale key."""
    files = sorted(validated_df.inputFiles())
    partition_df = validated_df.sparkSession.read.schema(validated_df.schema).parquet(
        *map(unquote, files[:1])
    )
    return HashPartition(partition_df.filter(F.isnull("reason")), len(files))


def _load_star(
    load: WarehouseLoad,
    staging: DataFrame,
    allow_empty: bool,
    accumulate: bool,
    bucketed: bool = False,
) -> Star:
    warehouse = load.warehouse
    with load.step("validate"):
        validated_df = load.store(VALIDATED_LINES, lambda: validate_extract(staging))
        load.leave_out(VALIDATED_LINES)
        loadable_df = _quarantine_rejected_lines(load, validated_df)
        if not allow_empty and loadable_df.isEmpty():
            raise DataValidationError(
                f"nothing was loaded, because no line remains; what was set aside is in {load.folder}"
            )

    def build_dimension_rows(dimension: Table) -> DataFrame:
        incoming_df = build_dimension(loadable_df, dimension)
        return (
            upsert(_read_table_or_empty(warehouse, dimension), incoming_df, dimension)
            if accumulate
            else incoming_df
        )

    with load.step("dimensions"):
        load.store_all(DIMENSIONS, build_dimension_rows)
    with load.step("fact"):
        load.store(FACT, lambda: loadable_df, _first_hash_partition(validated_df))
    with load.step("publish"):
        load.publish()
    star = warehouse.star({table.name: load.location(table) for table in STAR_TABLES})
    # Bucketed tables are registered in the catalog. Rerunning a superseded load must not modify them.
    if warehouse.database and not load.is_overtaken():
        with load.step("join layout"):
            _refresh_bucketed_tables(load, star, create=bucketed)
    return star


def _refresh_bucketed_tables(load: WarehouseLoad, star: Star, create: bool) -> None:
    """Write the bucketed copy after the load if `create` is set. Once it exists, every load refreshes it."""
    buckets = CustomerBuckets(load.warehouse.spark, load.warehouse.database)
    if (create or buckets.exists()) and not buckets.is_written(load.folder):
        buckets.write(star, load.folder)

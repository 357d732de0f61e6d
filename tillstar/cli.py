"""Load a retail sales warehouse and report on it."""

from __future__ import annotations

import datetime as dt
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import TillstarError
from tillstar.operators import measures, reports
from tillstar.operators.screening import constraint_report
from tillstar.plans import executive, exploration, loads, staging
from tillstar.queries.catalog import QUERIES
from tillstar.schema import CUSTOMERS, FACT, STAGING
from tillstar.session import build_session
from tillstar.sinks.database_star import publish_star
from tillstar.sinks.export import export_report
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources import fallback
from tillstar.sources.csv_files import CsvLayout
from tillstar.sources.database import Database, upload_star
from tillstar.sources.workbooks import DATA_SHEET
from tillstar.streaming.intake import CsvIngestion, LineDeduplication
from tillstar.streaming.job import StreamJob, read_stream
from tillstar.streaming.merges import CustomerUpsert, FactMerge
from tillstar.streaming.totals import ArrivalQuality, DailySales, LiveMeasures

# Read the password from the environment; a command-line argument would be visible in the process list.
PASSWORD_ENV_VAR = "TILLSTAR_DATABASE_PASSWORD"

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_STREAM_JOBS: dict[str, Callable[[Warehouse, str], StreamJob]] = {
    "csv-intake": lambda warehouse, job_dir: CsvIngestion(warehouse.spark, job_dir),
    "dedup-lines": lambda warehouse, job_dir: LineDeduplication(
        warehouse.spark, job_dir
    ),
    "customers": lambda warehouse, job_dir: CustomerUpsert(
        warehouse.spark, job_dir, warehouse.location(CUSTOMERS)
    ),
    "fact": lambda warehouse, job_dir: FactMerge(
        warehouse.spark, job_dir, warehouse.location(FACT)
    ),
    "daily-sales": lambda warehouse, job_dir: DailySales(warehouse.spark, job_dir),
    "arrival-quality": lambda warehouse, job_dir: ArrivalQuality(
        warehouse.spark, job_dir
    ),
    "measures": lambda warehouse, job_dir: LiveMeasures(
        warehouse.spark, job_dir, warehouse.star()
    ),
}


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, getattr(args, "catalog", None))


def _get_database(args: Namespace) -> Database:
    return Database(args.url, args.user, os.environ.get(PASSWORD_ENV_VAR))


def _get_csv_layout(args: Namespace) -> CsvLayout:
    return CsvLayout(args.by_header, args.line_breaks)


def _create_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize or reset a warehouse: replace staging and the four star schema tables with empty, typed tables."""
    return staging.reset_tables(_get_warehouse(spark, args))


def _setup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the staging table and star schema from CSV exports."""
    options = {"layout": _get_csv_layout(args), "allow_empty": args.allow_empty}
    return loads.set_up_from_csv(
        _get_warehouse(spark, args), args.csv, args.strict, args.load_id, **options
    )


def _load_workbooks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage workbooks and refresh the star schema from them."""
    options = {"strict": args.strict, "allow_empty": args.allow_empty}
    return loads.load_workbooks(
        _get_warehouse(spark, args), args.workbooks, args.sheet, args.load_id, **options
    )


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staging table with rows from CSV exports."""
    staged_df = staging.stage_csv(
        _get_warehouse(spark, args), args.csv, args.strict, _get_csv_layout(args)
    )
    print(f"{staged_df.count()} lines staged")


def _check_constraints(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count violations of each constraint in the staging table without loading any data."""
    return constraint_report(_get_warehouse(spark, args).table(STAGING))


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the dimensions and overwrite the fact table from the staging table."""
    warehouse = _get_warehouse(spark, args)
    load_fn = loads.load_strictly if args.strict else loads.refresh_star
    load_fn(
        warehouse, warehouse.table(STAGING), args.load_id, allow_empty=args.allow_empty
    )
    return reports.load_verification(warehouse.star())


def _evaluate_measures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate dashboard measures with the given grouping and filters."""
    filters = {column: values for column, *values in args.where}
    result = measures.evaluate(
        _get_warehouse(spark, args).star(),
        args.show,
        args.by,
        filters,
        args.since,
        args.until,
    )
    return result.orderBy(args.by) if args.by else result


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the four star schema tables."""
    return _get_warehouse(spark, args).star().sql(args.text)


def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write an exploratory analysis of the star schema or, if it is missing, the first available fallback source."""
    sources = [fallback.star_source(_get_warehouse(spark, args).star())]
    if args.url:
        sources.append(fallback.database_source(spark, _get_database(args)))
    if args.csv:
        sources.append(
            fallback.csv_source(
                spark, args.csv, CsvLayout(by_header=True, line_breaks=args.line_breaks)
            )
        )
    if args.workbooks:
        sources.append(fallback.workbook_source(spark, args.workbooks))
    _, lines_df = fallback.open_first_available(sources)
    return exploration.summed_sections(exploration.explore(lines_df, args.folder))


def _report_findings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the ten executive findings and show their headlines."""
    findings_df = executive.write_findings(
        _get_warehouse(spark, args).star(), args.folder
    )
    return (
        findings_df.select("finding_no", "headline")
        .distinct()
        .orderBy("finding_no", "headline")
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the denormalized star schema as CSV files with report headers."""
    print(
        f"exported to {export_report(_get_warehouse(spark, args).star(), args.folder)}"
    )


def _upload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the four star schema tables in a SQL database."""
    upload_star(_get_warehouse(spark, args).star(), _get_database(args))


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Atomically publish the star schema to a SQL database with keys, constraints and indexes."""
    return publish_star(_get_warehouse(spark, args), _get_database(args))


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream incoming Parquet files into live tables, starting from the warehouse's star schema."""
    job = _STREAM_JOBS[args.job](_get_warehouse(spark, args), args.folder)
    job.start(read_stream(spark, args.feed, job.source), args.every).awaitTermination()
    return job.result()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    return QUERIES[args.name](spark, args.tables)


_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "csv": {"help": "a CSV file or a folder of them"},
    "workbooks": {"help": "an .xlsx file or a folder of them"},
    "folder": {"help": "where to write"},
    "text": {
        "help": "a query over fact_sales, dim_customers, dim_locations and dim_products"
    },
    "url": {"help": "the database's JDBC address"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "tables": {"help": "a folder of tables named <table>.parquet"},
    "job": {"choices": _STREAM_JOBS},
    "feed": {"help": "the folder in which Parquet files land"},
    "--every": {
        "help": "keep running, at an interval such as '1 minute', instead of stopping when caught up"
    },
    "--strict": {
        "action": "store_true",
        "help": "load nothing if any line or file is refused",
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "replace the fact table even if no line remains to be loaded",
    },
    "--by-header": {
        "action": "store_true",
        "help": "match CSV fields by each file's header instead of by position",
    },
    "--line-breaks": {
        "action": "store_true",
        "help": "let quoted CSV fields hold line breaks",
    },
    "--load-id": {"help": "a name under which a failed load can be taken up again"},
    "--catalog": {
        "metavar": "DATABASE",
        "help": "also declare the tables in this catalog database",
    },
    "--sheet": {
        "default": DATA_SHEET,
        "help": "the sheet to read (default: %(default)s)",
    },
    "--url": {"help": "the JDBC address of a database with the star, to fall back on"},
    "--csv": {"help": "CSV exports to fall back on"},
    "--workbooks": {"help": "workbooks to fall back on"},
    "--user": {
        "help": f"the database user; the password is read from ${PASSWORD_ENV_VAR}"
    },
    "--show": {
        "nargs": "+",
        "choices": measures.MEASURES,
        "default": measures.HEADLINE_MEASURES,
    },
    "--by": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "star columns, order_year or month_end",
    },
    "--where": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "metavar": ("COLUMN", "VALUE"),
    },
    "--since": {
        "type": dt.date.fromisoformat,
        "help": "the first order date, as yyyy-mm-dd",
    },
    "--until": {
        "type": dt.date.fromisoformat,
        "help": "the last order date, as yyyy-mm-dd",
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print (default: %(default)s)",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing it"
    },
}

_LOAD_OPTIONS = "--strict --allow-empty --load-id --catalog --rows --output"
_COMMANDS: dict[str, tuple[Command, str]] = {
    "create-tables": (_create_tables, "warehouse --catalog --rows --output"),
    "setup": (_setup, f"warehouse csv --by-header --line-breaks {_LOAD_OPTIONS}"),
    "load-workbooks": (_load_workbooks, f"warehouse workbooks --sheet {_LOAD_OPTIONS}"),
    "stage": (_stage, "warehouse csv --by-header --line-breaks --strict --catalog"),
    "check": (_check_constraints, "warehouse --rows --output"),
    "refresh": (_refresh, f"warehouse {_LOAD_OPTIONS}"),
    "measures": (
        _evaluate_measures,
        "warehouse --show --by --where --since --until --rows --output",
    ),
    "sql": (_run_sql, "warehouse text --rows --output"),
    "explore": (
        _explore,
        "warehouse folder --url --user --csv --line-breaks --workbooks --rows --output",
    ),
    "findings": (_report_findings, "warehouse folder --rows --output"),
    "export": (_export, "warehouse folder"),
    "upload": (_upload, "warehouse url --user"),
    "publish": (_publish, "warehouse url --user --rows --output"),
    "stream": (_run_stream, "job warehouse feed folder --every --rows --output"),
    "query": (_run_query, "name tables --rows --output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Print the error and return 1 if the input is missing or invalid, or a load fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    # Prevent PySpark from logging query errors a second time, with the JVM stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    try:
        result = args.command(build_session(), args)
        if result is not None:
            _output_result(result, args)
    except (TillstarError, AnalysisException) as error:
        print(
            f"tillstar: {error.getMessage() if isinstance(error, AnalysisException) else error}",
            file=sys.stderr,
        )
        return 1
    return 0

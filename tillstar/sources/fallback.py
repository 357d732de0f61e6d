"""Load order lines for analysis from the first available source."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar import storage
from tillstar.errors import SourceUnavailableError
from tillstar.operators.conforming import cast_to_schema
from tillstar.schema import LINE_COLUMNS, schema_of
from tillstar.sources.csv_files import (
    CsvLayout,
    get_valid_lines,
    describe_rejections,
    read_records,
    get_rejected_lines,
)
from tillstar.sources.database import Database, read_star_lines
from tillstar.sources.workbooks import (
    DATA_SHEET,
    get_valid_rows,
    parse_workbooks,
    read_workbook_files,
)
from tillstar.star import Star

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """A named source of order lines. `open` raises `SourceUnavailableError` if the source is unavailable."""

    name: str
    open: Callable[[], DataFrame]


def star_source(star: Star) -> Source:
    return Source("star", star.lines)


def database_source(spark: SparkSession, database: Database) -> Source:
    return Source("database", lambda: read_star_lines(spark, database))


def csv_source(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout(by_header=True)
) -> Source:
    """Create a source of valid, uncleaned CSV lines. Logs a warning with the count and location of rejected lines."""

    def read_exports() -> DataFrame:
        scratch_path = storage.unique_scratch_path(spark, "csv_records")
        records_df = storage.store(
            read_records(spark, path, layout), scratch_path, compact=True
        )
        rejected_df = get_rejected_lines(records_df)
        if not rejected_df.isEmpty():
            log.warning(
                "in %s, %s. All of them have a reason in %s",
                path,
                describe_rejections(rejected_df),
                scratch_path,
            )
        return get_valid_lines(records_df)

    return Source("csv", read_exports)


def workbook_source(spark: SparkSession, path: str, sheet: str = DATA_SHEET) -> Source:
    """Create a source of valid, uncleaned workbook rows."""
    return Source(
        "workbook",
        lambda: get_valid_rows(
            parse_workbooks(read_workbook_files(spark, path), sheet)
        ),
    )


def open_first_available(sources: Iterable[Source]) -> tuple[str, DataFrame]:
    """Return the first available source's name and its lines, cast to the 21-column denormalized schema.

    Only unavailable sources are skipped. Other errors fail the job so they are not masked by a fallback to stale data.
    """
    failures = []
    for source in sources:
        try:
            lines_df = source.open()
        except SourceUnavailableError as error:
            log.info("source '%s' is unavailable: %s", source.name, error)
            failures.append(f"{source.name}: {error}")
        else:
            log.info("reading order lines from source '%s'", source.name)
            return source.name, cast_to_schema(lines_df, schema_of(LINE_COLUMNS))
    raise SourceUnavailableError(
        f"no source of order lines is available; tried {'; '.join(failures) or 'none'}"
    )

"""CSV export of the denormalized star schema with report headers, for consumers without warehouse access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillstar import storage
from tillstar.errors import SourceUnavailableError
from tillstar.operators.conforming import display_headers, normalize_columns
from tillstar.schema import HEADERS, LINE_COLUMNS, TYPES
from tillstar.star import Star

# Use RFC 4180 quoting. By default, Spark treats a backslash as the escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}
# Small enough for a spreadsheet or a single task. Values may contain line breaks, so the files are not splittable.
_LINES_PER_FILE = 1_000_000


def export_report(star: Star, folder: str) -> str:
    """Export the fact rows that match all three dimensions and return the output path.

    The export is written as a new version under `folder` and supersedes any previous export once it is complete.
    """
    path = storage.next_version_path(star.fact.sparkSession, folder)
    write_csv(display_headers(star.lines()), path)
    return path


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder, preserving surrounding whitespace, empty strings and line breaks."""
    writer = storage.writer(df).option("maxRecordsPerFile", _LINES_PER_FILE)
    writer.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export, restoring column names and types. Mismatched headers or malformed rows fail the job."""
    path = storage.current_version_path(spark, folder)
    if path is None:
        raise SourceUnavailableError(f"{folder} holds no complete export")
    schema = StructType(
        [StructField(HEADERS[name], TYPES[name]) for name in LINE_COLUMNS]
    )
    # Spark reads a quoted empty string as null by default, so set `nullValue` to a sentinel that never occurs.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": storage.unique_name("null"),
    }
    return normalize_columns(
        spark.read.csv(path, schema, multiLine=True, **strict_options, **_CSV_OPTIONS)
    )

"""Read text files and assign line numbers without sorting, even when a file is split across many tasks.

Lines get consecutive IDs within each split. Once the scan is materialized, each split's IDs are offset by the number
of preceding lines in its file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillstar import storage
from tillstar.errors import SourceUnavailableError
from tillstar.operators.skew import lookup_join
from tillstar.schema import schema_of

POSITION_SCHEMA = schema_of(split_start=LongType(), scan_id=LongType())
SPLIT_KEY = ["file_name", "split_start"]

_WORKBOOK_PATTERN = r"(?i)\.xlsx$"
# Workbooks, plus the file names that Spark's readers ignore.
_SKIPPED_NAMES_GLOB = "{*.[xX][lL][sS][xX],[_.]*,*._COPYING_}"
# Success markers and checksum files written alongside data files.
_MARKER_FILE_PATTERN = r"/(_SUCCESS|\.[^/]*\.crc)$"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files at or under `path`, except those reported by `list_skipped_paths`.

    Returns `file_name`, the `POSITION_SCHEMA` columns, and `line_text`, which retains any trailing carriage return.
    """
    raw_df = spark.read.text(
        storage.require_path(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    lines_df = raw_df.filter(~F.col("_metadata.file_name").rlike(_WORKBOOK_PATTERN))
    # Fetching the names of many input files is slow, so only do it when there are no lines.
    if lines_df.isEmpty() and all(
        re.search(_WORKBOOK_PATTERN, name) for name in raw_df.inputFiles()
    ):
        raise SourceUnavailableError(f"{path} holds no text files")
    return lines_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("scan_id"),
        F.col("value").alias("line_text"),
    )


def list_skipped_paths(spark: SparkSession, path: str) -> list[str]:
    """List paths that `scan_lines` skips but that may contain data: workbooks, and hidden files and directories."""
    return [
        match
        for match in storage.find(spark, path, _SKIPPED_NAMES_GLOB)
        if not re.search(_MARKER_FILE_PATTERN, match)
    ]


def compute_split_offsets(
    materialized_df: DataFrame, lines_per_row: Column | int = 1, *extra_aggs: Column
) -> DataFrame:
    """Compute `first_id`, `lines_before` and any `extra_aggs` for each split of a materialized scan in one pass."""
    lines_before = sum_over_preceding_splits(F.sum(F.lit(lines_per_row))).alias(
        "lines_before"
    )
    splits_df = materialized_df.groupBy(SPLIT_KEY).agg(
        F.min("scan_id").alias("first_id"), lines_before, *extra_aggs
    )
    return storage.materialize(splits_df, "splits")


def sum_over_preceding_splits(aggregate: Column) -> Column:
    """Sum `aggregate` over the preceding splits of the same file. The window operates on one row per split."""
    return (
        F.sum(aggregate).over(Window.partitionBy("file_name").orderBy("split_start"))
        - aggregate
    )


def get_first_line_positions(offsets_df: DataFrame) -> DataFrame:
    """Return the `file_name` and position of each file's first line."""
    return offsets_df.filter(F.col("lines_before") == 0).select(
        *SPLIT_KEY, F.col("first_id").alias("scan_id")
    )


def with_line_numbers(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` per file. `lines_df` may be any subset of the scan that produced `offsets_df`."""
    line_no = F.col("lines_before") + F.col("scan_id") - F.col("first_id") + 1
    return (
        lookup_join(lines_df, offsets_df, SPLIT_KEY)
        .withColumn("line_no", line_no)
        .drop("first_id", "lines_before")
    )

"""Read CSV exports into the staging columns: by position and one record per line, unless a `CsvLayout` overrides it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillstar import storage
from tillstar.functions.csv import split_fields
from tillstar.functions.rows import prevent_inlining
from tillstar.functions.text import as_column_name, strip_byte_order_mark
from tillstar.operators.conforming import parse_staging_columns
from tillstar.operators.skew import lookup_join
from tillstar.schema import CSV_LINES, STAGING_COLUMNS, Table, schema_of
from tillstar.sources import text_files
from tillstar.sources.csv_records import assemble_records
from tillstar.sources.tables import is_table_path, read_path

CSV_QUARANTINE = Table(
    "rejected_csv_lines",
    schema_of(
        file_name=StringType(),
        line_no=LongType(),
        reason=StringType(),
        column_name=StringType(),
        line_text=StringType(),
    ),
)

# Lines are ranked in blocks of this size, so that a large file never lands in a single window partition.
_LINES_PER_BLOCK = 100_000


@dataclass(frozen=True)
class CsvLayout:
    """Options for reading a folder of CSV files. Each option costs a materialized copy of the lines and a join."""

    # Map fields to staging columns using each file's header. Unknown columns are ignored and missing ones are null.
    by_header: bool = False
    # Allow line breaks in quoted fields, for records of up to `max_record_lines` lines.
    line_breaks: bool = False
    max_record_lines: int = 1000


def read_records(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read all data records at `path` in the `parse_csv_lines` schema, plus a row with a `reason` per skipped file."""
    lines_df = read_csv_lines(spark, path, layout, mark_headers=layout.by_header)
    parsed_df = (
        _parse_by_header(lines_df) if layout.by_header else parse_csv_lines(lines_df)
    )
    return (
        parsed_df
        if is_table_path(path)
        else parsed_df.unionByName(
            get_skipped_files(spark, path), allowMissingColumns=True
        )
    )


def read_csv_lines(
    spark: SparkSession,
    path: str,
    layout: CsvLayout = CsvLayout(),
    *,
    mark_headers: bool = False,
) -> DataFrame:
    """Read CSV exports as `file_name`, `line_no` and `line_text`. A multiline record takes its first line's number.

    `path` is a file, a folder of arbitrarily named files, or a Parquet table of archived lines.
    `mark_headers` adds `is_header`. Filtering on it, unlike on `line_no`, avoids scanning already assembled records.
    """

    def with_header_flag(
        df: DataFrame, is_header: Column = F.col("line_no") == 1
    ) -> DataFrame:
        return df.withColumn("is_header", is_header) if mark_headers else df

    if is_table_path(path):
        lines_df = read_path(spark, path, CSV_LINES)
        return with_header_flag(
            _merge_multiline_records(lines_df, layout.max_record_lines)
            if layout.line_breaks
            else lines_df
        )
    if layout.line_breaks:
        records_df, unresolved_df = assemble_records(
            text_files.scan_lines(spark, path), layout.max_record_lines
        )
        merged_df = _merge_multiline_records(unresolved_df, layout.max_record_lines)
        lines_df = with_header_flag(records_df, is_header=F.lit(False)).unionByName(
            with_header_flag(merged_df)
        )
    else:
        scan_df = storage.materialize(
            text_files.scan_lines(spark, path), "csv_lines", compact=True
        )
        numbered_df = text_files.with_line_numbers(
            scan_df, text_files.compute_split_offsets(scan_df)
        )
        lines_df = with_header_flag(numbered_df.select(CSV_LINES.columns))
    return _strip_carriage_return(lines_df)


def get_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a quarantine row for each workbook, hidden file and hidden folder under `path`."""
    skipped_paths = F.lit(text_files.list_skipped_paths(spark, path)).cast(
        "array<string>"
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(skipped_paths).alias("file_name"), F.lit("skipped").alias("reason")
    )


def _strip_carriage_return(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def _merge_multiline_records(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Merge the lines of each record with quoted line breaks into one row. Other lines bypass the aggregation.

    Lines stay separate if their merged text has invalid quoting, so a stray quote cannot invalidate valid lines.
    """
    multiline_df = _find_multiline_record_lines(lines_df, max_lines)
    join_keys = ["file_name", "line_no"]
    records_df = (
        lookup_join(lines_df, multiline_df, join_keys)
        .groupBy("file_name", "first_line")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "line_text"))).alias(
                "pieces"
            )
        )
    )
    merged_record = F.struct(
        F.col("first_line").alias("line_no"),
        F.array_join("pieces.line_text", "\n").alias("line_text"),
    )
    output_rows = F.when(
        split_fields(merged_record.line_text).isNotNull(), F.array(merged_record)
    ).otherwise(F.col("pieces"))
    merged_df = storage.materialize(
        records_df.select("file_name", F.inline(output_rows)), "csv_records"
    )
    return lookup_join(lines_df, multiline_df, join_keys, "left_anti").unionByName(
        merged_df
    )


def _find_multiline_record_lines(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Map each line of a multiline record to that record's `first_line`.

    Within a file, lines with an odd number of quotes alternately open and close a multiline record.
    """
    block = F.floor(F.col("line_no") / _LINES_PER_BLOCK).alias("block")
    unbalanced_df = lines_df.filter(
        F.regexp_count("line_text", F.lit('"')) % 2 == 1
    ).select("file_name", "line_no", block)
    preceding_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("count")
    block_offsets_df = (
        unbalanced_df.groupBy("file_name", "block")
        .count()
        .withColumn("earlier", preceding_count)
    )
    rank = F.col("earlier") + F.row_number().over(
        Window.partitionBy("file_name", "block").orderBy("line_no")
    )
    spans_df = (
        unbalanced_df.join(block_offsets_df, ["file_name", "block"])
        .withColumn("record", F.ceil(rank / 2))
        .groupBy("file_name", "record")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .filter(F.col("last_line") - F.col("first_line") < max_lines)
    )
    line_numbers = F.explode(F.sequence("first_line", "last_line")).alias("line_no")
    return storage.materialize(
        spans_df.select("file_name", line_numbers, "first_line"), "continued_lines"
    )


def parse_header_fields(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first line into `headers`, stripping quotes and any BOM; null if empty or invalidly quoted."""
    header_text = strip_byte_order_mark(F.col("line_text"))
    headers = F.transform(
        split_fields(header_text), lambda field: F.coalesce(field, F.lit(""))
    )
    header_lines_df = lines_df.filter(F.col("line_no") == 1)
    return header_lines_df.select(
        "file_name",
        prevent_inlining(F.when(header_text != "", headers)).alias("headers"),
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and empty lines."""
    return lines_df.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def parse_data_fields(lines_df: DataFrame) -> DataFrame:
    """Split each data line into a `texts` array of fields, which is null if the quoting is invalid."""
    return filter_data_lines(lines_df).withColumn(
        "texts", split_fields(F.col("line_text"))
    )


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into typed columns. Rejected lines get a `reason` and keep their raw text. Supports streaming."""
    return _parse_records(
        parse_data_fields(lines_df).withColumn(
            "fault", _flag_malformed(len(STAGING_COLUMNS))
        )
    )


def parse_scan(scan_df: DataFrame) -> DataFrame:
    """Parse lines that have a position but no line number yet.

    Unlike in `parse_csv_lines`, headers and empty lines are not dropped and also get a `reason`.
    """
    lines_df = _strip_carriage_return(scan_df).withColumn(
        "texts", split_fields(F.col("line_text"))
    )
    unnumbered_df = lines_df.withColumns(
        {
            "line_no": F.lit(None).cast("long"),
            "fault": _flag_malformed(len(STAGING_COLUMNS)),
        }
    )
    return _parse_records(unnumbered_df, *text_files.POSITION_SCHEMA.fieldNames())


def _parse_by_header(lines_df: DataFrame) -> DataFrame:
    """Parse data lines, mapping fields to staging columns using each file's header.

    A file's lines are rejected as 'bad_header' if its header has no staging column or repeats one.
    """
    names = F.col("names")
    known_names = F.filter(names, lambda name: name.isin(*STAGING_COLUMNS))
    field_indices = F.transform(
        F.lit(list(STAGING_COLUMNS)),
        lambda name: F.array_position(names, name).cast("int") - 1,
    )
    headers_df = (
        parse_header_fields(lines_df.filter("is_header"))
        .select(
            "file_name",
            prevent_inlining(F.transform("headers", as_column_name)).alias("names"),
        )
        .filter(
            (F.size(known_names) > 0) & (known_names == F.array_distinct(known_names))
        )
        .select(
            "file_name", F.size(names).alias("width"), field_indices.alias("places")
        )
    )
    records_df = lookup_join(
        filter_data_lines(lines_df),
        storage.materialize(headers_df, "csv_headers"),
        ["file_name"],
        "left",
    )
    return _parse_records(
        records_df.withColumn(
            "texts", prevent_inlining(split_fields(F.col("line_text")))
        )
        .withColumn(
            "fault",
            F.when(F.isnull("width"), "bad_header").otherwise(
                _flag_malformed(F.col("width"))
            ),
        )
        .withColumn(
            "texts",
            prevent_inlining(
                F.transform("places", lambda index: F.get("texts", index))
            ),
        )
    )


def _flag_malformed(expected_field_count: Column | int) -> Column:
    return F.when(~F.array_size("texts").eqNullSafe(expected_field_count), "malformed")


def _parse_records(records_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast each record's `texts` to the staging types. A structural error in `fault` takes precedence over bad values."""
    typed_df = parse_staging_columns(
        records_df, keep=[*CSV_LINES.columns, "fault", *passthrough_columns]
    )
    reason = F.coalesce("fault", F.when(F.isnotnull("bad_column"), "bad_value"))
    return typed_df.select(
        "file_name",
        "line_no",
        *STAGING_COLUMNS,
        reason.alias("reason"),
        F.when(F.isnull("fault"), F.col("bad_column")).alias("column_name"),
        F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
        *passthrough_columns,
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull("reason")).select(*STAGING_COLUMNS)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull("reason")).select(CSV_QUARANTINE.columns)


def describe_rejections(rejected_df: DataFrame) -> str:
    first_row = rejected_df.orderBy("file_name", "line_no").first()
    return f"{rejected_df.count()} lines or files cannot be read; the first is {first_row.asDict()}"

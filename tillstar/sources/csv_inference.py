"""Schema inference for CSV files: column names come from each file's header and types from its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import SourceUnavailableError
from tillstar.functions.values import INTEGER, NUMBER_PATTERN
from tillstar.sources.csv_files import parse_data_fields, parse_header_fields

# Inferred types from narrowest to widest, mapped to their Spark types.
INFERRED_TYPES = {"integer": "long", "double": "double", "string": "string"}


def _empty_to_null(field: Column) -> Column:
    return F.when(field != "", field)


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in `INFERRED_TYPES` of the narrowest type that can represent `value`."""
    text = F.trim(value)
    is_integer = text.rlike(INTEGER) & text.try_cast("long").isNotNull()
    # Signs and digits sort before ":" and letters after it, so most non-numeric text skips the regex checks.
    is_number = (text < ":") & text.rlike(NUMBER_PATTERN)
    return F.when(is_number, F.when(is_integer, 0).otherwise(1)).when(
        value.isNotNull(), 2
    )


def infer_columns(lines_df: DataFrame) -> DataFrame:
    """Return the header, narrowest type that fits all values, and non-null count for each column of each file.

    Lines whose field count differs from the header's are ignored. Statistics are aggregated by field count
    before being joined to the headers, so the data lines themselves are never shuffled or joined.
    """
    value = _empty_to_null(F.col("field"))
    column_stats_df = (
        parse_data_fields(lines_df)
        .select(
            "file_name",
            F.size("texts").alias("width"),
            F.posexplode_outer("texts").alias("position", "field"),
        )
        .groupBy("file_name", "width", "position")
        .agg(
            F.max(_narrowest_type_index(value)).alias("type_no"),
            F.count(value).alias("values"),
        )
    )
    headers_df = parse_header_fields(lines_df).select(
        "file_name",
        F.size("headers").alias("width"),
        F.posexplode("headers").alias("position", "header_text"),
    )
    return headers_df.join(
        column_stats_df, ["file_name", "width", "position"], "left"
    ).select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        "header_text",
        F.coalesce(
            F.get(F.lit(list(INFERRED_TYPES)), "type_no"), F.lit("string")
        ).alias("inferred_type"),
        F.coalesce("values", F.lit(0)).alias("non_null_count"),
    )


def read_inferred(lines_df: DataFrame, file_name: str) -> DataFrame:
    """Return one file's rows, with columns named after its header and cast to the inferred types."""
    file_lines_df = lines_df.filter(F.col("file_name") == file_name)
    columns = infer_columns(file_lines_df).orderBy("column_no").collect()
    if not columns:
        raise SourceUnavailableError(f"{file_name} has no readable header")

    def cast_field(position: int, inferred_type: str) -> Column:
        value = _empty_to_null(F.col("texts")[position])
        return (
            value
            if inferred_type == "string"
            else F.trim(value).try_cast(INFERRED_TYPES[inferred_type])
        )

    records_df = parse_data_fields(file_lines_df).filter(
        F.size("texts") == len(columns)
    )
    typed_df = records_df.select(
        *(cast_field(column.column_no - 1, column.inferred_type) for column in columns)
    )
    return typed_df.toDF(*(column.header_text for column in columns))

"""Conform raw input to the column names and types of the staging table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillstar.errors import DataValidationError
from tillstar.functions.rows import explode_structs, make_struct
from tillstar.functions.text import column_name
from tillstar.functions.values import parse_value
from tillstar.schema import HEADERS, STAGING, STAGING_COLUMNS, TYPES, WIDTHS

_PARSED_COLUMNS = [name for name in STAGING_COLUMNS if name not in WIDTHS]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename display headers such as 'Sub-Category' to column names. Headers that collide are refused."""
    names = [column_name(header) for header in df.columns]
    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise DataValidationError(
            f"several headers have the column name {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def display_headers(lines: DataFrame) -> DataFrame:
    """Rename order-line columns to the display headers used in reports."""
    return lines.withColumnsRenamed(HEADERS)


def cast_to_schema(df: DataFrame, schema: StructType = STAGING.schema) -> DataFrame:
    """Cast `df` to `schema` as a database insert would. The job fails on any value that cannot be converted.

    Missing columns and NaN become null, and extra columns are dropped. Monetary values round half away from zero.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_column(name: str) -> Column:
        target_type = schema[name].dataType
        if name not in source_types:
            return F.lit(None).cast(target_type)
        if source_types[name] in (target_type, TimestampType(), TimestampNTZType()):
            return F.col(name).cast(target_type)
        is_float = source_types[name] in (FloatType(), DoubleType())
        text = (F.when(~F.isnan(name), F.col(name)) if is_float else F.col(name)).cast(
            "string"
        )
        cast_error = F.raise_error(
            F.concat(F.lit(f"{name} cannot hold the value "), text)
        )
        return F.when(
            text.isNotNull(), F.coalesce(parse_value(text, target_type), cast_error)
        )

    return df.select(*(cast_column(name).alias(name) for name in schema.fieldNames()))


def parse_staging_columns(df: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Parse the `texts` array, which holds one string per staging column, without failing on malformed values.

    Returns the `keep` columns, the typed staging columns and `bad_column`, which names the first column that
    failed to parse.
    """
    raw_values = {
        name: F.get("texts", position) for position, name in enumerate(STAGING_COLUMNS)
    }
    parsed_values = make_struct(
        **{name: parse_value(text, TYPES[name]) for name, text in raw_values.items()}
    )
    parse_failures = (
        F.when(raw_values[name].isNotNull() & F.isnull(name), name)
        for name in _PARSED_COLUMNS
    )
    # Explode the struct into columns so that downstream filters do not re-evaluate the parsing expressions.
    parsed = df.withColumn("values", parsed_values).select(
        "*", explode_structs([F.col("values")])
    )
    return parsed.select(
        *keep, *STAGING_COLUMNS, F.coalesce(*parse_failures).alias("bad_column")
    )

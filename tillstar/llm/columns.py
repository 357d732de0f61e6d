"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. A null `doc_id` is never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def null_safe_key(column: str) -> Column:
    """Build a non-null join key: the value prefixed with '=', or an empty string for null."""
    return null_to_empty(F.concat(F.lit("="), F.col(column).cast("string")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    An expression referenced directly inside a higher-order function would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    A generator evaluates the struct once per row; Spark would inline a plain projection into every later filter on it.
    """
    fields = F.inline_outer(F.array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)

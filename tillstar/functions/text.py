"""Normalization functions for labels and column headers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Unicode whitespace plus the byte order mark, listed explicitly so Python and JVM regexes match the same characters.
_WHITESPACE = (
    r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
)
_SURROUNDING_WHITESPACE = f"^{_WHITESPACE}+|{_WHITESPACE}+$"

_WORD_OR_SEPARATOR = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_TITLE_CASE_PATTERN = (
    r"^(?:[\p{Lu}\p{Nd}][\p{Ll}\p{Nd}]*+(?![\p{L}\p{N}])|[^\p{L}\p{N}]++)*+\z"
)


def title_case(text: Column) -> Column:
    """Capitalize each alphanumeric token, e.g. 'hi-FI' becomes 'Hi-Fi' and '3D' becomes '3d'.

    Spark's `initcap` only treats spaces as word boundaries, so it is applied to each token separately. Most labels
    are already in title case, so a single regex check lets them skip tokenization.
    """
    tokens = F.regexp_extract_all(text, F.lit(_WORD_OR_SEPARATOR), 0)
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        F.array_join(F.transform(tokens, _capitalize), "")
    )


def _capitalize(piece: Column) -> Column:
    # A dotted capital I would lowercase to an i plus a combining dot, which splits the token on a second pass.
    word = F.initcap(F.regexp_replace(piece, "(?<!^)\u0130", "i"))
    return F.when(piece.rlike(r"^[\p{L}\p{N}]"), word).otherwise(piece)


def stored_length(text: Column) -> Column:
    """Return the length used for column width checks: the number of code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")


def column_name(header: str) -> str:
    """The column name of a display header: ' Sub-Category ' gives 'sub_category'."""
    return re.sub("[ -]", "_", re.sub(_SURROUNDING_WHITESPACE, "", header).lower())


def as_column_name(header: Column) -> Column:
    """Apply the same rules as `column_name` to headers stored in a column."""
    return F.translate(
        F.lower(F.regexp_replace(header, _SURROUNDING_WHITESPACE, "")), " -", "__"
    )

"""Split CSV lines into fields using RFC 4180 quoting rules.

Spark's built-in CSV parser silently repairs unclosed and stray quotes. Loads must reject such lines, so they
are validated and split with regular expressions. The patterns never backtrack, so they handle lines of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_QUOTING = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Equivalent pattern for Arrow, whose RE2 engine never backtracks and has no possessive quantifiers.
VALID_QUOTING_RE2 = _VALID_QUOTING.replace("++", "+").replace("*+", "*")


def split_fields(line: Column) -> Column:
    """Split `line` into an array of field values, or return null if its quoting is malformed.

    An unquoted empty field becomes null, and a quoted one becomes an empty string.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_QUOTING), quoted_fields
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)

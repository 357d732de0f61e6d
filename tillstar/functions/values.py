"""Parse numbers and dates from strings. Malformed input returns null instead of raising.

Spark's casts accept some values that are invalid in an export ('NaN', '1f', '2025-1', tabs) and reject some valid
ones ('5401.0' as an integer, '3/1/2025'), so strings are validated and normalized before casting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

INTEGER = r"^[+-]?\d+\z"
NUMBER_PATTERN = r"^[+-]?(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?\z"
_PLAIN_NUMBER = r"^[+-]?\d+(?:\.\d+)?\z"
_PLAIN_INTEGER = r"^[+-]?\d+(?:\.0+)?\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_MONTH_FIRST_DATE = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`. Strings are returned unchanged; other types ignore surrounding spaces."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return _normalize_date(F.trim(text)).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return _normalize_number(F.trim(text)).try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return _normalize_integer(F.trim(text)).try_cast(data_type)
    raise ValueError(f"no text form is defined for {data_type.simpleString()}")


def parse_serial_date(text: Column, epoch: Column) -> Column:
    """Parse a spreadsheet serial date (days since `epoch`), discarding the fractional time of day."""
    days = text.try_cast("double")
    min_days, max_days = (
        F.datediff(F.lit(bound).cast("date"), epoch)
        for bound in ("0001-01-01", "9999-12-31")
    )
    return F.when(
        (days >= min_days) & (days < max_days + 1),
        F.date_add(epoch, F.floor(days).cast("int")),
    )


def _normalize_date(text: Column) -> Column:
    reordered_date = F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
    return F.when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_MONTH_FIRST_DATE), reordered_date
    )


def _normalize_number(text: Column) -> Column:
    return F.when(text.rlike(_PLAIN_NUMBER), text).otherwise(
        _without_codegen(_normalize_scientific_number, text)
    )


def _normalize_integer(text: Column) -> Column:
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_PLAIN_INTEGER), digits).otherwise(
        _without_codegen(_normalize_scientific_integer, text)
    )


def _without_codegen(func: Callable[[Column], Column], text: Column) -> Column:
    """Evaluate `func(text)` inside a higher-order function to bypass Spark's code generation.

    Inlining the rare formats for every column makes the generated per-row method too large for the JVM to compile.
    """
    return F.transform(F.array(text), func)[0]


def _normalize_scientific_number(text: Column) -> Column:
    # Check extreme exponents as doubles, since exact decimal rescaling would expand every digit.
    magnitude = F.when(text.rlike(NUMBER_PATTERN), F.abs(text.try_cast("double")))
    return F.when(magnitude < 1e-40, "0").when(magnitude < 1e40, text)


def _normalize_scientific_integer(text: Column) -> Column:
    """Expand an integer such as '5.401e3'. Return null for any nonzero fractional part, however small."""
    whole, fraction, exponent = (
        F.regexp_extract(text, NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(whole, fraction), F.lit("0")))
    is_integer = (num_digits == 0) | (
        num_digits - F.length(whole) <= exponent.try_cast("double")
    )
    return F.when(
        is_integer,
        _normalize_scientific_number(text).try_cast("decimal(38,0)").cast("string"),
    )

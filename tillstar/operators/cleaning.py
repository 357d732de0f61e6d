"""Standardize the values of an extract before it is loaded."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.rows import make_struct
from tillstar.functions.text import title_case
from tillstar.operators.duplicates import drop_duplicate_lines
from tillstar.operators.frames import constant_rows
from tillstar.schema import TYPES

# Placeholder for missing postal codes.
UNKNOWN_POSTAL_CODE = 99999


@dataclass(frozen=True)
class Rule:
    name: str
    apply: Callable[[Column], Column]


TRIM = Rule("trim", F.trim)
FILL = Rule("fill", lambda code: F.coalesce(code, F.lit(UNKNOWN_POSTAL_CODE)))
TITLE_CASE = Rule("title_case", lambda label: title_case(F.trim(label)))

# Standardization rule for each column. Unlisted columns are loaded unchanged.
RULES = {
    "customer_id": TRIM,
    "customer_name": TRIM,
    "country": TRIM,
    "city": TRIM,
    "state": TRIM,
    "postal_code": FILL,
    "product_id": TRIM,
    "category": TITLE_CASE,
    "sub_category": TITLE_CASE,
    "product_name": TRIM,
}


def standardize(lines: DataFrame, *columns: str) -> DataFrame:
    """Standardize `columns`, defaulting to every column of `lines` that has a rule. Supports streaming DataFrames."""
    columns = columns or [name for name in lines.columns if name in RULES]
    return lines.withColumns({name: RULES[name].apply(F.col(name)) for name in columns})


def clean(staging: DataFrame) -> DataFrame:
    """Standardize an extract and then deduplicate it, since some duplicates only match after trimming."""
    return drop_duplicate_lines(standardize(staging))


def audit_rules(staging: DataFrame) -> DataFrame:
    """Return the number of lines each column's rule changes, with distinct value counts before and after.

    Values are aggregated first, so a rule runs once per distinct value instead of once per line.
    """
    before, after = F.col("before"), F.col("after")
    string_df = staging.select(*(F.col(name).cast("string") for name in RULES))
    unpivoted = string_df.unpivot([], list(RULES), "column_name", "before")
    standardized = F.coalesce(
        *(
            F.when(
                F.col("column_name") == name,
                rule.apply(before.try_cast(TYPES[name])).cast("string"),
            )
            for name, rule in RULES.items()
        )
    )
    value_counts = (
        unpivoted.groupBy("column_name", "before")
        .count()
        .withColumn("after", standardized)
    )
    rule_stats = value_counts.groupBy("column_name").agg(
        F.sum(F.when(~before.eqNullSafe(after), F.col("count"))).alias("changed_lines"),
        F.count(before).alias("distinct_before"),
        F.count_distinct(after).alias("distinct_after"),
    )
    rules = (
        make_struct(column_name=name, rule_name=rule.name)
        for name, rule in RULES.items()
    )
    return (
        constant_rows(staging.sparkSession, rules)
        .join(rule_stats, "column_name", "left")
        .fillna(0)
    )

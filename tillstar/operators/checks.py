"""Star schema constraint checks. File storage enforces no constraints, so each is a query that returns violations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.money import total
from tillstar.functions.rows import any_of, explode_structs, make_struct
from tillstar.functions.text import stored_length
from tillstar.operators.frames import union_all
from tillstar.operators.skew import lookup_join
from tillstar.schema import DIMENSIONS, LINE_COLUMNS, WIDTHS, Table
from tillstar.star import Star

Rules = dict[str, dict[str, Column]]

# Valid ranges for fact table columns. Profit and the ordering of the two dates are unconstrained.
RANGES: Mapping[str, Callable[[Column], Column]] = {
    "sales": lambda sales: sales >= 0,
    "quantity": lambda quantity: quantity > 0,
    "discount": lambda discount: discount.between(0, 1),
}

# Cleaning fills in missing postal codes, so they are optional in an extract.
REQUIRED_IN_EXTRACT = tuple(name for name in LINE_COLUMNS if name != "postal_code")


def _exceeds_width(name: str, width: int) -> Column:
    # The cheap byte-length check short-circuits the code point count for nearly every value.
    return (F.octet_length(name) > width) & (stored_length(F.col(name)) > width)


def line_rules(
    required: Sequence[str] = LINE_COLUMNS, widths: Mapping[str, int] = WIDTHS
) -> Rules:
    """Return the violation conditions for cleaned lines, by rule and column. Nulls pass the range and width checks."""
    return {
        "required": {name: F.isnull(name) for name in required},
        "range": {name: ~in_range(F.col(name)) for name, in_range in RANGES.items()},
        "width": {name: _exceeds_width(name, width) for name, width in widths.items()},
    }


def first_violation(rules: Rules) -> Column:
    """The first rule and column that a line breaks, such as 'range:discount'; null for a sound line."""
    conditions = {
        f"{rule}:{name}": condition
        for rule, columns in rules.items()
        for name, condition in columns.items()
    }
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


def null_violations(
    lines: DataFrame, columns: Sequence[str] = REQUIRED_IN_EXTRACT
) -> DataFrame:
    """Return each required column's null count and the lowest row id where it is null."""
    null_stats = (
        make_struct(
            column_name=name,
            null_count=F.count_if(F.isnull(name)),
            first_row_id=F.min(F.when(F.isnull(name), F.col("row_id"))),
        )
        for name in columns
    )
    per_column = lines.agg(F.array(*null_stats).alias("findings")).select(
        F.inline("findings")
    )
    return per_column.withColumn("passed", F.col("null_count") == 0)


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys with their total and distinct row counts.

    Violations are detected from the key column alone, so the other columns of a valid table are never read.
    """
    # Wrap the key in a struct to make the join null-safe.
    keyed = df.withColumn("_key", F.struct(key))
    key_counts = keyed.groupBy("_key").count()
    invalid_keys = storage.materialize(
        key_counts.filter((F.col("count") > 1) | F.col("_key")[key].isNull())
    )
    variants = (
        lookup_join(keyed, invalid_keys, ["_key"], "left_semi")
        .groupBy(df.columns)
        .count()
    )
    return variants.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variant_count")
    )


def foreign_key_violations(star: Star) -> DataFrame:
    """Return orphaned foreign keys in the fact table, with the sales an inner join would drop. Null keys pass."""

    def find_orphan_keys(dimension: Table) -> DataFrame:
        key = dimension.key
        per_key = (
            star.fact.filter(F.isnotnull(key))
            .groupBy(key)
            .agg(
                F.count("*").alias("line_count"),
                total("sales").alias("total_sales"),
                F.min("row_id").alias("first_row_id"),
            )
        )
        return per_key.join(star.table(dimension), key, "left_anti").select(
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("key_value"),
            *per_key.columns[1:],
        )

    return union_all(map(find_orphan_keys, DIMENSIONS))


def range_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and column whose value is out of range."""
    conditions = line_rules()["range"]
    details = {
        name: {"bad_value": F.col(name).cast("decimal(14,4)")} for name in conditions
    }
    return _list_violations(lines, ["row_id", "order_id"], conditions, details)


def length_violations(
    lines: DataFrame, widths: Mapping[str, int] = WIDTHS
) -> DataFrame:
    """Return one row per line and column whose text exceeds the maximum length."""
    conditions = line_rules(widths=widths)["width"]
    details = {
        name: {"text_length": stored_length(F.col(name)), "max_length": widths[name]}
        for name in widths
    }
    return _list_violations(lines, ["row_id"], conditions, details)


def _list_violations(
    lines: DataFrame,
    id_columns: Sequence[str],
    conditions: Mapping[str, Column],
    details: Mapping[str, dict],
) -> DataFrame:
    checks = explode_structs(
        make_struct(column_name=name, **details[name], is_broken=conditions[name])
        for name in conditions
    )
    return (
        lines.filter(any_of(conditions.values()))
        .select(*id_columns, checks)
        .filter("is_broken")
        .drop("is_broken")
    )


def key_conflicts(
    lines: DataFrame, dimensions: Sequence[Table] = DIMENSIONS
) -> DataFrame:
    """Return dimension keys with conflicting attributes across lines. A null attribute counts as a distinct value."""
    # Use one grouping set per dimension to aggregate in a single pass. In each set, other dimensions' keys are null.
    grouping_sets = [dimension.columns for dimension in dimensions]
    variants = lines.groupingSets(
        grouping_sets, *(name for columns in grouping_sets for name in columns)
    ).count()
    table_name = F.coalesce(
        *(
            F.when(F.isnotnull(dimension.key), dimension.name)
            for dimension in dimensions
        )
    )
    key_value = F.coalesce(
        *(F.col(dimension.key).cast("string") for dimension in dimensions)
    )
    return (
        variants.groupBy(table_name.alias("table_name"), key_value.alias("key_value"))
        .agg(F.count("*").alias("variant_count"), F.sum("count").alias("line_count"))
        .filter(F.isnotnull("table_name") & (F.col("variant_count") > 1))
    )

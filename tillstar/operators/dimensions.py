"""Build dimensions from order lines and upsert them. Attributes are overwritten without history (SCD Type 1)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import DataValidationError
from tillstar.functions.money import total
from tillstar.operators.checks import key_conflicts
from tillstar.operators.duplicates import keep_latest
from tillstar.operators.frames import union_all
from tillstar.operators.totals import totals
from tillstar.schema import PRODUCTS, STAR_TABLES, Table
from tillstar.star import Star

_MAX_REPORTED_CONFLICTS = 5


def build_dimension(
    lines: DataFrame, dimension: Table, strict: bool = False
) -> DataFrame:
    """Return one row per key, taken from the cleaned line with the highest row id that has no null dimension columns.

    With `strict`, raise `DataValidationError` if a key has conflicting attributes.
    """
    complete_rows = lines.select("row_id", *dimension.columns).dropna(
        subset=dimension.columns
    )
    if strict:
        conflicts = (
            key_conflicts(complete_rows, [dimension])
            .orderBy("key_value")
            .take(_MAX_REPORTED_CONFLICTS)
        )
        if conflicts:
            keys = ", ".join(repr(conflict.key_value) for conflict in conflicts)
            raise DataValidationError(
                f"the extract has conflicting values for {dimension.key}, among them {keys}"
            )
    variants = complete_rows.groupBy(dimension.columns).agg(
        F.max("row_id").alias("row_id")
    )
    return keep_latest(variants, dimension.key, ["row_id"]).drop("row_id")


def _full_join_by_key(old: DataFrame, new: DataFrame, table: Table) -> DataFrame:
    """Full outer join on the table key, with each side's attributes in an `old` or `new` struct (null if absent)."""
    attributes = F.struct(*table.attributes)
    old = old.select(table.key, attributes.alias("old"))
    new = new.select(table.key, attributes.alias("new"))
    return old.join(new, table.key, "full")


def upsert(existing: DataFrame, incoming: DataFrame, dimension: Table) -> DataFrame:
    """Return the merged dimension with an `outcome` per key: 'inserted', 'updated', 'unchanged' or 'kept'."""
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = (F.coalesce(new, old)[name].alias(name) for name in dimension.attributes)
    return _full_join_by_key(existing, incoming, dimension).select(
        dimension.key, *merged, outcome.alias("outcome")
    )


def compare_stars(before: Star, after: Star) -> DataFrame:
    """Return each table's row counts before and after a load, and its inserted, updated and deleted key counts."""
    old, new = F.col("old"), F.col("new")
    return union_all(
        _full_join_by_key(before.table(table), after.table(table), table).agg(
            F.lit(table.name).alias("table_name"),
            F.count(old).alias("rows_before"),
            F.count(new).alias("rows_after"),
            F.count_if(old.isNull()).alias("inserted"),
            F.count_if(old != new).alias("updated"),
            F.count_if(new.isNull()).alias("deleted"),
        )
        for table in STAR_TABLES
    )


def restate_categories(star: Star, incoming_products: DataFrame) -> DataFrame:
    """Return historical totals by old and new category, showing the effect of merging `incoming_products`."""
    incoming = incoming_products.select(
        PRODUCTS.key, F.col("category").alias("incoming_category")
    )
    return (
        totals(star, [PRODUCTS.key, "category"])
        .join(incoming, PRODUCTS.key, "left")
        .groupBy(
            F.col("category").alias("old_category"),
            F.coalesce("incoming_category", "category").alias("new_category"),
        )
        .agg(
            F.count("*").alias("product_count"),
            F.sum("line_count").alias("line_count"),
            total("total_sales").alias("total_sales"),
            total("total_profit").alias("total_profit"),
        )
    )

"""Precomputed cube of the key measures and all their subtotals, for dashboard roll-up and drill-down."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import total
from tillstar.operators.measures import with_ratios
from tillstar.operators.totals import with_calendar
from tillstar.star import Star


def cube(star: Star, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate the key measures for every subset of `group_columns`, with null in the columns outside the subset.

    A line with no match in a dimension is excluded only from the subsets that use that dimension.

    A standard cube with a distinct count shuffles every order once per subset. Orders that span the same
    finest-grain cells belong to the same groups, so they are pre-aggregated and only the few distinct cell sets are
    exploded. However many lines an order has, its cell set is smaller than the result.
    """
    lines = star.add_attributes(
        with_calendar(star.fact, group_columns), group_columns, how="left"
    )
    # Compute each order's cells and each cell's amounts in a single pass over the joined lines.
    is_order_level = F.grouping("order_id") == 0
    partials = lines.withColumn("cell", F.struct(*group_columns)).groupingSets(
        [["order_id"], list(group_columns)], "order_id", *group_columns
    )
    partials = partials.agg(
        F.sort_array(F.collect_set("cell")).alias("cells"),
        *(
            F.when(~is_order_level, F.sum(name)).alias(name)
            for name in ("sales", "profit")
        ),
    )
    amounts = (total(name).alias(name) for name in ("sales", "profit"))
    exploded = _explode_by_group(
        partials.groupBy("cells").agg(F.count("order_id").alias("orders"), *amounts),
        group_columns,
    )
    group_totals = exploded.groupBy(*group_columns).agg(
        total("sales").alias("total_sales"),
        total("profit").alias("total_profit"),
        F.sum("orders").alias("total_orders"),
    )
    return with_ratios(group_totals)


def _explode_by_group(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Explode each row into one row per distinct group or subtotal that any of its `cells` belongs to."""

    def roll_up(name: str) -> Column:
        return F.transform("cells", lambda cell: cell.withField(name, F.lit(None)))

    for name in group_columns:
        df = df.withColumn("cells", F.concat("cells", roll_up(name)))
    # Deduplicate by comparing adjacent sorted elements; Spark's array_distinct would compare every pair of structs.
    distinct_cells = F.filter(
        "cells", lambda cell, index: ~cell.eqNullSafe(F.get("cells", index - 1))
    )
    return (
        df.withColumn("cells", F.sort_array("cells"))
        .select("*", F.inline(distinct_cells))
        .drop("cells")
    )

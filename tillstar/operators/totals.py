"""Aggregate the fact table by any star schema columns, joining dimensions only as the grouping requires."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.lines import month_end, order_year
from tillstar.functions.money import total
from tillstar.star import Star, missing_attributes

# Grouping columns derived from the order date.
CALENDAR = {"order_year": order_year, "month_end": month_end}


class _Total(NamedTuple):
    """A measure: a per-line expression and an aggregate function that can also merge partial aggregates."""

    of_line: Column
    combine: Callable[[Column], Column]


def with_calendar(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any calendar columns named in `columns` that `lines` does not already have."""
    missing = [
        name for name in CALENDAR if name in columns and name not in lines.columns
    ]
    return (
        lines.withColumns({name: CALENDAR[name]() for name in missing})
        if missing
        else lines
    )


def totals(
    star: Star, by: Sequence[str], count_orders: bool = False, **extra_sums: Column
) -> DataFrame:
    """Return `line_count`, `total_sales`, `total_profit`, `first_order_date` and `last_order_date` per group.

    `count_orders` adds the distinct count `total_orders`, and each of `extra_sums` adds the sum of a fact table
    expression. Spark prunes any aggregates the caller does not select. Lines with no match in a dimension
    referenced by `by` are dropped.
    """
    measures = {
        "line_count": _Total(
            F.lit(1), lambda count: F.coalesce(F.sum(count), F.lit(0))
        ),
        "total_sales": _Total(F.col("sales"), total),
        "total_profit": _Total(F.col("profit"), total),
        "first_order_date": _Total(F.col("order_date"), F.min),
        "last_order_date": _Total(F.col("order_date"), F.max),
        **{name: _Total(value, F.sum) for name, value in extra_sums.items()},
    }
    aggregates = [
        measure.combine(measure.of_line).alias(name)
        for name, measure in measures.items()
    ]

    rows = with_calendar(star.fact, by)
    fact_columns = [name for name in by if name in rows.columns]
    # A dimension whose key is in the grouping does not change the grain, so it is joined after aggregation.
    to_join = {
        table: names
        for table, names in missing_attributes(rows, by).items()
        if table.key not in by
    }
    if count_orders:
        aggregates.append(F.count_distinct("order_id").alias("total_orders"))
    elif len(to_join) == 1:
        # Pre-aggregate by join key to shrink the join input. Sums are additive; distinct order counts are not.
        rows = rows.groupBy(*fact_columns, *(table.key for table in to_join)).agg(
            *aggregates
        )
        aggregates = [
            measure.combine(F.col(name)).alias(name)
            for name, measure in measures.items()
        ]

    attributes = [name for names in to_join.values() for name in names]
    groups = (
        star.add_attributes(rows, attributes)
        .groupBy(*fact_columns, *attributes)
        .agg(*aggregates)
    )
    return star.add_attributes(groups, by)

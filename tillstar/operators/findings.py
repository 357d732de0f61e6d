"""Analyses that support the headline findings: discounts, losses, seasonality, shipping and customers."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.lines import is_loss, shipping_days
from tillstar.functions.money import as_total, safe_divide, total
from tillstar.functions.rows import make_struct
from tillstar.operators.frames import union_all
from tillstar.operators.quartiles import first_rank, quartile
from tillstar.operators.reports import AMOUNTS, least_profitable
from tillstar.operators.totals import totals
from tillstar.star import Star

# Discounts above this threshold tend to lose money.
DEEP_DISCOUNT = Decimal("0.20")
# Lines with a quantity above this threshold would qualify for a bundle offer.
BUNDLE_QUANTITY = 5

# Inclusive month range of each period in the seasonality report.
PERIODS = {
    **{f"M{month:02}": (month, month) for month in range(1, 13)},
    **{f"Q{quarter}": (3 * quarter - 2, 3 * quarter) for quarter in range(1, 5)},
    "NovDec": (11, 12),
}


def _margin() -> Column:
    return safe_divide("total_profit", "total_sales").alias("profit_margin")


def _mean_discount() -> Column:
    return safe_divide("discounts", "line_count").alias("mean_discount")


def _profitability(star: Star, by: Sequence[str]) -> DataFrame:
    group_totals = totals(star, by, losses=is_loss().cast("int"))
    return group_totals.select(
        *by,
        "line_count",
        *AMOUNTS,
        _margin(),
        safe_divide("losses", "line_count").alias("loss_share"),
    )


def discount_impact(
    star: Star, by: Sequence[str] = ("category",), threshold: Decimal = DEEP_DISCOUNT
) -> DataFrame:
    """Compute margin and share of loss-making lines for discounts 'below', 'at' and 'above' `threshold`."""
    discount = F.col("discount")
    band = (
        F.when(discount < threshold, "below")
        .when(discount == threshold, "at")
        .when(discount > threshold, "above")
    )
    return _profitability(
        star.with_fact(star.fact.withColumn("band", band)), [*by, "band"]
    )


def discount_levels(star: Star, by: Sequence[str] = ("category",)) -> DataFrame:
    """Compute margin and share of loss-making lines per discount level, to show the break-even discount."""
    return _profitability(star, [*by, "discount"])


def discount_cap_impact(
    star: Star, label: str = "sub_category", cap: Decimal = DEEP_DISCOUNT
) -> DataFrame:
    """Estimate each group's profit with discounts capped at `cap`, assuming the same quantities.

    Fully discounted lines have no known list price, so they recover no profit.
    """
    discount = F.col("discount")
    is_capped = (discount > cap) & (discount < 1)
    group_totals = totals(
        star,
        [label],
        capped_lines=is_capped.cast("int"),
        free_lines=(discount >= 1).cast("int"),
        recovered_profit=F.when(
            is_capped, safe_divide(F.col("sales") * (discount - cap), 1 - discount)
        ).otherwise(0.0),
    )
    capped_profit = (F.col("total_profit") + F.col("recovered_profit")).alias(
        "capped_profit"
    )
    return group_totals.select(
        label,
        "line_count",
        "capped_lines",
        "free_lines",
        "total_profit",
        "recovered_profit",
        capped_profit,
    )


def large_losses(star: Star, min_sales: Decimal | int = 2000) -> DataFrame:
    """Return high-value lines that lost money, with product attributes where available."""
    losses = star.with_fact(star.fact.filter((F.col("sales") >= min_sales) & is_loss()))
    product_cols = ("product_id", "product_name", "category")
    return losses.lines(
        "row_id",
        "order_id",
        "order_date",
        *product_cols,
        "sales",
        "discount",
        "profit",
        how="left",
    )


def totals_with_mean_discount(star: Star, label: str) -> DataFrame:
    """Aggregate line count, sales, profit and unweighted mean discount by the `label` column."""
    group_totals = totals(star, [label], discounts=F.col("discount"))
    return group_totals.select(label, "line_count", *AMOUNTS, _mean_discount())


def loss_makers(
    star: Star, levels: Sequence[str] = ("sub_category", "state")
) -> DataFrame:
    """Return the groups with negative total profit at each grouping level."""
    return union_all(
        totals_with_mean_discount(star, level)
        .filter(F.col("total_profit") < 0)
        .withColumn(level, F.col(level).cast("string"))
        .withColumnRenamed(level, "label")
        .select(F.lit(level).alias("level_name"), "*")
        for level in levels
    )


def loss_drilldown(
    star: Star, num_states: int = 5, num_sub_categories: int = 3
) -> DataFrame:
    """Return the least profitable sub-categories in the least profitable states, with their deep-discount profit.

    The states are selected first, so only their lines are joined to the product dimension.
    """
    bottom_states = least_profitable(star, "state", num_states).select(
        "state", F.col("total_profit").alias("state_profit")
    )
    lines = star.add_attributes(star.fact, ["state"]).join(
        F.broadcast(bottom_states), "state"
    )
    group_totals = totals(
        star.with_fact(lines),
        ["state", "state_profit", "sub_category"],
        discounts=F.col("discount"),
        deep_profit=F.when(F.col("discount") > DEEP_DISCOUNT, F.col("profit")),
    )
    state_window = Window.partitionBy("state").orderBy("total_profit", "sub_category")
    ranked = group_totals.select(
        "state",
        "sub_category",
        "state_profit",
        F.row_number().over(state_window).alias("rank_no"),
        "line_count",
        *AMOUNTS,
        _mean_discount(),
        as_total("deep_profit").alias("deep_discount_profit"),
    )
    return ranked.filter(F.col("rank_no") <= num_sub_categories)


def seasonality(star: Star) -> DataFrame:
    """Compute the share of annual sales for each month, each quarter, and November plus December."""
    return period_shares(totals(star, ["month_end"]))


def period_shares(monthly_totals: DataFrame) -> DataFrame:
    """Compute `seasonality` from `total_sales` pre-aggregated by `month_end`."""
    periods = (
        make_struct(
            period_name=name,
            total_sales=total(
                F.when(F.month("month_end").between(*month_range), F.col("total_sales"))
            ),
        )
        for name, month_range in PERIODS.items()
    )
    by_year = monthly_totals.groupBy(F.year("month_end").alias("order_year"))
    return (
        by_year.agg(
            F.array(*periods).alias("periods"), total("total_sales").alias("year_sales")
        )
        .select("order_year", F.inline("periods"), "year_sales")
        .withColumn("sales_share", safe_divide("total_sales", "year_sales"))
        .drop("year_sales")
    )


def ship_mode_profile(star: Star) -> DataFrame:
    """Compute order share, mean shipping time and mean order value per ship mode. Split orders count in each mode."""
    order_count = star.fact.agg(F.count_distinct("order_id")).scalar()
    return totals(star, ["ship_mode"], count_orders=True, days=shipping_days()).select(
        "ship_mode",
        "line_count",
        "total_orders",
        safe_divide("total_orders", order_count).alias("order_share"),
        safe_divide("days", "line_count").alias("mean_shipping_days"),
        safe_divide("total_sales", "total_orders").alias("average_order_value"),
    )


def shipping_lead_times(star: Star) -> DataFrame:
    """Compute the line count and cumulative share shipped per ship mode and lead time in days."""
    enriched = star.with_fact(star.fact.withColumn("shipping_days", shipping_days()))
    mode_window = Window.partitionBy("ship_mode")
    cumulative_count = F.sum("line_count").over(mode_window.orderBy("shipping_days"))
    shipped_share = safe_divide(
        cumulative_count, F.sum("line_count").over(mode_window)
    ).alias("shipped_share")
    lead_time_totals = totals(enriched, ["ship_mode", "shipping_days"])
    return lead_time_totals.select(
        "ship_mode", "shipping_days", "line_count", shipped_share
    )


def repeat_rate_by_ship_mode(star: Star) -> DataFrame:
    """Compute the repeat purchase rate by the ship mode of each customer's first line.

    A customer has multiple orders if their min and max order ids differ, which avoids a distinct count.
    """
    customers = (
        star.fact.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.min(F.struct("order_date", "row_id", "ship_mode"))["ship_mode"].alias(
                "first_ship_mode"
            ),
            (F.min("order_id") != F.max("order_id")).alias("repeats"),
        )
    )
    mode_counts = customers.groupBy("first_ship_mode").agg(
        F.count("*").alias("customer_count"),
        F.count_if("repeats").alias("repeat_customers"),
    )
    return mode_counts.withColumn(
        "repeat_rate", safe_divide("repeat_customers", "customer_count")
    )


def segment_profile(star: Star, baseline: str | None = None) -> DataFrame:
    """Compute each segment's sales share, average order value and order value uplift over `baseline`.

    `baseline` defaults to the segment with the highest sales. The unpartitioned window has only one row per segment.
    """
    order_value = safe_divide("total_sales", "total_orders")
    sales_window = Window.orderBy(F.desc("total_sales"), "segment")
    full_window = sales_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate = (
        order_value
        if baseline is None
        else F.when(F.col("segment") == baseline, order_value)
    )
    baseline_value = F.first(candidate, ignorenulls=True).over(full_window)
    return totals(star, ["segment"], count_orders=True).select(
        "segment",
        "total_sales",
        "total_orders",
        safe_divide("total_sales", F.sum("total_sales").over(full_window)).alias(
            "sales_share"
        ),
        order_value.alias("average_order_value"),
        (safe_divide(order_value, baseline_value) - 1).alias("order_value_uplift"),
    )


def _quantity_band(quantity: Column, threshold: int) -> Column:
    return F.when(quantity <= threshold, f"up_to_{threshold}").otherwise(
        f"above_{threshold}"
    )


def bundle_order_values(star: Star, threshold: int = BUNDLE_QUANTITY) -> DataFrame:
    """Compare average order value and margin for orders with a total quantity up to and above `threshold`."""
    orders = totals(star, ["order_id"], units=F.col("quantity"))
    bands = orders.groupBy(_quantity_band(F.col("units"), threshold).alias("band")).agg(
        F.count("*").alias("total_orders"),
        *(total(name).alias(name) for name in AMOUNTS),
    )
    return bands.select(
        "*",
        safe_divide("total_sales", "total_orders").alias("average_order_value"),
        _margin(),
    )


def quantity_profile(star: Star, threshold: int = BUNDLE_QUANTITY) -> DataFrame:
    """Compute mean and median quantity, total sales and margin, overall and on each side of the bundle threshold.

    The exact median is derived from line counts per quantity, which avoids sorting the lines.
    """
    return quantity_bands(totals(star, ["quantity"]), threshold)


def quantity_bands(
    quantity_totals: DataFrame, threshold: int = BUNDLE_QUANTITY
) -> DataFrame:
    """Compute `quantity_profile` from `line_count`, `total_sales` and `total_profit` pre-aggregated by `quantity`."""
    quantity = F.col("quantity")
    line_count = F.col("line_count")
    band = _quantity_band(quantity, threshold)
    window = Window.partitionBy("band")
    rank_cols = {
        "first_rank": first_rank(line_count, window.orderBy(quantity)),
        "value_count": F.sum(line_count).over(window),
    }
    banded = quantity_totals.withColumn("band", F.explode(F.array(F.lit("all"), band)))
    bands = (
        banded.withColumns(rank_cols)
        .groupBy("band")
        .agg(
            F.sum(line_count).alias("line_count"),
            safe_divide(F.sum(quantity * line_count), F.sum(line_count)).alias(
                "mean_quantity"
            ),
            quartile(quantity, 2).cast("double").alias("median_quantity"),
            *(total(name).alias(name) for name in AMOUNTS),
        )
    )
    return bands.select("*", _margin())

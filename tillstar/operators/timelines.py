"""Customer cohort retention and shipping backlog as gap-filled time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.money import as_total, safe_divide
from tillstar.functions.rows import explode_structs, make_struct
from tillstar.operators.reports import AMOUNTS
from tillstar.operators.totals import totals
from tillstar.star import Star


def customer_cohorts(star: Star) -> DataFrame:
    """Return active customers, amounts and retention rate by first-order month and months since that month.

    Lines are pre-aggregated by customer and month, so even the guest account has only one row per month in the window.
    """
    customer_months = totals(star, ["customer_id", "month_end"]).filter(
        F.isnotnull("customer_id")
    )
    cohort_month = F.min("month_end").over(Window.partitionBy("customer_id"))
    activity = storage.checkpoint(
        customer_months.withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            F.months_between("month_end", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            *(F.sum(name).alias(name) for name in AMOUNTS),
        )
    )
    last_month = star.fact.agg(F.last_day(F.max("order_date"))).scalar()
    cohorts = activity.filter(F.col("months_since") == 0).select(
        "cohort_month",
        F.col("active_customers").alias("cohort_size"),
        F.months_between(last_month, "cohort_month").cast("int").alias("age"),
    )
    month_spine = cohorts.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), "age"))
    )
    return (
        month_spine.join(activity, ["cohort_month", "months_since"], "left")
        .fillna(0, "active_customers")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            *(as_total(name).alias(name) for name in AMOUNTS),
            safe_divide("active_customers", "cohort_size").alias("retention_rate"),
        )
    )


def shipping_backlog(star: Star) -> DataFrame:
    """Return lines ordered, lines shipped, and end-of-day open lines and sales per ship mode and day.

    Each line emits one order event and one ship event, rather than a row for every day it is open. Lines with
    a ship date before their order date are excluded.
    """
    order_event = make_struct(
        backlog_date=F.col("order_date"),
        lines_ordered=1,
        lines_shipped=0,
        change=F.col("sales"),
    )
    ship_event = make_struct(
        backlog_date=F.col("ship_date"),
        lines_ordered=0,
        lines_shipped=1,
        change=-F.col("sales"),
    )
    count_columns = ["lines_ordered", "lines_shipped"]
    keys = ["ship_mode", "backlog_date"]
    daily_changes = storage.checkpoint(
        star.fact.filter(F.col("ship_date") >= F.col("order_date"))
        .select("ship_mode", explode_structs([order_event, ship_event]))
        .groupBy(keys)
        .agg(*(F.sum(name).alias(name) for name in (*count_columns, "change")))
    )
    all_dates = daily_changes.agg(
        F.sequence(F.min("backlog_date"), F.max("backlog_date"))
    ).scalar()
    ship_modes = (
        daily_changes.select("ship_mode").distinct().withColumn("days", all_dates)
    )
    date_spine = ship_modes.select("ship_mode", F.explode("days").alias("backlog_date"))
    cumulative_window = Window.partitionBy("ship_mode").orderBy("backlog_date")
    return (
        date_spine.join(daily_changes, keys, "left")
        .fillna(0, count_columns)
        .select(
            *keys,
            *count_columns,
            F.sum(F.col("lines_ordered") - F.col("lines_shipped"))
            .over(cumulative_window)
            .alias("open_lines"),
            as_total(F.sum("change").over(cumulative_window)).alias("open_sales"),
        )
    )

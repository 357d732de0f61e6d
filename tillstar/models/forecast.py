"""Year-ahead monthly sales forecast, used to plan inventory and staffing for the holiday peak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.money import as_total, divide_or_zero
from tillstar.operators.totals import totals
from tillstar.star import Star

# Weight of each year relative to the following year.
YEARLY_DECAY = 0.8
# Maximum factor by which a year's sales are scaled up or down to the forecast year, however old the year is.
MAX_GROWTH = 1000.0
# The forecast blends the model with last year's sales, which damps growth and preserves per-group seasonality.
MODEL_WEIGHT = 0.6


def forecast_monthly_sales(star: Star, year: int, label: str = "category") -> DataFrame:
    """Return `forecast_sales`, `actual_sales` and `sales_year_before` per group and month of `year`.

    The model uses all years before `year` and no others. Each is projected to `year` at the overall median growth
    rate, and their recency-weighted median gives a baseline year per group. Its total is allocated to months
    using the combined seasonality of all groups. Medians make the forecast robust to outlier months and months
    with no sales.

    Order lines are scanned once; all later steps use one row per group and month.
    """
    monthly = storage.checkpoint(
        totals(star, [label, "month_end"]).select(
            label,
            (year - F.year("month_end")).alias("years_ago"),
            F.month("month_end").alias("month"),
            "total_sales",
        )
    )
    years_ago = F.col("years_ago")
    sales = F.col("total_sales")
    actuals = monthly.groupBy(label, "month").agg(
        F.sum(F.when(years_ago == 0, sales)).alias("actual"),
        F.sum(F.when(years_ago == 1, sales)).alias("before"),
    )
    months = F.explode(F.sequence(F.lit(1), F.lit(12)))
    calendar = (
        monthly.filter(years_ago > 0)
        .select(label)
        .distinct()
        .withColumn("month", months)
    )
    predictions = _seasonal_model(monthly.filter(years_ago > 0), calendar, label)

    prior_year_sales = as_total("before")
    blended_sales = (
        MODEL_WEIGHT * F.coalesce("modelled", F.lit(0.0))
        + (1 - MODEL_WEIGHT) * prior_year_sales
    )
    return (
        calendar.join(actuals, [label, "month"], "left")
        .join(predictions, [label, "month"], "left")
        .select(
            label,
            F.last_day(F.make_date(F.lit(year), "month", F.lit(1))).alias("month_end"),
            as_total("actual").alias("actual_sales"),
            prior_year_sales.alias("sales_year_before"),
            F.greatest(blended_sales, F.lit(0.0)).alias("forecast_sales"),
        )
    )


def _recency_weighted_median(value: Column | str) -> Column:
    """Return a weighted median whose weights decay with `years_ago` but never reach zero."""
    return F.percentile(
        value, 0.5, F.ceil(1000 * F.pow(F.lit(YEARLY_DECAY), "years_ago"))
    )


def _yearly_growth(overall_sales: DataFrame) -> Column:
    """Estimate the median annual growth factor, comparing each month with the same month of every earlier year."""
    later = overall_sales.toDF("later_years_ago", "month", "later_sales")
    pairs = overall_sales.join(later, "month").filter(
        F.col("later_years_ago") < F.col("years_ago")
    )
    slope = (F.log("later_sales") - F.log("business_sales")) / (
        F.col("years_ago") - F.col("later_years_ago")
    )
    return pairs.agg(
        F.exp(F.coalesce(_recency_weighted_median(slope), F.lit(0.0)))
    ).scalar()


def _seasonal_model(history: DataFrame, calendar: DataFrame, label: str) -> DataFrame:
    """Return the `modelled` sales for each group and month."""
    overall_sales = history.groupBy("years_ago", "month").agg(
        F.sum("total_sales").alias("business_sales")
    )
    growth = F.pow(_yearly_growth(overall_sales), "years_ago")
    projected_sales = as_total("total_sales") * F.least(
        F.greatest(growth, F.lit(1 / MAX_GROWTH)), F.lit(MAX_GROWTH)
    )
    # A group's missing month counts as 0 if any other group had sales in that month.
    baseline = (
        calendar.join(overall_sales, "month")
        .join(history, [label, "years_ago", "month"], "left")
        .withColumn("grown", projected_sales)
        .groupBy(label, "month")
        .agg(_recency_weighted_median("grown").alias("typical"))
    )

    def sum_baseline(*partition_columns: str) -> Column:
        return F.sum("typical").over(Window.partitionBy(*partition_columns))

    prediction = sum_baseline(label) * divide_or_zero(
        sum_baseline("month"), sum_baseline()
    )
    return baseline.select(label, "month", prediction.alias("modelled"))

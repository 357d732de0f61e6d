"""Dashboard measures for any grouping and slice of the star schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InvalidRequestError
from tillstar.functions.money import divide_or_zero
from tillstar.functions.rows import make_struct
from tillstar.operators.frames import filter_by_order_date
from tillstar.operators.series import (
    fill_months,
    with_previous_month,
    with_year_to_date,
)
from tillstar.operators.totals import totals, with_calendar
from tillstar.star import Filters, Star

HEADLINE_MEASURES = (
    "total_sales",
    "total_profit",
    "total_orders",
    "profit_margin",
    "average_order_value",
)
TIME_MEASURES = ("sales_ytd", "sales_previous_month", "sales_growth_mom")
MEASURES = (
    *HEADLINE_MEASURES,
    *TIME_MEASURES,
    "line_count",
    "first_order_date",
    "last_order_date",
)


def evaluate(
    star: Star,
    measures: Sequence[str] = HEADLINE_MEASURES,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    since: dt.date | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Compute the measures for one dashboard visual from the current data in the star schema.

    `by` and `filters` accept any fact or dimension column, `order_year` and `month_end`. When grouping by
    `month_end`, each group gets a row for every month in the full fact table's date range, with empty months
    zero-filled. For monthly or daily series, `since` and `until` apply after aggregation, so earlier periods
    still contribute to the time measures; otherwise they filter the input lines.
    """
    filters = filters or {}
    period = next((name for name in ("order_date", "month_end") if name in by), None)
    _check_measures(measures, period)

    lines = with_calendar(star.fact, list(filters))
    date_filters = {
        name: filters[name]
        for name in filters
        if period and name in _period_hierarchy(period)
    }
    line_filters = {name: filters[name] for name in filters if name not in date_filters}
    filtered_star = star.with_fact(
        lines if period else filter_by_order_date(lines, since, until)
    ).slice(line_filters)
    count_orders = bool({"total_orders", "average_order_value"} & set(measures))
    if not period:
        return with_ratios(totals(filtered_star, by, count_orders)).select(
            *by, *measures
        )

    series_keys = [name for name in by if name not in _period_hierarchy(period)]
    series = totals(filtered_star, [*series_keys, period], count_orders)
    if period == "month_end":
        series = with_previous_month(
            fill_months(series, series_keys, _series_date_range(star, since)),
            series_keys,
        )
    series = with_ratios(with_year_to_date(series, series_keys, period))
    return _filter_periods(series, period, date_filters, since, until).select(
        *by, *measures
    )


def with_ratios(group_totals: DataFrame) -> DataFrame:
    """Add `profit_margin` and, if `total_orders` is present, `average_order_value`. Both are ratios of sums."""
    ratios = {"profit_margin": divide_or_zero("total_profit", "total_sales")}
    if "total_orders" in group_totals.columns:
        ratios["average_order_value"] = divide_or_zero("total_sales", "total_orders")
    return group_totals.withColumns(ratios)


def _period_hierarchy(period: str) -> tuple[str, ...]:
    """Return `period` and the coarser periods it rolls up to."""
    periods = ("order_date", "month_end", "order_year")
    return periods[periods.index(period) :]


def _check_measures(measures: Sequence[str], period: str | None) -> None:
    for name in measures:
        if name not in MEASURES:
            raise InvalidRequestError(
                f"unknown measure '{name}'; choose from {', '.join(MEASURES)}"
            )
        if name == "sales_ytd" and not period:
            raise InvalidRequestError(
                "sales_ytd needs month_end or order_date in the grouping"
            )
        if (
            name in ("sales_previous_month", "sales_growth_mom")
            and period != "month_end"
        ):
            raise InvalidRequestError(
                f"{name} needs month_end as the finest period in the grouping"
            )


def _series_date_range(star: Star, since: dt.date | None) -> Column:
    """Return the date range of a monthly series, starting no later than one month before `since`."""
    start_date = F.least(
        F.min("order_date"), F.add_months(F.lit(since).cast("date"), -1)
    )
    return star.fact.agg(
        make_struct(first=start_date, last=F.max("order_date"))
    ).scalar()


def _filter_periods(
    series: DataFrame,
    period: str,
    filters: Filters,
    since: dt.date | None,
    until: dt.date | None,
) -> DataFrame:
    period_end = F.col(period)
    period_start = F.trunc(period_end, "month") if period == "month_end" else period_end
    if since:
        series = series.filter(period_end >= since)
    if until:
        series = series.filter(period_start <= until)
    enriched = series.withColumns(
        {"order_year": F.year(period_end), "month_end": F.last_day(period_end)}
    )
    return Star.flat(enriched).slice(filters).fact

"""Executive report: ten headline findings and their supporting metrics, recomputed from the star schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.lines import is_loss
from tillstar.functions.money import safe_divide, total
from tillstar.functions.rows import as_column, explode_structs, make_struct
from tillstar.operators import findings, reports
from tillstar.operators.frames import union_all
from tillstar.operators.totals import with_calendar
from tillstar.session import run_in_parallel
from tillstar.star import Star

_GROUPINGS = ("product_id", "postal_code", "month_end", "quantity")
_SUMS = ("line_count", "total_sales", "total_profit", "discounts")
_RESULT_METRICS = ("total_sales", "total_profit", "profit_margin", "mean_discount")


def write_findings(star: Star, folder: str) -> DataFrame:
    """Write the findings as the next version of `folder`, and return them.

    Each finding has a `finding_no`, a `topic`, and one `headline` per `subject`, such as a category or a
    state. There is one row per supporting metric (`figure`) of a headline.
    """
    report = _compute_findings(
        star,
        [
            _findings_from_sums,
            _discount_findings,
            _shipping_findings,
            _segment_findings,
        ],
    )
    return storage.store(
        report.hint("rebalance"),
        storage.next_version_path(star.fact.sparkSession, folder),
    )


def _compute_findings(
    star: Star, builders: Sequence[Callable[[Star], DataFrame]]
) -> DataFrame:
    return union_all(
        run_in_parallel(
            star.fact.sparkSession,
            lambda builder: storage.checkpoint(builder(star)),
            builders,
        )
    )


def _findings_from_sums(star: Star) -> DataFrame:
    """Compute the seven findings that need only sums, aggregating all four grouping sets in one pass."""
    grouped = with_calendar(star.fact, _GROUPINGS).groupingSets(
        [[name] for name in _GROUPINGS], *_GROUPINGS
    )
    sums = grouped.agg(
        F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in _GROUPINGS)).alias(
            "grouped_by"
        ),
        F.count("*").alias("line_count"),
        total("sales").alias("total_sales"),
        total("profit").alias("total_profit"),
        F.sum("discount").alias("discounts"),
    )
    materialized = storage.materialize(sums, "finding_sums")
    return _compute_findings(
        star,
        [
            partial(builder, materialized)
            for builder in (
                _product_findings,
                _seasonality_findings,
                _states,
                _quantity_findings,
            )
        ],
    )


def _build_finding(
    finding_no: int,
    topic: str,
    rows: DataFrame,
    subject: str,
    headline: Column,
    *metrics: str,
) -> DataFrame:
    return rows.select(
        F.lit(finding_no).alias("finding_no"),
        F.lit(topic).alias("topic"),
        F.col(subject).cast("string").alias("subject"),
        headline.alias("headline"),
        explode_structs(
            make_struct(figure=name, value=F.col(name).cast("double"))
            for name in metrics
        ),
    )


def _format_headline(template: str, *values: Column | str) -> Column:
    """Format `template` with `values`, rendering nulls as 'n/a'."""
    return F.format_string(
        template,
        *(
            F.coalesce(as_column(value).cast("string"), F.lit("n/a"))
            for value in values
        ),
    )


def _format_percent(fraction: Column | str) -> Column:
    return F.concat(F.format_number(as_column(fraction) * 100, 1), F.lit("%"))


def _format_amount(column: str) -> Column:
    return F.format_number(column, 0)


def _sums_by(sums: DataFrame, star: Star, grouping: str, *attributes: str) -> DataFrame:
    """Select the sums of one grouping set. For a dimension key, optionally roll them up to its `attributes`."""
    group_sums = sums.filter(F.col("grouped_by") == grouping).select(grouping, *_SUMS)
    return (
        storage.checkpoint(
            _aggregate_sums(star.add_attributes(group_sums, attributes), *attributes)
        )
        if attributes
        else group_sums
    )


def _aggregate_sums(sums: DataFrame, *group_columns: str) -> DataFrame:
    return sums.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )


def _profitability_by(sums: DataFrame, label: str) -> DataFrame:
    return _aggregate_sums(sums, label).withColumns(
        {
            "profit_margin": safe_divide("total_profit", "total_sales"),
            "mean_discount": safe_divide("discounts", "line_count"),
        }
    )


def _discount_findings(star: Star) -> DataFrame:
    discount = F.col("discount")
    profit = F.col("profit")
    sales = F.col("sales")
    is_deep_discount = discount > findings.DEEP_DISCOUNT

    def compute_margin(condition: Column) -> Column:
        return safe_divide(
            F.sum(F.when(condition, profit)), F.sum(F.when(condition, sales))
        )

    both_have_variance = (F.min(discount) < F.max(discount)) & (
        F.min(profit) < F.max(profit)
    )
    correlation = safe_divide(
        F.covar_pop(discount, profit), F.stddev_pop(discount) * F.stddev_pop(profit)
    )
    metrics = {
        "discount_profit_correlation": F.when(both_have_variance, correlation),
        "deep_discount_margin": compute_margin(is_deep_discount),
        "other_margin": compute_margin(~is_deep_discount),
        "deep_discount_loss_share": safe_divide(
            F.count_if(is_deep_discount & is_loss()), F.count_if(is_deep_discount)
        ),
    }
    summary = star.fact.agg(
        F.lit(f"Discounts above {findings.DEEP_DISCOUNT:.0%}").alias("subject"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    headline = _format_headline(
        "%s earn a margin of %s, against %s on other lines; discount and profit correlate at %s.",
        "subject",
        _format_percent("deep_discount_margin"),
        _format_percent("other_margin"),
        F.format_number("discount_profit_correlation", 2),
    )
    return _build_finding(
        1, "discounts and profit", summary, "subject", headline, *metrics
    )


def _product_findings(sums: DataFrame, star: Star) -> DataFrame:
    groups = _sums_by(sums, star, "product_id", "category", "sub_category")
    least_profitable = _least_profitable_findings(
        4,
        "least profitable sub-categories",
        _profitability_by(groups, "sub_category"),
        "sub_category",
    )
    return _category_findings(_profitability_by(groups, "category")).unionByName(
        least_profitable
    )


def _category_findings(categories: DataFrame) -> DataFrame:
    lowest_margin = categories.orderBy(
        F.asc_nulls_last("profit_margin"), "category"
    ).limit(1)
    highest_profit = categories.orderBy(F.desc("total_profit"), "category").limit(1)
    margin = _format_percent("profit_margin")
    margin_headline = _format_headline(
        "%s has the lowest margin: %s on sales of %s.",
        "category",
        margin,
        _format_amount("total_sales"),
    )
    profit_headline = _format_headline(
        "%s earns the most: %s, at a margin of %s.",
        "category",
        _format_amount("total_profit"),
        margin,
    )
    return _build_finding(
        2,
        "weakest category",
        lowest_margin,
        "category",
        margin_headline,
        *_RESULT_METRICS,
    ).unionByName(
        _build_finding(
            3,
            "strongest category",
            highest_profit,
            "category",
            profit_headline,
            *_RESULT_METRICS,
        )
    )


def _least_profitable_findings(
    finding_no: int, topic: str, profitability: DataFrame, label: str
) -> DataFrame:
    headline = _format_headline(
        "%s has a profit of %s on sales of %s, at a mean discount of %s.",
        label,
        _format_amount("total_profit"),
        _format_amount("total_sales"),
        _format_percent("mean_discount"),
    )
    least_profitable = profitability.orderBy("total_profit", label).limit(2)
    return _build_finding(
        finding_no, topic, least_profitable, label, headline, *_RESULT_METRICS
    )


def _seasonality_findings(sums: DataFrame, star: Star) -> DataFrame:
    holiday_sales = findings.period_shares(_sums_by(sums, star, "month_end")).filter(
        F.col("period_name") == "NovDec"
    )
    headline = _format_headline(
        "November and December brought %s of the sales of %s.",
        _format_percent("sales_share"),
        "order_year",
    )
    return _build_finding(
        5,
        "holiday season",
        holiday_sales,
        "order_year",
        headline,
        "total_sales",
        "sales_share",
    )


def _states(sums: DataFrame, star: Star) -> DataFrame:
    states = _profitability_by(_sums_by(sums, star, "postal_code", "state"), "state")
    top_states = reports.with_ranks(states).orderBy("sales_rank", "state").limit(2)
    headline = _format_headline(
        "%s ranks %s in sales with %s, and %s in profit with %s.",
        "state",
        "sales_rank",
        _format_amount("total_sales"),
        "profit_rank",
        _format_amount("total_profit"),
    )
    top_states_finding = _build_finding(
        6,
        "leading states",
        top_states,
        "state",
        headline,
        *_RESULT_METRICS,
        "profit_rank",
    )
    return top_states_finding.unionByName(
        _least_profitable_findings(7, "least profitable states", states, "state")
    )


def _shipping_findings(star: Star) -> DataFrame:
    retention = findings.repeat_rate_by_ship_mode(star).withColumnRenamed(
        "first_ship_mode", "ship_mode"
    )
    ship_modes = findings.ship_mode_profile(star).join(retention, "ship_mode", "left")
    headline = _format_headline(
        "%s carries %s of the orders in %s days on average; %s of the customers who start with it order again.",
        "ship_mode",
        _format_percent("order_share"),
        F.format_number("mean_shipping_days", 1),
        _format_percent("repeat_rate"),
    )
    metrics = (
        "order_share",
        "mean_shipping_days",
        "average_order_value",
        "repeat_rate",
    )
    return _build_finding(8, "shipping", ship_modes, "ship_mode", headline, *metrics)


def _segment_findings(star: Star) -> DataFrame:
    uplift = F.col("order_value_uplift")
    direction = F.when(uplift > 0, "above").otherwise("below")
    comparison = _format_headline(
        ", %s %s that of the largest segment", _format_percent(F.abs(uplift)), direction
    )
    headline = _format_headline(
        "%s brings %s of the sales, at an order value of %s%s.",
        "segment",
        _format_percent("sales_share"),
        _format_amount("average_order_value"),
        F.when(uplift != 0, comparison).otherwise(""),
    )
    metrics = ("sales_share", "average_order_value", "order_value_uplift")
    return _build_finding(
        9,
        "customer segments",
        findings.segment_profile(star),
        "segment",
        headline,
        *metrics,
    )


def _quantity_findings(sums: DataFrame, star: Star) -> DataFrame:
    band_label = _format_headline(
        "Lines with a quantity %s", F.translate("band", "_", " ")
    )
    headline = _format_headline(
        "%s have a median of %s units and a margin of %s.",
        F.when(F.col("band") == "all", "All lines").otherwise(band_label),
        F.format_number("median_quantity", 1),
        _format_percent("profit_margin"),
    )
    metrics = ("line_count", "median_quantity", "mean_quantity", "profit_margin")
    bands = findings.quantity_bands(_sums_by(sums, star, "quantity"))
    return _build_finding(10, "order quantities", bands, "band", headline, *metrics)

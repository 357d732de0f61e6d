"""Tests for reports and dashboard measures against hand-calculated results for a star schema with six fact rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.building import line, build_star
from tests.comparing import assert_same_rows, values
from tillstar.errors import InvalidRequestError
from tillstar.operators import findings, reports
from tillstar.operators.cube import cube
from tillstar.operators.measures import TIME_MEASURES, evaluate

NOVEMBER = dt.date(2022, 11, 30)
DECEMBER = dt.date(2022, 12, 31)
JANUARY = dt.date(2023, 1, 31)
FEBRUARY = dt.date(2023, 2, 28)
MARCH = dt.date(2023, 3, 31)


def test_category_financials_are_sorted_by_sales_descending(shop):
    assert reports.category_financials(shop).collect() == [
        ("Home Living", 5400, -1080, -20.0, 2),
        ("Gadgets", 800, 200, 25.0, 2),
        ("Desk & Craft", 50, 20, 40.0, 2),
    ]
    assert [
        row.total_sales for row in reports.sales_ranking(shop, "sub_category").collect()
    ] == [5400, 800, 50]


def test_best_selling_groups_products_by_name(shop):
    ranking = values(
        reports.best_selling(shop, "product_name"),
        "rank_no",
        "total_sales",
        "total_profit",
    )
    assert ranking == [(1, 5400, -1080), (2, 800, 200), (3, 50, 20)]


def test_least_profitable_can_include_positive_profit(shop):
    ranking = values(
        reports.least_profitable(shop, "state", 3), "rank_no", "state", "total_profit"
    )
    assert ranking == [(1, "South", -1000), (2, "North", -60), (3, "East", 25)]


def test_ties_are_broken_by_name_or_share_rank(spark):
    states = [("a", 5), ("Z", 5), ("É", 5), ("A", 1)]
    star = build_star(
        spark,
        [
            line(n, postal_code=n, state=name, sales=sales)
            for n, (name, sales) in enumerate(states)
        ],
    )
    assert values(reports.best_selling(star, "state", 2), "rank_no", "state") == [
        (1, "Z"),
        (2, "a"),
    ]
    assert values(reports.state_leaders(star), "sales_rank") == [1, 1, 1, 4]


def test_multi_category_order_counts_once_in_grand_total(shop):
    assert evaluate(shop).collect() == [(6250, -860, 5, -0.1376, 1250.0)]
    assert values(cube(shop, ["category"]), "total_orders") == [2, 2, 2, 5]


def test_time_measures_handle_year_boundary_and_empty_month(shop):
    assert_same_rows(
        evaluate(shop, ["total_sales", *TIME_MEASURES], by=["month_end"]).collect(),
        [
            (NOVEMBER, 600, 600, None, 0.0),
            (DECEMBER, 600, 1200, 600, 0.0),
            (JANUARY, 50, 50, 600, -11 / 12),
            (FEBRUARY, 0, 50, 50, -1.0),
            (MARCH, 5000, 5050, 0, 0.0),
        ],
    )


def test_date_filters_on_time_series_only_filter_output_periods(shop):
    measures = ["sales_ytd", "sales_previous_month"]
    assert evaluate(
        shop, measures, ["month_end"], since=dt.date(2023, 3, 1)
    ).collect() == [(MARCH, 5050, 0)]
    january_df = evaluate(
        shop,
        measures,
        ["order_year", "month_end"],
        {"order_year": 2023},
        until=dt.date(2023, 1, 20),
    )
    assert january_df.collect() == [(2023, JANUARY, 50, 600)]


def test_date_filters_without_time_series_filter_input_lines(shop):
    assert evaluate(
        shop, ["total_sales"], since=DECEMBER, until=dt.date(2023, 1, 15)
    ).collect() == [(650,)]
    assert evaluate(
        shop, ["line_count"], filters={"order_year": 2022, "ship_mode": "Tracked"}
    ).collect() == [(2,)]


def test_empty_slice_returns_zeros(shop):
    assert evaluate(
        shop, filters={"segment": "Trade", "region": ("Coast", "Plains")}
    ).collect() == [(0, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    "request_",
    [
        {"measures": ["revenue"]},
        {"measures": ["sales_ytd"], "by": ["region"]},
        {"measures": ["sales_growth_mom"], "by": ["order_date"]},
        {"by": ["colour"]},
        {"filters": {"colour": "red"}},
    ],
)
def test_evaluate_rejects_invalid_request(shop, request_):
    with pytest.raises(InvalidRequestError):
        evaluate(shop, **request_)


def test_baseline_segment_is_configurable(shop):
    uplift_df = findings.segment_profile(shop, baseline="Trade").select(
        "segment", "order_value_uplift"
    )
    assert_same_rows(
        uplift_df.collect(),
        [("Household", 2800 / 300 - 1), ("Institution", 50 / 300 - 1), ("Trade", 0.0)],
    )


def test_sql_is_scoped_to_star_instance(shop):
    query = "SELECT count(*) FROM fact_sales JOIN dim_locations USING (postal_code) WHERE region = 'Plains'"
    assert shop.sql(query).collect() == [(2,)]
    assert shop.with_fact(shop.fact.filter(F.col("profit") < 0)).sql(
        query
    ).collect() == [(1,)]

"""Tests for models against brute-force results and held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df, line, build_star
from tests.comparing import assert_same_rows, values
from tillstar.models import clusters, forecast, loss_risk
from tillstar.operators.identity import product_groups
from tillstar.schema import PRODUCTS
from tillstar.sources.tables import read_star


@pytest.fixture(params=["sample_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_customer_profiles_get_one_cluster_each(spark, kinds):
    lines = [
        line(row_id, customer_id=f"C-{row_id}", sales=min(row_id, kinds - 1))
        for row_id in range(60)
    ]
    assert set(
        values(clusters.cluster_customers(build_star(spark, lines)), "cluster_no")
    ) == set(range(kinds))


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_loss_risk_trains_without_losses_and_ignores_profit_when_scoring(
    spark, shop, tmp_path
):
    model_path = str(tmp_path / "model")
    loss_risk.train(build_star(spark, [line(1), line(2)]), model_path)
    negated_profit_star = shop.with_fact(
        shop.fact.withColumn("profit", -F.col("profit"))
    )
    scores, negated_profit_scores = (
        values(loss_risk.score(star, model_path), "row_id", "loss_probability")
        for star in (shop, negated_profit_star)
    )
    assert scores == negated_profit_scores and all(
        0 <= probability <= 1 for _, probability in scores
    )


def test_forecast_trains_on_all_prior_years(spark):
    def forecast_annual_total(sales_by_year):
        sales_by_date = {
            f"{year:04}-{month:02}-01": sales
            for year, sales in sales_by_year.items()
            for month in range(1, 13)
        }
        star = build_star(
            spark,
            [
                line(n, order_date=date, sales=sales)
                for n, (date, sales) in enumerate(sales_by_date.items())
            ],
        )
        return sum(
            values(forecast.forecast_monthly_sales(star, 2024), "forecast_sales")
        )

    recent = {2019: 120, 2020: 100, 2021: 150, 2022: 140, 2023: 170}
    assert (
        forecast_annual_total({2018: 10, **recent})
        > forecast_annual_total(recent)
        > forecast_annual_total({2018: 900, **recent})
    )
    assert forecast_annual_total({2018: 100, 2019: 100}) == pytest.approx(
        forecast.MODEL_WEIGHT * 1200
    )
    assert forecast_annual_total({1: 1, 2: 9000}) < float("inf")


def test_forecast_has_no_data_leakage_from_target_year(spark, odd_dir):
    star = read_star(spark, odd_dir)
    with_target_year, without_target_year = (
        forecast.forecast_monthly_sales(input_star, 2024)
        .select("category", "month_end", "forecast_sales")
        .collect()
        for input_star in (
            star,
            star.with_fact(star.fact.filter(F.year("order_date") < 2024)),
        )
    )
    assert_same_rows(with_target_year, without_target_year)
    assert all(0 <= row.forecast_sales < float("inf") for row in with_target_year)


@pytest.mark.parametrize("threshold", ["10m", "5k"], ids=["broadcast", "salted"])
def test_long_chain_and_hot_key_each_form_one_connected_component(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    pairs = [
        (f"chain-{n:03}", f"link {n + offset}") for n in range(200) for offset in (0, 1)
    ]
    pairs += [(f"same-{n:04}", " Widget") for n in range(3000)]
    pairs += [
        ("alone", "Unique"),
        ("nameless", " "),
        ("unknown", None),
        (None, "Widget"),
        ("", "link 1"),
    ]
    products_df = make_df(
        spark,
        [{"product_id": key, "product_name": name} for key, name in pairs],
        PRODUCTS,
    )
    groups_df = product_groups(products_df).groupBy("group_id", "group_size").count()
    assert sorted(groups_df.collect()) == [
        ("alone", 1, 1),
        ("chain-000", 200, 200),
        ("same-0000", 3000, 3000),
    ]

"""Tests for the exploratory analysis report and the executive findings."""

import logging

import pytest

from tests.building import SAMPLE_LINES, make_df, line
from tests.comparing import values
from tests.odd_tables import make_dirty_lines
from tillstar import storage
from tillstar.plans import executive, exploration
from tillstar.queries import insights, reporting
from tillstar.queries.studies import executive_findings


def test_prepare_frame_logs_loaded_and_duplicate_counts(spark, caplog):
    lines_df = make_df(
        spark, [*SAMPLE_LINES, SAMPLE_LINES[0] | {"row_id": 2}, line(8)]
    ).drop("year")
    with caplog.at_level(logging.INFO, logger="tillstar"):
        exploration.prepare_frame(lines_df)
    assert "8 lines loaded, 1 duplicates removed, final shape 7 x 23" in caplog.text


def test_explore_writes_consistent_sections_for_dirty_data(spark, tmp_path):
    report = exploration.explore(
        make_df(spark, make_dirty_lines(seed=31, count=600)).drop("year"), str(tmp_path)
    )
    sections = {
        path.name: spark.read.parquet(str(path)).toPandas()
        for path in tmp_path.glob("*/*")
    }
    assert set(sections) == set(report)
    assert not [name for name, section in sections.items() if section.empty]

    non_null_counts = sections["column_profile"].set_index("column_name").non_null_count
    [line_count] = sections["duplicates"].row_count
    assert dict(sections["missing_values"].set_index("column_name").null_count) == dict(
        (line_count - non_null_counts)[non_null_counts < line_count]
    )
    assert dict(sections["histograms"].groupby("metric").line_count.sum()) == dict(
        non_null_counts[["sales", "profit"]]
    )
    assert (
        sections["sales_profit_grid"].line_count.sum()
        == sections["discount_profit_grid"].line_count.sum()
        == line_count
    )
    category_sales = sections["category"].query("metric == 'Sales'").amount.sum()
    assert (
        category_sales
        == sections["sub_category"].total_sales.sum()
        == sections["state"].total_sales.sum()
    )


def test_findings_have_expected_subjects_and_metrics(spark, shop, tmp_path):
    executive.write_findings(shop, str(tmp_path))
    findings_df = spark.read.parquet(storage.current_version_path(spark, str(tmp_path)))
    metrics = {
        row[:3]: row[3]
        for row in values(findings_df, "finding_no", "subject", "figure", "value")
    }
    expected = {
        (1, "Discounts above 20%", "deep_discount_margin"): -1085 / 5400,
        (2, "Home Living", "profit_margin"): -0.2,
        (3, "Gadgets", "total_profit"): 200,
        (4, "Tables", "total_profit"): -1080,
        (5, "2022", "sales_share"): 1,
        (6, "South", "total_sales"): 5000,
        (7, "North", "total_profit"): -60,
        (8, "Tracked", "order_share"): 0.8,
        (9, "Trade", "average_order_value"): 300,
        (10, "all", "median_quantity"): 2.5,
    }
    assert {key: metrics[key] for key in expected} == pytest.approx(expected)
    assert "Gadgets earns the most: 200, at a margin of 25.0%." in values(
        findings_df, "headline"
    )


def test_findings_from_shared_aggregates_match_standalone_reports(spark, odd_dir):
    findings_df = executive_findings(spark, odd_dir)

    def get_metric(finding_no, metric):
        return dict(
            values(
                findings_df.where(f"finding_no = {finding_no} AND figure = '{metric}'"),
                "subject",
                "value",
            )
        )

    holiday_sales = values(
        insights.seasonality(spark, odd_dir).where("period_name = 'NovDec'"),
        "order_year",
        "total_sales",
    )
    assert get_metric(5, "total_sales") == {
        str(year): float(sales) for year, sales in holiday_sales
    }
    assert get_metric(10, "line_count") == dict(
        values(insights.quantity_profile(spark, odd_dir), "band", "line_count")
    )
    least_profitable_states = values(
        reporting.state_summary(spark, odd_dir), "total_profit", "state"
    )[:2]
    assert get_metric(7, "total_profit") == {
        state: float(profit) for profit, state in least_profitable_states
    }


def test_generates_all_ten_findings_for_edge_case_tables(spark, odd_dir):
    findings = executive_findings(spark, odd_dir).toPandas()
    assert set(findings.finding_no) == set(range(1, 11))
    assert findings.headline.notna().all()
    assert not findings.duplicated(["finding_no", "subject", "figure"]).any()

"""Tests for fallback between order line sources."""

import pytest

from tests.building import (
    SAMPLE_LINES,
    make_df,
    line,
    build_star,
    build_workbook,
    write_csv,
)
from tests.comparing import (
    assert_df_rows_equal,
    assert_same_rows,
    connect_duckdb,
    rows_moved,
    values,
)
from tests.odd_tables import make_workbook_lines
from tillstar.operators.duplicates import keep_first
from tillstar.plans import exploration
from tillstar.plans.exploration import product_summary
from tillstar.queries.intake import source_fallback
from tillstar.queries.sql_parts import PARSED_LINES, STAR_JOIN
from tillstar.sinks.export import export_report
from tillstar.sources.csv_files import CsvLayout
from tillstar.sources.fallback import (
    Source,
    csv_source,
    database_source,
    open_first_available,
    star_source,
    workbook_source,
)


def test_csv_export_round_trips_and_rejected_lines_are_logged(spark, tmp_path, caplog):
    lamp = {"product_id": "P-9", "product_name": 'Lamp,\n12" '}
    lines = [
        *SAMPLE_LINES,
        line(8, **lamp, ship_date="2023-02-28"),
        line(9, **lamp, order_id="O-8"),
        line(10, **lamp),
    ]
    export_report(build_star(spark, lines), str(tmp_path))
    _, parsed_df = open_first_available(
        [csv_source(spark, str(tmp_path), CsvLayout(by_header=True, line_breaks=True))]
    )
    assert_df_rows_equal(parsed_df, lines)
    assert ("Home Living", lamp["product_name"], 3, 1, 200, 20, 1.5) in product_summary(
        parsed_df
    ).collect()
    assert not caplog.text

    assert_df_rows_equal(
        open_first_available([csv_source(spark, str(tmp_path))])[1], SAMPLE_LINES
    )
    assert "6 lines or files cannot be read" in caplog.text


def test_summary_ranks_only_duplicates_when_under_broadcast_threshold(
    spark, configure, monkeypatch
):
    duplicates = [line(1, ship_mode="B", profit=1), line(1, ship_mode="A", profit=2)]
    duplicates += [line(2, order_id=None, profit=4), line(3, order_id=None, profit=8)]
    lines_df = make_df(
        spark, [*duplicates, *(line(row_id, profit=0) for row_id in range(4, 100))]
    )
    ranked_counts = []
    monkeypatch.setattr(
        exploration,
        "keep_first",
        lambda df: ranked_counts.append(df.count()) or keep_first(df),
    )
    for threshold in ("1m", "-1"):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        assert values(
            product_summary(lines_df),
            "lines_read",
            "duplicates_removed",
            "total_profit",
        ) == [(100, 2, 6)]
    assert ranked_counts == [4, 100]


def test_multiline_csv_summary_avoids_redundant_scans(spark, tmp_path):
    lines = [
        line(0, product_name="Lamp,\nred"),
        line(1, order_id="O-0"),
        *map(line, range(2, 1000)),
    ]
    source = csv_source(
        spark,
        write_csv(tmp_path / "sales.csv", lines),
        CsvLayout(by_header=True, line_breaks=True),
    )
    with rows_moved(spark) as parse_metrics:
        _, parsed_df = open_first_available([source])
    with rows_moved(spark) as summary_metrics:
        assert values(
            product_summary(parsed_df), "lines_read", "duplicates_removed"
        ) == [(1, 0), (999, 1)]
    # One file scan, then three scans of the materialized copy: to number lines, find multiline fragments and parse.
    assert parse_metrics["read"] // len(lines) == 4
    assert summary_metrics["read"] // len(lines) == 3


def test_multiline_csv_handles_header_edge_cases(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "40"})
    # The malformed files are synthetic test data.
    files = {
        "long_header": '"A\nnote",Row ID\nx,1\n"y\nz",1\n,\n',
        "header_across_splits": '"' + "note\n" * 20 + '",Row ID\nx,2\n',
        "dos": '\ufeffRow ID,City\r\n3,"a\r\nb",extra\r\n\r\n4,\r\n',
        "header_only": "Row ID\n",
        "empty": "",
        "blank_header": "\nRow ID\n5\n",
        "stray_quote": 'Row ID,"City\n6,Brook\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    _, lines_df = open_first_available(
        [csv_source(spark, str(tmp_path), CsvLayout(by_header=True, line_breaks=True))]
    )
    assert values(lines_df, "row_id") == [1, 1, 2, 4, None]


@pytest.mark.parametrize("threshold", ["1m", "-1"])
def test_summary_counts_null_names_exact_duplicates_and_duplicate_only_products(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    lines = [
        line(1, product_name=""),
        line(1, product_name=""),
        line(2, order_id="O-1", product_name="Renamed"),
    ]
    lines += [
        line(None, product_name=None, sales=None),
        line(3, product_name=None, customer_id=None),
    ]
    summary = values(
        product_summary(make_df(spark, lines)),
        "product_name",
        "duplicates_removed",
        "total_sales",
    )
    assert summary == [("", 1, 100), ("Renamed", 1, 0), (None, 0, 100)]
    assert product_summary(make_df(spark, [])).isEmpty()


def test_fallback_propagates_errors_other_than_source_unavailable(shop):
    with pytest.raises(ZeroDivisionError):
        open_first_available([Source("faulty", lambda: 1 / 0), star_source(shop)])


def test_source_fallback_summarizes_each_source(spark, odd_dir):
    summary_sql = (
        "SELECT count(*), sum(sales), sum(profit), min(order_date), max(order_date)"
    )
    with connect_duckdb(odd_dir) as connection:
        [star_summary] = connection.sql(f"{summary_sql} FROM {STAR_JOIN}").fetchall()
        [csv_summary] = connection.sql(
            f"WITH {PARSED_LINES} {summary_sql} FROM accepted"
        ).fetchall()
    rows = [row for lines in make_workbook_lines().values() for row in lines]
    sales, profit, dates = (
        [row[c] for row in rows if row[c] is not None]
        for c in ("sales", "profit", "order_date")
    )
    expected = [
        ("all_available", "star", *star_summary),
        ("star_missing", "csv", *csv_summary),
        (
            "star_and_csv_missing",
            "workbook",
            len(rows),
            sum(sales),
            sum(profit),
            min(dates),
            max(dates),
        ),
    ]
    assert_same_rows(source_fallback(spark, odd_dir).collect(), expected)

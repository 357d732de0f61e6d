"""End-to-end CLI tests, from CSV exports to reports."""

import logging

import pytest

from tests.building import (
    SAMPLE_LINES,
    add_parquet_file,
    make_feed_record,
    make_df,
    line,
    write_csv,
)
from tests.comparing import values
from tillstar.cli import main
from tillstar.schema import FACT, FEED


@pytest.fixture
def run(spark, capsys):
    """Yield a function that runs a CLI command and returns its exit code and combined stdout and stderr."""

    def run_command(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    yield run_command
    logging.getLogger("tillstar").setLevel(logging.NOTSET)


def test_warehouse_setup_query_and_refresh(spark, run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    exit_code, output = run(
        "setup",
        warehouse_dir,
        write_csv(tmp_path / "first" / "sales.csv", SAMPLE_LINES),
    )
    assert exit_code == 0 and "|Home Living |5400.0000" in output

    measure_args = "--show total_sales --by region --where segment Household Trade --where order_year 2022".split()
    run("measures", warehouse_dir, *measure_args, "--output", tmp_path / "visual")
    result_df = spark.read.parquet(str(tmp_path / "visual"))
    assert values(result_df, "region", "total_sales") == [
        ("Coast", 600),
        ("Lakes", 600),
    ]

    second_export = write_csv(
        tmp_path / "second" / "sales.csv", [line(8), line(9, quantity=0)]
    )
    assert "2 lines staged" in run("stage", warehouse_dir, second_export)[1]
    assert "|range            |1 " in run("check", warehouse_dir)[1]
    exit_code, output = run("refresh", warehouse_dir, "--strict")
    assert exit_code == 1 and "range (1)" in output
    assert "|6 " in run("sql", warehouse_dir, "SELECT count(*) FROM fact_sales")[1]
    exit_code, output = run("sql", warehouse_dir, "SELECT colour FROM fact_sales")
    assert exit_code == 1 and "`colour` cannot be resolved" in output
    assert run("refresh", warehouse_dir)[0] == 0
    assert "|1 " in run("sql", warehouse_dir, "SELECT count(*) FROM fact_sales")[1]


def test_empty_tables_are_created_only_on_request(run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    exit_code, output = run("create-tables", warehouse_dir)
    assert exit_code == 0 and "decimal(12,4)" in output
    assert "|0 " in run("sql", warehouse_dir, "SELECT count(*) FROM fact_sales")[1]
    exit_code, output = run("refresh", warehouse_dir)
    assert exit_code == 1 and "no line remains" in output
    assert run("refresh", warehouse_dir, "--allow-empty")[0] == 0

    (tmp_path / "notes").write_text('Product Name,Row ID\n"two\nlines",1\n')
    assert (
        "1 lines staged"
        in run(
            "stage", warehouse_dir, tmp_path / "notes", "--by-header", "--line-breaks"
        )[1]
    )


def test_stream_bootstraps_from_warehouse(spark, run, warehouse, tmp_path):
    warehouse.replace(FACT, make_df(spark, [line(1), line(2)]))
    feed = add_parquet_file(
        tmp_path / "feed",
        FEED,
        [
            make_feed_record(1, "2025-01-01", 2, sales=7),
            make_feed_record(2, "2025-01-01", 3),
        ],
    )
    run(
        "stream",
        "fact",
        warehouse.root,
        feed,
        tmp_path / "live",
        "--output",
        tmp_path / "result",
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "row_id", "sales") == [
        (1, 100),
        (2, 7),
        (3, 100),
    ]


def test_missing_input_is_reported_without_traceback(run, tmp_path):
    exit_code, output = run(
        "explore",
        tmp_path / "warehouse",
        tmp_path / "study",
        "--csv",
        tmp_path / "exports",
    )
    assert (
        exit_code == 1
        and "no source of order lines is available" in output
        and "Traceback" not in output
    )


def test_predefined_query_runs_by_name(run, sample_dir):
    exit_code, output = run("query", "kpi_cards", sample_dir)
    assert exit_code == 0 and "average_order_value" in output

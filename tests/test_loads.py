"""Tests for star schema loads: loaded and rejected rows, pausing and resuming, and failure handling."""

import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.building import (
    make_df,
    line,
    make_sheet_rows,
    build_workbook,
    write_csv,
    write_tables,
)
from tests.comparing import (
    assert_df_rows_equal,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows_moved,
    values,
)
from tests.odd_tables import make_dirty_lines, make_workbook_lines
from tillstar import storage
from tillstar.errors import (
    DataValidationError,
    InvalidRequestError,
    LoadFailedError,
    LoadPausedError,
    SourceUnavailableError,
    TillstarError,
)
from tillstar.operators.checks import foreign_key_violations
from tillstar.plans import loads, staging
from tillstar.plans.loads import REJECTED_LINES
from tillstar.queries.loading import workbooks_to_star
from tillstar.queries.reporting import LOAD_VERIFICATION_SQL
from tillstar.queries.sql_parts import FACT_LIST, latest_rows, load_stage_ctes
from tillstar.schema import (
    CUSTOMERS,
    FACT,
    LOCATIONS,
    PRODUCTS,
    STAGING,
    STAR_TABLES,
    WORKBOOK_FILES,
)
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.workbooks import WORKBOOK_QUARANTINE


def assert_same_tables(actual, expected):
    for table in (*STAR_TABLES, REJECTED_LINES):
        assert_same_rows(actual.table(table).collect(), expected.table(table).collect())


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_build_loads_valid_lines_and_quarantines_invalid_lines(spark, warehouse):
    valid = [
        line(1),
        line(1),
        line(2, customer_name="Ada Stone"),
        line(3, order_id="O-2"),
        line(8),
    ]
    rejected = [
        line(4, city=None),
        line(5, order_id="O" * 51),
        line(7),
        line(7, quantity=2),
        line(8, discount=1.01),
    ]
    loads.build_star(warehouse, make_df(spark, [line(99, customer_id="C-gone")]))
    star = loads.build_star(
        warehouse,
        make_df(spark, [*valid, *rejected, line(9, segment="Trade", quantity=0)]),
    )
    assert values(star.fact, "row_id") == [1, 2, 8]
    assert_df_rows_equal(warehouse.table(CUSTOMERS), [line(8)])
    assert values(warehouse.table(REJECTED_LINES), "row_id", "reason") == [
        (4, "required:city"),
        (5, "width:order_id"),
        (7, "shared_row_id"),
        (7, "shared_row_id"),
        (8, "range:discount"),
        (9, "range:quantity"),
    ]


def test_load_joins_on_row_id_once(spark, warehouse, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans, original_writer = [], storage.writer
    monkeypatch.setattr(
        storage,
        "writer",
        lambda df: plans.append(get_physical_plan(df)) or original_writer(df),
    )
    star = loads.refresh_star(
        warehouse, make_df(spark, [line(1), line(2), line(2, quantity=3)])
    )
    assert values(star.fact, "row_id") == [1]
    assert len(re.findall(r"Join \[row_id", "".join(plans))) == 1


def test_fact_table_is_written_in_balanced_date_ranges_in_one_scan(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    dates = (
        "2023-11-24" if n % 3 == 0 else f"2023-{n % 11 + 1:02}-{n % 28 + 1:02}"
        for n in range(4000)
    )
    lines = [line(row_id, order_date=date) for row_id, date in enumerate(dates)]
    warehouse = Warehouse(spark, str(tmp_path / "100% of sales"))
    extract = make_df(spark, lines)

    def count_rows_read_through(step):
        with rows_moved(spark) as metrics, pytest.raises(LoadPausedError):
            loads.refresh_star(warehouse, extract, load_id="night", stop_after=step)
        return metrics["read"]

    count_rows_read_through("dimensions")
    resume_overhead = count_rows_read_through("dimensions")
    assert count_rows_read_through("fact") - resume_overhead < 1.25 * len(lines)

    fact_df = loads.refresh_star(warehouse, extract, load_id="night").fact
    assert_df_rows_equal(fact_df.select(FACT.columns), lines)
    file_stats_df = fact_df.groupBy(F.input_file_name()).agg(
        F.min("order_date"), F.max("order_date"), F.count("*")
    )
    date_ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert all(
        prev_max <= next_min
        for (_, prev_max, _), (next_min, _, _) in pairwise(date_ranges)
    )
    assert max(row_count for _, _, row_count in date_ranges) < 0.2 * len(lines)


EDGE_CASE_EXTRACTS = {
    "dirty": make_dirty_lines(seed=4, count=400),
    "few": [
        line(None),
        line(1),
        line(1),
        line(2),
        line(2, profit=0),
        line(3, order_date="1969-12-31"),
    ],
    "all rejected": [line(row_id, order_date=None) for row_id in range(40)],
    "empty": [],
}


@pytest.mark.parametrize("name", EDGE_CASE_EXTRACTS)
def test_multi_file_fact_table_matches_reference_sql_on_edge_cases(
    spark, warehouse, tmp_path, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    star = loads.build_star(
        warehouse, make_df(spark, EDGE_CASE_EXTRACTS[name]), allow_empty=True
    )
    sql = f"WITH {load_stage_ctes()} SELECT {FACT_LIST} FROM loaded"
    assert_matches_sql(
        star.fact.select(FACT.columns),
        sql,
        write_tables(tmp_path, {STAGING: EDGE_CASE_EXTRACTS[name]}),
    )


def test_refresh_upserts_dimensions_and_replaces_fact_table(spark, warehouse):
    loads.refresh_star(warehouse, make_df(spark, [line(1), line(2, customer_id="C-2")]))
    previous_star = warehouse.star()
    for _ in range(2):
        loads.refresh_star(
            warehouse, make_df(spark, [line(3, customer_id="C-2", segment="Trade")])
        )
        assert values(warehouse.table(CUSTOMERS), "customer_id", "segment") == [
            ("C-1", "Household"),
            ("C-2", "Trade"),
        ]
        assert values(warehouse.table(FACT), "row_id") == [3]
    assert values(previous_star.lines(), "row_id", "segment") == [
        (1, "Household"),
        (2, "Household"),
    ]


@pytest.fixture(scope="module")
def extract(spark):
    return make_df(spark, make_dirty_lines(seed=21, count=400))


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory, odd_dir, extract):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("uninterrupted")))
    warehouse.adopt(odd_dir)
    loads.refresh_star(warehouse, extract)
    return warehouse


def test_paused_load_is_unpublished_and_resumable(
    warehouse, tmp_path, odd_dir, extract, uninterrupted
):
    warehouse.adopt(odd_dir)
    locations_before = warehouse.locations()
    input_mtimes = get_file_mtimes(odd_dir)
    for step in ("validate", "dimensions", "fact"):
        output_mtimes = get_file_mtimes(tmp_path)
        with pytest.raises(LoadPausedError, match=f"after step '{step}'"):
            loads.refresh_star(warehouse, extract, load_id="night", stop_after=step)
        assert warehouse.locations() == locations_before
        assert output_mtimes.items() < get_file_mtimes(tmp_path).items()

    loads.refresh_star(warehouse, extract, load_id="night")
    assert_same_tables(warehouse, uninterrupted)
    assert foreign_key_violations(warehouse.star()).isEmpty()

    output_mtimes = get_file_mtimes(tmp_path)
    loads.refresh_star(warehouse, extract, load_id="night")
    assert (
        get_file_mtimes(tmp_path) == output_mtimes
        and get_file_mtimes(odd_dir) == input_mtimes
    )


def test_resume_rewrites_partially_written_table(
    warehouse, tmp_path, odd_dir, extract, uninterrupted
):
    warehouse.adopt(odd_dir)
    with pytest.raises(LoadPausedError):
        loads.refresh_star(warehouse, extract, load_id="night", stop_after="fact")
    [success_marker] = tmp_path.rglob(f"{FACT.name}/*/_SUCCESS")
    success_marker.unlink()
    loads.refresh_star(warehouse, extract, load_id="night")
    assert_same_tables(warehouse, uninterrupted)


def test_load_succeeds_after_task_retries(warehouse, odd_dir, extract, uninterrupted):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on the way")

    warehouse.adopt(odd_dir)
    loads.refresh_star(
        warehouse, extract.coalesce(2).mapInArrow(fail_first_attempt, extract.schema)
    )
    assert_same_tables(warehouse, uninterrupted)


def test_failed_load_reports_step_and_publishes_nothing(warehouse, extract):
    failing_df = extract.withColumn(
        "profit", F.raise_error("unreadable block").cast("decimal(12,4)")
    )
    with pytest.raises(LoadFailedError, match="failed in step 'validate'"):
        loads.build_star(warehouse, failing_df)
    assert warehouse.locations() == {}


def test_publish_fails_on_concurrent_write_conflict(spark, warehouse):
    stale_load = warehouse.begin()
    stale_load.store(STAGING, lambda: make_df(spark, [line(1)]))
    warehouse.replace(STAGING, make_df(spark, [line(2)]))
    with pytest.raises(TillstarError, match="another load was published"):
        stale_load.publish()
    assert values(warehouse.table(STAGING), "row_id") == [2]


def test_warehouse_can_be_moved_and_old_manifests_deleted(spark, warehouse, tmp_path):
    for row_id in (1, 2):
        warehouse.replace(STAGING, make_df(spark, [line(row_id)]))
    new_root = (tmp_path / "warehouse").rename(tmp_path / "moved")
    min(new_root.glob("published/*.json")).unlink()
    moved_warehouse = Warehouse(spark, str(new_root))
    assert values(moved_warehouse.table(STAGING), "row_id") == [2]
    moved_warehouse.replace(STAGING, make_df(spark, [line(3)]))
    assert values(moved_warehouse.table(STAGING), "row_id") == [3]


def test_path_traversal_in_load_id_is_rejected(warehouse):
    with pytest.raises(InvalidRequestError):
        warehouse.begin("../elsewhere")


def test_strict_load_is_atomic(spark, warehouse, tmp_path):
    invalid_lines = [
        line(1, sales=-1),
        line(2, postal_code=None),
        line(3, postal_code=None, city="Brook"),
    ]
    with pytest.raises(
        loads.ConstraintViolation, match=r"range \(1\), location_conflict \(1\)"
    ):
        loads.load_strictly(warehouse, make_df(spark, invalid_lines))
    assert get_file_mtimes(tmp_path) == {}

    report_df = loads.load_strictly(
        warehouse, make_df(spark, [line(1), line(2, product_name="Renamed")])
    )
    assert set(values(report_df, "violations", "load_allowed")) == {(0, True)}
    assert values(warehouse.star().lines(), "row_id", "product_name") == [
        (1, "Renamed"),
        (2, "Renamed"),
    ]


@pytest.mark.parametrize(
    ("dimension", "change"),
    [(CUSTOMERS, {"segment": "Trade"}), (LOCATIONS, {"city": "Brook"})],
)
def test_strict_upsert_rejects_conflicts(spark, warehouse, dimension, change):
    loads.upsert_dimension(warehouse, make_df(spark, [line(1)]), dimension, strict=True)
    conflicting_df = make_df(spark, [line(1), line(2, **change)])
    with pytest.raises(DataValidationError, match=dimension.key):
        loads.upsert_dimension(warehouse, conflicting_df, dimension, strict=True)
    for outcome in ("updated", "unchanged"):
        assert values(
            loads.upsert_dimension(warehouse, conflicting_df, dimension), "outcome"
        ) == [outcome]
        assert_df_rows_equal(warehouse.table(dimension), [line(2, **change)])


def test_deduplicate_staging_stores_retained_and_removed_lines(spark, warehouse):
    warehouse.replace(STAGING, make_df(spark, [line(1), line(2, order_id="O-1")]))
    deduplicated_df, removed_df = staging.deduplicate_staging(warehouse)
    assert_df_rows_equal(deduplicated_df, [line(1)])
    assert values(removed_df, "row_id", "kept_row_id") == [(2, 1)]
    assert staging.deduplicate_staging(warehouse)[1].isEmpty()


def test_setup_registers_typed_tables_in_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"), database="set_up")
    staging.create_tables(warehouse)
    for table in (STAGING, *STAR_TABLES):
        table_df = spark.table(f"set_up.{table.name}").drop("order_year")
        assert table_df.isEmpty() and table_df.schema == table.schema

    csv_path = write_csv(
        tmp_path / "exports" / "sales.csv",
        [line(1, category=" home LIVING"), line(2), "cut,short"],
    )
    assert loads.set_up_from_csv(warehouse, csv_path).collect() == [
        ("Home Living", 200, 20, 10.0, 2)
    ]
    for name in ("staging_sales", "fact_sales", "fact_sales_by_customer"):
        assert values(spark.table(f"set_up.{name}"), "row_id") == [1, 2]

    loads.refresh_star(warehouse, make_df(spark, [line(3)]))
    for name in ("fact_sales", "fact_sales_by_customer"):
        assert values(spark.table(f"set_up.{name}"), "row_id") == [3]


def test_reset_truncates_only_staging_and_star_tables(spark, warehouse):
    assert set(
        values(staging.reset_tables(warehouse), "rows_before", "rows_after")
    ) == {(0, 0)}
    loads.refresh_star(
        warehouse, make_df(spark, [line(1), line(2), line(3, quantity=0)])
    )
    report_rows = staging.reset_tables(warehouse).collect()
    assert (
        len(report_rows) == 46
        and ("fact_sales", "discount", 11, "decimal(5,2)", 2, 0) in report_rows
    )
    assert values(warehouse.table(REJECTED_LINES), "row_id") == [3]


def test_fact_table_publish_is_atomic_for_catalog_readers(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path), database="always_there")
    warehouse.replace(FACT, make_df(spark, [line(1)]))
    snapshots, original_sql = [], spark.sql

    def execute_and_snapshot(statement):
        result = original_sql(statement)
        snapshots.append(values(spark.table("always_there.fact_sales"), "row_id"))
        return result

    monkeypatch.setattr(spark, "sql", execute_and_snapshot)
    for row_id in (2, 3):
        warehouse.replace(FACT, make_df(spark, [line(row_id)]))
    assert snapshots == sorted(snapshots) and set(map(tuple, snapshots)) == {
        (1,),
        (2,),
        (3,),
    }
    assert values(
        original_sql("SHOW TABLES IN always_there LIKE 'fact_sales__*'"), "tableName"
    ) == [
        "fact_sales__2",
        "fact_sales__3",
    ]


def test_managed_table_is_never_dropped(spark, tmp_path):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable(f"occupied.{STAGING.name}")
    with pytest.raises(InvalidRequestError, match="would delete its data"):
        Warehouse(spark, str(tmp_path), database="occupied").replace(
            STAGING, make_df(spark, [line(1)])
        )
    assert spark.table(f"occupied.{STAGING.name}").count() == 3


def test_workbook_load_fails_without_input_and_quarantines_invalid_files(
    warehouse, tmp_path
):
    workbook_dir = tmp_path / "books"
    with pytest.raises(SourceUnavailableError):
        loads.load_workbooks(warehouse, str(workbook_dir))
    workbook_dir.mkdir()
    (workbook_dir / "good.xlsx").write_bytes(
        build_workbook({"Data": make_sheet_rows([line(1), line(2, quantity=0)])})
    )
    (workbook_dir / "bad.xlsx").write_bytes(b"no workbook")
    assert loads.load_workbooks(warehouse, str(workbook_dir)).collect() == [
        ("Home Living", 1, 100, 10, 10.0)
    ]
    with pytest.raises(DataValidationError, match="no line remains"):
        loads.load_workbooks(warehouse, str(workbook_dir), sheet="Dtaa")
    assert values(warehouse.table(STAGING), "row_id") == [1, 2]
    assert values(warehouse.table(WORKBOOK_QUARANTINE), "reason") == ["unreadable"]
    assert values(warehouse.table(REJECTED_LINES), "reason") == ["range:quantity"]


# The invalid workbooks are synthetic test data.
UNLOADABLE_WORKBOOKS = {
    "header only": build_workbook({"Data": make_sheet_rows([])}),
    "no_data_sheet": build_workbook({"Other": make_sheet_rows([line(2)])}),
    "unreadable": b"no workbook",
    "bad_value": build_workbook({"Data": make_sheet_rows([line(2, quantity="many")])}),
}


def make_workbook_files_df(spark, workbooks):
    return make_df(
        spark,
        [
            {"file_name": name, "content": content}
            for name, content in workbooks.items()
        ],
        WORKBOOK_FILES,
    )


def test_empty_load_requires_allow_empty(spark, warehouse):
    loads.refresh_star(warehouse, make_df(spark, [line(1)]))
    locations_before = warehouse.locations()
    with pytest.raises(DataValidationError, match="no line remains"):
        loads.refresh_star(warehouse, make_df(spark, [line(2, quantity=0)]))
    with pytest.raises(DataValidationError, match="no line remains"):
        loads.load_workbooks(
            warehouse, make_workbook_files_df(spark, UNLOADABLE_WORKBOOKS)
        )
    assert warehouse.locations() == locations_before
    assert (
        loads.load_workbooks(
            warehouse,
            make_workbook_files_df(spark, UNLOADABLE_WORKBOOKS),
            allow_empty=True,
        ).collect()
        == []
    )
    assert values(warehouse.table(WORKBOOK_QUARANTINE), "reason") == [
        "bad_value",
        "no_data_sheet",
        "unreadable",
    ]
    assert (warehouse.table(FACT).count(), warehouse.table(CUSTOMERS).count()) == (0, 1)


def test_strict_workbook_load_reports_invalid_files_and_leaves_warehouse_unchanged(
    spark, warehouse
):
    valid_workbooks = {
        "good": build_workbook(
            {"Data": make_sheet_rows([line(1), line(5, quantity=0)])}
        )
    }
    loads.load_workbooks(
        warehouse, make_workbook_files_df(spark, valid_workbooks), strict=True
    )
    locations_before = warehouse.locations()
    with pytest.raises(
        loads.InvalidWorkbooks,
        match=r"bad_value \(bad_value\), no_data_sheet .*unreadable",
    ) as exc_info:
        loads.load_workbooks(
            warehouse,
            make_workbook_files_df(spark, valid_workbooks | UNLOADABLE_WORKBOOKS),
            strict=True,
        )
    assert values(exc_info.value.report, "file_name") == [
        "bad_value",
        "no_data_sheet",
        "unreadable",
    ]
    assert warehouse.locations() == locations_before and values(
        warehouse.table(FACT), "row_id"
    ) == [1]


def test_workbook_load_matches_reference_sql(spark, odd_dir, tmp_path):
    lines = [row for rows in make_workbook_lines().values() for row in rows]
    star_ctes = f"fact_sales AS (SELECT {FACT_LIST} FROM loaded), dim_products AS {latest_rows(PRODUCTS, 'loaded')}"
    sql = f"WITH {load_stage_ctes()}, {star_ctes} {LOAD_VERIFICATION_SQL}"
    assert_matches_sql(
        workbooks_to_star(spark, odd_dir), sql, write_tables(tmp_path, {STAGING: lines})
    )

"""Tests for workbook ingestion. The corrupt files and malformed cells are synthetic."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.building import (
    CSV_HEADER,
    HEADER_ROW,
    make_df,
    line,
    make_sheet_rows,
    build_workbook,
    write_tables,
)
from tests.comparing import assert_df_rows_equal, assert_same_rows, values
from tests.odd_tables import make_workbook_lines
from tillstar.errors import SourceUnavailableError
from tillstar.queries import intake
from tillstar.schema import CSV_LINES, WORKBOOK_FILES
from tillstar.sources.workbooks import (
    get_valid_rows,
    build_ingestion_audit,
    validate_rows,
    parse_workbooks,
    read_workbook_files,
)
from tillstar.sources.xlsx import open_sheet


def make_file_rows(**contents):
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def run_parse_workbooks(spark, sheet="Data", **contents):
    return parse_workbooks(
        make_df(spark, make_file_rows(**contents), WORKBOOK_FILES), sheet
    )


def test_edge_case_lines_round_trip(spark, odd_dir):
    expected = [
        {"file_name": name, "sheet_row": row_num, **row}
        for name, lines in make_workbook_lines().items()
        for row_num, row in enumerate(lines, start=2)
    ]
    assert_df_rows_equal(intake.read_workbooks(spark, odd_dir), expected)


def test_audit_counts_match_ingested_rows(spark, sample_dir):
    audit_df = intake.workbook_intake_audit(spark, sample_dir).filter(
        "data_rows > bad_rows"
    )
    row_counts = (
        intake.read_workbooks(spark, sample_dir).groupBy("file_name").count().collect()
    )
    assert row_counts
    assert_same_rows(
        row_counts, audit_df.selectExpr("file_name", "data_rows - bad_rows").collect()
    )


def test_parsing_is_independent_of_column_order_sheet_order_and_string_storage(spark):
    lines = [line(1, city=" padded "), line(2, product_name="<a> & b")]
    reordered = [
        [extra, *reversed(row)]
        for extra, row in zip(["Remark", "x", "y"], make_sheet_rows(lines))
    ]
    reordered[0] = [f" {header.upper()}" for header in reordered[0]]
    workbooks = {
        "plain": build_workbook({"Orders": make_sheet_rows(lines)}),
        "other": build_workbook(
            {"Data": make_sheet_rows([line(9)]), "Orders": reordered}, inline=True
        ),
    }
    assert_df_rows_equal(
        get_valid_rows(run_parse_workbooks(spark, sheet="Orders", **workbooks)).drop(
            "file_name", "sheet_row"
        ),
        lines * 2,
    )


def test_parses_numeric_and_text_cells(spark):
    header = ["Order Date", "Sales", "Postal Code"]
    inexact_sales = Decimal("42.783999999999999")
    workbooks = {
        "usual": build_workbook(
            {
                "Data": [
                    header,
                    [45717, inexact_sales, "05401"],
                    [],
                    ["3/1/2025", " 42.784", 5401.0],
                ]
            }
        ),
        "from_1904": build_workbook(
            {"Data": [header, [44255.75, 4.2784e1, 5401]]}, from_1904=True
        ),
    }
    rows = values(
        get_valid_rows(run_parse_workbooks(spark, **workbooks)),
        "sheet_row",
        "order_date",
        "sales",
        "postal_code",
        "city",
    )
    assert rows == [
        (row_num, dt.date(2025, 3, 1), Decimal("42.784"), 5401, None)
        for row_num in (2, 2, 4)
    ]


def test_invalid_files_and_rows_are_rejected_with_reason(spark):
    rows = [
        ["Quantity", "Ship Date", None, "Remark"],
        [1],
        [2.5],
        [1, 1e9],
        [1, "45717"],
        [None, None, None, "only"],
    ]
    result = run_parse_workbooks(
        spark,
        rows=build_workbook({"Data": rows}),
        header_only=build_workbook({"Data": [HEADER_ROW]}),
        clash=build_workbook({"Data": [["Sub-Category", "sub category"], ["a", "b"]]}),
        lower_case=build_workbook({"data": [HEADER_ROW]}),
        cut=build_workbook({"Data": rows})[:-40],
        broken_xml=build_workbook(
            {"Data": '<row r="1"/><row r="2"><c><v>1</v></c></row><row>'}
        ),
        empty=b"",
    )
    file_errors = {"clash": "header_clash", "lower_case": "no_data_sheet"}
    file_errors |= dict.fromkeys(["cut", "broken_xml", "empty"], "unreadable")
    valid_files = [("rows", "ok", 3, 5, 3), ("header_only", "ok", 22, 0, 0)]
    assert_same_rows(
        build_ingestion_audit(result).collect(),
        valid_files + [(*entry, None, None, None) for entry in file_errors.items()],
    )
    bad_rows = [
        ("rows", n, "bad_value", name)
        for n, name in [(3, "quantity"), (4, "ship_date"), (5, "ship_date")]
    ]
    bad_files = [(name, None, reason, None) for name, reason in file_errors.items()]
    rejected_df = (
        validate_rows(result)
        .select("file_name", "sheet_row", "reason", "column_name")
        .dropna(subset="reason")
    )
    assert_same_rows(rejected_df.collect(), bad_rows + bad_files)


def test_parses_uncommon_cell_types():
    cells = (
        '<c t="inlineStr"><is><r><rPr/><t>two </t></r><r><t>runs_x000D_</t></r><rPh><t>hint</t></rPh></is></c>'
        '<c t="b"><v>1</v></c><c s="1"/><c t="d"><v>2025-03-01T00:00:00</v></c>'
        '<c r="AB1"><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>text</v></c>'
    )
    rows = list(
        open_sheet(build_workbook({"Data": f"<row>{cells}</row><row/>"}), "Data").rows
    )
    assert rows == [
        (1, {0: "two runs\r", 1: "TRUE", 3: "2025-03-01", 27: "2", 28: "text"}, {27})
    ]


def test_reads_all_rows_of_large_sheet(spark):
    rows = [
        ["Row ID", "Order ID"],
        *([row_id, f"O-{row_id}"] for row_id in range(25_000)),
    ]
    valid_df = get_valid_rows(
        run_parse_workbooks(spark, long=build_workbook({"Data": rows}))
    )
    assert values(valid_df, "row_id", "order_id") == [tuple(row) for row in rows[1:]]


def test_directory_without_workbooks_raises_source_unavailable(spark, tmp_path):
    with pytest.raises(SourceUnavailableError, match="holds no workbooks"):
        read_workbook_files(spark, str(tmp_path))


def test_normalize_headers_reports_csv_and_workbook_headers(spark, tmp_path):
    header_lines = {
        "a.csv": '\ufeff"Row ID",, Remark ',
        "unclosed.csv": '"' + CSV_HEADER,
        "empty.csv": "",
    }
    tables = {
        CSV_LINES: [
            {"file_name": name, "line_no": 1, "line_text": text}
            for name, text in header_lines.items()
        ],
        WORKBOOK_FILES: make_file_rows(
            book=build_workbook({"Data": [["Sub-Category", None, "sub category"]]}),
            cut=b"PK",
        ),
    }
    assert sorted(
        intake.normalize_headers(spark, write_tables(tmp_path, tables)).collect()
    ) == [
        ("csv", "a.csv", 1, "Row ID", "row_id", True, False),
        ("csv", "a.csv", 3, " Remark ", "remark", False, False),
        ("workbook", "book", 1, "Sub-Category", "sub_category", True, True),
        ("workbook", "book", 3, "sub category", "sub_category", True, True),
    ]

"""Test data builders for order lines, tables, CSV files and workbooks. All names and places are fictional."""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar import Star
from tillstar.schema import DIMENSIONS, FACT, HEADERS, STAGING, STAGING_COLUMNS, Table

HEADER_ROW = list(HEADERS.values())
CSV_HEADER = ",".join(HEADER_ROW)

_DEFAULT_LINE = {
    "year": 2023,
    "order_date": "2023-03-01",
    "ship_date": "2023-03-05",
    "ship_mode": "Tracked",
    "customer_id": "C-1",
    "customer_name": "Ada Park",
    "segment": "Household",
    "country": "Testland",
    "city": "Ashford",
    "state": "North",
    "postal_code": 1001,
    "region": "Coast",
    "product_id": "P-1",
    "category": "Home Living",
    "sub_category": "Tables",
    "product_name": "Oak Table",
    "sales": 100,
    "quantity": 1,
    "discount": 0,
    "profit": 10,
}


def line(row_id: int | None, **values: object) -> dict:
    """Build a valid order line with its own order ID, overriding the defaults with `values`.

    Dates may be ISO strings, and amounts may be any numeric type.
    """
    row = {"row_id": row_id, "order_id": f"O-{row_id}", **_DEFAULT_LINE, **values}
    for name in ("order_date", "ship_date"):
        row[name] = (
            dt.date.fromisoformat(row[name])
            if isinstance(row[name], str)
            else row[name]
        )
    for name in ("sales", "discount", "profit"):
        row[name] = None if row[name] is None else Decimal(str(row[name]))
    return row


def make_feed_record(
    feed_id: int, landed_at: str, row_id: int | None, **values: object
) -> dict:
    return {
        "feed_id": feed_id,
        "landed_at": dt.datetime.fromisoformat(landed_at),
        **line(row_id, **values),
    }


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], table: Table = STAGING
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))


def build_star_rows(lines: Sequence[dict]) -> dict[Table, list[dict]]:
    """Build rows for the four star schema tables, using the last order line for each dimension key."""
    dimensions = {
        table: list({row[table.key]: row for row in lines}.values())
        for table in DIMENSIONS
    }
    return {FACT: list(lines), **dimensions}


def build_star(spark: SparkSession, lines: Sequence[dict]) -> Star:
    return Star.of(
        *(make_df(spark, rows, table) for table, rows in build_star_rows(lines).items())
    )


def add_parquet_file(directory: Path, table: Table, rows: Iterable[dict]) -> str:
    """Add a Parquet file atomically, so a running stream never reads a partial file, and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(directory.iterdir())):04}.parquet"
    pq.write_table(_to_arrow_table(table, rows), directory / f"_{name}")
    (directory / f"_{name}").rename(directory / name)
    return str(directory)


def write_tables(
    directory: Path, tables: Mapping[Table, Sequence[dict]], num_files: int = 3
) -> str:
    for table, rows in tables.items():
        for part in range(num_files):
            add_parquet_file(
                directory / f"{table.name}.parquet", table, rows[part::num_files]
            )
    return str(directory)


def to_csv_line(row: Mapping[str, object]) -> str:
    """Serialize an order line as CSV. Empty strings are quoted to distinguish them from nulls."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(row[name]) for name in STAGING_COLUMNS)


def write_csv(
    path: Path, lines: Iterable[dict | str], line_terminator: str = "\n"
) -> str:
    """Write a header and `lines` (order line dicts or raw CSV strings), and return the parent directory."""
    csv_lines = [
        CSV_HEADER,
        *(row if isinstance(row, str) else to_csv_line(row) for row in lines),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + line_terminator for text in csv_lines).encode())
    return str(path.parent)


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_sheet_rows(lines: Iterable[dict]) -> list[list]:
    return [HEADER_ROW, *([row[name] for name in STAGING_COLUMNS] for row in lines)]


def _cell_xml(cell_ref: str, value: object, shared_strings: list[str] | None) -> str:
    if isinstance(value, dt.date):
        value = (value - dt.date(1899, 12, 30)).days
    if not isinstance(value, str):
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
    text = f'<t xml:space="preserve">{escape(value)}</t>'
    if shared_strings is None:
        return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
    shared_strings.append(f"<si>{text}</si>")
    return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'


def _row_xml(
    row_number: int, values: Sequence, shared_strings: list[str] | None
) -> str:
    column_letters = [
        prefix + letter
        for prefix in ("", "A")
        for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ]
    cells = (
        _cell_xml(f"{column}{row_number}", value, shared_strings)
        for column, value in zip(column_letters, values)
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{relationships}</Relationships>"


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    inline: bool = False,
    from_1904: bool = False,
) -> bytes:
    """Build an .xlsx file in memory. Each sheet is given as rows of cell values or as raw row XML."""
    shared_strings = None if inline else []
    parts = {}
    for index, rows in enumerate(sheets.values()):
        xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                _row_xml(n, row, shared_strings) for n, row in enumerate(rows, start=1)
            )
        )
        parts[f"xl/sheet{index}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{xml}</sheetData></worksheet>'
        )
    targets = [("worksheet", part.removeprefix("xl/")) for part in parts]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="rId{index}"/>'
        for index, name in enumerate(sheets)
    )
    workbook_xml = (
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets>'
    )
    parts |= {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            [*targets, ("sharedStrings", "/xl/strings.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings or [])}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


_BEN = {"customer_id": "C-2", "customer_name": "Ben Ruiz", "segment": "Trade"}
_CY = {"customer_id": "C-3", "customer_name": "Cy Lund", "segment": "Institution"}
_WEST = {"postal_code": 2002, "city": "Brook", "state": "West", "region": "Lakes"}
_EAST = {"postal_code": 99999, "city": "Cliff", "state": "East", "region": "Plains"}
_SOUTH = {"postal_code": 4004, "city": "Dale", "state": "South", "region": "Plains"}
_READER = {
    "product_id": "P-2",
    "product_name": "Reader Two",
    "category": "Gadgets",
    "sub_category": "E-Readers",
}
_PAD = {
    "product_name": 'Pad 11" wide, ruled',
    "category": "Desk & Craft",
    "sub_category": "Paper",
}
_SAMPLE_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "sales",
    "quantity",
    "discount",
    "profit",
)

SAMPLE_LINES = [
    line(**dict(zip(_SAMPLE_COLUMNS, fields)), **overrides)
    for *fields, overrides in [
        (1, "O-1", "2022-11-05", "2022-11-10", 400, 2, 0.3, -80, {}),
        (3, "O-1", "2022-11-05", "2022-11-10", 200, 1, 0.2, 20, _READER),
        (
            4,
            "O-2",
            "2022-12-31",
            "2023-01-02",
            600,
            3,
            0,
            180,
            _BEN | _WEST | _READER | {"ship_mode": "Express"},
        ),
        (
            5,
            "O-3",
            "2023-01-15",
            "2023-01-15",
            50,
            6,
            0,
            25,
            _CY | _EAST | _PAD | {"product_id": "P-3"},
        ),
        (
            6,
            "O-4",
            "2023-03-01",
            "2023-03-05",
            0,
            1,
            1,
            -5,
            _BEN | _WEST | _PAD | {"product_id": "P-4"},
        ),
        (7, "O-5", "2023-03-31", "2023-04-03", 5000, 10, 0.5, -1000, _SOUTH),
    ]
]

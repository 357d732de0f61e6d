"""Small tables of edge-case rows. The data is synthetic and deliberately corrupted for testing.

A third of all lines share one hot key, and a sixth of the extract consists of exact duplicates of one line. The
rest use low-cardinality values, so that ties, conflicts and near matches are common.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import cache
from random import Random

from tests.building import (
    CSV_HEADER,
    to_csv_line,
    line,
    make_sheet_rows,
    build_star_rows,
    build_workbook,
)
from tillstar.schema import (
    CSV_LINES,
    DIMENSIONS,
    FACT,
    FEED,
    STAGING,
    STAGING_COLUMNS,
    WIDTHS,
    WORKBOOK_FILES,
    Table,
)

HOT_KEY_VALUES = {
    "order_id": "O-hot",
    "customer_id": "C-0",
    "product_id": "P-0",
    "sales": Decimal(10),
}

_COLUMN_VALUES = {
    "ship_mode": ["Tracked", "Express", "express", ""],
    "customer_name": ["Ada Park", "Ruiz, Ben", "Zoë Ångström", "李 雷", ""],
    "segment": ["Household", "Trade", "Institution", "trade"],
    "city": ["Ashford", "Brook", "St. Ives"],
    "state": [
        "North",
        "South",
        "East",
        "West",
        "Mid",
        "Élan",
        "Upper Mid",
        "mid",
        "A",
        "B",
        "C",
        "D",
    ],
    "region": ["Coast", "Lakes", "Plains", "Lakes "],
    "category": ["Gadgets", "Home Living", "Out-Of-Doors", ""],
    "sub_category": ["Spares", "Hi-Fi", "3d Printing", "Décor", "Tables"],
    "quantity": [1, 1, 2, 3, 5, 6, 14],
    "discount": [0, 0, 0.1, 0.19, 0.2, 0.21, 0.5, 1],
}
_PRODUCT_NAMES = [
    'Pad 11" wide, ruled',
    "back\\slash\\",
    "Lamp 🌿",
    "<mini> & case",
    "w" * 250,
]
_BAD_VALUES = [
    *({"sales": text} for text in ("12,5", "1e9", "NaN", "100000000", "")),
    *({"order_date": text} for text in ("2/30/2025", "25/11/2026", "2025-1-1")),
    *({"quantity": text} for text in ("2.5", "three", "3000000000")),
]
_ALTERNATE_FORMATS = [
    {"postal_code": "05401.0"},
    {"ship_date": " 3/7/2025 "},
    {"profit": "-1.23455"},
    {"sales": "+1.5E2"},
]


def _make_valid_line(rng: Random, row_id: int) -> dict:
    order_date = dt.date(2020, 12, 1) + dt.timedelta(rng.randrange(1500))
    order_date = (
        order_date.replace(month=3)
        if (order_date.year, order_date.month) == (2022, 2)
        else order_date
    )
    values = {column: rng.choice(options) for column, options in _COLUMN_VALUES.items()}
    sales = rng.choice([0, 10, 10, 2000, round(rng.lognormvariate(4, 2), 4)])
    return line(
        row_id,
        order_id=f"O-{rng.randrange(300)}",
        order_date=order_date,
        ship_date=order_date + dt.timedelta(rng.randint(-2, 9)),
        customer_id=f"C-{rng.randrange(60)}",
        postal_code=rng.choice([99999, *range(1, 40)]),
        product_id=f"P-{rng.randrange(50)}",
        product_name=f"{rng.choice(_PRODUCT_NAMES)} {rng.randrange(2000)}",
        sales=sales,
        profit=round(sales * (rng.uniform(0, 0.5) - values["discount"]), 4),
        **values,
    )


def _make_valid_lines(rng: Random, count: int) -> list[dict]:
    lines = [_make_valid_line(rng, row_id) for row_id in range(count)]
    return [row | HOT_KEY_VALUES if rng.random() < 1 / 3 else row for row in lines]


def _corrupt_line(rng: Random, row: dict, all_rows: list[dict]) -> dict:
    column = rng.choice(list(WIDTHS))
    other_row = rng.choice(all_rows)
    text = row[column] or ""
    corruptions = [
        {rng.choice(STAGING_COLUMNS): None},
        {"postal_code": None},
        {
            column: rng.choice(
                [
                    f"  {text} ",
                    f"\t{text}",
                    f"{text}\xa0",
                    "",
                    text.upper(),
                    text.lower(),
                ]
            )
        },
        {
            column: rng.choice(
                ["é" * WIDTHS[column], "🌿" * (WIDTHS[column] + 1), text + " " * 300]
            )
        },
        rng.choice(
            [
                {"sales": Decimal("-0.0001")},
                {"quantity": 0},
                {"discount": Decimal("1.01")},
            ]
        ),
        {"row_id": other_row["row_id"]},
        {key: other_row[key] for key in HOT_KEY_VALUES}
        | {"customer_id": f" {other_row['customer_id']}"},
        other_row,
    ]
    return row | rng.choice(corruptions)


def make_dirty_lines(seed: int, count: int) -> list[dict]:
    """Generate raw extract lines with data quality issues."""
    rng = Random(seed)
    lines = _make_valid_lines(rng, count)
    for _ in range(2):
        lines = [
            _corrupt_line(rng, row, lines) if rng.random() < 0.3 else row
            for row in lines
        ]
    return [*lines, dict.fromkeys(STAGING_COLUMNS), dict.fromkeys(STAGING_COLUMNS)]


def deliveries(seed: int, count: int) -> list[dict]:
    """Generate feed records in random order, with duplicates, late-arriving lines and ties on `landed_at`."""
    rng = Random(seed)
    feed = [
        {
            "feed_id": feed_id,
            "landed_at": dt.datetime(2023, 1, 1)
            + dt.timedelta(hours=rng.randrange(200)),
            **row,
        }
        for feed_id, row in enumerate(make_dirty_lines(seed, count))
    ]
    feed += rng.choices(feed, k=count // 5)
    rng.shuffle(feed)
    return feed


def make_csv_lines(seed: int, count: int) -> list[dict]:
    """Generate raw lines for several CSV files, including malformed and unparseable ones."""
    rng = Random(seed)
    files = {
        "plain.csv": [CSV_HEADER],
        "marked.csv": ["\ufeff" + CSV_HEADER.upper().replace("CITY", '" City "')],
        "clash.csv": [CSV_HEADER.replace("State", "sub category")],
        "unclosed.csv": ['"' + CSV_HEADER],
        "headless.csv": [""],
    }
    for row in make_dirty_lines(seed, count):
        text = to_csv_line(
            row | rng.choice([{}] * 30 + _BAD_VALUES + _ALTERNATE_FORMATS)
        )
        malformed_lines = [
            "",
            " ",
            text[:30],
            text + ",",
            text + '"',
            text.replace(",", ',x"y', 1),
            CSV_HEADER,
        ]
        rng.choice(list(files.values())).append(
            rng.choice([text] * 40 + malformed_lines)
        )
    files |= {
        "header_only.csv": [CSV_HEADER],
        "narrow.csv": ["a,,c", "1,1.5,", ' 2 ,"7",""', "9" * 19 + ",3,"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]


def make_workbook_lines() -> dict[str, list[dict]]:
    """Return the lines of each valid workbook, keyed by file name."""
    lines = [
        row
        for row in make_dirty_lines(5, 300)
        if any(value is not None for value in row.values())
    ]
    return {
        "first.xlsx": lines[:200],
        "second.xlsx": lines[200:],
        "copy of second.xlsx": lines[200:],
    }


def _make_workbook_files() -> list[dict]:
    files = {
        name: build_workbook({"Data": make_sheet_rows(lines)})
        for name, lines in make_workbook_lines().items()
    }
    files |= {
        "cut.xlsx": files["first.xlsx"][:500],
        "other.xlsx": build_workbook({"Notes": [["nothing"]]}),
    }
    return [{"file_name": name, "content": content} for name, content in files.items()]


def _make_star_rows(rng: Random) -> dict[Table, list[dict]]:
    star = build_star_rows(_make_valid_lines(rng, 4500))
    orphan_keys = [{table.key: None} for table in DIMENSIONS]
    orphan_keys += [
        {"customer_id": "C-1 "},
        {"customer_id": ""},
        {"product_id": "p-1"},
        {"postal_code": -5},
    ]
    star[FACT] = [
        row | rng.choice(orphan_keys) if rng.random() < 0.1 else row
        for row in star[FACT]
    ]
    return star


@cache
def tables() -> dict[Table, list[dict]]:
    staging = make_dirty_lines(1, 7500) + [line(-1)] * 1500
    Random(2).shuffle(staging)
    raw_tables = {
        STAGING: staging,
        FEED: deliveries(3, 900),
        CSV_LINES: make_csv_lines(4, 900),
        WORKBOOK_FILES: _make_workbook_files(),
    }
    return raw_tables | _make_star_rows(Random(6))

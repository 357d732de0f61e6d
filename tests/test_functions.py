"""Tests for text, numeric, date and CSV column expressions. The malformed inputs are synthetic."""

import datetime as dt
from decimal import Decimal
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from tests.building import make_text_df
from tillstar.functions.csv import split_fields
from tillstar.functions.money import from_minor_units, rounded_percent, to_minor_units
from tillstar.functions.text import (
    as_column_name,
    column_name,
    stored_length,
    title_case,
)
from tillstar.functions.values import parse_value
from tillstar.schema import MONEY


def apply_to_texts(spark, column_fn, texts):
    return dict(
        make_text_df(spark, texts).select("text", column_fn(F.col("text"))).collect()
    )


def test_title_case_capitalizes_after_any_separator(spark):
    expected = {
        "hi-FI": "Hi-Fi",
        "3D printing": "3d Printing",
        "DESK&CRAFT": "Desk&Craft",
        "men's  ÉCLAIRS_x\ty": "Men'S  Éclairs_X\tY",
        "out - of- doors &-& co": "Out - Of- Doors &-& Co",
        "": "",
        None: None,
    }
    assert apply_to_texts(spark, title_case, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("abXY19 -&_'\téÉжЖ李🌿"), min_size=100, max_size=100))
def test_title_case_matches_python_reference_and_is_idempotent(spark, texts):
    def title_case_reference(text):
        return "".join(
            "".join(chars).capitalize() for _, chars in groupby(text, str.isalnum)
        )

    expected = {text: [title_case_reference(text)] * 2 for text in texts}
    assert (
        apply_to_texts(
            spark,
            lambda text: F.array(title_case(text), title_case(title_case(text))),
            texts,
        )
        == expected
    )


def test_stored_length_counts_code_points_without_trailing_spaces(spark):
    expected = {"🌿é": 2, " a  ": 2, "a\t": 2, "   ": 0, None: None}
    assert apply_to_texts(spark, stored_length, expected) == expected


def test_header_normalization_matches_in_python_and_spark(spark):
    expected = {
        " Sub-Category ": "sub_category",
        "\ufeffRow ID": "row_id",
        "\tORDER  DATE\xa0": "order__date",
        "row_id": "row_id",
    }
    assert {header: column_name(header) for header in expected} == expected
    assert apply_to_texts(spark, as_column_name, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {
                "05401": 5401,
                " 5401.00 ": 5401,
                "5.401e3": 5401,
                "+7": 7,
                "1500e-2": 15,
                "0e-999": 0,
                "-0": 0,
            },
            [
                "2.5",
                "1.0000000000000000000000001",
                "1e-30",
                "15e-1",
                "2147483648",
                "1e999999999",
                "",
                " ",
                "\t1",
                "٣",
            ],
        ),
        (
            LongType(),
            {"9223372036854775807": 2**63 - 1, "-9223372036854775808.0": -(2**63)},
            ["9223372036854775808"],
        ),
        (
            MONEY,
            {
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
                "42.783999999999999": Decimal("42.784"),
                "1.5E-2": Decimal("0.015"),
                "1e-999999999": Decimal(0),
                "99999999.99994": Decimal("99999999.9999"),
            },
            ["99999999.99995", "NaN", "Infinity", "1f", "1,5", "$3", "1e", "--1", ""],
        ),
        (
            DateType(),
            {
                "2024-02-29": dt.date(2024, 2, 29),
                "3/1/2025": dt.date(2025, 3, 1),
                " 03/01/2025": dt.date(2025, 3, 1),
            },
            [
                "2025-02-29",
                "25/11/2026",
                "2025-3-1",
                "3/1/25",
                "2025-03-01 10:00",
                "2025",
                "45000",
                "",
            ],
        ),
        (StringType(), {" as written\t": " as written\t", "": ""}, []),
    ],
    ids=["int", "bigint", "money", "date", "text"],
)
def test_parse_value_parses_valid_input_and_returns_null_otherwise(
    spark, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert (
        apply_to_texts(spark, lambda text: parse_value(text, data_type), expected)
        == expected
    )


def parse_csv_reference(text):
    """Split a CSV record with an RFC 4180 state machine, returning None if it is malformed."""
    fields, state = [None], "start"
    for char in text:
        if char == "," and state != "quoted":
            fields, state = [*fields, None], "start"
        elif char == '"' and state in ("start", "quoted"):
            fields[-1], state = fields[-1] or "", (
                "quoted" if state == "start" else "closed"
            )
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1], state = (fields[-1] or "") + char, (
                "plain" if state in ("start", "plain") else "quoted"
            )
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(6)
        for chars in product('",a\\\r', repeat=length)
    ]
    lines.append('"' + 'long ""text"", ' * 20_000 + '",end')
    assert apply_to_texts(spark, split_fields, lines) == {
        text: parse_csv_reference(text) for text in lines
    }


def test_percentages_round_half_away_from_zero(spark):
    def fraction_to_percent(text):
        return rounded_percent(
            *(F.split(text, "/")[index].cast("decimal(22,4)") for index in (0, 1))
        )

    expected = {
        "1/800": 0.13,
        "-1/800": -0.13,
        "0.9999/800": 0.12,
        "1/-800": -0.13,
        "2/3": 66.67,
        "1/0": None,
    }
    assert apply_to_texts(spark, fraction_to_percent, expected) == expected


def test_minor_units_round_trip_is_lossless(spark):
    amounts = ["-99999999.9999", "-0.0001", "0", "12.3456", "99999999.9999"]
    restored = apply_to_texts(
        spark, lambda text: from_minor_units(to_minor_units(text.cast(MONEY))), amounts
    )
    assert restored == {text: Decimal(text) for text in amounts}

"""Tests for standardization, schema casting and the two deduplication rules."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.building import make_df, line
from tests.comparing import assert_df_rows_equal, assert_same_rows, values
from tests.odd_tables import make_dirty_lines
from tillstar.errors import DataValidationError
from tillstar.operators.cleaning import clean, standardize
from tillstar.operators.conforming import (
    cast_to_schema,
    display_headers,
    normalize_columns,
)
from tillstar.operators.duplicates import (
    drop_duplicate_lines,
    keep_first,
    mark_distinct,
    mark_reentered,
)
from tillstar.schema import SALE_KEY, STAGING, STAGING_COLUMNS


def test_standardize_trims_only_spaces_in_listed_columns(spark):
    unchanged = {
        "order_id": " O-1 ",
        "segment": " trade",
        "region": "Coast ",
        "city": "\tAshford\xa0",
    }
    raw = line(
        1, customer_id=" C-1 ", category=" hi-FI ", postal_code=None, **unchanged
    )
    expected = line(
        1, customer_id="C-1", category="Hi-Fi", postal_code=99999, **unchanged
    )
    assert_df_rows_equal(standardize(make_df(spark, [raw])), [expected])


def test_clean_trims_before_deduplicating(spark):
    lines_df = make_df(
        spark, [line(2, order_id="O-1", customer_id=" C-1", quantity=3), line(1)]
    )
    assert values(drop_duplicate_lines(lines_df), "row_id") == [1, 2]
    assert values(clean(lines_df), "row_id") == [1]


def test_deduplication_rules_differ_on_nulls_and_ties(spark):
    null_order_lines = [line(1, order_id=None), line(2, order_id=None)]
    tied_lines = [
        line(3, quantity=2),
        line(3, quantity=1),
        line(None, order_id="O-3"),
        line(4, order_id="O-3"),
    ]
    lines_df = make_df(spark, null_order_lines + tied_lines)
    assert values(drop_duplicate_lines(lines_df), "row_id") == [1, 2, 3, 3, None]
    assert values(keep_first(lines_df), "row_id", "quantity") == [(1, 1), (3, 1)]


def expected_duplicate_marks(lines):
    def get_kept_row_id(row):
        if any(row[name] is None for name in (*SALE_KEY, "row_id")):
            return None
        matching_ids = (
            other["row_id"]
            for other in lines
            if all(other[name] == row[name] for name in SALE_KEY)
        )
        return min(
            (
                row_id
                for row_id in matching_ids
                if row_id is not None and row_id < row["row_id"]
            ),
            default=None,
        )

    return [
        (*(row[name] for name in STAGING_COLUMNS), get_kept_row_id(row))
        for row in lines
    ]


LINE_STRATEGY = st.builds(
    line,
    st.sampled_from([None, 1, 2, 3]),
    order_id=st.sampled_from([None, "a", "A"]),
    sales=st.sampled_from([None, 1, 2]),
    quantity=st.sampled_from([None, 1]),
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(LINE_STRATEGY, min_size=30, max_size=60))
def test_duplicate_marking_matches_pairwise_reference(spark, lines):
    expected = expected_duplicate_marks(lines)
    assert_same_rows(mark_reentered(make_df(spark, lines)).collect(), expected)
    expected_distinct = [(*row, count) for row, count in Counter(expected).items()]
    assert_same_rows(mark_distinct(make_df(spark, lines)).collect(), expected_distinct)


def test_clean_is_idempotent_and_order_independent(spark):
    lines = make_dirty_lines(seed=11, count=500)
    cleaned_lines = [row.asDict() for row in clean(make_df(spark, lines)).collect()]
    assert len(cleaned_lines) < len(lines)
    assert_df_rows_equal(clean(make_df(spark, cleaned_lines)), cleaned_lines)
    assert_df_rows_equal(clean(make_df(spark, lines[::-1])), cleaned_lines)


def test_display_headers_normalize_back_to_column_names(spark):
    display_df = display_headers(make_df(spark, []))
    assert (
        display_df.columns[:2] == ["Row ID", "Order ID"]
        and "Sub-Category" in display_df.columns
    )
    assert normalize_columns(display_df).columns == STAGING.columns


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(DataValidationError, match="sub_category"):
        normalize_columns(spark.sql("SELECT 1 AS `Sub-Category`, 2 AS `sub category`"))


def test_cast_to_schema_coerces_mismatched_types(spark):
    raw_df = spark.sql(
        "SELECT 7 AS row_id, 5401.0D AS postal_code, '3/1/2025' AS order_date, 2.00005D AS sales, 12 AS order_id, "
        "TIMESTAMP_NTZ '2025-03-02 23:00' AS ship_date, double('NaN') AS profit, 'dropped' AS extra"
    )
    typed_df = cast_to_schema(raw_df)
    assert typed_df.dtypes == make_df(spark, []).dtypes
    non_null_values = {
        name: value
        for name, value in typed_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {
        "row_id": 7,
        "order_id": "12",
        "order_date": dt.date(2025, 3, 1),
        "ship_date": dt.date(2025, 3, 2),
        "postal_code": 5401,
        "sales": Decimal("2.0001"),
    }


@pytest.mark.parametrize(
    "column", ["'2/30/2023' AS order_date", "123456789 AS sales", "2.5 AS quantity"]
)
def test_cast_to_schema_raises_on_invalid_value(spark, column):
    with pytest.raises(PySparkException, match="cannot hold the value"):
        cast_to_schema(spark.sql(f"SELECT {column}")).collect()

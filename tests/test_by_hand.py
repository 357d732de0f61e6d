"""Boundary tests for audit and analytics queries, using small inputs and hand-computed expected rows."""

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal
from random import Random

import pytest

from tests.building import line, build_star, build_star_rows, write_tables
from tests.comparing import assert_same_rows, rows_moved, values
from tillstar.operators.baskets import find_product_associations
from tillstar.queries.catalog import QUERIES
from tillstar.schema import FACT, STAGING


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that checks a query's output rows. `orphans` are fact lines that create no dimension rows."""

    def assert_query_result(
        query_name, expected, staging=(), fact=(), orphans=(), where="true"
    ):
        tables = {
            STAGING: list(staging),
            **build_star_rows(fact),
            FACT: [*fact, *orphans],
        }
        result_df = QUERIES[query_name](
            spark, write_tables(tmp_path / query_name, tables)
        )
        assert_same_rows(result_df.filter(where).collect(), expected)
        return result_df

    return assert_query_result


def test_cleaning_audit(expect):
    staging = [
        line(1, city=" Ashford ", category="home LIVING", postal_code=None),
        line(2, city="\tAshford", category=" 3D pens", postal_code=99999),
        line(3, city=None, category=None, postal_code=None),
        line(4),
    ]
    expected_changes = [
        ("city", "trim", 1, 3, 2),
        ("category", "title_case", 2, 3, 2),
        ("postal_code", "fill", 2, 2, 2),
    ]
    assert (
        expect(
            "cleaning_audit", expected_changes, staging, where="changed_lines > 0"
        ).count()
        == 10
    )


def test_check_not_null(expect):
    staging = [
        line(5, city=None),
        line(5, city=None),
        line(None, city=None),
        line(3, city="", postal_code=None),
    ]
    expected_failures = [("city", 3, 5, False), ("row_id", 1, None, False)]
    assert (
        expect(
            "check_not_null",
            expected_failures,
            [*staging, line(4, year=None)],
            where="NOT passed",
        ).count()
        == 20
    )


def test_check_primary_key(expect):
    staging = [line(1, city=None), line(1, city=None), line(1), line(2), line(None)]
    expected = [
        ("staging_sales", "1", 3, 2),
        ("staging_sales", None, 1, 1),
        ("fact_sales", "-7", 2, 1),
    ]
    expect("check_primary_key", expected, staging, fact=[line(-7), line(-7), line(1)])


def test_check_ranges(expect):
    in_range = [
        line(1, sales=0, quantity=1, discount=1),
        line(2, sales=None, quantity=None, discount=None),
    ]
    out_of_range = [
        line(3, sales=-0.0001, quantity=0, discount=1.01),
        *[line(None, order_id=None, discount=-0.01)] * 2,
    ]
    expected = [
        (3, "O-3", "sales", Decimal("-0.0001")),
        (3, "O-3", "quantity", 0),
        (3, "O-3", "discount", Decimal("1.01")),
        *[(None, None, "discount", Decimal("-0.01"))] * 2,
    ]
    expect("check_ranges", expected, in_range + out_of_range)


def test_check_lengths(expect):
    within_limit = [
        line(1, region="🌿" * 50, product_name="n" * 255 + "   ", city=None)
    ]
    over_limit = [
        line(2, region=" " + "r" * 50, customer_name="n" * 150 + "\t"),
        line(None, city="c" * 101),
    ]
    expected = [
        (2, "region", 51, 50),
        (2, "customer_name", 151, 150),
        (None, "city", 101, 100),
    ]
    expect("check_lengths", expected, within_limit + over_limit)


def test_check_key_conflicts(expect):
    staging = [
        line(1),
        line(2, customer_name=" Ada Park", category="HOME living"),
        line(3, segment=None),
        line(4, order_id="O-1", product_name="Only on a re-entered line"),
        line(5, customer_id=None, customer_name="One", postal_code=None),
        line(6, customer_id=None, customer_name="Two", postal_code=99999, city="Brook"),
    ]
    expect(
        "check_key_conflicts",
        [("dim_customers", "C-1", 2, 3), ("dim_locations", "99999", 2, 2)],
        staging,
    )


def test_load_reconciliation(expect):
    staging = [
        *(line(1, city=city) for city in ("Ashford", "Ashford ")),
        *[line(2, order_id="O-1", profit=1)] * 2,
        *(line(3, sales=sales) for sales in (20, 30)),
        *(line(4, sales=sales, profit=-2) for sales in (5, None)),
    ]
    expected = [
        ("loaded", 2, 105, 8),
        ("repeat", 1, 100, 10),
        ("duplicate", 2, 200, 2),
        ("shared_row_id", 2, 50, 20),
        ("broken_rule", 1, 0, -2),
    ]
    expect("load_reconciliation", expected, staging)


def test_category_restatement(expect):
    fact = [
        line(1),
        line(2),
        line(3, product_id="P-2", sales=7),
        line(4, product_id="P-3", sales=1),
    ]
    staging = [
        *(
            line(9, category=category, sales=n)
            for n, category in enumerate(["gadgets", " toys "])
        ),
        line(None, category="Zoo"),
        line(10, category="Garden", product_name=None),
        line(11, product_id="P-2", category="HOME LIVING"),
    ]
    expected = [
        ("Home Living", "Toys", 1, 2, 200, 20),
        ("Home Living", "Home Living", 2, 2, 8, 20),
    ]
    expect(
        "category_restatement",
        expected,
        staging,
        fact,
        orphans=[line(5, product_id=None)],
    )


DISCOUNTED_LINES = [
    line(1, discount=0.19, profit=0),
    line(2, discount=0.20, sales=80, profit=-8),
    line(3, discount=0.20, sales=120, profit=28),
    line(4, discount=0.60, sales=40, profit=-30),
    line(5, discount=1, sales=0, profit=-50),
]
ORPHAN_LINES = [
    line(98, product_id=None, postal_code=None, profit=-999),
    line(99, product_id="P-?", postal_code=0),
]


def test_discount_impact(expect):
    bands = [
        ("below", 1, 100, 0, 0.0, 0.0),
        ("at", 2, 200, 20, 0.1, 0.5),
        ("above", 2, 40, -80, -2.0, 1.0),
    ]
    expect(
        "discount_impact",
        [("Home Living", *band) for band in bands],
        fact=DISCOUNTED_LINES,
        orphans=ORPHAN_LINES,
    )


def test_discount_levels(expect):
    expected = [
        ("Home Living", Decimal("0.19"), 1, 100, 0, 0.0, 0.0),
        ("Home Living", Decimal("0.20"), 2, 200, 20, 0.1, 0.5),
        ("Home Living", Decimal("0.60"), 1, 40, -30, -0.75, 1.0),
        ("Home Living", Decimal("1.00"), 1, 0, -50, None, 1.0),
    ]
    expect("discount_levels", expected, fact=DISCOUNTED_LINES, orphans=ORPHAN_LINES)


def test_discount_cap_impact(expect):
    # Only the 60% discount is capped: at a list price of 100, sales would have been 80 instead of 40.
    expect(
        "discount_cap_impact",
        [("Tables", 5, 1, 1, -60, 40.0, -20.0)],
        fact=DISCOUNTED_LINES,
        orphans=ORPHAN_LINES,
    )


def test_large_losses(expect):
    fact = [
        line(1, sales=2000, profit=-0.0001),
        line(2, sales=1999.9999, profit=-5),
        line(3, sales=2000, profit=0),
    ]
    order_date = dt.date(2023, 3, 1)
    expected = [
        (
            1,
            "O-1",
            order_date,
            "P-1",
            "Oak Table",
            "Home Living",
            2000,
            0,
            Decimal("-0.0001"),
        ),
        (4, "O-4", order_date, None, None, None, 3000, 0, -1),
    ]
    expect(
        "large_losses",
        expected,
        fact=fact,
        orphans=[line(4, product_id=None, sales=3000, profit=-1)],
    )


def test_loss_makers(expect):
    break_even_line = line(
        6,
        product_id="P-2",
        sub_category="Lamps",
        postal_code=2002,
        state="West",
        profit=0,
    )
    null_product_line = line(7, product_id=None, discount=0.21, profit=-1)
    expected = [
        ("sub_category", "Tables", 5, 340, -60, 0.438),
        ("state", "North", 6, 440, -61, 0.4),
    ]
    expect(
        "loss_makers",
        expected,
        fact=[*DISCOUNTED_LINES, break_even_line],
        orphans=[*ORPHAN_LINES, null_product_line],
    )


def test_loss_drilldown(expect):
    tied_sub_categories = [
        line(10 + n, product_id=name, sub_category=name, profit=1)
        for n, name in enumerate(["b", "C", "a"])
    ]
    tied_states = [
        line(20 + n, postal_code=n + 1, state=name, profit=5)
        for n, name in enumerate("edcba")
    ]
    expected = [
        ("North", "Tables", -60, 1, 5, 340, -60, 0.438, -80),
        ("North", "C", -60, 2, 1, 100, 1, 0.0, 0),
        ("North", "a", -60, 3, 1, 100, 1, 0.0, 0),
        *((name, "Tables", 5, 1, 1, 100, 5, 0.0, 0) for name in "abcd"),
    ]
    orphans = [*ORPHAN_LINES, line(7, product_id=None, profit=-3)]
    expect(
        "loss_drilldown",
        expected,
        fact=[*DISCOUNTED_LINES, *tied_sub_categories, *tied_states],
        orphans=orphans,
    )


def test_repeat_rate_by_ship_mode(expect):
    fact = [
        *(line(n, ship_mode=mode) for n, mode in [(1, "Tracked"), (2, "Express")]),
        *(line(n, customer_id="C-2", order_id="O-3") for n in (3, 4)),
        line(5, customer_id="C-3"),
        line(6, customer_id="C-3", order_date="2023-02-28", ship_mode="Express"),
    ]
    orphans = [
        line(7, customer_id=None),
        line(8, customer_id=None),
        line(9, customer_id="C-1 "),
    ]
    expect(
        "repeat_rate_by_ship_mode",
        [("Tracked", 3, 1, 1 / 3), ("Express", 1, 1, 1.0)],
        fact=fact,
        orphans=orphans,
    )


SHIPPED_LINES = [
    line(1, ship_date="2023-02-28"),
    line(2, ship_date="2023-03-01"),
    line(3, ship_date="2023-03-03", sales=7),
    line(4, order_date="2023-03-02", ship_date="2023-03-04", sales=20),
    line(5, order_date="2023-03-03", ship_date="2023-03-04", ship_mode="Express"),
]


def test_shipping_lead_times(expect):
    expected = [
        ("Tracked", -1, 1, 0.25),
        ("Tracked", 0, 1, 0.5),
        ("Tracked", 2, 2, 1.0),
        ("Express", 1, 1, 1.0),
    ]
    expect("shipping_lead_times", expected, fact=SHIPPED_LINES)


def test_shipping_backlog(expect):
    daily_backlog = {
        "Tracked": [(2, 1, 1, 7), (1, 0, 2, 27), (0, 1, 1, 20), (0, 1, 0, 0)],
        "Express": [(0, 0, 0, 0), (0, 0, 0, 0), (1, 0, 1, 100), (0, 1, 0, 0)],
    }
    expected = [
        (mode, dt.date(2023, 3, day), *row)
        for mode in daily_backlog
        for day, row in enumerate(daily_backlog[mode], start=1)
    ]
    expect("shipping_backlog", expected, fact=SHIPPED_LINES)


def test_bundle_order_values(expect):
    order_quantities = [("five", 2), ("five", 3), ("six", 3), ("six", 3), ("one", 1)]
    fact = [
        line(n, order_id=order, quantity=quantity, profit=n)
        for n, (order, quantity) in enumerate(order_quantities)
    ]
    expected = [
        ("up_to_5", 2, 300, 5, 150.0, 5 / 300),
        ("above_5", 1, 200, 5, 200.0, 0.025),
    ]
    expect("bundle_order_values", expected, fact=fact)


def test_customer_cohorts(expect):
    orders = [
        ("A", "2023-12-31"),
        ("B", "2023-12-01"),
        ("A", "2024-02-29"),
        ("A", "2024-02-01"),
        ("C", "2024-02-10"),
    ]
    fact = [
        line(n, customer_id=customer, order_date=day)
        for n, (customer, day) in enumerate(orders)
    ]
    december = dt.date(2023, 12, 31)
    february = dt.date(2024, 2, 29)
    expected = [
        (december, 0, 2, 2, 200, 20, 1.0),
        (december, 1, 2, 0, 0, 0, 0.0),
        (december, 2, 2, 1, 200, 20, 0.5),
        (december, 3, 2, 0, 0, 0, 0.0),
        (february, 0, 1, 1, 100, 10, 1.0),
        (february, 1, 1, 0, 0, 0, 0.0),
    ]
    expect(
        "customer_cohorts",
        expected,
        fact=fact,
        orphans=[line(9, customer_id=None, order_date="2024-03-01")],
    )


def make_basket_lines(baskets):
    items = [
        (f"O-{order}", product)
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    return [
        line(n, order_id=order, product_id=product)
        for n, (order, product) in enumerate(items)
    ]


def test_products_bought_together(expect):
    fact = make_basket_lines(
        [["a", "B", "B", "c"], ["B", "a"], ["a", None], ["c"], [None]]
    )
    expect(
        "products_bought_together",
        [("B", "a", 2, 2, 3, 1.0, 2 / 3, 4 / 3)],
        orphans=fact,
    )


def test_bulk_orders_are_counted_exactly_without_pair_explosion(spark):
    rng = Random(8)
    products = [f"P-{i}" for i in range(40)]
    baskets = [rng.sample(products, size) for size in [*range(1, 7)] * 10 + [7, 15, 30]]
    expected_counts = Counter(
        pair
        for basket in [*baskets, products[:20]]
        for pair in itertools.combinations(sorted(basket), 2)
    )
    bulk_basket = [*products[:20], *(f"Q-{i}" for i in range(5000))]
    with rows_moved(spark) as row_metrics:
        associations_df = find_product_associations(
            build_star(spark, make_basket_lines([*baskets, bulk_basket])),
            bulk_products=6,
        )
        actual_counts = values(associations_df, "product_a", "product_b", "pair_orders")
    assert actual_counts == sorted(
        (*pair, n_orders) for pair, n_orders in expected_counts.items() if n_orders > 1
    )
    assert row_metrics["shuffled"] < 10 * len(bulk_basket)

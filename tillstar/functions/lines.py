"""Column expressions derived from a single order line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.money import safe_divide


def shipping_days() -> Column:
    """Return the number of days from order to shipment, negative if the ship date precedes the order date."""
    return F.datediff("ship_date", "order_date")


def line_margin() -> Column:
    """Return profit as a fraction of sales, or null if sales is 0."""
    return safe_divide("profit", "sales")


def is_loss() -> Column:
    return F.col("profit") < 0


def order_year() -> Column:
    return F.year("order_date")


def month_end() -> Column:
    """Return the last day of the order month, which all reports use as the month label."""
    return F.last_day("order_date")

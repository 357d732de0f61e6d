"""Market basket analysis: find products that are repeatedly ordered together, as candidates for bundle offers.

Regular orders are exploded into a bounded number of product pairs; bulk orders never are. A pair matters only if it
occurs in another order too, so bulk orders are probed for the pairs of regular orders and intersected with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.money import safe_divide
from tillstar.operators.skew import lookup_join
from tillstar.star import Star

# An order with more products than this is a bulk order. The threshold affects the query plan but not the results.
BULK_ORDER_THRESHOLD = 1000

_PAIR_COLUMNS = ["product_a", "product_b"]


def find_product_associations(
    star: Star, bulk_products: int = BULK_ORDER_THRESHOLD
) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift and confidence in each direction."""
    items = storage.materialize(
        star.fact.select("order_id", "product_id").dropna().distinct(), "order_items"
    )
    order_sizes = items.groupBy("order_id").count()
    order_count, max_order_size = order_sizes.agg(F.count("*"), F.max("count")).first()
    if (max_order_size or 0) <= bulk_products:
        pairs = _count_basket_pairs(items)
    else:
        pairs = _pairs_with_bulk_orders(
            items,
            storage.materialize(order_sizes.filter(F.col("count") > bulk_products)),
        )
    frequent_pairs = storage.checkpoint(pairs.filter(F.col("pair_orders") > 1))
    pair_stats = _join_pair_values(
        frequent_pairs,
        storage.materialize(items.groupBy("product_id").count()),
        "orders",
    )
    return pair_stats.select(
        *_PAIR_COLUMNS,
        "pair_orders",
        "orders_a",
        "orders_b",
        *(
            safe_divide("pair_orders", f"orders_{side}").alias(f"confidence_{side}")
            for side in "ab"
        ),
        (
            safe_divide("pair_orders", "orders_a") * order_count / F.col("orders_b")
        ).alias("lift"),
    )


def _join_pair_values(
    pairs: DataFrame, product_values: DataFrame, prefix: str
) -> DataFrame:
    """Join a per-product value to both products of each pair, as `<prefix>_a` and `<prefix>_b`."""
    joined = pairs
    for side in "ab":
        lookup = product_values.toDF(f"product_{side}", f"{prefix}_{side}")
        joined = lookup_join(joined, lookup, [f"product_{side}"], "left", probed=pairs)
    return joined


def _explode_pairs(
    df: DataFrame, array_column: str, first_alias: str, second_alias: str
) -> DataFrame:
    """Explode the sorted `array_column` into one row per pair of elements."""
    exploded = df.select("*", F.posexplode(array_column).alias("place", first_alias))
    return exploded.withColumn(
        second_alias,
        F.explode(F.slice(array_column, F.col("place") + 2, F.size(array_column))),
    )


def _count_basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("products")
    )
    return (
        _explode_pairs(baskets, "products", *_PAIR_COLUMNS)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("pair_orders"))
    )


def _pairs_with_bulk_orders(items: DataFrame, bulk_orders: DataFrame) -> DataFrame:
    bulk_items, regular_items = (
        lookup_join(items, bulk_orders, ["order_id"], how)
        for how in ("left_semi", "left_anti")
    )
    inverted_index = bulk_items.groupBy("product_id").agg(
        F.sort_array(F.collect_list("order_id")).alias("orders")
    )
    inverted_index = storage.materialize(inverted_index, "bulk_holders")

    # Every product pair shared by two bulk orders belongs in the result, so this self-join produces no unneeded pairs.
    shared_products = _explode_pairs(inverted_index, "orders", "one", "other").select(
        "one", "other", "product_id"
    )
    left, right = (
        shared_products.withColumnRenamed("product_id", name) for name in _PAIR_COLUMNS
    )
    bulk_pairs = left.join(right, ["one", "other"]).filter(
        F.col("product_a") < F.col("product_b")
    )
    candidates = _count_basket_pairs(regular_items).unionByName(
        bulk_pairs.select(*_PAIR_COLUMNS, F.lit(0).alias("pair_orders"))
    )
    pairs = storage.materialize(
        candidates.groupBy(_PAIR_COLUMNS).agg(F.sum("pair_orders").alias("pair_orders"))
    )

    bulk_count = F.coalesce(
        F.array_size(F.array_intersect("bulk_a", "bulk_b")), F.lit(0)
    )
    return _join_pair_values(pairs, inverted_index, "bulk").select(
        *_PAIR_COLUMNS, (F.col("pair_orders") + bulk_count).alias("pair_orders")
    )

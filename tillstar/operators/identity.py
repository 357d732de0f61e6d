"""Entity resolution for product ids. Reports group by product name, while the star schema is keyed by id."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.rows import explode_structs, make_struct
from tillstar.operators.cleaning import standardize
from tillstar.operators.frames import union_all
from tillstar.operators.skew import lookup_join


def product_groups(*sources: DataFrame) -> DataFrame:
    """Group product ids that are transitively linked by shared names across all `sources`.

    Returns each `product_id` with its group's lowest id as `group_id`, and the `group_size`.
    """
    standardized = standardize(
        union_all(df.select("product_id", "product_name") for df in sources)
    )
    pairs = storage.materialize(
        standardized.filter(
            (F.col("product_id") != "") & (F.col("product_name") != "")
        ).distinct()
    )

    # Link each id to the lowest id with the same name, which connects them without generating all pairwise edges.
    name_stats = pairs.groupBy("product_name").agg(
        F.min("product_id").alias("neighbour"), F.count("*").alias("ids")
    )
    edges = lookup_join(
        pairs,
        storage.materialize(name_stats.filter(F.col("ids") > 1)),
        ["product_name"],
    )
    members = storage.materialize(
        connected_components(
            edges.select(F.col("product_id").alias("node"), "neighbour")
        )
    )

    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = lookup_join(
        members, storage.materialize(groups), ["component"]
    ).withColumnRenamed("node", "product_id")
    products = pairs.select("product_id").distinct()
    return products.join(assignments, "product_id", "left").select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a `neighbour` other than itself with a representative node as its `component`.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours, then relabels the
    edges. The first iteration ranks by id, which resolves all nodes directly attached to the same low id.
    Each later iteration ranks by a new hash, which shrinks any graph by a constant factor on average, so even a
    long chain needs only O(log n) iterations (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    symmetric_edges = explode_structs(
        [
            make_struct(node=node, neighbour=neighbour),
            make_struct(node=neighbour, neighbour=node),
        ]
    )
    mappings = []
    for iteration in count():
        edges = storage.materialize(
            edges.filter(node != neighbour).select(symmetric_edges).distinct()
        )
        if mappings and edges.isEmpty():
            break
        representative = F.min(
            F.least(
                _node_priority(node, iteration), _node_priority(neighbour, iteration)
            )
        )["id"]
        mapping = storage.materialize(
            edges.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        # Each join relabels one endpoint and reverses the edge, so two joins relabel both endpoints.
        swapped_cols = neighbour.alias("node"), F.col("component").alias("neighbour")
        partially_relabelled = lookup_join(edges, mapping, ["node"]).select(
            *swapped_cols
        )
        edges = lookup_join(
            partially_relabelled, mapping, ["node"], probed=edges
        ).select(*swapped_cols)

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = lookup_join(
            previous_mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _node_priority(node: Column, iteration: int) -> Column:
    return make_struct(
        rank=F.xxhash64(F.lit(iteration), node) if iteration else 0, id=node
    )

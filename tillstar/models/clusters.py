"""Customer segmentation by order frequency, spend and discount usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.money import safe_divide
from tillstar.functions.rows import make_struct
from tillstar.operators.totals import totals
from tillstar.star import Star

# An outlier such as the guest account consumes an initialization step, so Spark's default of two is too few.
_INIT_STEPS = 5
# In standard deviations: centroids that move less than this have converged.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def customer_behaviour(star: Star) -> DataFrame:
    """Return order count, total sales and unweighted mean discount per non-null customer id in the fact table."""
    filtered_star = star.with_fact(star.fact.filter(F.isnotnull("customer_id")))
    customers = totals(
        filtered_star, ["customer_id"], count_orders=True, discounts=F.col("discount")
    )
    # Divide as decimals before casting so that equal means produce identical doubles.
    mean_discount = (
        (F.col("discounts") / F.col("line_count")).cast("double").alias("mean_discount")
    )
    return customers.select("customer_id", "total_orders", "total_sales", mean_discount)


def cluster_customers(star: Star, num_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return `customer_behaviour` with a `cluster_no` assigned by k-means.

    Orders and sales are long-tailed, so they are log-transformed. All three features are standardized.
    """
    customers = storage.checkpoint(customer_behaviour(star))
    features = [
        F.log("total_orders"),
        F.log1p(F.greatest("total_sales", F.lit(0))),
        F.col("mean_discount"),
    ]
    feature_stats = customers.agg(*map(_scaling_stats, features)).first()
    if feature_stats[0].mean is None:
        return customers.withColumn("cluster_no", F.lit(0))

    standardized = (
        F.coalesce(safe_divide(value - stats.mean, F.lit(stats.deviation)), F.lit(0.0))
        for value, stats in zip(features, feature_stats)
    )
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=_INIT_STEPS,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        # The default solver fails if there are fewer distinct points than clusters.
        solver="row",
        predictionCol="cluster_no",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def _scaling_stats(value: Column) -> Column:
    """Return a feature's mean and standard deviation. The deviation is null for a constant feature."""
    return make_struct(
        mean=F.avg(value),
        deviation=F.when(F.min(value) < F.max(value), F.stddev_pop(value)),
    )

"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document gets a deterministic sampling hash, `draw`. A source is repeated in full as many times as fits within its
target, and documents whose hash is below a threshold are included once more. `add_sampling_columns` adds sizes and
hashes, `plan_mix` computes the thresholds, and `apply_mix` applies them. Hashes do not depend on the budget, so a
smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.errors import InvalidRequestError
from tillstar.llm import columns
from tillstar.operators.skew import lookup_join
from tillstar.storage import materialize

_DRAW_BITS = 60
# Each histogram pass splits the remaining hash range into 4,096 buckets.
_BUCKET_BITS = 12
_PLAN_KEY_COLUMNS = ["_source", "budget"]


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return F.get(
        F.lit([float(weight) for weight in weights]), (rank - 1) % len(weights)
    )


def add_sampling_columns(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add or overwrite the `size` (word count, 0 for null text) and `draw` (sampling hash) columns."""
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    return documents.withColumns(
        {"size": columns.word_count("text"), "draw": sample_hash}
    )


def plan_mix(
    documents: DataFrame, weight: Column, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Return `source_size`, `target`, full `repeats` and the `threshold` for an extra copy, per source and budget.

    A budget is a multiple of the total size of all sources. It is allocated by `weight`, an expression over the
    per-source table. Each source is capped at `max_repeats` times its size, and the excess is redistributed by weight.
    Null is treated as a regular source. Documents are never split, so a source misses its target by at most half the
    size of the document at its threshold. Rows with the same ID and text share a hash and count as one such document.

    A histogram of sizes by hash bucket locates the bucket where the target is reached. Only that bucket is subdivided,
    until it contains a single hash value. `documents`, the output of `add_sampling_columns`, is scanned once per pass
    (about three times), so it should be materialized.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise InvalidRequestError(
            "a mix needs budgets that are not negative, and at least one repeat"
        )
    hashes = documents.select(
        columns.null_safe_key("source").alias("_source"), "source", "size", "draw"
    )
    shift = _DRAW_BITS - _BUCKET_BITS
    histogram = materialize(
        _build_histogram(hashes, ["_source", "source"], shift), "mix_histogram"
    )
    sources = histogram.groupBy("_source", "source").agg(
        F.sum("held").alias("source_size")
    )
    targets = materialize(
        _allocate_targets(sources.withColumn("weight", weight), budgets, max_repeats),
        "mix_targets",
    )

    boundaries = _find_boundary_buckets(
        histogram.join(targets.select(*_PLAN_KEY_COLUMNS, "wanted"), "_source")
    )
    while not boundaries.filter(F.col("low") < F.col("high")).isEmpty():
        shift -= _BUCKET_BITS
        boundary_rows = lookup_join(hashes, boundaries, ["_source"]).filter(
            F.expr("draw BETWEEN low AND high")
        )
        boundaries = _find_boundary_buckets(
            _build_histogram(boundary_rows, [*_PLAN_KEY_COLUMNS, "wanted"], shift)
        )

    include_boundary = (2 * F.col("wanted") >= F.col("held")).cast("long")
    thresholds = boundaries.select(
        *_PLAN_KEY_COLUMNS, (F.col("low") + include_boundary).alias("threshold")
    )
    return materialize(
        targets.drop("wanted").join(thresholds, _PLAN_KEY_COLUMNS, "left"), "mix_plan"
    )


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Allocate each budget across sources by water-filling. Each window partition has only one row per source.

    Sources reach their cap in order of cap-to-weight ratio. Assuming a prefix of that order is capped, the remaining
    budget implies a number of words per unit of weight. The maximum over all prefixes is the correct rate.
    """
    weight = F.greatest("weight", F.lit(0.0))
    size = F.col("source_size")
    cap = F.when(weight > 0, size * max_repeats).otherwise(0)
    budget_window = Window.partitionBy("budget")
    cap_window = budget_window.orderBy(F.try_divide(cap, weight), "_source")
    capped_words = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    remaining_weight = F.sum(weight).over(
        budget_window.orderBy(F.try_divide(cap, weight).desc(), F.desc("_source"))
    )
    words_per_weight = F.try_divide(
        F.col("budget") * F.sum(size).over(budget_window) - capped_words,
        remaining_weight,
    )
    words = F.round("target").cast("long")
    return (
        sources.withColumn(
            "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn("per_weight", words_per_weight)
        .withColumn(
            "target",
            F.least(
                cap.cast("double"), weight * F.max("per_weight").over(budget_window)
            ),
        )
        .withColumn("wanted", F.coalesce(F.try_mod(words, size), F.lit(0)))
        .withColumn(
            "repeats",
            F.coalesce(
                F.round(F.try_divide(words - F.col("wanted"), size)), F.lit(0)
            ).cast("long"),
        )
        .drop("per_weight")
    )


def _build_histogram(hashes: DataFrame, keys: Sequence[str], shift: int) -> DataFrame:
    buckets = hashes.groupBy(*keys, F.shiftright("draw", shift).alias("bucket"))
    return buckets.agg(
        F.sum("size").alias("held"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )


def _find_boundary_buckets(histogram: DataFrame) -> DataFrame:
    """Find the bucket where each source and budget reaches its target. `wanted` is the word count needed from it."""
    offset = F.sum("held").over(
        Window.partitionBy(*_PLAN_KEY_COLUMNS).orderBy("bucket")
    ) - F.col("held")
    buckets = histogram.select(
        *_PLAN_KEY_COLUMNS,
        (F.col("wanted") - offset).alias("wanted"),
        "held",
        "low",
        "high",
    )
    return materialize(
        buckets.filter(F.expr("wanted >= 0 AND wanted < held")), "mix_boundaries"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document and `budget`, adding `source_size`, `target`, `copies` and `taken` (sampled words).

    Documents with no words get zero copies. Input columns with the same names as the added ones are overwritten.
    """
    rule = F.struct("repeats", "threshold").alias("_rule")
    plan_lookup = plan.select(*_PLAN_KEY_COLUMNS, "source_size", "target", rule)
    keyed = documents.drop(*plan_lookup.columns).withColumn(
        "_source", columns.null_safe_key("source")
    )
    copies = F.col("_rule.repeats") + (F.col("draw") < F.col("_rule.threshold")).cast(
        "long"
    )
    return (
        lookup_join(keyed, plan_lookup, ["_source"])
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_source", "_rule")
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode each document into one row per copy, with a zero-based `epoch` column."""
    return mixed.withColumn(
        "epoch",
        F.explode(
            F.slice(F.sequence(F.lit(0), "copies"), 1, F.col("copies").cast("int"))
        ),
    )

"""Document quality rules with statistically calibrated cutoffs.

`add_quality_metrics` computes the rule inputs, `calibrate_cutoffs` selects cutoffs from labelled documents, and
`apply_quality_rules` applies them. At the given confidence, the false rejection rate among good documents that pass the
fixed base rule stays within the given bound in every stratum. This assumes the labelled documents are a random sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.errors import InvalidRequestError
from tillstar.functions.rows import make_struct
from tillstar.llm import columns
from tillstar.operators.skew import lookup_join
from tillstar.storage import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"

RULES = ("symbols", "duplicate_lines", "repeated_words", "long_words")
# Number of steps in the cutoff grid over [0, 1]. The grid is fixed independently of the labels.
GRID_STEPS = 1000
# Shared key for strata with too few labels to calibrate individually.
POOLED_STRATUM = "pooled"

# Enough bits for any array index.
_START_BITS = 31


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, computed over the full `text` without a shuffle.

    - `n_words`, `word_chars` (code points in words), `n_symbols` and `n_lines` (lines containing a word);
    - `n_dup_lines`: how many of those lines duplicate an earlier one;
    - `n_repeat_words`: words covered by a word trigram that occurs more than once;
    - `base_failed`: the text has fewer than 50 words, or more than half of them are repeated.

    A null or empty text gets 0 for every count and fails the base rule. Rows are processed independently, so duplicate
    rows and null ids are preserved. Existing columns with these names are overwritten.
    """
    text = columns.null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN))

    def build_metrics(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return make_struct(
            **{name: value.cast("long") for name, value in values.items()}
        )

    fields = columns.bind_once(
        columns.words(text),
        lambda words: columns.bind_once(lines, lambda x: build_metrics(words, x)),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    metrics = columns.with_struct_fields(documents, fields)
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, in O(n log n), by sorting so that duplicates are adjacent.

    Each n-gram is first sorted as a single long that packs its hash and start index. Only n-grams with a duplicate hash
    are expanded to strings and sorted again, so hash collisions do not affect the count.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            F.get(words, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return make_struct(phrase=F.concat_ws(" ", *get_ngram(start)), start=start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    candidates = _duplicates_by_key(
        F.transform(first_words, pack_ngram),
        key=lambda packed: F.shiftright(packed, _START_BITS),
    )
    repeated = _duplicates_by_key(
        F.transform(candidates, unpack_ngram), key=lambda ngram: ngram.phrase
    )
    return columns.bind_once(F.sort_array(repeated.start), count_covered_words)


def _duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `items` whose `key` occurs more than once. Items must sort by that key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return columns.bind_once(F.sort_array(items), filter_duplicates)


def _grid_steps() -> Column:
    """Return a map from each rule to the document's grid step for that rule. Higher is worse."""
    ratios = F.array(
        F.try_divide("n_symbols", "word_chars"),
        F.try_divide("n_dup_lines", "n_lines"),
        F.try_divide("n_repeat_words", "n_words"),
        1 - F.try_divide("n_words", "word_chars"),
    )
    return F.map_from_arrays(
        F.lit(list(RULES)),
        F.transform(ratios, lambda ratio: F.floor(ratio * GRID_STEPS)),
    )


def calibrate_cutoffs(
    labelled: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
) -> DataFrame:
    """Select per-stratum cutoffs from documents with quality metrics and a `quality` label of 1 (good) or 0 (bad).

    The `max_false_rejection` budget is split equally across rules. A cutoff is certified if an exact binomial test on
    its false rejections shows that its risk is within the rule's budget. The significance level is Bonferroni-corrected
    across strata and rules. A rule's cutoffs are nested, so fixed-sequence testing needs no further correction and any
    certified cutoff is valid. The most accurate one is selected, with ties going to the most lenient.

    Returns one row per `stratum_key` with `n_good`, the `tolerated` false rejections per rule, and `cutoffs`, a map
    from rule to the highest passing grid step. Rules with no certified cutoff that improves accuracy are omitted. Strata
    too small to certify any cutoff are pooled, and the guarantee applies to the pool as a whole. If the pool is still
    too small, it falls back to the largest stratum's cutoffs, provided its own labels certify them jointly.

    Null is treated as a regular stratum. Rows with a missing or invalid label are ignored. Rows are not deduplicated.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise InvalidRequestError(
            "max_false_rejection and confidence must lie between 0 and 1"
        )
    counts = materialize(
        labelled.filter(~F.col("base_failed") & F.col("quality").isin(0, 1))
        .select(
            columns.null_safe_key(stratum_column).alias("stratum_key"),
            "quality",
            F.explode(_grid_steps()),
        )
        .groupBy(
            "stratum_key", F.col("key").alias("rule"), F.col("value").alias("step")
        )
        .agg(
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if(F.col("quality") == 0).alias("bad"),
        ),
        "quality_counts",
    )
    risk = max_false_rejection / len(RULES)
    alpha = (1 - confidence) / (
        len(RULES) * max(counts.select("stratum_key").distinct().count(), 1)
    )
    min_good_count = math.ceil(math.log(alpha) / math.log1p(-risk))

    # Each window partition has at most one row per grid step.
    rule_window = Window.partitionBy("stratum_key", "rule")
    step_desc_window = rule_window.orderBy(F.desc("step"))
    effective_key = F.when(
        F.sum("good").over(rule_window) >= min_good_count, F.col("stratum_key")
    ).otherwise(POOLED_STRATUM)
    step_counts = (
        counts.withColumn("stratum_key", effective_key)
        .groupBy("stratum_key", "rule", "step")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    candidates = step_counts.select(
        "stratum_key",
        "rule",
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(step_desc_window).alias("good_rejected"),
        F.sum(F.col("bad") - F.col("good")).over(step_desc_window).alias("gain"),
        # All cutoffs down to the next non-empty step reject the same labelled documents, so use the midpoint.
        F.floor(
            (F.col("step") + F.lead("step", default=-1).over(step_desc_window)) / 2
        ).alias("cutoff"),
    )
    stratum_sizes = candidates.select("stratum_key", "n_good").distinct()
    strata = stratum_sizes.withColumn("tolerated", _max_allowed_rejections(risk, alpha))
    is_eligible = (F.col("good_rejected") <= F.col("tolerated")) & (F.col("gain") > 0)
    cutoff_entry = F.when(F.col("cutoff").isNotNull(), F.struct("rule", "cutoff"))
    calibration = materialize(
        candidates.join(strata, ["stratum_key", "n_good"])
        .groupBy("stratum_key", "n_good", "tolerated", "rule")
        .agg(
            F.max(F.when(is_eligible, F.struct("gain", "cutoff"))).cutoff.alias(
                "cutoff"
            )
        )
        .groupBy("stratum_key", "n_good", "tolerated")
        .agg(
            F.map_from_entries(F.sort_array(F.collect_list(cutoff_entry))).alias(
                "cutoffs"
            )
        ),
        "quality_cutoffs",
    )
    return _apply_pool_fallback(
        calibration, step_counts, max_false_rejection, alpha * len(RULES)
    )


def _apply_pool_fallback(
    calibration: DataFrame, step_counts: DataFrame, risk: float, alpha: float
) -> DataFrame:
    """Use the largest stratum's cutoffs for an undersized pool if the pool's labels certify them.

    The cutoffs were selected independently of the pool's labels, so a single test at the full `risk` and `alpha` is
    enough and needs only a fifth as many labels. A good document counts once per rule it fails, which is conservative.
    """
    is_undersized = F.col("tolerated").isNull()
    if calibration.filter(is_undersized).isEmpty():
        return calibration
    fallback = (
        calibration.orderBy(F.desc("n_good"), "stratum_key")
        .limit(1)
        .select("cutoffs")
        .scalar()
    )
    rejected = F.coalesce(
        F.sum(F.when(F.col("step") > F.col("lent")[F.col("rule")], F.col("good"))),
        F.lit(0),
    )
    n_rejected = (
        step_counts.filter(F.col("stratum_key") == POOLED_STRATUM)
        .withColumn("lent", fallback)
        .agg(rejected)
        .scalar()
    )
    use_fallback = is_undersized & (
        F.col("rejected") <= _max_allowed_rejections(risk, alpha)
    )
    with_fallback = calibration.withColumns({"lent": fallback, "rejected": n_rejected})
    updated = with_fallback.withColumn(
        "cutoffs", F.when(use_fallback, F.col("lent")).otherwise(F.col("cutoffs"))
    )
    return materialize(updated.select(calibration.columns), "quality_cutoffs")


def _max_allowed_rejections(risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(`n_good`, `risk`) <= k) <= `alpha`, or null if there is none.

    Terms are computed by recurrence. Those more than twelve standard deviations from the mean are negligible in double
    precision and are skipped, so the cost is O(sqrt(`n_good`)).
    """
    trials = F.col("n_good")
    mean = trials * risk
    half_width = 12 * F.sqrt(trials * risk) + 50
    min_k = F.greatest(F.floor(mean - half_width), F.lit(0))
    max_k = F.least(F.ceil(mean + half_width), trials)

    def sum_terms(limit: Column) -> Column:
        """Return the sum relative to the first term (`tail`) and the last `k` whose partial sum is within `limit`."""

        def add_term(acc: Column, k: Column) -> Column:
            tail = acc.tail + acc.term
            next_term = acc.term * (trials - k) / (k + 1) * risk / (1 - risk)
            return make_struct(
                term=next_term, tail=tail, k=F.when(tail <= limit, k).otherwise(acc.k)
            )

        return F.aggregate(
            F.sequence(min_k, max_k),
            make_struct(term=1.0, tail=0.0, k=F.lit(None).cast("long")),
            add_term,
        )

    return columns.bind_once(alpha * sum_terms(F.lit(0.0)).tail, sum_terms).k


def apply_quality_rules(
    metrics: DataFrame, calibration: DataFrame, stratum_column: str = "lang"
) -> DataFrame:
    """Add `broken_rules` (rules whose cutoff is exceeded) and `kept` (all rules pass, including the base rule).

    A document exactly at a cutoff passes. Strata without their own cutoffs fall back to the pooled ones. If there are
    none, or no labels at all, only the base rule applies. Existing columns with the added names are overwritten.
    """
    pooled_cutoffs = (
        calibration.filter(F.col("stratum_key") == POOLED_STRATUM)
        .select("cutoffs")
        .scalar()
    )
    keyed = metrics.drop("_cutoffs").withColumn(
        "_stratum", columns.null_safe_key(stratum_column)
    )
    stratum_cutoffs = calibration.select(
        F.col("stratum_key").alias("_stratum"), F.col("cutoffs").alias("_cutoffs")
    )
    excess = F.map_zip_with(
        _grid_steps(), F.col("_cutoffs"), lambda _, step, cutoff: step - cutoff
    )
    broken_rules = F.map_keys(F.map_filter(excess, lambda _, steps: steps > 0))
    return (
        lookup_join(keyed, stratum_cutoffs, ["_stratum"], "left")
        .withColumn("_cutoffs", F.coalesce("_cutoffs", pooled_cutoffs, F.create_map()))
        .withColumn("broken_rules", broken_rules)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("_stratum", "_cutoffs")
    )

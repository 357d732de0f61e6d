"""Detect benchmark passages in training documents using spaced seeds, allowing for word substitutions.

A seed is a hash of the words selected by a mask. Gaps in the mask tolerate substitutions, so a few masks find every
overlap that would otherwise require much shorter, and much less selective, contiguous n-grams.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InvalidRequestError
from tillstar.llm import bloom, columns
from tillstar.operators.skew import lookup_join
from tillstar.storage import materialize

# Matching ignores case, punctuation and whitespace.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Texts are split into overlapping blocks of words to bound row size regardless of text length.
_BLOCK_WORDS = 256
# About 100 MB, including each seed's context words.
MAX_BROADCAST_SEEDS = 200_000


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed configuration. An overlap is `window` aligned words with at most `substitutions` mismatches.

    The 1s in a mask select the words to hash. The masks must be lossless: for any set of substitution positions, at
    least one mask must fit in the window without selecting any of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 31:
            raise InvalidRequestError(
                "a window holds at most 31 words, and more words than substitutions"
            )
        if not all(
            re.fullmatch("1([01]*1)?", mask) and len(mask) <= self.window
            for mask in self.masks
        ):
            raise InvalidRequestError(
                "a mask is made of 0s and 1s, begins and ends with 1, and fits into the window"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in itertools.combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise InvalidRequestError(
                    f"the masks miss an overlap whose words {replaced} were replaced"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The number of context words needed on each side of a word to cover every window containing it."""
        return self.window - 1


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = SeedScheme(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per overlapping (`doc_id`, `item_id`) pair, with the maximum `matched_words` in any window.

    `first_word` and `last_word` are the document's zero-based word offsets of the first and last confirmed seeds.

    By default, a document overlaps an item if 11 of 13 consecutive aligned words match, with no false negatives. Items
    under 11 words must match in full, and items shorter than every mask are inconclusive and never reported. Null and
    empty texts never match, duplicate rows do not affect the result, and other columns are ignored.

    The corpus is scanned once and never shuffled. The benchmark seeds are counted and broadcast if there are at most
    `max_broadcast_seeds`. Otherwise a Bloom filter is broadcast, and only the document seeds that pass it are shuffled
    for the join, with skewed keys from frequent phrases spread across all tasks. Both strategies give the same result.
    """
    item_seeds = _generate_seeds(benchmark, "item_id", scheme).filter(
        F.col("seed").isNotNull()
    )
    item_seeds = item_seeds.select(
        "item_id", "seed", _seed_context(scheme).alias("expected")
    )
    item_seeds = materialize(item_seeds.distinct(), "benchmark_seeds")
    document_seeds = _generate_seeds(documents, "doc_id", scheme)
    word_index = F.col("block_no").cast("long") * _BLOCK_WORDS + F.col("offset")
    hit_columns = (
        "doc_id",
        word_index.alias("word"),
        _seed_context(scheme).alias("found"),
    )
    if item_seeds.count() <= max_broadcast_seeds:
        hits = document_seeds.join(F.broadcast(item_seeds), "seed").select(
            *hit_columns, "item_id", "expected"
        )
    else:
        filtered_seeds, _ = bloom.sieve(document_seeds, item_seeds, "seed")
        candidates = materialize(
            filtered_seeds.select(*hit_columns, "seed"), "likely_hits"
        )
        hits = lookup_join(candidates, item_seeds, ["seed"], unique_column="doc_id")
    confirmed = columns.with_struct_fields(hits, _count_window_matches(scheme)).filter(
        F.col("matched_words") >= F.col("needed")
    )
    overlaps = confirmed.groupBy("doc_id", "item_id").agg(
        F.min("word").alias("first_word"),
        F.max("word").alias("last_word"),
        F.max("matched_words").alias("matched_words"),
    )
    return materialize(overlaps, "overlaps")


def _generate_seeds(df: DataFrame, id_column: str, scheme: SeedScheme) -> DataFrame:
    """Generate one `seed` per word and mask, or null where the mask extends past the end of the text.

    `offset` is the word's index within its block. `words` contains the block plus `scheme.reach` words on each side.
    """

    def split_blocks(padded: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.size(padded) - scheme.reach, F.lit(1)),
            F.lit(_BLOCK_WORDS),
        )
        return F.transform(
            starts,
            lambda start: F.slice(padded, start, _BLOCK_WORDS + 2 * scheme.reach),
        )

    def compute_seed(mask_index: int, offsets: list[int]) -> Column:
        seed_words = [
            F.get("words", F.col("offset") + (scheme.reach + offset))
            for offset in offsets
        ]
        return F.when(
            seed_words[-1].isNotNull(), F.xxhash64(F.lit(mask_index), *seed_words)
        )

    words = F.regexp_extract_all(
        F.lower(columns.null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )
    padding = F.array_repeat(F.lit(None).cast("string"), scheme.reach)
    blocks = F.posexplode(
        columns.bind_once(F.concat(padding, words), split_blocks)
    ).alias("block_no", "words")
    last_offset = (
        F.least(
            F.greatest(F.size("words") - scheme.reach, F.lit(1)), F.lit(_BLOCK_WORDS)
        )
        - 1
    )
    return (
        df.select(id_column, blocks)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
        .withColumn(
            "seed",
            F.explode(
                F.array(*itertools.starmap(compute_seed, enumerate(scheme.offsets)))
            ),
        )
    )


def _seed_context(scheme: SeedScheme) -> Column:
    """Return the slice of words covering every window that contains the seed's first word."""
    return F.slice("words", F.col("offset") + 1, 2 * scheme.reach + 1)


def _count_window_matches(scheme: SeedScheme) -> Column:
    """Return the maximum `matched_words` in any window around a hit, and the number `needed` to confirm it.

    Compares the actual words rather than their hashes.
    """

    def count_max_matches(bits: Column) -> Column:
        windows = (
            F.shiftright(bits, shift).bitwiseAND(2**scheme.window - 1)
            for shift in range(scheme.window)
        )
        return F.array_max(F.array(*map(F.bit_count, windows)))

    match_flags = F.zip_with(
        "found",
        "expected",
        lambda found, expected: F.when(found == expected, 1).otherwise(0),
    )
    match_count = F.aggregate(
        match_flags,
        F.lit(0).cast("long"),
        lambda acc, bit: 2 * acc + bit,
        count_max_matches,
    )
    threshold = F.least(
        F.size(F.array_compact("expected")), F.lit(scheme.window - scheme.substitutions)
    )
    return F.struct(match_count.alias("matched_words"), threshold.alias("needed"))


def flag_documents(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each document row's `contaminated` flag, matched item count, lowest item ID and first match position.

    Rows with the same `doc_id`, including null, get the same result.
    """
    overlap_stats = overlaps.groupBy(F.col("doc_id").alias("found_id")).agg(
        F.count("*").alias("n_items"),
        F.min("item_id").alias("first_item"),
        F.min("first_word").alias("first_word"),
    )
    return (
        documents.select("doc_id")
        .join(overlap_stats, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .fillna({"n_items": 0})
        .select(
            "doc_id",
            (F.col("n_items") > 0).alias("contaminated"),
            "n_items",
            "first_item",
            "first_word",
        )
    )

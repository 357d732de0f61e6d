"""Semi and anti joins of documents against a table of ids that avoid shuffling document text where possible.

The first applicable strategy is used, based on the type and number of ids. All three return the same rows.

1. Broadcast join. Integer ids are packed into exact bitmaps, one per 64 consecutive values. This handles any subset
   of 64 million sequentially numbered documents, or a million ids of any other kind.
2. Bloom filter. For up to 134 million integer ids, a filter is broadcast and only documents that pass it are shuffled.
3. Shuffle hash join. All documents are shuffled and joined to the bitmaps, with no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillstar.llm import bloom
from tillstar.storage import materialize

# About 80 MB as a hash table.
MAX_BROADCAST_BITMAPS = 1_000_000


def semi_join_ids(
    documents: DataFrame,
    ids: DataFrame,
    max_broadcast_bitmaps: int = MAX_BROADCAST_BITMAPS,
) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is in `ids`, using null-safe equality."""
    return split(documents, ids, max_broadcast_bitmaps)[0]


def anti_join_ids(
    documents: DataFrame,
    ids: DataFrame,
    max_broadcast_bitmaps: int = MAX_BROADCAST_BITMAPS,
) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is not in `ids`, using null-safe equality."""
    return split(documents, ids, max_broadcast_bitmaps)[1]


def split(
    documents: DataFrame,
    ids: DataFrame,
    max_broadcast_bitmaps: int = MAX_BROADCAST_BITMAPS,
) -> tuple[DataFrame, DataFrame]:
    """Split `documents` into (matched, unmatched) rows by whether `doc_id` is in `ids`.

    `ids` may be scanned more than once, so it should be materialized.
    """
    has_integer_ids = all(
        isinstance(df.schema["doc_id"].dataType, IntegralType)
        for df in (documents, ids)
    )
    key, bit_mask = _bitmap_position(packed=has_integer_ids)
    bitmaps = materialize(
        ids.groupBy(key.alias("key")).agg(F.bit_or(bit_mask).alias("bits")),
        "chosen_ids",
    )
    join_condition = key.eqNullSafe(bitmaps["key"]) & (
        bit_mask.bitwiseAND(bitmaps["bits"]) != 0
    )

    def split_by_match(
        left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return left.join(right, join_condition, "left_semi"), left.join(
            right, join_condition, "left_anti"
        )

    if bitmaps.count() <= max_broadcast_bitmaps:
        return split_by_match(documents, F.broadcast(bitmaps))
    if not has_integer_ids or ids.count() > bloom.CAPACITY:
        return split_by_match(documents, bitmaps.hint("shuffle_hash"))
    candidates, pruned = bloom.sieve(
        documents, ids, F.xxhash64(F.col("doc_id").cast("long"))
    )
    matched, false_positives = split_by_match(candidates, bitmaps.hint("shuffle_hash"))
    return matched, pruned.union(false_positives)


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each `doc_id`, including null, that occurs more than once and so does not uniquely identify a row."""
    return materialize(
        df.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id"),
        "shared_ids",
    )


def _bitmap_position(packed: bool) -> tuple[Column, Column]:
    """Return the bitmap key and bit mask for `doc_id`."""
    if not packed:
        return F.col("doc_id"), F.lit(1)
    return F.shiftright("doc_id", 6), F.expr(
        "shiftleft(1L, cast(coalesce(doc_id & 63, 0) AS int))"
    )

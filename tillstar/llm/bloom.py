"""A blocked Bloom filter of bounded size, built and probed using only DataFrame functions."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.storage import materialize

MAX_FILTER_BYTES = 128 * 2**20
# At this capacity (one hash per byte), the largest filter still has a false positive rate below 10%.
CAPACITY = MAX_FILTER_BYTES

# Bits set per hash, all in one 64-bit cell. With one cell per hash, the false positive rate is below 1 in 10,000.
_BITS_PER_HASH = 5
_CELLS_PER_ROW = 64
_BYTES_PER_ROW = 8 * _CELLS_PER_ROW


def sieve(
    rows: DataFrame,
    wanted: DataFrame,
    hashed: Column | str,
    max_bytes: int = MAX_FILTER_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (possible matches, definite non-matches) using a Bloom filter built from `wanted`.

    `wanted` should already be materialized. Rows are matched on the 64-bit hash `hashed`; null hashes never match.

    The filter is broadcast, so `rows` is not shuffled. It uses eight bytes per row of `wanted`, up to `max_bytes`.
    Beyond that limit the false positive rate increases, but there are never false negatives.
    """
    num_filter_rows = max(
        min(math.ceil(wanted.count() / _CELLS_PER_ROW), max_bytes // _BYTES_PER_ROW), 1
    )
    # Successive 6-bit chunks of the hash (0-63) select the cell and bit positions. The remaining bits select the row.
    cell, *positions = (
        F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(1 + _BITS_PER_HASH)
    )
    row = F.shiftrightunsigned(hashed, 6 * (1 + _BITS_PER_HASH)) % num_filter_rows
    mask = reduce(
        lambda acc, pos: acc.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        ),
        positions,
        F.lit(0),
    )

    cells = (
        F.bit_or(F.when(F.col("cell") == i, F.col("mask")))
        for i in range(_CELLS_PER_ROW)
    )
    entries = wanted.select(row.alias("row"), cell.alias("cell"), mask.alias("mask"))
    # Repartition first: with map-side aggregation, every task would shuffle a nearly empty copy of the whole filter.
    bloom = materialize(
        entries.repartition("row").groupBy("row").agg(F.array(*cells).alias("cells")),
        "bloom_filter",
    )
    may_match = (row == bloom["row"]) & (
        F.get(bloom["cells"], cell).bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom), may_match, "left_semi"), rows.join(
        F.broadcast(bloom), may_match, "left_anti"
    )

"""Handle data skew, where a single key may account for a large fraction of all rows.

Aggregations need no special handling, since Spark partially aggregates before the shuffle. Windows and joins do:

- A window processes each key in a single task. `split_hot_keys` separates the keys that are too large for that.
- So does a shuffle join. Adaptive query execution splits some skewed partitions, but not when the next step
  reuses the partitioning, nor when a hot key's rows compress well. `lookup_join` salts the hot keys instead.
"""

from __future__ import annotations

import math
import posixpath
import re
from collections.abc import Sequence
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import storage

# A key is hot if it alone would fill a quarter of an average shuffle partition.
_HOT_KEYS_PER_PARTITION = 4
_PROBED_SHARE = 0.01
# Keys with fewer sampled rows cannot be estimated reliably, and are too small to cause a straggler task.
_MIN_PROBED_ROWS = 10
# Maximum on-disk bytes that one task can safely load into a hash table.
_MAX_HASHED_BYTES = 8 * 2**20
# Above this file count, measure the parent directories instead, since each path costs one request.
_MAX_FILES_TO_MEASURE = 16


class SkewProbe:
    """Sample `rows` in one scan to find the `hot_hashes` of each of `keys`, for a shuffle into `partitions`."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[tuple[str, ...]],
        partitions: int | None = None,
    ):
        max_hot_keys = _HOT_KEYS_PER_PARTITION * (
            partitions or _shuffle_partitions(rows.sparkSession)
        )
        hashes = [F.xxhash64(*key) for key in keys]
        sample = rows.sample(fraction=_PROBED_SHARE, seed=0)
        # In each grouping set the other keys' hashes are null. The empty set counts the whole sample, so it sorts first.
        counts = sample.groupingSets(
            [*([key_hash] for key_hash in hashes), []], *hashes
        ).count()
        candidates = counts.filter(F.col("count") >= _MIN_PROBED_ROWS)
        top_groups = candidates.orderBy(F.desc("count")).take(
            max_hot_keys * len(keys) + 1
        )
        hot_groups = [
            group
            for group in top_groups
            if group["count"] * max_hot_keys >= top_groups[0]["count"]
        ]
        self.hot_hashes = {
            key: [group[i] for group in hot_groups if group[i] is not None]
            for i, key in enumerate(keys)
        }


def has_hot_key(
    rows: DataFrame | SkewProbe, keys: Sequence[str], partitions: int | None = None
) -> Column:
    """Return a predicate matching rows whose key would cause skew if `rows` were shuffled into `partitions` by key.

    Key frequencies are estimated from a sample, as Spark does for range partitioning. Sampling only affects
    how rows are routed, never whether they are included. There are at most four hot keys per partition, so
    one row per hot key can always be broadcast. Pass an existing `SkewProbe` as `rows` to reuse its results.
    """
    probe = (
        rows
        if isinstance(rows, SkewProbe)
        else SkewProbe(rows, [tuple(keys)], partitions)
    )
    return F.xxhash64(*keys).isin(probe.hot_hashes[tuple(keys)])


class HotKeyCache:
    """Thread-safe cache of a table's hot key predicates, so each join key is sampled only once."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._found: dict[tuple[str, ...], Column] = {}
        self._lock = Lock()

    def find(self, keys: Sequence[tuple[str, ...]]) -> None:
        """Detect hot values for all uncached `keys` in a single scan."""
        with self._lock:
            uncached_keys = [key for key in keys if key not in self._found]
            if uncached_keys:
                probe = SkewProbe(self._rows, uncached_keys)
                self._found |= {key: has_hot_key(probe, key) for key in uncached_keys}

    def of(self, *keys: str) -> Column:
        self.find([keys])
        return self._found[keys]


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (regular rows, hot key rows), based on the session's shuffle partition count."""
    is_hot = has_hot_key(rows, keys)
    return rows.filter(~is_hot), rows.filter(is_hot)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    probed: DataFrame | HotKeyCache | None = None,
    unique_column: str | None = None,
) -> DataFrame:
    """Join `rows` to a materialized `lookup` table with one row per key, using an inner, left, semi or anti join.

    If the lookup's files fit the session's broadcast threshold, Spark is left to broadcast it. If it is larger or
    not file-backed, hot keys are salted across all tasks, and only their lookup rows are replicated.

    Pass `probed` to detect hot keys in the source of `rows` when `rows` is expensive to compute. A stream cannot be
    sampled, so it needs a stored table with similar keys as `probed`. The salt is derived from the input partition
    id, or from `unique_column` for a more even distribution. Both are deterministic across task retries.
    """
    spark = rows.sparkSession
    lookup_bytes = _stored_bytes(lookup)
    if lookup_bytes <= _broadcast_threshold(spark):
        return rows.join(lookup, list(keys), how)

    num_salts = _shuffle_partitions(spark)
    is_hot = (
        probed
        if isinstance(probed, HotKeyCache)
        else HotKeyCache(rows if probed is None else probed)
    ).of(*keys)
    # Use a shuffle hash join to avoid sorting when each lookup partition fits in a task's memory.
    strategy = (
        "shuffle_hash" if lookup_bytes / num_salts <= _MAX_HASHED_BYTES else "merge"
    )
    # Align the join key types, since equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in keys}
    )
    salt_source = F.hash(unique_column) if unique_column else F.spark_partition_id()
    salted_rows = rows.withColumn(
        "_salt", F.when(is_hot, F.pmod(salt_source, F.lit(num_salts))).otherwise(0)
    )
    salted_lookup = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_rows.join(salted_lookup.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` is small enough for `lookup_join` to join it without a shuffle."""
    return _stored_bytes(table) <= _broadcast_threshold(table.sparkSession)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _stored_bytes(table: DataFrame) -> float:
    """Return an upper bound on the size of the input files of `table`, or infinity if it has none."""
    files = [unquote(path) for path in table.inputFiles()]
    if not files:
        return math.inf
    paths = (
        files
        if len(files) <= _MAX_FILES_TO_MEASURE
        else set(map(posixpath.dirname, files))
    )
    return sum(storage.size_in_bytes(table.sparkSession, path) for path in paths)

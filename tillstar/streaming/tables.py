"""A Parquet table that supports idempotent merges of streaming micro-batches."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.operators.frames import conform_to_table, empty_table, union_all
from tillstar.schema import Table
from tillstar.sources.tables import read_path

_LAYER_NAME_PATTERN = re.compile(r"layer-(\d+)-(\d+)_\w+")
_ORDERED_PAGE_ROWS = 2000
_MAX_KEY_RANGES = 128


class _Layer(NamedTuple):
    """The merged rows of versions `first` through `last`. Version 0 is the seed, and version n + 1 is batch n."""

    first: int
    last: int
    path: str


@dataclass
class MergedTable:
    """A layered Parquet table that is updated by merging in each micro-batch.

    `combine` reduces the union of existing and incoming rows to the table's new contents, for example the
    latest row per key. It must only combine rows that share the same `key`. `seed` is the path of an existing
    table that provides the initial rows and is never modified.

    If the table is small or has no `key`, each batch rewrites it in full. A large table is not rewritten for
    a small batch: changes accumulate in delta layers, and a layer is compacted into the next older one once
    it reaches half that layer's size. This keeps write amplification logarithmic.

    If `ordered` is set, layers are sorted by `key`, which must be an integer column. This lets `rows_before`
    skip Parquet pages that cannot contain the requested keys.
    """

    spark: SparkSession
    folder: str
    table: Table
    combine: Callable[[DataFrame], DataFrame]
    key: str | None = None
    seed: str | None = None
    ordered: bool = False
    small_bytes: int = 64 * 2**20
    # Retention period for superseded layers, so that in-flight reads can finish.
    keep_seconds: float = 3600
    _written: set[str] = field(default_factory=set, init=False, repr=False)
    _replaced_at: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.table.name}"

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        layers = self._layers()
        if layers and layers[0].last >= version:
            # The batch is already stored, but a stateful stream only commits its state if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        layers_to_compact = self._due_for_merging(layers)
        layer_name = storage.unique_name(
            f"layer-{layers_to_compact[-1].first if layers_to_compact else version}-{version}"
        )
        path = f"{self.path}/{layer_name}"
        existing_df = self._read_layers(layers_to_compact)
        merged_df = self.combine(
            existing_df.unionByName(batch_df, allowMissingColumns=True).select(
                self.table.columns
            )
        )
        self._write(conform_to_table(merged_df, self.table), path)
        self._written.add(path)
        self._retire(
            [layer.path for layer in layers_to_compact if layer.path in self._written]
        )

    def read(self) -> DataFrame:
        """Return the current rows. Rows in the base (oldest and largest) layer are merged only if their key has updates."""
        layers = self._layers()
        if len(layers) < 2:
            return self._read_layers(layers)
        base_df = self._read_layers(layers[-1:])
        changes_df = self._read_layers(layers[:-1])
        changed_keys_df = changes_df.select(
            F.col(self.key).alias("changed_key")
        ).distinct()
        join_condition = F.col(self.key).eqNullSafe(F.col("changed_key"))
        merged_df = self.combine(
            base_df.join(changed_keys_df, join_condition, "left_semi").unionByName(
                changes_df
            )
        )
        return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
            conform_to_table(merged_df, self.table)
        )

    def rows_before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the given keys as they were before batch `batch_id` was merged."""
        layers = self._layers(through=batch_id)
        df = self._read_layers(layers)
        if layers and self.ordered:
            df = df.filter(
                _in_any_range(self.key, _compute_key_ranges(keys_df, self.key))
            )
        return self.combine(df.join(keys_df.select(self.key), self.key, "left_semi"))

    def _write(self, df: DataFrame, path: str) -> None:
        if self.ordered:
            sorted_df = df.repartitionByRange(self.key).sortWithinPartitions(self.key)
            storage.writer(sorted_df).option(
                "parquet.page.row.count.limit", _ORDERED_PAGE_ROWS
            ).save(path)
        else:
            storage.writer(df).save(path)

    def _read_layers(self, layers: list[_Layer]) -> DataFrame:
        layer_dfs = [
            read_path(self.spark, layer.path, self.table).select(self.table.columns)
            for layer in layers
        ]
        return (
            union_all(layer_dfs) if layer_dfs else empty_table(self.spark, self.table)
        )

    def _layers(self, through: float = float("inf")) -> list[_Layer]:
        """Return the layers of the latest version at or before `through`, newest first."""
        matches = filter(
            None,
            map(
                _LAYER_NAME_PATTERN.fullmatch, storage.list_names(self.spark, self.path)
            ),
        )
        stored_layers = [
            _Layer(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
        ]
        layers = []
        for layer in sorted(stored_layers, key=lambda layer: layer.last, reverse=True):
            if layer.last <= through and storage.is_write_complete(
                self.spark, layer.path
            ):
                layers.append(layer)
                through = layer.first - 1
        return (
            [*layers, _Layer(0, 0, self.seed)] if self.seed and through >= 0 else layers
        )

    def _due_for_merging(self, layers: list[_Layer]) -> list[_Layer]:
        if not self.key:
            return layers
        candidates, candidate_bytes = [], 0
        for layer in layers:
            layer_bytes = storage.size_in_bytes(self.spark, layer.path)
            if candidates and layer_bytes > max(self.small_bytes, 2 * candidate_bytes):
                break
            candidates.append(layer)
            candidate_bytes += layer_bytes
        return (
            candidates
            if len(candidates) > 1 or candidate_bytes <= self.small_bytes
            else []
        )

    def _retire(self, paths: list[str]) -> None:
        """Mark layers written by this instance as superseded, and delete those past the retention period."""
        now = time.monotonic()
        for path in [
            path
            for path, replaced_at in self._replaced_at.items()
            if now - replaced_at >= self.keep_seconds
        ]:
            storage.remove_owned_folder(self.spark, path)
            self._written.remove(path)
            del self._replaced_at[path]
        self._replaced_at |= dict.fromkeys(paths, now)


def _compute_key_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a bounded number of ranges that cover all keys in `df` and exclude the largest gaps between them.

    Keys are grouped into buckets that are narrow enough to reveal those gaps, but few enough to collect to the driver.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket = F.floor(
        F.col(key) / max((max_key - min_key) / (100 * _MAX_KEY_RANGES), 1.0)
    )
    bucket_bounds = sorted(
        row[1:] for row in df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    indices_by_gap_desc = sorted(
        range(1, len(bucket_bounds)),
        key=lambda i: bucket_bounds[i - 1][1] - bucket_bounds[i][0],
    )
    split_indices = [
        0,
        *sorted(indices_by_gap_desc[: _MAX_KEY_RANGES - 1]),
        len(bucket_bounds),
    ]
    return [
        (bucket_bounds[start][0], bucket_bounds[end - 1][1])
        for start, end in pairwise(split_indices)
    ]


def _in_any_range(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build the range predicate as a balanced OR tree, since Spark and Parquet both traverse it recursively."""
    if len(ranges) < 2:
        return F.col(key).between(*ranges[0]) if ranges else F.lit(False)
    mid = len(ranges) // 2
    return _in_any_range(key, ranges[:mid]) | _in_any_range(key, ranges[mid:])

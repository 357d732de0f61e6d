"""Near-duplicate detection using circulant MinHash, LSH banding, exact Jaccard similarity and connected components.

No step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are linked to the one with the lowest ID, and only that one is processed
   further.
2. The lowest ID in a bucket is its leader. All documents in a leader's buckets form a candidate group, so every
   candidate pair falls within a group, and a pair that collides in many bands usually appears in just one.
3. Each candidate group is sent to one task, which computes exact similarities and returns a spanning forest. Large
   groups are partitioned into tiles of bounded size, with the leader replicated to every tile.
4. This leaves the cross-tile pairs that are not yet in the same component. At least one document in such a pair is an
   outlier (`is_stray`), meaning it is outside the group's largest component. Outliers with too many exclusive shingles
   are pruned, and only the rest are compared against every tile of their group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.errors import InvalidRequestError
from tillstar.llm import batches, selection
from tillstar.llm.components import connected_components
from tillstar.llm.minhash import CirculantMinHash, merge_similar, shingle_sets
from tillstar.operators.skew import lookup_join, split_hot_keys
from tillstar.storage import materialize

# Maximum tiles per candidate group for load balancing. Exceeded only if the tiles would not otherwise fit in memory.
_TILES_FOR_BALANCE = 32
# Per-document memory overhead in a tile, measured in shingles.
_DOCUMENT_OVERHEAD = 100
# Shingling uses over ten times the memory of the input text, and larger slices are no faster.
_SHINGLE_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their `shingle_words`-word shingle sets have Jaccard similarity of at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80
    # The LSH false negative rate at similarity s is (1 - s ** rows) ** bands: 5e-6 at 0.8, 7e-14 at 0.9.
    bands: int = 40
    rows: int = 6
    seed: int = 0
    # Groups larger than `tile_documents` are split across tasks. A tile holds at most about `tile_shingles` shingles.
    tile_documents: int = 256
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(
                self.shingle_words,
                self.bands,
                self.rows,
                self.tile_documents,
                self.tile_shingles,
            )
            < 1
        ):
            raise InvalidRequestError(
                "shingles, bands and tiles need a size of at least 1"
            )
        if not 0 < self.min_percent <= 100:
            raise InvalidRequestError("min_percent must be above 0 and at most 100")


def find_duplicate_groups(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest ID in the connected component) and `kept` per row.

    A text that is null or has no words matches nothing. Rows sharing a `doc_id` are treated as one document with the
    edges of all its texts, and each gets an output row. Rows with a null ID are excluded from matching and kept, with
    a null component. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(_compute_sketches(texts, settings), "sketches")
    canonical, exact_edges = _deduplicate_sketches(
        sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    )
    groups = _build_candidate_groups(canonical, settings)
    candidates = _materialize_candidates(texts, groups)
    parents = connected_components(
        exact_edges.unionByName(_find_edges_within_tiles(candidates, settings))
    )
    cross_tile_edges = _find_cross_tile_edges(groups, parents, candidates, settings)
    if cross_tile_edges is not None and not cross_tile_edges.isEmpty():
        parents = connected_components(parents.unionByName(cross_tile_edges))
    labeled = _with_component_id(sketches.select("doc_id", "n_shingles"), parents)
    return labeled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def deduplicate(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the full rows of `documents` that `find_duplicate_groups` marks as kept, deduplicated on ID and text."""
    groups = materialize(find_duplicate_groups(documents, settings), "groups")
    retained = selection.anti_join_ids(documents, groups.filter(~F.col("kept")))
    duplicate_ids = selection.find_duplicate_ids(groups.filter("kept"))
    if duplicate_ids.isEmpty():
        return retained
    duplicate_id_rows, unique_id_rows = selection.split(retained, duplicate_ids)
    return unique_id_rows.unionByName(
        duplicate_id_rows.dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def sketch_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(settings.bands, settings.rows, settings.seed)
        for batch in batches.slice_batches(batch_iter, "text", _SHINGLE_SLICE_BYTES):
            sets = list(shingle_sets(batch["text"], settings.shingle_words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "buckets": [hasher.buckets(shingles) for shingles in sets],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the canonical (lowest-ID) sketch for each distinct shingle set, and edges linking its duplicates to it."""
    deduplicated = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_copy"),
        *(F.any_value(name).alias(name) for name in ("n_shingles", "buckets")),
    )
    canonical = materialize(deduplicated, "originals")
    parents = canonical.filter(F.col("doc_id") < F.col("last_copy")).select(
        "digest", F.col("doc_id").alias("parent")
    )
    edges = lookup_join(
        sketches.select("doc_id", "digest"), parents, ["digest"], unique_column="doc_id"
    )
    return canonical, edges.select(F.col("doc_id").alias("node"), "parent")


def _build_candidate_groups(
    sketches: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return one row per `leader` and member `doc_id`, with its `n_shingles` and the group's number of `tiles`.

    Bucket entries are shuffled once. The few hot buckets avoid that shuffle by getting their leaders via broadcast.
    """
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    regular, hot = split_hot_keys(entries, ["bucket"])
    window = Window.partitionBy("bucket")
    min_id = F.min("doc_id")
    labeled = regular.withColumn(
        "leader", F.when(F.count("*").over(window) > 1, min_id.over(window))
    ).dropna()
    labeled = labeled.unionByName(
        hot.join(
            F.broadcast(hot.groupBy("bucket").agg(min_id.alias("leader"))), "bucket"
        )
    )
    members = materialize(
        labeled.select("leader", "doc_id", "n_shingles").distinct(), "members"
    )
    return materialize(
        _with_group_aggregates(members, _tile_count(settings).alias("tiles")), "circles"
    )


def _with_group_aggregates(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Join per-group aggregates onto each member. A window function would put a large group in a single task."""
    group_stats = materialize(
        members.groupBy("leader").agg(*aggregates), "circle_totals"
    )
    return lookup_join(members, group_stats, ["leader"], unique_column="doc_id")


def _min_tiles_for_size(settings: SimilaritySettings, condition: Column) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.col("n_shingles") + _DOCUMENT_OVERHEAD))
        / settings.tile_shingles
    )


def _tile_count(settings: SimilaritySettings) -> Column:
    tiles_for_balance = F.least(
        F.ceil(F.count("*") / settings.tile_documents), F.lit(_TILES_FOR_BALANCE)
    )
    return F.greatest(tiles_for_balance, _min_tiles_for_size(settings, F.lit(True)))


def _assigned_tile(count_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("leader", "doc_id"), count_col))


def _all_tiles(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _tile_assignments(
    tiles: Column, visits: Callable[[Column], Column] = lambda _: F.lit(False)
) -> Column:
    """Collect a document's `tiles` across its groups (at most one per band). `visits` flags probe-only assignments."""
    per_group = F.transform(
        tiles,
        lambda tile: F.struct(
            "leader", tile.alias("tile"), visits(tile).alias("visits")
        ),
    )
    return F.flatten(F.collect_list(per_group)).alias("seats")


def _materialize_candidates(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Materialize each candidate document's distinct `texts` (usually one) and its tile assignments (`seats`)."""
    tiles = F.when(F.col("doc_id") == F.col("leader"), _all_tiles("tiles")).otherwise(
        _assigned_tile("tiles")
    )
    assigned = groups.groupBy("doc_id").agg(
        _tile_assignments(tiles), (F.max("tiles") > 1).alias("in_divided_circle")
    )
    doc_texts = (
        selection.semi_join_ids(texts, groups)
        .groupBy("doc_id")
        .agg(F.collect_set("text").alias("texts"))
    )
    return materialize(
        doc_texts.join(assigned, "doc_id").withColumn("component_id", F.col("doc_id")),
        "candidates",
    )


def _find_cross_tile_edges(
    groups: DataFrame,
    parents: DataFrame,
    candidates: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame | None:
    """Return edges between components found by comparing outliers across tiles, or None if no group was split."""
    split_groups = groups.filter(F.col("tiles") > 1)
    if split_groups.isEmpty():
        return None
    texts = candidates.filter("in_divided_circle").select("doc_id", "texts")
    members = _with_group_aggregates(
        _find_unresolved_members(
            _with_component_id(split_groups, parents), texts, settings
        ),
        _tile_count(settings).alias("tiles"),
        _min_tiles_for_size(settings, F.col("is_stray")).alias("shifts"),
    ).dropna(subset="shifts")

    # Outliers probe the tiles in batches of bounded size (`shifts`). Each (tile, batch) pair is one work unit.
    def work_unit_ids(tiles: Column, batch_ids: Column) -> Column:
        offsets = F.transform(tiles, lambda tile: tile * F.col("shifts"))
        return F.flatten(
            F.transform(
                offsets,
                lambda offset: F.transform(batch_ids, lambda batch: offset + batch),
            )
        )

    build_units = work_unit_ids(_assigned_tile("tiles"), _all_tiles("shifts"))
    probe_units = work_unit_ids(_all_tiles("tiles"), _assigned_tile("shifts"))
    units = F.when(
        F.col("is_stray"), F.array_union(build_units, probe_units)
    ).otherwise(build_units)
    assignments = _tile_assignments(
        units,
        visits=lambda unit: F.floor(unit / F.col("shifts"))
        != _assigned_tile("tiles")[0],
    )
    assigned = (
        members.groupBy("doc_id", "component_id").agg(assignments).join(texts, "doc_id")
    )
    return materialize(_find_edges_within_tiles(assigned, settings), "further_links")


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the members of split groups that could still match another member, flagging outliers with `is_stray`.

    Groups with the same largest component are merged, with that component as leader, so each outlier is checked once.
    """
    members = materialize(
        members.join(_count_exclusive_shingles(texts, settings), "doc_id", "left"),
        "divided_circles",
    )
    sizes = members.groupBy("leader", "component_id").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("least")
    )
    group_stats = sizes.groupBy("leader").agg(
        F.max(F.struct("n", "component_id")).component_id.alias("largest"),
        F.min("least").alias("least"),
    )
    # Jaccard upper bound: assume a match has all the member's non-exclusive shingles and as few others as the group's
    # minimum set size allows.
    max_overlap = F.col("n_shingles") - F.coalesce("n_own", F.lit(0))
    min_union = F.col("n_shingles") + F.greatest(F.col("least") - max_overlap, F.lit(0))
    is_outlier = (F.col("component_id") != F.col("largest")).alias("is_stray")
    unresolved = (
        lookup_join(
            members,
            materialize(group_stats, "largest"),
            ["leader"],
            unique_column="doc_id",
        )
        .filter(100 * max_overlap >= settings.min_percent * min_union)
        .select(
            F.col("largest").alias("leader"),
            "doc_id",
            "n_shingles",
            "component_id",
            is_outlier,
        )
    )
    return materialize(unresolved.distinct(), "undecided")


def _count_exclusive_shingles(
    texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """For each `doc_id` with a single text, count its shingles that appear nowhere else in `texts` (`n_own`)."""

    def count_shingles(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(batch_iter, "text"):
            sets = list(shingle_sets(batch["text"], settings.shingle_words))
            text_idx = np.repeat(
                np.arange(len(sets)), [len(shingles) for shingles in sets]
            )
            shingles, first_idx, doc_freqs = np.unique(
                np.concatenate(sets), return_index=True, return_counts=True
            )
            arrays = (
                shingles.view(np.int64),
                batch["owner"].take(text_idx[first_idx]),
                doc_freqs,
            )
            yield pa.record_batch(list(arrays), ["shingle", "owner", "holders"])

    single_text_doc_id = F.when(F.size("texts") == 1, F.col("doc_id")).alias("owner")
    return (
        texts.select(single_text_doc_id, F.explode("texts").alias("text"))
        .mapInArrow(count_shingles, "shingle long, owner long, holders long")
        .groupBy("shingle")
        .agg(F.min("owner").alias("doc_id"), F.sum("holders").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )


def _find_edges_within_tiles(
    candidates: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Compare full shingle sets within each tile, and link each component to the lowest component it merges with."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("visits")
        batch_iter = batches.slice_batches(
            tile.to_batches(), "text", _SHINGLE_SLICE_BYTES
        )
        sets = [
            shingles
            for batch in batch_iter
            for shingles in shingle_sets(batch["text"], settings.shingle_words)
        ]
        old_labels = tile["component_id"].to_numpy()
        new_labels = merge_similar(
            sets,
            old_labels,
            settings.min_percent,
            visitors=tile["visits"].to_numpy().sum(),
        )
        nodes, first_idx = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {"node": nodes, "parent": new_labels[old_labels != new_labels][first_idx]}
        )

    tiles = candidates.withColumn("text", F.explode("texts")).select(
        F.inline("seats"), "component_id", "text"
    )
    return tiles.groupBy("leader", "tile").applyInArrow(
        find_edges, "node long, parent long"
    )


def _with_component_id(df: DataFrame, parents: DataFrame) -> DataFrame:
    joined = df.join(parents.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))

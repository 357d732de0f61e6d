"""Assemble multiline CSV records in the task that reads them, to avoid shuffling their text.

A line is unbalanced (`is_uneven`) if it has an odd number of quotes. Within a file, such lines alternately open and
close a record. A task that starts mid-file does not know the quote state, so it speculatively merges lines whose
combined quoting is valid. The count of unbalanced lines in the preceding splits then determines which of its rows
actually start outside quotes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tillstar import storage
from tillstar.functions.csv import VALID_QUOTING_RE2
from tillstar.schema import CSV_LINES, schema_of
from tillstar.sources.text_files import (
    SPLIT_KEY,
    sum_over_preceding_splits,
    compute_split_offsets,
    with_line_numbers,
)

_LINE_COUNTS_SCHEMA = schema_of(
    line_count=LongType(), is_uneven=BooleanType(), uneven_before=LongType()
)


def assemble_records(scan_df: DataFrame, max_lines: int) -> tuple[DataFrame, DataFrame]:
    """Split a scan into complete records of up to `max_lines` lines and unresolved lines that still need merging.

    Lines are unresolved if their record crosses a split or batch boundary, or if a stray quote affects them.
    Each file's first record is returned with them, so headers can be found without scanning the complete records.
    Both DataFrames have the columns `file_name`, `line_no` and `line_text`.
    """
    merged_df = scan_df.mapInArrow(
        partial(_merge_adjacent_lines, max_lines=max_lines),
        StructType([*scan_df.schema, *_LINE_COUNTS_SCHEMA]),
    )
    materialized_df = storage.materialize(merged_df, "csv_lines", compact=True)
    numbered_df = with_line_numbers(
        materialized_df,
        compute_split_offsets(materialized_df, F.col("line_count"), _uneven_offsets()),
    )
    is_complete = ~F.col("is_uneven") & (
        (F.col("uneven_before") + F.col("uneven_offset")) % 2 == 0
    )
    is_resolved = is_complete & (F.col("line_no") > 1)
    unresolved_df = (
        numbered_df.filter(~is_resolved)
        .select(
            "file_name",
            "line_no",
            F.posexplode(F.split("line_text", "\n")).alias("place", "line_text"),
        )
        .select(
            "file_name",
            (F.col("line_no") + F.col("place")).alias("line_no"),
            "line_text",
        )
    )
    return numbered_df.filter(is_resolved).select(
        CSV_LINES.columns
    ), storage.materialize(unresolved_df, "loose_lines", compact=True)


def _uneven_offsets() -> Column:
    """Compute each split's `uneven_offset`, which converts a per-task count of unbalanced lines to a per-file count."""
    return (
        sum_over_preceding_splits(F.count_if("is_uneven")) - F.min("uneven_before")
    ).alias("uneven_offset")


def _merge_adjacent_lines(
    batches: Iterator[pa.RecordBatch], max_lines: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate record or unmerged line. `uneven_before` counts the task's preceding unbalanced rows."""
    unbalanced_count = 0
    for batch in batches:
        # Cast to binary because a file may not be valid UTF-8.
        lines = batch["line_text"].cast(pa.large_binary())
        is_unbalanced = pc.count_substring(lines, '"').to_numpy() % 2 == 1
        is_row_start = np.ones(len(batch) + 1, dtype=bool)
        for first, last in _find_candidate_records(
            batch, lines, np.flatnonzero(is_unbalanced), max_lines
        ):
            if is_unbalanced[first]:
                is_unbalanced[first] = is_unbalanced[last] = is_row_start[
                    first + 1 : last + 1
                ] = False
        offsets = np.flatnonzero(is_row_start)
        is_unbalanced = is_unbalanced[offsets[:-1]]
        columns = {
            name: batch[name].take(offsets[:-1])
            for name in batch.schema.names
            if name != "line_text"
        }
        columns["line_text"] = _concat_line_ranges(lines, offsets).cast(
            batch["line_text"].type, safe=False
        )
        counts = (
            np.diff(offsets),
            is_unbalanced,
            unbalanced_count + np.cumsum(is_unbalanced) - is_unbalanced,
        )
        yield pa.RecordBatch.from_pydict(
            columns | dict(zip(_LINE_COUNTS_SCHEMA.fieldNames(), counts))
        )
        unbalanced_count += is_unbalanced.sum()


def _find_candidate_records(
    batch: pa.RecordBatch,
    lines: pa.Array,
    unbalanced_indices: np.ndarray,
    max_lines: int,
) -> list[list[int]]:
    """Return index pairs of successive unbalanced lines that delimit a validly quoted record within one split.

    Adjacent pairs may share a line.
    """
    if len(unbalanced_indices) < 2:
        return []
    first = unbalanced_indices[:-1]
    last = unbalanced_indices[1:]
    records = pc.binary_join_element_wise(
        _concat_line_ranges(lines, unbalanced_indices),
        lines.take(last),
        pa.scalar(b"\n", lines.type),
    )
    same_split = (
        pc.equal(batch[name].take(first), batch[name].take(last)) for name in SPLIT_KEY
    )
    conditions = [
        last - first < max_lines,
        pc.match_substring_regex(records, VALID_QUOTING_RE2),
        *same_split,
    ]
    return np.column_stack([first, last])[
        np.all([np.asarray(condition) for condition in conditions], axis=0)
    ].tolist()


def _concat_line_ranges(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, lines), pa.scalar(b"\n", lines.type)
    )

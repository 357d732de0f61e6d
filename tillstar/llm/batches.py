"""Helpers for operators that process Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target number of text bytes a task processes at a time. A longer text is still processed whole.
SLICE_BYTES = 8 * 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices containing about `size` bytes of `column`, preserving row order.

    Arrow's memory pool retains freed memory and workers outlive their tasks, so unused memory is released after each
    batch that reaches `size`.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(lengths, dtype=np.int64) // size
        for start, count in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, count)
        if slice_ids.any():
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of `texts` in order, and each word's parent index. Null texts yield no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    return (
        tokens.filter(is_word),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def offsets(parent_indices: np.ndarray, num_texts: int) -> np.ndarray:
    """Return each text's start offset in the flattened word array, followed by the final end offset."""
    return np.searchsorted(parent_indices, np.arange(num_texts + 1))

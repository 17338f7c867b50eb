"""Array helpers for the Arrow batches that Spark passes to Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than their input, so slice batches to limit memory use.
SLICE_BYTES = 2 << 20
SLICE_ITEMS = 1 << 18


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split consecutive items into slices. A slice may exceed ``budget``, but by less than its last item's size."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(starts // budget, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(sizes)]))


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``SLICE_BYTES`` of ``text`` each. ``text`` must not be null."""
    for batch in batches:
        for span in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[span]


def iter_list_slices(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield numeric lists as flattened ``(values, sizes)`` pairs of about ``SLICE_ITEMS`` values each."""
    sizes = lists.value_lengths().to_numpy()
    for span in slice_by_budget(sizes, SLICE_ITEMS):
        yield lists[span].flatten().to_numpy(), sizes[span]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)

"""Ragged array helpers: variable-length segments, such as texts or token lists, stored as flat values and offsets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_segment_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices of segments, each with at most `batch_size` elements excluding its last segment."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // batch_size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(offsets) - 1]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 `data` and `offsets` without copying the data."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of each list."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently, so the result is unaffected by neighbouring segments."""
    return np.bincount(offsets_to_segment_ids(offsets), values, len(offsets) - 1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` for integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )

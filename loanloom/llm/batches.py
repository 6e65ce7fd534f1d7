"""Helpers for Python workers that process Arrow batches of whole documents."""

import pickle
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Bytes of text per batch. A task's working memory is a small multiple of this or its longest text.
BATCH_BYTES = 4 << 20

Span = tuple[int, int]


class _PickleByValue:
    """Unpickles as the wrapped object, including its class, even if this package is not installed."""

    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcasts an object of bounded size once per Python worker, for reuse across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Returns the concatenated bytes and each value's offset, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Builds an Arrow binary array from bytes and offsets. Inverse of ``flatten_binary_array``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yields slices of values totalling at most ``max_size``. An oversized value gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Splits batches so that each has at most ``max_bytes`` of ``content``, or a single row."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            flatten_binary_array(batch["content"])[1], max_bytes
        ):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Converts consecutive sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_index_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenates ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Returns the 8-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merges overlapping or adjacent spans and returns them sorted. Ends are exclusive."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged

"""Helpers for functions that stream Arrow batches through a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the offsets of its rows; nulls are empty."""
    kind = pa.large_binary()
    column = column.cast(kind) if pa.types.is_binary(column.type) or pa.types.is_large_binary(
        column.type) else column.cast(pa.large_string()).view(kind)
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose text takes about `size` bytes, or one long row."""
    _, offsets = text_buffers(batch.column(column))
    at = 0
    while at < len(batch):
        end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        end = min(max(end, at + 1), len(batch))
        yield batch.slice(at, end - at)
        at = end


def groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Runs of equal keys in batches that are sorted by their first n_keys columns."""
    held: list[pa.RecordBatch] = []

    def key(batch, i):
        return tuple(batch.column(k)[i].as_py() for k in range(n_keys))

    for batch in batches:
        if not len(batch):
            continue
        new = np.zeros(len(batch) - 1, dtype=bool)
        for k in range(n_keys):
            values = batch.column(k).to_numpy(zero_copy_only=False)
            new |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(new) + 1).tolist(), len(batch)]
        if held and key(held[-1], len(held[-1]) - 1) != key(batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(starts[:-2], starts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(starts[-2]))
    if held:
        yield pa.Table.from_batches(held)

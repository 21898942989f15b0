"""Helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the n + 1 bounds in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut texts without nulls into slices of ``max_bytes``; a longer text is a slice of its own."""
    _, bounds = byte_view(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
        )
        yield texts[start:stop]
        start = stop


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The n + 1 bounds of n pieces that lie end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows as tuples of Python values, in which a list of numbers is a numpy array."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(*map(_to_python_values, batch.slice(start, 256).columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """The inverse of :func:`each_row`, in batches of roughly ``max_bytes``."""

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*held), schema.types)), schema=schema
        )

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(map(_estimate_size, row))
        if size >= max_bytes:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)


def _estimate_size(value: object) -> int:
    return 32 + (
        len(value) if isinstance(value, bytes | str) else getattr(value, "nbytes", 0)
    )


def _to_python_values(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        return [cell.values.to_numpy() for cell in column]
    return column.to_pylist()

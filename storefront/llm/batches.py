"""Helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Unicode has no letters, digits or symbols beyond its first four planes.
CODE_POINTS = 0x40000


def iter_strings(column: pa.Array) -> Iterator[str]:
    """Lazily decode a column's strings, treating nulls as empty strings."""
    return (text.as_py() or "" for text in column)


def lookup_code_points(text: str, table: np.ndarray) -> np.ndarray:
    """Map each character to its entry in a lookup table of size ``CODE_POINTS``."""
    return table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip")


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def list_column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix. Requires at least one row and equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows``, never splitting a key."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start and buffered_rows + last_group_start >= target_rows:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
            buffered_rows = 0
            batch = batch.slice(last_group_start)
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

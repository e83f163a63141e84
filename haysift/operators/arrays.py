"""Small helpers for the Arrow columns and NumPy arrays inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """A column with one list per row of the matrix."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long binary values as a matrix with one row of bytes per value."""
    values = column.combine_chunks().cast(pa.binary(width := len(column[0].as_py())))
    return np.frombuffer(
        values.buffers()[1], np.uint8, len(values) * width, values.offset * width
    ).reshape(-1, width)


def from_byte_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    """A column with one binary value per row of a matrix of bytes."""
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def to_lists(
    values: pa.Array | np.ndarray, owners: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Gather ``values``, sorted by the number of the list that owns each, into ``n_lists`` lists."""
    offsets = np.searchsorted(owners, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def positions_in_runs(owners: np.ndarray) -> np.ndarray:
    """For a sorted array, each element's place from 0 among the elements equal to it."""
    positions = np.arange(len(owners))
    is_first = np.diff(owners, prepend=owners[:1]) != 0
    return positions - np.maximum.accumulate(positions * is_first)


def grouped_positions(keys: np.ndarray) -> dict[int, np.ndarray]:
    """The positions at which each distinct key occurs."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def splitmix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 random bits for each integer key: its SplitMix64 hash (Steele, Lea and Flood 2014)."""
    bits = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(
        seed % 2**64
    )
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


def first_occurrences_mask(
    matrix: np.ndarray, ids: np.ndarray, n_copies: int, *kinds: np.ndarray
) -> np.ndarray:
    """Whether each row is among the first ``n_copies``, by id, of the identical rows of the same integer ``kinds``."""
    bits = matrix.astype(np.float64, copy=False).view(np.uint64)
    hashes = (bits ^ bits >> 32) @ (splitmix64(np.arange(bits.shape[1]), 1) | 1)
    for kind in kinds:
        hashes = splitmix64(hashes, 0) + kind.astype(np.uint64)
    in_order = np.sort(hashes)
    is_first = np.ones(len(matrix), bool)
    frequent = np.unique(
        in_order[n_copies:][in_order[n_copies:] == in_order[:-n_copies]]
    )
    if len(rows := np.flatnonzero(np.isin(hashes, frequent))):
        rows = rows[np.lexsort((ids[rows], hashes[rows]))]
        values = np.column_stack(
            [bits[rows], *(kind[rows].astype(np.uint64) for kind in kinds)]
        )
        is_first[rows] = (
            positions_in_runs(
                np.append(0, (values[1:] != values[:-1]).any(axis=1).cumsum())
            )
            < n_copies
        )
    return is_first

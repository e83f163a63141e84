"""Helpers for converting between Arrow batches and NumPy arrays inside tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

ArrowColumn = pa.Array | pa.ChunkedArray
BatchFunction = Callable[[pa.Array], pa.Array]


def make_arrow_udf(
    func: BatchFunction, return_type: str, **limits: int
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one string or array column, chunked by ``iter_chunks``."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(batch, **limits)])

    return arrow_udf(apply, return_type)


def make_arrow_udf_with_setup(
    setup: Callable[[], BatchFunction], return_type: str, **limits: int
) -> Callable[[Column | str], Column]:
    """Like ``make_arrow_udf``, but ``setup`` builds the function once per task. The UDF needs its own Python worker."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = setup()
        return (
            func(chunk) for batch in batches for chunk in iter_chunks(batch, **limits)
        )

    return arrow_udf(apply, return_type)


def iter_chunks(
    batch: pa.Array, max_size: int = 1 << 21, max_rows: int = 1 << 14
) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_rows`` values and, excluding the last value, ``max_size`` bytes or elements."""
    value_offsets, start = offsets(sizes(batch)), 0
    while start < len(batch):
        stop = min(
            int(np.searchsorted(value_offsets, value_offsets[start] + max_size)),
            start + max_rows,
            len(batch),
        )
        yield batch[start:stop]
        start = stop


def sizes(values: ArrowColumn) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of an integer or boolean array."""
    return np.diff(offsets(values)[offsets(lengths)])


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a column of numeric lists into one NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings. Nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]

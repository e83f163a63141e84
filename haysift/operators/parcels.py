"""Pack rows into compressed blocks to minimise storage and shuffle overhead.

A block holds ``n_rows`` rows that share an integer ``key``. Their ``features`` are stored in column-major order, so
near-constant features, such as indicators, compress to almost nothing.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from haysift.operators.arrays import from_matrix, grouped_positions, to_matrix

BLOCK_SCHEMA = "key bigint, n_rows bigint, content binary"

# Target size of each batch of rows that a task processes.
BATCH_BYTES = 32 << 20

_BLOCK_ROWS = 32_768
_LENGTH_BYTES = 8
_ARROW_SCHEMA = pa.schema(
    {"key": pa.int64(), "n_rows": pa.int64(), "content": pa.binary()}
)


def serialise_rows(rows: pa.Table) -> bytes:
    """Serialise and compress a non-empty table into a block's ``content``."""
    if (features_idx := rows.schema.get_field_index("features")) >= 0:
        matrix = to_matrix(rows["features"])
        rows = rows.set_column(
            features_idx,
            "features",
            pa.FixedSizeListArray.from_arrays(matrix.T.ravel(), matrix.shape[1]),
        )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    uncompressed = sink.getvalue()
    return len(uncompressed).to_bytes(_LENGTH_BYTES) + pa.compress(
        uncompressed, "zstd", asbytes=True
    )


def unpacked(content: pa.BinaryScalar) -> pa.Table:
    """Deserialise a block's ``content``; the inverse of ``serialise_rows``."""
    buffer = content.as_buffer()
    uncompressed = pa.decompress(
        buffer[_LENGTH_BYTES:],
        int.from_bytes(buffer[:_LENGTH_BYTES].to_pybytes()),
        "zstd",
    )
    rows = pa.ipc.open_stream(uncompressed).read_all()
    if (features_idx := rows.schema.get_field_index("features")) >= 0:
        rows = rows.set_column(
            features_idx,
            "features",
            from_matrix(to_matrix(rows["features"]).reshape(-1, len(rows)).T),
        )
    return rows


def pack_blocks(
    rows: pa.Table, keys: np.ndarray | int, max_rows: int = _BLOCK_ROWS
) -> pa.Table:
    """Pack rows into blocks grouped by ``keys``, which is either one key per row or a single key for all rows."""
    if np.ndim(keys):
        groups = (
            (key, rows.take(positions))
            for key, positions in grouped_positions(keys).items()
        )
    else:
        groups = [(keys, rows)]
    chunks = (
        (key, group.slice(start, max_rows))
        for key, group in groups
        for start in range(0, len(group), max_rows)
    )
    records = [
        {"key": key, "n_rows": len(chunk), "content": serialise_rows(chunk)}
        for key, chunk in chunks
    ]
    return pa.Table.from_pylist(records, _ARROW_SCHEMA)


def unwrap(parcels: pa.Table) -> pa.Table:
    """Deserialise one or more blocks into a single table of rows."""
    return pa.concat_tables(map(unpacked, parcels["content"])).combine_chunks()


def concat_blocks(parcels: Iterable[pa.Table]) -> pa.Table:
    """Concatenate zero or more tables of blocks."""
    return pa.concat_tables([_ARROW_SCHEMA.empty_table(), *parcels])


def rebatch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Coalesce small tables into batches of about ``BATCH_BYTES``."""
    buffered, n_bytes = [], 0
    for table in filter(len, tables):
        buffered.append(table)
        n_bytes += table.nbytes
        if n_bytes >= BATCH_BYTES:
            batch = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            n_bytes = 0
            yield batch
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def map_row_batches(
    df: DataFrame,
    convert: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType | str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``convert`` to batches of rows from a regular DataFrame."""

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _convert_batches(
            (pa.Table.from_batches([batch]) for batch in batches), convert
        )

    return df.mapInArrow(convert_partition, schema)


def map_block_rows(
    parcels: DataFrame,
    convert: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType | str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``convert`` to batches of rows deserialised from a DataFrame of blocks."""

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _convert_batches(
            (unpacked(content) for batch in batches for content in batch["content"]),
            convert,
        )

    return parcels.mapInArrow(convert_partition, schema)


def _convert_batches(
    tables: Iterable[pa.Table], convert: Callable[[pa.Table], Iterable[pa.Table]]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_tables(tables):
        for result in convert(batch):
            yield from result.to_batches()

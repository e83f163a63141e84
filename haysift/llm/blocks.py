"""Look up corpus-wide statistics for every word of every text, without shuffling the texts or one row per word.

The corpus is stored once in *blocks* of bounded size, bucketed so that every pass reads a block in a single task.
Statistics tables are partitioned by key into *shards*. A block sends each shard one row with an array of its distinct
keys, so even a very frequent word or passage contributes only one entry per block, which avoids skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    spark_partition_id,
)

from haysift.llm.batches import as_lists, flatten_lists, offsets, sizes
from haysift.llm.documents import select_document_columns
from haysift.llm.storage import Scratch

BLOCK_BYTES = 8 << 20

_ROW_BYTES = 64
_BLOCKS_PER_SHARD = 2

KeyExtractor = Callable[[pa.Table], np.ndarray]


def store_blocks(docs: DataFrame, scratch: Scratch, *extra_cols: Column) -> DataFrame:
    """Store ``doc_id``, ``text`` and ``extra_cols`` with a unique ``row_id``, the text's ``n_bytes`` and its ``block``.

    A block holds consecutive rows up to ``BLOCK_BYTES``. Its last text may exceed the limit, so texts are never split.
    """
    sized_docs = select_document_columns(docs, *extra_cols).withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0))
    )

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_offset = 0
        for batch in batches:
            starts = byte_offset + offsets(
                batch["n_bytes"].to_numpy().astype(np.int64) + _ROW_BYTES
            )
            byte_offset = starts[-1]
            yield batch.append_column("block", pa.array(starts[:-1] // BLOCK_BYTES))

    numbered_docs = sized_docs.mapInArrow(
        assign_block_ids, f"{sized_docs.schema.toNullable().toDDL()}, block bigint"
    )
    block_id = shiftleft(spark_partition_id().cast("bigint"), 32) + col("block")
    return scratch.table(
        numbered_docs.withColumns(
            {"block": block_id, "row_id": monotonically_increasing_id()}
        ),
        "block",
    )


def cogroup_blocks(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``blocks`` and ``replies`` by block and apply ``func`` to each pair of groups."""
    # Re-alias the columns to avoid ambiguous references when the replies are derived from the blocks.
    replies = replies.toDF(*replies.columns)
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(func, schema)
    )


def group_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per shard, collecting each column's values into an array in input order."""
    order = _argsort_shards(shards)
    shard_ids, lengths = np.unique(shards, return_counts=True)
    return pa.table(
        {"shard": shard_ids}
        | {name: as_lists(values[order], lengths) for name, values in columns.items()}
    )


def with_block_id(block: pa.Table, rows: pa.Table) -> pa.Table:
    """Append a ``block`` column with the id of the source block."""
    return rows.append_column("block", pa.repeat(block["block"][0], len(rows)))


@dataclass(frozen=True)
class ShardedLookup:
    """A join between blocks and a sharded lookup table on integer keys.

    ``wanted`` extracts the join keys from a block, and ``held`` extracts them from the table. The table has a ``shard``
    column equal to its key modulo ``n_shards``. Unmatched keys get 0 in every column.
    """

    wanted: KeyExtractor
    held: KeyExtractor
    columns: tuple[str, ...]
    n_shards: int

    def replies(self, blocks: DataFrame, table: DataFrame) -> DataFrame:
        """Look up each block's keys and return an array of each column per ``block`` and ``shard``.

        A table that is bucketed by shard is not shuffled.
        """

        def build_requests(block: pa.Table) -> pa.Table:
            keys, _ = np.unique(self.wanted(block), return_counts=True)
            return with_block_id(block, group_by_shard(keys % self.n_shards, keys=keys))

        def look_up_keys(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            indices = pd.Index(self.held(shard)).get_indexer(
                flatten_lists(shard_requests["keys"])
            )
            lengths = sizes(shard_requests["keys"])
            lists = {
                name: as_lists(np.append(shard[name].to_numpy(), 0)[indices], lengths)
                for name in self.columns
            }
            return pa.table(
                {"block": shard_requests["block"], "shard": shard_requests["shard"]}
                | lists
            )

        requests = blocks.groupBy("block").applyInArrow(
            build_requests, "shard bigint, keys array<bigint>, block bigint"
        )
        value_schema = ", ".join(
            f"{name} array<{dtype}>"
            for name, dtype in table.select(*self.columns).dtypes
        )
        group_cols = ["shard"]
        # A corpus much larger than the table would overload its few shards, so replicate them and salt the requests.
        n_replicas = math.ceil(
            blocks.select("block").distinct().count()
            / self.n_shards
            / _BLOCKS_PER_SHARD
        )
        if n_replicas > 1:
            requests = requests.withColumn(
                "copy", pmod(F.hash("block"), lit(n_replicas))
            )
            table = table.withColumn(
                "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            group_cols.append("copy")
        cogrouped = requests.groupBy(*group_cols).cogroup(table.groupBy(*group_cols))
        return cogrouped.applyInArrow(
            look_up_keys, f"block bigint, shard bigint, {value_schema}"
        )

    def values(self, keys: np.ndarray, replies: pa.Table) -> list[np.ndarray]:
        """Return each column's values aligned with a block's requested ``keys``, given that block's replies."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        positions = np.empty(len(unique_keys), np.int64)
        positions[_argsort_shards(unique_keys % self.n_shards)] = np.arange(
            len(unique_keys)
        )
        replies, positions = replies.sort_by("shard"), positions[inverse]
        return [flatten_lists(replies[name])[positions] for name in self.columns]


def _argsort_shards(shards: np.ndarray) -> np.ndarray:
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )

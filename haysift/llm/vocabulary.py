"""A word vocabulary of unbounded size that assigns ids in descending order of frequency.

Small ids make n-grams cheap to shuffle. The ordering also makes a word's count a step function of its id, with at most
``sqrt(2 * tokens)`` steps, so every task can look up any word count without a join.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, from_json, lit, pmod

from haysift.llm.batches import as_lists, offsets
from haysift.llm.blocks import ShardedLookup, cogroup_blocks
from haysift.llm.storage import Scratch, bucket_count, store
from haysift.llm.words import Words
from haysift.operators.ordering import (
    BUCKET_COLUMN,
    bucket_by_range,
    bucket_by_value,
    with_row_numbers,
)

UNKNOWN = 0

_TOKENS_PER_SHARD = 1 << 20
# The end-of-text token uses the hash of the empty string, which can never occur as a word.
_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))


@dataclass(frozen=True)
class WordCounts:
    """Word frequency histogram: the distinct ``counts`` in descending order and the ``n_words`` with each count."""

    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, words: DataFrame) -> "WordCounts":
        """Build the histogram from a DataFrame with one ``count`` per word."""
        histogram = (
            words.groupBy("count")
            .agg(count("*").alias("n_words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        return cls(histogram["count"].to_numpy(), histogram["n_words"].to_numpy())

    @property
    def n_tokens(self) -> int:
        """Total number of tokens."""
        return int(self.counts @ self.n_words)

    @property
    def n_distinct(self) -> int:
        """Number of distinct tokens."""
        return int(self.n_words.sum())

    def at(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each word id, or 0 for ``UNKNOWN``."""
        codes, unique_ids = pd.factorize(ids)
        return np.append(0, self.counts)[
            np.searchsorted(offsets(self.n_words), unique_ids)
        ][codes]

    def add_to(self, df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the count for each word id in ``id_col``, or 0 for ``UNKNOWN``."""
        counts = from_json(lit(json.dumps([0, *self.counts.tolist()])), "array<bigint>")
        bucketed = bucket_by_value(df, id_col, (offsets(self.n_words) + 0.5).tolist())
        return bucketed.withColumn(output_col, counts[col(BUCKET_COLUMN)]).drop(
            BUCKET_COLUMN
        )


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary backed by a ``table`` of each token's ``hash``, ``count`` and ``id``, bucketed by ``shard``."""

    table: DataFrame
    counts: WordCounts
    n_shards: int

    @classmethod
    def learn(cls, blocks: DataFrame, path: str) -> "Vocabulary":
        """Build a vocabulary from the token counts in ``blocks`` and write it to ``path``."""
        spark = blocks.sparkSession
        with Scratch(spark, "word-counts") as scratch:
            block_counts = (
                blocks.select("block", "text")
                .groupBy("block")
                .applyInArrow(_count_tokens, "hash bigint, count bigint")
            )
            words = scratch.table(
                block_counts.groupBy("hash").agg(F.sum("count").alias("count"))
            )
            counts = WordCounts.of(words)
            n_shards = max(
                math.ceil(counts.n_tokens / _TOKENS_PER_SHARD), bucket_count(spark)
            )
            order = [desc("count"), "hash"]
            ranked = with_row_numbers(
                bucket_by_range(words, order), order, "id"
            ).withColumn("id", expr("id + 1L"))
            return cls(store_sharded(ranked, "hash", n_shards, path), counts, n_shards)

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Replace ``text`` with an ``ids`` array of its word ids followed by the end-of-text token id."""
        lookup = ShardedLookup(
            lambda block: _tokenize_block(block)[0],
            lambda shard: shard["hash"].to_numpy(),
            ("id",),
            self.n_shards,
        )

        def encode_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
            hashes, codes, lengths = _tokenize_block(block)
            (ids,) = lookup.values(hashes, lookup_results)
            return block.drop_columns("text").append_column(
                "ids", as_lists(ids[codes], lengths)
            )

        lookup_results = lookup.replies(
            blocks.select("block", "text"), self.table.drop("count")
        )
        return cogroup_blocks(
            blocks,
            lookup_results,
            encode_block,
            f"{blocks.drop('text').schema.toDDL()}, ids array<bigint>",
        )


def store_sharded(df: DataFrame, key: str, n_shards: int, path: str) -> DataFrame:
    """Write a table bucketed by shard so that a ``ShardedLookup`` on ``key`` does not need to shuffle it."""
    sharded = df.withColumn("shard", pmod(key, lit(n_shards)))
    return store(
        sharded.repartition(bucket_count(df.sparkSession), "shard"), path, "shard"
    )


def _tokenize_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into those hashes, and the token count per text."""
    words = Words.of(block["text"], fold_case=True)
    hashes = np.append(words.distinct_hashes(), _END_HASH).view(np.int64)
    return (
        hashes,
        np.insert(words.codes, offsets(words.lengths)[1:], len(hashes) - 1),
        words.lengths + 1,
    )


def _count_tokens(block: pa.Table) -> pa.Table:
    hashes, codes, _ = _tokenize_block(block)
    return pa.table({"hash": hashes, "count": np.bincount(codes)})

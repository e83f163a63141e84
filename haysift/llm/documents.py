"""Shared helpers for document tables, where ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from haysift.cluster import broadcast_if_small, materialize
from haysift.sources.tables import table_path

_KEY_BYTES = 64


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def select_document_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def document_key(docs: DataFrame) -> Column:
    """Build a non-null join key that is equal only for rows with the same id and text."""
    return struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop rows whose ``document_key`` is in ``keys.key``. Texts are only shuffled for large key sets."""
    keys = materialize(keys.select("key"))
    keys = broadcast_if_small(keys, keys.count(), _KEY_BYTES)
    return docs.join(
        keys, document_key(docs) == keys["key"], "left_semi" if keep else "left_anti"
    )

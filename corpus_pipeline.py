"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names. All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from haysift.llm.bpe import BytePairCodec
from haysift.llm.decontamination import Decontaminator
from haysift.llm.documents import read_corpus_table
from haysift.llm.jaccard import JaccardJoin
from haysift.llm.language import LanguageIdentifier
from haysift.llm.secret_scan import redact_secrets
from haysift.llm.storage import store
from haysift.outputs import publishing
from haysift.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and keep documents written mostly in one known language.

    Null texts and texts without letters are dropped. A null label only excludes the row from training.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster and one copy of any repeated row."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return Decontaminator().keep_clean(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and a ``round_trips`` flag per document. Null text is treated as empty."""
    encoded_df = docs.select(
        "doc_id", "text", BytePairCodec.from_file().round_trip("text").alias("coded")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "coded.ids AS token_ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each output is written to Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    with publishing(spark, "corpus_pipeline", output_dir) as run_dir:
        for name, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output-dir", required=True, help="where to keep the result of each stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir).show()

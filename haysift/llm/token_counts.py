"""Exact token totals, length quantiles and truncation losses for every context limit, in one pass over the texts.

Documents are aggregated into a token length histogram, and all statistics are derived from its suffix sums. The size of
the histogram depends on the maximum document length, not on the number of documents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from haysift.cluster import materialize
from haysift.llm.bpe import BytePairCodec
from haysift.operators.ordering import choose_bucket_count, with_running_totals


def length_profile(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return token statistics for each ``context_limit`` from 0 to the maximum document length.

    ``n_docs`` counts documents exactly at the limit, ``docs_over`` counts those above it, and ``share_within`` is the
    fraction at or below it. ``truncated_tokens`` is the number of tokens retained after truncating every document to
    the limit. ``total_tokens`` and ``total_docs`` are corpus totals. Duplicate rows are counted, null text has length
    0, and empty input produces empty output. Only ``text`` is read, and it is always tokenized in full.
    """
    histogram = materialize(
        docs.select(codec.count("text").alias("length")).groupBy("length").count()
    )
    max_length = histogram.agg(coalesce(F.max("length"), lit(-1))).first()[0]
    dense_histogram = (
        docs.sparkSession.range(max_length + 1)
        .toDF("length")
        .join(histogram, "length", "left")
    )
    counts = dense_histogram.selectExpr(
        "length", "coalesce(count, 0) AS docs", "coalesce(count, 0) * length AS tokens"
    )
    boundaries = [
        float(length)
        for length in range(
            0, max_length + 2, max(max_length // choose_bucket_count(docs), 1)
        )
    ]
    suffix_sums = with_running_totals(
        counts, [], "length", ["docs", "tokens"], boundaries, descending=True
    )
    return suffix_sums.selectExpr(
        "length AS context_limit",
        "docs AS n_docs",
        "docs_so_far - docs AS docs_over",
        "(docs_total - docs_so_far + docs) / docs_total AS share_within",
        "tokens_total - tokens_so_far + length * docs_so_far AS truncated_tokens",
        "docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the length quantile (``n_tokens``) for each probability (``share``), or null if there are no documents."""
    quantile_exprs = (
        struct(
            lit(float(probability)).alias("share"),
            F.min(when(col("share_within") >= probability, col("context_limit"))).alias(
                "n_tokens"
            ),
        )
        for probability in probabilities
    )
    return (
        profile.where("n_docs > 0")
        .agg(array(*quantile_exprs).alias("answers"))
        .select(inline("answers"))
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_tokens`` and ``total_tokens`` per ``context_limit``, which may exceed the longest document."""
    total_exprs = (
        expr(
            f"struct({limit:d}L AS context_limit,"
            f" coalesce(max(truncated_tokens) FILTER (WHERE context_limit <= {limit:d}), 0) AS truncated_tokens,"
            " coalesce(max(total_tokens), 0) AS total_tokens)"
        )
        for limit in limits
    )
    return profile.agg(array(*total_exprs).alias("answers")).select(inline("answers"))

"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987), stored in partitioned tables.

Tokens are the words of a text, with ASCII letters lowercased, followed by one end token. Probabilities are defined as

    P(word | context) = discounted count(context, word) / total(context)       if the n-gram was seen,
                        backoff(context) * P(word | context[1:])               otherwise.

The backoff weight gives unseen words exactly the probability mass discounted from seen words, and is 1 for an unseen
context. Mass discounted from unigrams goes to a single unknown token. No n-grams are pruned and no tables are
broadcast: each block of texts looks up only the n-grams it needs.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from haysift.cluster import materialize, create_literal_df
from haysift.llm.batches import flatten_lists, offsets, segment_sums, sizes
from haysift.llm.blocks import (
    ShardedLookup,
    group_by_shard,
    store_blocks,
    cogroup_blocks,
)
from haysift.llm.joins import salted_join
from haysift.llm.storage import Scratch, bucket_count, read_bucketed, store
from haysift.llm.vocabulary import Vocabulary, WordCounts, store_sharded
from haysift.llm.words import mix64

ORDER = 2
MAX_DISCOUNTED = 5

_START_TOKEN = -1
_SETTINGS_SCHEMA = "n_shards bigint, n_buckets int, discounted array<array<double>>"
_SCORES_SCHEMA = "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class Discounts:
    """Discounted counts, indexed by raw count. Larger counts are considered reliable and left unchanged."""

    discounted: tuple[float, ...]

    @classmethod
    def good_turing(cls, counts_of_counts: Mapping[int, int]) -> "Discounts":
        """Compute Katz discounts from the number of n-grams seen once, twice and so on.

        Irregular frequencies, as in a tiny corpus, can give discount ratios outside (0, 1). The cutoff is then lowered
        until all ratios are valid. As a last resort, n-grams seen once are discounted by 0.5.
        """
        for cutoff in range(MAX_DISCOUNTED, 1, -1):
            counts = np.arange(1, cutoff + 2)
            mass = counts * np.array(
                [counts_of_counts.get(count, 0) for count in counts], float
            )
            if mass.all() and (correction := mass[-1] / mass[0]) < 1:
                ratios = (mass[1:] / mass[:-1] - correction) / (1 - correction)
                if ((ratios > 0) & (ratios < 1)).all():
                    return cls((0.0, *(ratios * counts[:-1]).tolist()))
        return cls((0.0, 0.5))

    def apply(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return np.where(
            counts < len(self.discounted),
            np.take(self.discounted, counts, mode="clip"),
            counts,
        )

    def taken_from(self, count: Column) -> Column:
        """Return the amount that discounting subtracts from ``count``."""
        amounts = lit([raw - adjusted for raw, adjusted in enumerate(self.discounted)])
        return when(count < len(self.discounted), amounts[count.cast("int")]).otherwise(
            0.0
        )


@dataclass(frozen=True)
class Unigrams:
    """Unigram probabilities, the base case of the backoff recursion."""

    counts: WordCounts
    discounts: Discounts
    total: int
    unknown_mass: float

    @classmethod
    def of(cls, counts: WordCounts) -> "Unigrams":
        """Discount the word counts. If this leaves no mass for the unknown token, add a pseudocount of 1."""
        discounts = Discounts.good_turing(
            dict(zip(counts.counts.tolist(), counts.n_words.tolist(), strict=True))
        )
        leftover_mass = float(
            (counts.counts - discounts.apply(counts.counts)) @ counts.n_words
        )
        return cls(
            counts,
            discounts,
            counts.n_tokens + (leftover_mass == 0),
            leftover_mass or 1.0,
        )

    def log_probability(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the log10 probabilities of words with the given counts."""
        return np.log10(
            np.where(
                word_counts > 0, self.discounts.apply(word_counts), self.unknown_mass
            )
            / self.total
        )


@dataclass(frozen=True)
class NgramTables:
    """Tables for a single order above 1: ``count`` per n-gram, and ``total`` and ``log_backoff`` per context."""

    ngrams: DataFrame
    contexts: DataFrame
    discounts: Discounts


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. ``levels`` holds the tables for bigrams, trigrams and so on."""

    vocabulary: Vocabulary
    levels: tuple[NgramTables, ...]

    @classmethod
    def fit(cls, docs: DataFrame, model_dir: str, order: int = ORDER) -> "KatzModel":
        """Train on all tokens in ``docs``, including duplicate rows, and save the tables to a new ``model_dir``."""
        with Scratch(docs.sparkSession, "katz") as scratch:
            return _fit(docs, lit(True), order, model_dir, scratch)[0]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load a model saved by ``fit``."""
        n_shards, n_buckets, discounted = spark.read.parquet(
            f"{model_dir}/settings"
        ).first()

        def read_table(name: str) -> DataFrame:
            return read_bucketed(spark, f"{model_dir}/{name}", "shard", n_buckets)

        words = read_table("words")
        levels = (
            NgramTables(
                read_table(f"ngrams-{order}"),
                read_table(f"contexts-{order}"),
                Discounts(tuple(values)),
            )
            for order, values in enumerate(discounted, 2)
        )
        return cls(Vocabulary(words, WordCounts.of(words), n_shards), tuple(levels))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row, regardless of id.

        ``score`` is the log10 probability of the full text, and ``base_score`` is a unigram baseline with add-one
        smoothing. Both are finite. Null and empty texts consist of only the end token. A model trained on no data has
        an empty vocabulary and scores 0. ``train_tokens`` holds the number of training tokens on every row.
        Texts may be of any length, other columns are ignored, and an empty table returns no rows.
        """
        with Scratch(docs.sparkSession, "katz") as scratch:
            with Scratch(docs.sparkSession, "katz-texts") as text_scratch:
                blocks = store_blocks(docs, text_scratch, lit(False).alias("trains"))
                tokens = scratch.table(self.vocabulary.encode(blocks), "block")
            return _score(self, tokens, scratch).drop("trains")


def fit_and_score(
    docs: DataFrame, trains: Column, order: int = ORDER, model_dir: str | None = None
) -> DataFrame:
    """Train on the rows where ``trains`` is true and score all rows, encoding the texts only once.

    Returns the output of ``KatzModel.score`` plus a ``trains`` column. The model is only saved if ``model_dir`` is set.
    """
    with Scratch(docs.sparkSession, "katz") as scratch:
        return _score(
            *_fit(docs, trains, order, model_dir or scratch.new_path(), scratch),
            scratch,
        )


def _fit(
    docs: DataFrame, trains: Column, order: int, model_dir: str, scratch: Scratch
) -> tuple[KatzModel, DataFrame]:
    """Fit the model and return it along with all texts encoded as blocks of token ids."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    with Scratch(spark, "katz-texts") as text_scratch:
        blocks = store_blocks(
            docs, text_scratch, trains.eqNullSafe(True).alias("trains")
        )
        vocabulary = Vocabulary.learn(blocks.where("trains"), f"{model_dir}/words")
        tokens = scratch.table(vocabulary.encode(blocks), "block")
    levels: list[NgramTables] = []
    for n in range(2, order + 1):
        ngrams = store(
            _count_ngrams(tokens.where("trains"), n, vocabulary.n_shards),
            f"{model_dir}/ngrams-{n}",
            "shard",
        )
        counts_of_counts = (
            ngrams.where(col("count") <= MAX_DISCOUNTED + 1)
            .groupBy("count")
            .agg(F.count("*"))
        )
        discounts = Discounts.good_turing(dict(counts_of_counts.collect()))
        weights = _backoff_weights(
            ngrams, discounts, levels[-1] if levels else Unigrams.of(vocabulary.counts)
        )
        contexts = store_sharded(
            weights, "context", vocabulary.n_shards, f"{model_dir}/contexts-{n}"
        )
        levels.append(NgramTables(ngrams, contexts, discounts))
    settings = (
        vocabulary.n_shards,
        bucket_count(spark),
        [level.discounts.discounted for level in levels],
    )
    create_literal_df(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
        f"{model_dir}/settings"
    )
    return KatzModel(vocabulary, tuple(levels)), tokens


def _ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts).view(np.int64) + words


def _context_keys(block: pa.Table, order: int) -> np.ndarray:
    """Return a key for the ``order - 1`` tokens before each token: 0 if none, a word id if one, else a 64-bit hash."""
    words = flatten_lists(block["ids"])
    if order == 1:
        return np.zeros_like(words)
    contexts = np.roll(
        words if order == 2 else _ngram_keys(_context_keys(block, order - 1), words), 1
    )
    contexts[offsets(sizes(block["ids"]))[:-1]] = _START_TOKEN
    return contexts


def _count_ngrams(tokens: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Count n-grams per block, then merge the partial counts per shard."""
    names = ("context", "word", "count", *(["shorter_context"] if order > 2 else []))

    def aggregate_counts(
        columns: dict[str, np.ndarray],
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        keys = _ngram_keys(columns["context"], columns["word"])
        sort_indices = np.argsort(keys)
        unique_keys, lengths = np.unique(keys, return_counts=True)
        first_rows = sort_indices[offsets(lengths)[:-1]]
        counts = (
            segment_sums(columns["count"][sort_indices], lengths)
            if "count" in columns
            else lengths
        )
        return unique_keys % n_shards, {
            name: counts if name == "count" else columns[name][first_rows]
            for name in names
        }

    def count_block(block: pa.Table) -> pa.Table:
        contexts = {
            "context": _context_keys(block, order),
            "shorter_context": _context_keys(block, order - 1),
        }
        shards, columns = aggregate_counts(
            contexts | {"word": flatten_lists(block["ids"])}
        )
        return group_by_shard(shards, **columns)

    def merge_counts(partials: pa.Table) -> pa.Table:
        shards, columns = aggregate_counts(
            {name: flatten_lists(partials[name]) for name in names}
        )
        return pa.table({"shard": shards} | columns)

    array_ddl, row_ddl = (
        ", ".join(f"{name} {dtype}" for name in names)
        for dtype in ("array<bigint>", "bigint")
    )
    partials = (
        tokens.select("block", "ids")
        .groupBy("block")
        .applyInArrow(count_block, f"shard bigint, {array_ddl}")
    )
    shards = partials.repartition(bucket_count(tokens.sparkSession), "shard").groupBy(
        "shard"
    )
    return shards.applyInArrow(merge_counts, f"shard bigint, {row_ddl}")


def _backoff_weights(
    ngrams: DataFrame, discounts: Discounts, lower_order: NgramTables | Unigrams
) -> DataFrame:
    """Compute each context's backoff weight: its leftover mass divided by the lower-order mass of its unseen words.

    If all of a context's counts are too large to discount, its total is increased by 1 to leave mass for unseen words.
    A common phrase is the suffix of many longer n-grams, so joins with the lower-order tables are salted.
    """
    if isinstance(lower_order, Unigrams):
        ngrams = lower_order.counts.add_to(ngrams, "word", "lower_count").withColumn(
            "shorter_context", lit(0)
        )
    else:
        suffix_counts = lower_order.ngrams.selectExpr(
            "struct(context, word) AS ending", "count AS lower_count"
        )
        ngrams = ngrams.selectExpr(
            "*", "struct(shorter_context AS context, word) AS ending"
        )
        ngrams = salted_join(ngrams, suffix_counts, "ending", "context")
    sums = ngrams.groupBy("context", "shorter_context").agg(
        F.sum("count").alias("count"),
        F.sum(discounts.taken_from(col("count"))).alias("freed"),
        F.sum("lower_count").alias("lower_count"),
        F.sum(lower_order.discounts.taken_from(col("lower_count"))).alias(
            "lower_freed"
        ),
    )
    if isinstance(lower_order, Unigrams):
        sums = sums.withColumn("lower_total", lit(lower_order.total))
    else:
        totals = lower_order.contexts.selectExpr(
            "context AS shorter_context", "total AS lower_total"
        )
        sums = salted_join(materialize(sums), totals, "shorter_context", "context")
    sums = sums.withColumn("total", expr("count + int(freed = 0)"))
    unseen = "(total - count + freed) / total"
    lower_unseen = "(lower_total - lower_count + lower_freed) / lower_total"
    return sums.selectExpr(
        "context", "total", f"log10({unseen}) - log10({lower_unseen}) AS log_backoff"
    )


def _build_lookups(order: int, n_shards: int) -> dict[str, ShardedLookup]:
    """Build the sharded lookups from token blocks into the n-gram and context tables of the given order."""
    return {
        "ngrams": ShardedLookup(
            lambda block: _ngram_keys(
                _context_keys(block, order), flatten_lists(block["ids"])
            ),
            lambda shard: _ngram_keys(
                shard["context"].to_numpy(), shard["word"].to_numpy()
            ),
            ("count",),
            n_shards,
        ),
        "contexts": ShardedLookup(
            lambda block: _context_keys(block, order),
            lambda shard: shard["context"].to_numpy(),
            ("total", "log_backoff"),
            n_shards,
        ),
    }


def _score(model: KatzModel, tokens: DataFrame, scratch: Scratch) -> DataFrame:
    n_shards = model.vocabulary.n_shards
    unigrams = Unigrams.of(model.vocabulary.counts)
    discounts = {order: level.discounts for order, level in enumerate(model.levels, 2)}

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lengths = sizes(block["ids"])
        word_counts = unigrams.counts.at(flatten_lists(block["ids"]))

        def look_up(order: int, table: str, indices: np.ndarray) -> list[np.ndarray]:
            lookup = _build_lookups(order, n_shards)[table]
            table_responses = responses.filter(
                pc.equal(responses["table"], f"{table}-{order}")
            )
            return [
                values[indices]
                for values in lookup.values(lookup.wanted(block), table_responses)
            ]

        def log_probability(order: int, indices: np.ndarray) -> np.ndarray:
            if order == 1:
                return unigrams.log_probability(word_counts[indices])
            (count,), (total, log_probs) = look_up(order, "ngrams", indices), look_up(
                order, "contexts", indices
            )
            seen = count > 0
            log_probs[seen] = np.log10(
                discounts[order].apply(count[seen]) / total[seen]
            )
            log_probs[~seen] += log_probability(order - 1, indices[~seen])
            return log_probs

        baseline = np.log10(word_counts + 1) - math.log10(
            unigrams.counts.n_tokens + unigrams.counts.n_distinct + 1
        )
        starts = offsets(lengths)[:-1]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "trains": block["trains"],
                "n_tokens": lengths,
                "n_known": segment_sums(word_counts > 0, lengths),
                "base_score": np.add.reduceat(baseline, starts),
                "score": np.add.reduceat(
                    log_probability(len(discounts) + 1, np.arange(len(word_counts))),
                    starts,
                ),
            }
        )

    responses = [tokens.select("block").limit(0)]
    for order, level in enumerate(model.levels, 2):
        for name, lookup in _build_lookups(order, n_shards).items():
            response = lookup.replies(
                tokens.select("block", "ids"),
                getattr(level, name).drop("shorter_context"),
            )
            responses.append(
                scratch.table(response).withColumn("table", lit(f"{name}-{order}"))
            )
    all_responses = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), responses
    )
    scores = materialize(
        cogroup_blocks(tokens, all_responses, score_block, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "train_tokens", lit(unigrams.counts.n_tokens).cast("bigint")
    )

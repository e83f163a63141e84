"""Detect benchmark passages in training documents using spaced seeds, tolerating a few word substitutions.

A window with ``k`` substitutions is split into ``k + 2`` blocks, so at least two blocks are unchanged. Each seed mask
hashes two blocks at a fixed distance and ignores the words between them, so ``k + 1`` masks find every such window.
Document hashes are joined with benchmark hashes, and each hit is verified word by word. Everything runs as built-in
SQL functions. Words are lowercased sequences of letters, marks and digits.

A common phrase can be a seed in thousands of items, so a hit is not compared with every item that shares its seed.
Instead, its window is looked up by ``k + 1`` strided hashes (the ``comb`` column). Each covers every ``k + 1``-th word,
so at least one of them is also unchanged.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr, size, sort_array

from haysift.cluster import BROADCAST_BYTES, materialize
from haysift.llm.documents import document_key, filter_by_keys, select_document_columns
from haysift.llm.joins import salted_join

_TOKENS = r"transform(regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0), word -> xxhash64(word)) AS tokens"
_SEED_BYTES = 16
# Fraction of documents sampled to detect skewed seeds. This only affects shuffle balance, not the results.
_SKEW_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class Decontaminator:
    """Flag documents where ``window`` consecutive words match a benchmark item with up to ``substitutions`` mismatches.

    Items shorter than a window must match exactly and in full. Items shorter than two blocks (6 words by default) are
    ignored as too common. Null and empty texts on either side never match. Benchmark seeds are broadcast if they fit
    in ``broadcast_bytes``; larger benchmarks use a shuffle join, with the same result.
    Texts are never truncated, ids may be null, and other columns are ignored. An empty benchmark flags no documents,
    and an empty document table returns no rows.
    """

    window: int = 13
    substitutions: int = 2
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions <= self.window - 2:
            raise ValueError(
                "a window must keep at least two words that are not substituted"
            )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated`` and match details for every input row, including duplicates.

        ``n_overlap_words`` counts the words inside matching windows, and ``item_ids`` lists the matched benchmark
        items. A window that appears in several items is attributed to the smallest ``item_id``.
        """
        matches = self._matches(docs, benchmark).distinct()
        words = matches.selectExpr(
            "key", "item_id", "explode(sequence(start, start + length - 1)) AS position"
        )
        overlap_stats = words.groupBy("key").agg(
            size(collect_set("position")).cast("bigint").alias("n_overlap_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        joined = docs.select(document_key(docs).alias("key")).join(
            materialize(overlap_stats), "key", "left"
        )
        return joined.selectExpr(
            "key.doc_id",
            "n_overlap_words IS NOT NULL AS contaminated",
            "coalesce(n_overlap_words, 0) AS n_overlap_words",
            "coalesce(item_ids, array()) AS item_ids",
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, preserving all columns."""
        return filter_by_keys(
            docs, self._matches(docs, benchmark).select("key").distinct(), keep=False
        )

    @property
    def _n_blocks(self) -> int:
        return self.substitutions + 2

    @property
    def _block(self) -> int:
        return self.window // self._n_blocks

    def _seed(self, tokens: str, start: str, distance: int) -> str:
        """Build SQL that hashes the block at ``start`` together with the one ``distance`` blocks later."""
        offsets = (
            base + i for base in (0, distance * self._block) for i in range(self._block)
        )
        return f"xxhash64({distance}, {', '.join(f'get({tokens}, {start} + {offset})' for offset in offsets)})"

    def _combs(self, words: str) -> str:
        """Build SQL that explodes a window into one row per strided hash (``comb``)."""
        stride = self.substitutions + 1
        hash_args = (
            ", ".join(f"get({words}, {pos})" for pos in range(i, self.window, stride))
            for i in range(stride)
        )
        hashes_sql = ", ".join(
            f"xxhash64({i}, size({words}), {args})" for i, args in enumerate(hash_args)
        )
        return f"explode(array({hashes_sql})) AS comb"

    def _passages(self, benchmark: DataFrame) -> DataFrame:
        """Return each distinct benchmark window as a ``passage``, with the smallest ``item_id`` that contains it."""
        items = benchmark.select("item_id", col("text").cast("string")).selectExpr(
            "item_id", _TOKENS
        )
        starts = f"explode(sequence(1, greatest(size(tokens) - {self.window - 1}, 1))) AS start"
        windows = items.selectExpr("*", starts).selectExpr(
            "item_id", f"slice(tokens, start, {self.window}) AS passage"
        )
        return windows.groupBy("passage").agg(F.min("item_id").alias("item_id"))

    def _alignments(self, passages: DataFrame) -> DataFrame:
        """Return the distinct alignments of each benchmark ``seed``: its offset (``lead``) and passage ``length``."""
        seeds_sql = ", ".join(
            f"struct({self._seed('passage', str(first * self._block), second - first)} AS seed,"
            f" {first * self._block} AS lead, {(second + 1) * self._block} AS seed_end)"
            for first, second in combinations(range(self._n_blocks), 2)
        )
        passage_seeds = passages.selectExpr(
            "size(passage) AS length", f"inline(array({seeds_sql}))"
        )
        return (
            passage_seeds.where("seed_end <= length")
            .select("seed", "lead", "length")
            .distinct()
        )

    def _probes(self, docs: DataFrame) -> DataFrame:
        """Return a ``seed`` per mask and ``position``, with the ``nearby`` words a window containing it can cover."""
        tokenised = docs.select(document_key(docs).alias("key"), expr(_TOKENS))
        positions = tokenised.selectExpr(
            "*", "explode(sequence(0, greatest(size(tokens) - 1, 0))) AS position"
        )
        seeds_sql = ", ".join(
            self._seed("tokens", "position", distance)
            for distance in range(1, self._n_blocks)
        )
        nearby_exprs = (
            f"get(tokens, position + {offset})"
            for offset in range(-self._longest_lead, self.window)
        )
        return positions.selectExpr(
            "*", f"explode(array({seeds_sql})) AS seed"
        ).selectExpr(
            "key",
            "seed",
            "position",
            "size(tokens) AS n_words",
            f"array({', '.join(nearby_exprs)}) AS nearby",
        )

    @property
    def _longest_lead(self) -> int:
        """The maximum offset of a seed within a window, in words."""
        return (self._n_blocks - 2) * self._block

    def _seeded_windows(self, docs: DataFrame, alignments: DataFrame) -> DataFrame:
        """Return ``key``, ``start``, ``length`` and ``words`` for windows that share a seed with a passage."""
        seeds = materialize(alignments.select("seed").distinct())
        if seeds.count() * _SEED_BYTES <= self.broadcast_bytes:
            hits = self._probes(docs).join(broadcast(seeds), "seed", "left_semi")
        else:
            # Join on the hashes alone first, so nearby words are only shuffled for the few documents with a hit.
            probes, sample = (
                self._probes(df).select("key", "seed")
                for df in (docs, docs.sample(_SKEW_SAMPLE_FRACTION, 0))
            )
            candidate_keys = (
                salted_join(probes, seeds, "seed", "key", similar=sample)
                .select("key")
                .distinct()
            )
            candidate_docs = materialize(
                filter_by_keys(docs, candidate_keys, keep=True)
            )
            hits = salted_join(self._probes(candidate_docs), seeds, "seed", "key")
        aligned = self._looked_up(hits, alignments, "seed", 2 * _SEED_BYTES).selectExpr(
            "*", "position - lead AS start"
        )
        return aligned.where("start >= 0 AND start + length <= n_words").selectExpr(
            "key",
            "start",
            "length",
            f"slice(nearby, {self._longest_lead + 1} - lead, length) AS words",
        )

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``key``, ``start``, ``length`` and ``item_id`` for all matching windows, possibly with duplicates."""
        n_matches = " + ".join(
            f"coalesce(int(get(passage, {i}) = get(words, {i})), 0)"
            for i in range(self.window)
        )
        min_matches = (
            f"if(length = {self.window}, {self.window - self.substitutions}, length)"
        )
        verified = self._candidates(docs, benchmark).where(
            f"{n_matches} >= {min_matches}"
        )
        return verified.select("key", "start", "length", "item_id")

    def _candidates(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Join windows that have a seed hit to the passages that share one of their strided hashes."""
        passages = materialize(self._passages(benchmark))
        windows = self._seeded_windows(
            select_document_columns(docs), materialize(self._alignments(passages))
        )
        index = passages.selectExpr("*", self._combs("passage"))
        return self._looked_up(
            windows.selectExpr("*", self._combs("words")),
            index,
            "comb",
            8 * self.window + 64,
        )

    def _looked_up(
        self, hits: DataFrame, index: DataFrame, join_key: str, row_bytes: int
    ) -> DataFrame:
        """Join hits to a benchmark index, using a broadcast join if it is small and a salted join otherwise."""
        if index.count() * row_bytes <= self.broadcast_bytes:
            return hits.join(broadcast(index), join_key)
        return salted_join(materialize(hits.distinct()), index, join_key, "key")

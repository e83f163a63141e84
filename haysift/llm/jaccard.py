"""Exact Jaccard similarity join on word shingles, using prefix filtering under multiple global token orderings.

Two sets with enough overlap must share a prefix token under any global token ordering. Candidate pairs are generated
from the prefixes of the rarest-first ordering. They must also share a prefix token under each additional ordering
before their full sets are fetched and compared. Shingles are compared by their 64-bit hashes.

Frequencies are estimated with a count-min sketch. A shingle with a count of 1 is unique to its set, so it sorts first
in every ordering and is counted but not stored. Most documents have only such shingles in their prefix and are pruned
immediately.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from haysift.cluster import materialize
from haysift.llm.batches import offsets
from haysift.llm.blocks import store_blocks, cogroup_blocks
from haysift.llm.components import connected_components
from haysift.llm.count_min import CountMin
from haysift.llm.documents import document_key, filter_by_keys
from haysift.llm.joins import salted_join
from haysift.llm.storage import Scratch
from haysift.llm.words import SHINGLE_WORDS, Words, mix64

_SKETCH_CELLS_PER_BYTE = 4.0
_SETS_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: bigint>, size bigint, digest binary,"
    " tokens array<bigint>, prefixes array<array<bigint>>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle. Null, empty and blank texts have
    an empty set and never match. Every input row is a document, even if its id is null or duplicated. ``n_orders`` and
    ``tile_size`` (the maximum number of sets per token on each side of a join task) only affect performance.
    Texts are never truncated, other columns are ignored, and an empty table returns no rows.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    n_orders: int = 3
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_orders, self.tile_size) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the sizes at least 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every input row.

        ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
        """
        with Scratch(docs.sparkSession, "jaccard-groups") as scratch:
            rows = self._with_leaders(docs, scratch)
            return materialize(
                rows.selectExpr(
                    "key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, breaking ties by smallest text hash.

        All columns are preserved. Rows with the same id and text are deduplicated even if they contain no words.
        """
        with Scratch(docs.sparkSession, "jaccard-groups") as scratch:
            key_counts = (
                self._with_leaders(docs, scratch).groupBy("key", "leader").count()
            )
            duplicate_keys = materialize(key_counts.where("key != leader OR count > 1"))
        unique_docs = filter_by_keys(docs, duplicate_keys, keep=False)
        if (duplicate_leaders := duplicate_keys.where("key = leader")).isEmpty():
            return unique_docs
        return unique_docs.union(
            filter_by_keys(docs, duplicate_leaders, keep=True).dropDuplicates(
                ["doc_id", "text"]
            )
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between distinct sets, and the mapping from documents to sets.

        Identical sets are represented by their smallest id. Edges have ``doc_id``, a larger ``other_id`` and their
        ``similarity``; the mapping has ``doc_id`` and ``representative_id`` for every input row. The number of edges
        is quadratic in the size of a near-duplicate group, a cost that ``groups`` avoids.
        """
        with Scratch(docs.sparkSession, "jaccard-links") as scratch:
            rows, sets = self._distinct_sets(docs, scratch)
            candidates = self._pairs_across_groups(
                sets.withColumn("root", col("set_id")), scratch
            )
            edges = self._verified(candidates, sets, scratch).selectExpr(
                "least(a_id, b_id) AS doc_id",
                "greatest(a_id, b_id) AS other_id",
                "similarity",
            )
            membership = salted_join(
                rows, sets.select("digest", "leader"), "digest", "key", "left"
            ).selectExpr(
                "key.doc_id", "coalesce(leader, key).doc_id AS representative_id"
            )
            return materialize(edges), materialize(membership)

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def _with_leaders(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each row's ``key`` and ``size``, with the key of its group's representative (``leader``).

        Near-duplicates are first linked to a hub, at one comparison each. After that, only pairs from different
        groups can change the components, and all such candidates are checked.
        """
        rows, sets = self._distinct_sets(docs, scratch)
        hub_edges = self._verified(self._pairs_with_hubs(sets, scratch), sets, scratch)
        clustered = _update_roots(
            sets.withColumn("root", col("set_id")),
            connected_components(hub_edges, scratch),
        )
        sets = scratch.table(clustered)
        cross_group_edges = self._verified(
            self._pairs_across_groups(sets, scratch), sets, scratch
        )
        components = connected_components(
            cross_group_edges.selectExpr("a_root AS a", "b_root AS b"), scratch
        )
        sets = scratch.table(
            _update_roots(sets.select("digest", "leader", "root"), components)
        )
        leaders = scratch.table(
            sets.groupBy("root").agg(_min_document_key("leader").alias("leader"))
        )
        sets_with_leaders = salted_join(
            sets.select("digest", "root"), leaders, "root", "digest"
        )
        rows_with_leaders = salted_join(
            rows, sets_with_leaders, "digest", "key", "left"
        )
        return rows_with_leaders.select(
            "key", "size", coalesce("leader", "key").alias("leader")
        )

    def _distinct_sets(
        self, docs: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return all rows with their set's ``digest``, and the distinct sets with enough shared tokens to match."""
        with Scratch(docs.sparkSession, "shingle-sketch") as sketch_scratch:
            blocks = store_blocks(docs, sketch_scratch, document_key(docs).alias("key"))
            sketch = CountMin.sized_for(
                blocks, depth=1, cells_per_byte=_SKETCH_CELLS_PER_BYTE
            )
            cells = sketch_scratch.table(
                sketch.merged_cells(blocks, lambda block: self._shingles(block)[0])
            )
            rows = scratch.table(
                cogroup_blocks(
                    blocks,
                    cells,
                    lambda block, block_cells: self._order(block, block_cells, sketch),
                    _SETS_SCHEMA,
                )
            )
        set_aggs = (first(name).alias(name) for name in ("size", "tokens", "prefixes"))
        sets = (
            rows.where("tokens IS NOT NULL")
            .groupBy("digest")
            .agg(_min_document_key("key").alias("leader"), *set_aggs)
        )
        sets = scratch.table(sets.withColumn("set_id", monotonically_increasing_id()))
        return rows.select("key", "size", "digest"), sets

    def _shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return Words.of(block["text"], fold_case=True).shingle_sets(self.shingle_words)

    def _order(self, block: pa.Table, cells: pa.Table, sketch: CountMin) -> pa.Table:
        """Compute each set's shared ``tokens`` and per-ordering ``prefixes``, or nulls if too few tokens are shared."""
        hashes, sizes = self._shingles(block)
        frequencies, (numerator, denominator) = (
            sketch.estimate(hashes, cells),
            self._ratio,
        )
        digests, token_lists, prefix_lists = [], [], []
        for start, stop in pairwise(offsets(sizes).tolist()):
            shared_indices = start + np.flatnonzero(frequencies[start:stop] > 1)
            prefix_length = (
                len(shared_indices)
                - max(-(-numerator * (stop - start) // denominator), 1)
                + 1
            )
            tokens = prefixes = None
            if prefix_length > 0:
                tokens = hashes[shared_indices].view(np.int64)
                orders = (
                    _token_order(tokens, frequencies[shared_indices], i)
                    for i in range(self.n_orders)
                )
                prefixes = [tokens[order[:prefix_length]] for order in orders]
            digests.append(xxhash.xxh3_128_digest(hashes[start:stop].tobytes()))
            token_lists.append(tokens)
            prefix_lists.append(prefixes)
        return pa.table(
            {
                "key": block["key"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "tokens": pa.array(token_lists, pa.list_(pa.int64())),
                "prefixes": pa.array(prefix_lists, pa.list_(pa.list_(pa.int64()))),
            }
        )

    def _postings(self, sets: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one posting per token in each set's first prefix, with its positional filter bound (``reach``).

        ``reach`` is the size of the largest set that can still match if this is the pair's first shared token.
        """
        numerator, denominator = self._ratio
        prefixes = sets.select(
            "set_id", "size", *extra_cols, col("prefixes")[0].alias("prefix")
        )
        prefixes = prefixes.withColumn(
            "n_shared",
            expr(f"({numerator} * size - 1) DIV {denominator} + size(prefix)"),
        )
        postings = prefixes.select(
            "set_id",
            "size",
            *extra_cols,
            "n_shared",
            posexplode("prefix").alias("place", "token"),
        )
        max_match_size = expr(
            f"(n_shared - place) * {numerator + denominator} DIV {numerator} - size"
        )
        return postings.select(
            "token", "set_id", "size", *extra_cols, max_match_size.alias("reach")
        )

    def _pairs_with_hubs(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Pair each set with the hub of each of its prefix tokens: the set with the highest ``reach / size``."""
        postings = self._postings(sets)
        hub = F.max(
            struct(col("reach") / col("size"), "set_id", "size", "reach")
        ).alias("b")
        hubs = scratch.table(
            postings.groupBy("token").agg(hub, count("*").alias("n")).where("n > 1")
        )
        token_sets = postings.select(
            "token", struct("set_id", "size", "reach").alias("a")
        )
        pairs = salted_join(token_sets, hubs, "token", "a")
        pairs = pairs.where(
            "a.set_id != b.set_id AND a.size <= b.reach AND b.size <= a.reach"
        )
        return pairs.selectExpr(
            "least(a.set_id, b.set_id) AS a", "greatest(a.set_id, b.set_id) AS b"
        )

    def _pairs_across_groups(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return all candidate pairs with different ``root`` values. A token's largest group is never self-joined."""
        postings = self._postings(sets, "root")
        bounds = (F.min("size").alias("size"), F.max("reach").alias("reach"))
        group_stats = postings.groupBy("token", "root").agg(
            count("*").alias("n"), *bounds
        )
        token_stats = group_stats.groupBy("token").agg(
            max_by("root", "n").alias("main_root"),
            ceil((F.sum("n") - F.max("n")) / self.tile_size).alias("n_rows"),
            ceil(F.sum("n") / self.tile_size).alias("n_columns"),
            struct(*bounds).alias("best"),
        )
        eligible = salted_join(
            postings, scratch.table(token_stats.where("n_rows > 0")), "token", "set_id"
        )
        eligible = scratch.table(
            eligible.where("reach >= best.size AND size <= best.reach").drop("best")
        )

        def assign_tiles(
            df: DataFrame, side: str, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            return df.selectExpr(
                "token",
                f"pmod(xxhash64(set_id), n_{hashed_axis}s) AS tile_{hashed_axis}",
                f"explode(sequence(0L, n_{replicated_axis}s - 1)) AS tile_{replicated_axis}",
                f"struct(set_id, root, size, reach, root = main_root AS is_main) AS {side}",
            )

        non_main = assign_tiles(
            eligible.where("root != main_root"), "a", "row", "column"
        )
        pairs = non_main.join(
            assign_tiles(eligible, "b", "column", "row"),
            ["token", "tile_row", "tile_column"],
        )
        pairs = pairs.where(
            "(b.is_main OR a.root < b.root) AND a.size <= b.reach AND b.size <= a.reach"
        )
        ordered_pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        return ordered_pairs.selectExpr(
            "a.set_id AS a", "b.set_id AS b", "a.root AS a_root", "b.root AS b_root"
        )

    def _passing_all_orders(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep pairs ``(a, b)`` whose prefixes overlap under every additional ordering, without shuffling full sets."""
        prefixes = sets.select(
            "set_id", F.slice("prefixes", 2, self.n_orders).alias("prefixes")
        )
        filters = (
            f"arrays_overlap(a_prefixes[{order}], b_prefixes[{order}])"
            for order in range(self.n_orders - 1)
        )
        return (
            _join_pair_sets(pairs, prefixes)
            .where(" AND ".join(filters))
            .select(*pairs.columns)
        )

    def _verified(
        self, candidates: DataFrame, sets: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return candidates ``(a, b)`` that pass the remaining prefix filters and meet the similarity threshold."""
        numerator, denominator = self._ratio
        pairs = scratch.table(candidates.distinct())
        if self.n_orders > 1:
            pairs = scratch.table(self._passing_all_orders(pairs, sets))
        joined = _join_pair_sets(
            pairs, sets.selectExpr("set_id", "leader.doc_id AS id", "size", "tokens")
        )
        joined = joined.withColumn(
            "overlap", expr("bigint(size(array_intersect(a_tokens, b_tokens)))")
        )
        matches = joined.where(
            f"overlap * {numerator + denominator} >= {numerator} * (a_size + b_size)"
        )
        return matches.selectExpr(
            *candidates.columns,
            "a_id",
            "b_id",
            "overlap / (a_size + b_size - overlap) AS similarity",
        )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the columns of sets ``a`` and ``b`` onto materialized pairs, prefixed by side (e.g. ``a_size``)."""
    joined = pairs
    for side, other_side in ("ab", "ba"):
        side_sets = sets.toDF(
            *(side if name == "set_id" else f"{side}_{name}" for name in sets.columns)
        )
        joined = salted_join(joined, side_sets, side, other_side, similar=pairs)
    return joined


def _token_order(
    tokens: np.ndarray, frequencies: np.ndarray, order_index: int
) -> np.ndarray:
    """Return sort indices. Ordering 0 is by frequency, then hash (input order); the rest are random permutations."""
    return (
        np.argsort(frequencies, kind="stable")
        if order_index == 0
        else np.argsort(mix64(tokens, order_index))
    )


def _min_document_key(col_name: str) -> Column:
    """Return the smallest document key in a group, sorting null ids last."""
    return F.min(struct(isnull(f"{col_name}.doc_id"), col(col_name).alias("key")))[
        "key"
    ]


def _update_roots(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``root`` with the root of its connected component."""
    joined = salted_join(
        sets, components.toDF("root", "new_root"), "root", "digest", "left"
    )
    return joined.withColumn("root", coalesce("new_root", "root")).drop("new_root")

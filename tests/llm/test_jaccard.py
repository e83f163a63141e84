import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from haysift.llm import blocks, components, jaccard, joins
from haysift.llm.components import connected_components
from haysift.llm.jaccard import JaccardJoin
from haysift.llm.storage import Scratch
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    extract_shingles,
    substitute_words,
)


def make_edge_case_rows():
    """Build duplicates, near-duplicates above, below and at the threshold, a long overlap chain and templated texts."""
    rng = random.Random(0)
    chain = generate_text(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(chain[start : start + 60]) for start in range(0, 340, 7)),
    ]
    for seed in range(10, 16):
        original = generate_text(seed, 20 * seed - 150)
        edits = (
            rng.sample(range(20 * seed - 150), rng.randrange(6)) for _ in range(25)
        )
        texts += (
            substitute_words(original, positions, rng.choice("xy"))
            for positions in edits
        )
    texts += (
        f"{generate_text(2, 40)} {generate_text(100 + i, i % 12)}" for i in range(40)
    )
    texts += (
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h i j",
        generate_text(3, 30_000),
        generate_text(3, 22_600).upper(),
    )
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        (7, generate_text(4, 50)),
        (7, generate_text(4, 50)),
        (None, generate_text(4, 50)),
        (None, "all alone"),
    ]


def reference_similar_pairs(texts, threshold=Fraction(3, 4), width=5):
    shingle_sets = [extract_shingles(text, width) for text in texts]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    scored_pairs = (
        (a, b, Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n))
        for a, b, n in pairs
        if n
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def reference_clusters(rows, **settings):
    clusters = [{i} for i in range(len(rows))]
    for a, b, _ in reference_similar_pairs([text for _, text in rows], **settings):
        for member in (merged := clusters[a] | clusters[b]):
            clusters[member] = merged
    return [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]


def test_groups_match_brute_force(spark):
    rows = make_edge_case_rows()

    actual = JaccardJoin().groups(documents(spark, rows)).collect()

    assert_same_rows(
        actual,
        [
            (row[0], len(extract_shingles(row[1])), cluster_id)
            for row, cluster_id in zip(rows, reference_clusters(rows))
        ],
    )


def test_groups_are_unaffected_by_small_block_tile_slice_and_sketch_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(joins, "shuffle_width", lambda session: 200)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(jaccard, "_SKETCH_CELLS_PER_BYTE", 0.02)
    rows = make_edge_case_rows()

    actual = JaccardJoin(0.9, shingle_words=3, n_orders=5, tile_size=4).groups(
        documents(spark, rows, partitions=7)
    )

    expected = reference_clusters(rows, threshold=Fraction(9, 10), width=3)
    assert_same_rows(
        actual.drop("n_shingles").collect(),
        [(row[0], cluster_id) for row, cluster_id in zip(rows, expected)],
    )


@pytest.mark.parametrize("n_orders", [1, 4])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, n_orders):
    rows = make_edge_case_rows()[:-4]
    representatives = {}
    for doc_id, text in rows:
        representatives.setdefault(
            frozenset(extract_shingles(text)) or doc_id, (doc_id, text)
        )
    ids, texts = zip(*representatives.values())

    links, members = JaccardJoin(n_orders=n_orders, tile_size=8).links(
        documents(spark, rows)
    )

    assert_same_rows(
        links.collect(),
        [
            (ids[a], ids[b], float(similarity))
            for a, b, similarity in reference_similar_pairs(texts)
        ],
    )
    assert dict(members.collect()) == {
        doc_id: representatives[frozenset(extract_shingles(text)) or doc_id][0]
        for doc_id, text in rows
    }


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, substitute_words(text, {9})),
        (None, text),
        (8, other_text),
        (8, other_text),
        (3, "same id"),
    ]
    rows += [(1, None), (1, None), (2, ""), (None, "no id")]
    docs = documents(spark, rows)

    deduplicated = JaccardJoin().deduplicate(docs)

    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text").collect(),
        [rows[i] for i in (1, 3, 5, 6, 8, 9)],
    )


def test_empty_input_returns_no_groups_and_invalid_threshold_raises(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(0)


def test_finds_connected_components_without_local_contraction(
    spark, table, monkeypatch
):
    monkeypatch.setattr(components, "_contract_batches", lambda batches: batches)
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 1)
    path = random.Random(0).sample(range(40), 40)
    edges = [
        (max(pair), min(pair))
        for pair in [*pairwise(path), *((99, leaf) for leaf in range(50, 70))]
    ]

    with Scratch(spark, "test") as scratch:
        roots = dict(
            connected_components(table(edges, "a bigint, b bigint"), scratch).collect()
        )

    assert roots == dict.fromkeys(range(40), 0) | dict.fromkeys(
        [*range(50, 70), 99], 50
    )

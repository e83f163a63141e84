from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import regex
from numpy.lib.stride_tricks import sliding_window_view

from haysift.llm.decontamination import Decontaminator
from haysift.llm.queries import benchmark_overlaps
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, substitute_words

BENCHMARK_ITEMS = [
    (1, generate_text(1, 13)),
    (2, generate_text(2, 40)),
    (3, generate_text(3, 8)),
    (4, generate_text(4, 5)),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [(7, generate_text(1, 13)), BENCHMARK_ITEMS[1]]


def benchmark(spark, items):
    return documents(spark, items, schema="item_id bigint, text string")


def reference_report(rows, items, window=13, substitutions=2):
    """Yield the expected report by comparing every benchmark item window with every position in every document."""

    def hash_tokens(text):
        return np.array(
            [
                hash(word)
                for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
            ]
        )

    passages = {}
    for item_id, text in sorted(items, key=lambda item: item[0]):
        if len(words := hash_tokens(text)) >= 2 * (window // (substitutions + 2)):
            for passage in sliding_window_view(words, min(window, len(words))):
                passages.setdefault(tuple(passage), item_id)
    for doc_id, text in rows:
        words = hash_tokens(text)
        covered_positions = set()
        matched_ids = set()
        for passage, item_id in passages.items():
            if len(words) >= len(passage):
                mismatches = (sliding_window_view(words, len(passage)) != passage).sum(
                    axis=1
                )
                for start in np.flatnonzero(
                    mismatches <= (substitutions if len(passage) == window else 0)
                ):
                    covered_positions.update(range(start, start + len(passage)))
                    matched_ids.add(item_id)
        yield doc_id, bool(covered_positions), len(covered_positions), sorted(
            matched_ids
        )


def test_matches_at_most_two_substitutions_at_any_position(spark):
    edits = [positions for n in range(4) for positions in combinations(range(13), n)]
    rows = [
        (i, f"so {substitute_words(BENCHMARK_ITEMS[0][1], positions)}")
        for i, positions in enumerate(edits)
    ]

    actual = Decontaminator().report(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )

    assert [row.contaminated for row in sorted(actual.collect())] == [
        len(positions) <= 2 for positions in edits
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"broadcast_bytes": 0}, {"window": 10, "substitutions": 3}]
)
def test_report_matches_brute_force(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(50 + i, 20)} {text} end"
            for i, (_, text) in enumerate(BENCHMARK_ITEMS)
        ),
    ]
    texts += [
        generate_text(2, 40).upper().replace(" ", ",\n"),
        generate_text(2, 12),
        substitute_words(generate_text(3, 8), {7}),
    ]
    texts += [
        substitute_words(generate_text(2, 40), range(0, 40, 7)),
        f"{generate_text(9, 40_000)} {generate_text(3, 8)} {generate_text(1, 13)}",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(2, 20)),
        (None, generate_text(2, 20)),
        (0, generate_text(2, 30)),
    ]

    actual = Decontaminator(**settings).report(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )

    match_settings = {
        name: value for name, value in settings.items() if name != "broadcast_bytes"
    }
    assert_same_rows(
        actual.collect(), reference_report(rows, BENCHMARK_ITEMS, **match_settings)
    )


def test_common_phrase_does_not_cause_candidate_explosion(spark):
    def with_common_phrase(prefix):
        return "which one of the following best " + " ".join(
            f"{prefix}x{pos}" for pos in range(9)
        )

    items = [(i, with_common_phrase(f"item{i}")) for i in range(300)]
    rows = [
        (-1, substitute_words(items[42][1], {7, 8})),
        *((i, with_common_phrase(f"doc{i}")) for i in range(3000)),
    ]
    tables = documents(spark, rows), benchmark(spark, items)

    assert Decontaminator()._candidates(*tables).count() < 10
    assert Decontaminator().report(*tables).where("contaminated").collect() == [
        (-1, True, 15, [42])
    ]


def test_detects_high_frequency_passage_without_broadcast(spark):
    rows = [(i, BENCHMARK_ITEMS[2][1] if i % 2 else f"clean {i}") for i in range(3000)]

    actual = Decontaminator(broadcast_bytes=0).report(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )

    assert_same_rows(actual.collect(), reference_report(rows, BENCHMARK_ITEMS))


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(2, 40)),
            (1, "clean"),
            (1, "clean"),
            (None, generate_text(1, 13)),
            (None, None),
        ],
    )

    clean_docs = Decontaminator().keep_clean(
        docs, benchmark(spark, [(None, generate_text(1, 13)), BENCHMARK_ITEMS[1]])
    )

    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text").collect(),
        [(1, "clean"), (1, "clean"), (None, None)],
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, generate_text(1, 13))])

    assert Decontaminator().report(docs, benchmark(spark, [])).collect() == [
        (1, False, 0, [])
    ]
    assert (
        Decontaminator()
        .report(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS))
        .collect()
        == []
    )


def test_benchmark_overlaps_job_matches_brute_force(spark, tiny_dir):
    docs, items = (
        pd.read_parquet(f"{tiny_dir}/{name}.parquet").values[:, :2]
        for name in ("documents", "benchmark")
    )

    actual = benchmark_overlaps(spark, tiny_dir).collect()

    assert_same_rows(actual, reference_report(docs, items))
    assert any(row.contaminated for row in actual)

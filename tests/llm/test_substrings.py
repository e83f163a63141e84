from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from haysift.llm import blocks
from haysift.llm.blocks import store_blocks, cogroup_blocks
from haysift.llm.count_min import CountMin
from haysift.llm.storage import Scratch
from haysift.llm.substrings import remove_repeated_passages
from haysift.llm.words import Words
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, tokenise

PASSAGE = generate_text(0, 60)
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{generate_text(1, 30)} {PASSAGE}",
    f"{PASSAGE}\n\n{generate_text(2, 30)}\t{PASSAGE}",
    PASSAGE,
    PASSAGE.upper(),
    generate_text(0, 19),
    generate_text(0, 20),
    "again " * 100,
    f"{generate_text(3, 25)} between {generate_text(3, 25)}",
    f"{generate_text(4, 50_000)} {generate_text(2, 22)}",
    *(
        f"{generate_text(i, i)} {generate_text(5, 25)} {generate_text(i + 100, 5)}"
        for i in range(10, 40)
    ),
]
ROWS = [
    *enumerate(TEXTS, -3),
    (90, generate_text(6, 30)),
    (90, generate_text(6, 30)),
    (None, generate_text(5, 21)),
]


def reference_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        words = tokenise(text, fold_case=False)
        removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed[start : start + window] = [True] * window
            seen.add(passage)
        runs = [
            list(indices)
            for is_removed, indices in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        yield doc_id, len(words), sum(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], deduplicated_text


@pytest.mark.parametrize(
    "window, cells_per_byte", [(20, 3.0), (20, 0.001), (3, 3.0), (1, 3.0)]
)
def test_deduplication_is_exact_despite_sketch_collisions(
    spark, monkeypatch, window, cells_per_byte
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)

    actual_df = remove_repeated_passages(documents(spark, ROWS), window, cells_per_byte)

    assert_same_rows(actual_df.collect(), reference_substring_dedup(ROWS, window))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).collect(),
        reference_substring_dedup(rows, 20),
    )


def test_count_min_sketch_never_underestimates_and_rarely_overestimates(spark):
    def hash_windows(block):
        return Words.of(block["text"], fold_case=False).window_hashes(20)

    with Scratch(spark, "test") as scratch:
        blocks_df = store_blocks(documents(spark, ROWS), scratch)
        sketch = CountMin.sized_for(blocks_df, depth=2, cells_per_byte=3.0)

        def estimate(block, cells):
            return pa.table(
                {
                    "key": hash_windows(block).view("i8"),
                    "n": sketch.estimate(hash_windows(block), cells),
                }
            )

        estimates = cogroup_blocks(
            blocks_df,
            sketch.merged_cells(blocks_df, hash_windows),
            estimate,
            "key bigint, n bigint",
        ).collect()

    exact_counts = Counter(key for key, _ in estimates)
    assert all(n >= exact_counts[key] for key, n in estimates)
    assert sum(n > exact_counts[key] for key, n in estimates) < 0.02 * len(estimates)

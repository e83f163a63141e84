"""Exact substring deduplication within and across documents.

Most word windows are unique. A count-min sketch, which never underestimates, filters out nearly all of those at a cost
of a few bytes each. Only the remaining candidates are grouped, by a 128-bit hash, to find their first occurrences.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    collect_list,
    inline,
    struct,
)

from haysift.llm.batches import as_lists, flatten_lists, offsets, segment_sums, sizes
from haysift.llm.blocks import store_blocks, cogroup_blocks
from haysift.llm.count_min import CountMin
from haysift.llm.storage import Scratch
from haysift.llm.words import Words, positions_in_runs

WINDOW_WORDS = 20

_SECOND_SEED = 1 << 32
_CANDIDATES_SCHEMA = "block bigint, row_id bigint, doc_id bigint, start array<int>, high array<bigint>, low array<bigint>"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start int, end int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS, cells_per_byte: float = 3.0
) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` words that duplicates an earlier window.

    Windows are ordered by document id, then by start position. Words are compared without normalization.
    ``cells_per_byte`` sets the sketch size, which affects performance but never the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (zero-based, end
    exclusive) and ``kept_text``, the remaining words joined by single spaces. Null text has no words, and null ids sort
    first. Rows with the same id are separate documents in read order, so only the later of two identical rows counts
    as a duplicate. Texts are never truncated, other columns are ignored, and empty input produces empty output. The
    result is backed by tables that are left in shared storage.
    """
    spark = docs.sparkSession
    result_scratch = Scratch(spark, "deduplicated-passages")
    blocks = store_blocks(docs, result_scratch)
    with Scratch(spark, "suspect-windows") as candidate_scratch:
        with Scratch(spark, "window-sketch") as sketch_scratch:
            sketch = CountMin.sized_for(blocks, depth=2, cells_per_byte=cells_per_byte)
            cells = sketch_scratch.table(
                sketch.merged_cells(
                    blocks,
                    lambda block: _tokenize_block(block).window_hashes(window_size),
                )
            )
            candidates = cogroup_blocks(
                blocks,
                cells,
                lambda block, block_cells: _find_duplicate_candidates(
                    block, block_cells, sketch, window_size
                ),
                _CANDIDATES_SCHEMA,
            )
            candidates = candidate_scratch.table(candidates)
        repeats = result_scratch.table(_find_repeat_occurrences(candidates))
    return cogroup_blocks(
        blocks,
        repeats,
        lambda block, block_repeats: _remove_repeats(block, block_repeats, window_size),
        _RESULT_SCHEMA,
    )


def _tokenize_block(block: pa.Table) -> Words:
    return Words.of(block["text"], fold_case=False)


def _find_duplicate_candidates(
    block: pa.Table, cells: pa.Table, sketch: CountMin, window_size: int
) -> pa.Table:
    """Return the start positions and high/low 64-bit hashes of each document's candidate duplicate windows."""
    words = _tokenize_block(block)
    window_counts = words.window_counts(window_size)
    high_hashes = words.window_hashes(window_size)
    is_candidate = sketch.estimate(high_hashes, cells) > 1
    lengths = segment_sums(is_candidate, window_counts)
    windows = {
        "start": positions_in_runs(window_counts)[is_candidate].astype(np.int32),
        "high": high_hashes[is_candidate].view(np.int64),
        "low": words.window_hashes(window_size, _SECOND_SEED)[is_candidate].view(
            np.int64
        ),
    }
    id_cols = {name: block[name] for name in ("block", "row_id", "doc_id")}
    return pa.table(
        id_cols | {name: as_lists(values, lengths) for name, values in windows.items()}
    ).filter(lengths > 0)


def _find_repeat_occurrences(candidates: DataFrame) -> DataFrame:
    """Return the start positions of candidate windows, excluding the first occurrence of each hash.

    Only first occurrences are joined back to their documents, which avoids join skew from frequent passages.
    """
    windows = candidates.select(
        "doc_id", "row_id", inline(arrays_zip("start", "high", "low"))
    )
    first_occurrences = windows.groupBy("high", "low").agg(
        F.min(struct("doc_id", "row_id", "start")).alias("first")
    )
    first_starts = (
        first_occurrences.select("first.*")
        .groupBy("row_id")
        .agg(collect_list("start").alias("firsts"))
    )
    joined = candidates.select("block", "row_id", "start").join(
        first_starts, "row_id", "left"
    )
    return joined.select(
        "block",
        "row_id",
        coalesce(array_except("start", "firsts"), "start").alias("start"),
    )


def _remove_repeats(block: pa.Table, repeats: pa.Table, window_size: int) -> pa.Table:
    words = _tokenize_block(block)
    row_indices = pc.index_in(repeats["row_id"], block["row_id"]).to_numpy()
    starts = np.repeat(
        offsets(words.lengths)[row_indices], sizes(repeats["start"])
    ) + flatten_lists(repeats["start"])
    coverage_delta = np.zeros(len(words.codes) + 1, np.int32)
    coverage_delta[starts] += 1
    coverage_delta[starts + window_size] -= 1
    is_removed = np.cumsum(coverage_delta[:-1]) > 0
    n_removed = segment_sums(is_removed, words.lengths)
    remaining_words = as_lists(
        words.distinct.take(words.codes[~is_removed]), words.lengths - n_removed
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.lengths,
            "n_removed": n_removed,
            "removed": _flags_to_ranges(is_removed, words.lengths),
            "kept_text": pc.binary_join(
                remaining_words, pa.scalar(" ", words.distinct.type)
            ),
        }
    )


def _flags_to_ranges(flags: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert consecutive flagged words into ``[start, end)`` ranges for each document."""
    positions = positions_in_runs(lengths).astype(np.int32)
    is_continuation = flags & np.roll(flags, 1) & (positions > 0)
    is_start = flags & ~is_continuation
    is_end = flags & ~np.roll(is_continuation, -1)
    ranges = pa.StructArray.from_arrays(
        [positions[is_start], positions[is_end] + 1], ["start", "end"]
    )
    return as_lists(ranges, segment_sums(is_start, lengths))

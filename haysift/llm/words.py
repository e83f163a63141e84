"""Tokenize batches of text on ASCII whitespace and hash their word n-grams."""

from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from haysift.llm.batches import ArrowColumn, offsets, segment_sums, sizes

SHINGLE_WORDS = 5

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded, bijective mixing function to 64-bit integers. The result is unsigned."""
    mixed = (values.view(np.uint64) + np.uint64(seed + 1)) * _GOLDEN
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` holds each word's index into ``distinct``, in text order. Text ``i`` has ``lengths[i]`` words.
    """

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, fold_case: bool) -> "Words":
        """Tokenize texts, lowercasing ASCII letters if ``fold_case`` is set. Null texts produce no words."""
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        trimmed = pc.ascii_trim_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), sizes(word_lists))

    def distinct_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words)
        )

    def window_counts(self, width: int) -> np.ndarray:
        """Count the sliding windows of ``width`` words in each text."""
        return np.maximum(self.lengths - width + 1, 0)

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each window of ``width`` words, in order. Different seeds give independent hashes."""
        return _window_hashes(
            self.distinct_hashes(seed)[self.codes], self.lengths, width, seed
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes and the number of hashes per text.

        A non-empty text with fewer than ``width`` words forms a single shingle.
        """
        padding = np.where(self.lengths > 0, np.maximum(width - self.lengths, 0), 0)
        padded = np.insert(
            self.distinct_hashes()[self.codes],
            np.repeat(offsets(self.lengths)[1:], padding),
            0,
        )
        hashes = _window_hashes(padded, self.lengths + padding, width, 0)
        counts = np.maximum(self.lengths + padding - width + 1, 0)
        bounds = offsets(counts)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[bounds[:-1][counts > 0]] = True
        return hashes[is_first], segment_sums(is_first, counts)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def _window_hashes(
    hashes: np.ndarray, lengths: np.ndarray, width: int, seed: int
) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step], seed + current_width) + hashes[step:]
        current_width += step
    counts = np.maximum(lengths - width + 1, 0)
    return hashes[np.repeat(offsets(lengths)[:-1], counts) + positions_in_runs(counts)]

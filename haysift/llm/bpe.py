"""Byte-level BPE encoding and decoding. Encoding uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding their
concatenation gives the same two tokens. Each prefix of a text therefore has exactly one possible last token. An
Aho-Corasick automaton lists the tokens ending at each byte, the compatible one is stored, and backtracking from the end
yields the ids. Encoding takes linear time in the text length, regardless of word length, and needs no shuffle.
"""

import json
import math
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Regex, pre_tokenizers

from haysift.llm.batches import (
    BatchFunction,
    as_lists,
    as_strings,
    make_arrow_udf_with_setup,
    sizes,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenizer regex, which splits a text into pieces that are encoded independently.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_CHAR_CLASSES = {"letter": r"\p{L}", "digit": r"\p{N}", "space": r"\s"}
# Bytes that map to themselves in a tokenizer file. The others map to code points starting at 256.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The character classes occur only in the first four Unicode planes, and most texts use only the first (the BMP).
_END_OF_FIRST_PLANE = 0x10000
_END_OF_FOURTH_PLANE = 0x40000
_NO_TOKEN = -1
_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_LENGTH = 64


@dataclass
class MergeTable:
    """The reachable merges: the ``rank`` of each pair, and the ``origin`` (rank, left, right) of each token."""

    rank: dict[tuple[int, int], int] = field(default_factory=dict)
    origin: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    def add_byte(self, token: int) -> None:
        """Register a single-byte base token."""
        self.origin[token] = (-1, token, token)

    def add_merge(self, left: int, right: int, merged: int) -> None:
        """Register the next merge, unless earlier merges prevent its two tokens from ever being adjacent."""
        if (
            left in self.origin
            and right in self.origin
            and self.compatible(left, right)
        ):
            self.origin[merged] = (len(self.rank), left, right)
            self.rank[left, right] = len(self.rank)

    def compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across their boundary takes priority."""
        if left == _NO_TOKEN:
            return True
        rank_limit = math.inf
        while self.rank.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self.origin[left],
                self.origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so one across the boundary would win a tie with this one.
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer: the bytes of each token id, the merges, and the added tokens, which are matched first.

    ``piece_patterns`` holds two pre-tokenizer regexes: one for BMP-only text and a slower one for any text.
    """

    tokens: list[bytes]
    merges: MergeTable
    added: dict[str, int]
    piece_patterns: tuple[str, str]

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairCodec":
        """Load a ``tokenizers`` JSON file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Only the driver needs the file. Settings that would produce different ids from plain byte-level BPE are
        rejected. Truncation, padding and post-processing are never applied.
        """
        config = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                encoding="utf-8"
            )
        )
        _require_plain_byte_level(config)
        remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
            chr(n): byte for n, byte in enumerate(remapped_bytes, 256)
        }
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = [b""] * (max((vocab | added_tokens).values()) + 1)
        for token_str, token in (vocab | added_tokens).items():
            tokens[token] = (
                bytes(map(char_to_byte.get, token_str))
                if char_to_byte.keys() >= set(token_str)
                else token_str.encode()
            )

        merges, forward_refs = MergeTable(), set()
        for token_str in char_to_byte:
            merges.add_byte(vocab[token_str])
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            forward_refs.update(
                vocab[part]
                for part in (left, right)
                if vocab[part] not in merges.origin
            )
            merges.add_merge(vocab[left], vocab[right], vocab[left + right])
        if forward_refs & merges.origin.keys():
            raise ValueError(
                "a merge of this tokenizer uses a token that only a later merge makes"
            )
        return cls(
            tokens,
            merges,
            added_tokens,
            (
                _build_pretokenizer_pattern(_END_OF_FIRST_PLANE),
                _build_pretokenizer_pattern(_END_OF_FOURTH_PLANE),
            ),
        )

    def encode(self, text: Column | str) -> Column:
        """Deterministically encode a text of any length as token ids. Null or empty text gives an empty array.

        Each value is encoded independently, so duplicate rows are preserved and an empty table stays empty.
        """
        return make_arrow_udf_with_setup(self._encoder, "array<int>")(text)

    def count(self, text: Column | str) -> Column:
        """Count the tokens that ``encode`` produces."""

        def setup() -> BatchFunction:
            encode = self._encoder()
            return lambda texts: pa.array(sizes(encode(texts)))

        return make_arrow_udf_with_setup(setup, "bigint")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        return make_arrow_udf_with_setup(self._decoder, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text in a single UDF, returning a struct of the ``ids`` and the ``decoded`` text."""

        def setup() -> BatchFunction:
            encode, decode = self._encoder(), self._decoder()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return make_arrow_udf_with_setup(
            setup, "struct<ids: array<int>, decoded: string>"
        )(text)

    def _piece_encoder(self) -> Callable[[str], bytes]:
        """Build a function that encodes one pre-tokenized piece as a buffer of 32-bit token ids."""
        automaton = ahocorasick.Automaton()
        lengths = [len(token) for token in self.tokens]
        for token in self.merges.origin:
            # Each token has a cache of compatibility results, keyed by the preceding token.
            automaton.add_word(
                self.tokens[token].decode("latin-1"), (token, -lengths[token], {})
            )
        automaton.make_automaton()
        check_counter = count(1)

        def check_compatible(prev_token: int, token: int) -> bool:
            if next(check_counter) % _CACHE_ENTRIES == 0:
                for _, _, compat_cache in automaton.values():
                    compat_cache.clear()
            return self.merges.compatible(prev_token, token)

        def encode_piece(piece: str) -> bytes:
            last_token, prefix_len = [_NO_TOKEN], 0
            for end, (token, back_offset, compat_cache) in automaton.iter(
                piece.encode().decode("latin-1")
            ):
                if end == prefix_len:
                    if (
                        is_compatible := compat_cache.get(
                            prev_token := last_token[back_offset]
                        )
                    ) is None:
                        is_compatible = compat_cache[prev_token] = check_compatible(
                            prev_token, token
                        )
                    if is_compatible:
                        last_token.append(token)
                        prefix_len += 1
            ids = array("i")
            while prefix_len:
                ids.append(token := last_token[prefix_len])
                prefix_len -= lengths[token]
            ids.reverse()
            return ids.tobytes()

        return encode_piece

    def _encoder(self) -> BatchFunction:
        piece_cache, (bmp_regex, full_regex) = _PieceCache(self._piece_encoder()), map(
            re.compile, self.piece_patterns
        )
        find_non_bmp = re.compile(f"[^\0-{chr(_END_OF_FIRST_PLANE - 1)}]").search
        added_pattern = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        split_on_added = re.compile(f"({added_pattern or '(?!)'})").split

        def encode_text(text: str) -> bytes:
            parts = split_on_added(text)
            pretokenize = (full_regex if find_non_bmp(text) else bmp_regex).findall
            parts[::2] = (
                b"".join(map(piece_cache.__getitem__, pretokenize(segment)))
                for segment in parts[::2]
            )
            parts[1::2] = (
                array("i", [self.added[token]]).tobytes() for token in parts[1::2]
            )
            return b"".join(parts)

        def encode(texts: pa.Array) -> pa.Array:
            encoded = [
                np.frombuffer(encode_text(text), np.int32) for text in as_strings(texts)
            ]
            return pa.array(encoded, pa.list_(pa.int32()))

        return encode

    def _decoder(self) -> BatchFunction:
        token_bytes = pa.array([*self.tokens, b""], pa.binary())

        def decode(id_lists: pa.Array) -> pa.Array:
            ids = pc.list_flatten(id_lists).fill_null(_NO_TOKEN).to_numpy()
            indices = np.where(
                (ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens)
            )
            joined = pc.binary_join(
                as_lists(token_bytes.take(indices), sizes(id_lists)), b""
            )
            return pa.array(as_strings(joined), pa.string())

        return decode


class _PieceCache(dict):
    """A per-task cache of the token ids of short pieces, cleared when full."""

    def __init__(self, encode_piece: Callable[[str], bytes]) -> None:
        self._encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode_piece(piece)
        if len(self) >= _CACHE_ENTRIES:
            self.clear()
        if len(piece) <= _MAX_CACHED_LENGTH:
            self[piece] = ids
        return ids


def _build_pretokenizer_pattern(code_point_limit: int) -> str:
    """Fill in ``_PRETOKENIZER_TEMPLATE`` for the code points below ``code_point_limit``.

    Regex engines differ in Unicode version, so character classes are expanded to explicit ranges using ``tokenizers``.
    """
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, code_point_limit))))

    def expand_class(char_class: str) -> str:
        runs = pre_tokenizers.Split(
            Regex(f"[^{char_class}]+"), "removed"
        ).pre_tokenize_str(characters)
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)

    return _PRETOKENIZER_TEMPLATE.format_map(
        {label: expand_class(char_class) for label, char_class in _CHAR_CLASSES.items()}
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_settings = (
        model["type"] != "BPE",
        config["normalizer"],
        pretokenizer.get("type") != "ByteLevel"
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if any(unsupported_settings):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

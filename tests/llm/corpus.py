"""Small synthetic corpora with edge cases, and pure-Python reference implementations of tokenisation and shingling."""

import random
import re
import string

from haysift.cluster import create_literal_df

# Column names the operators use internally. Input columns with the same names must not cause collisions.
CONFLICTING_COLUMNS = (
    "key",
    "block",
    "row_id",
    "count",
    "tokens",
    "size",
    "score",
    "length",
    "shard",
    "seed",
    "ticket",
    "coded",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "  two   words\n",
    "É é İ ß K no break line separator \x1c\x00\x85",
    "😀 漢字 é עברית",
    "12 34 56 78 90 !!",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def substitute_words(text, positions, prefix="changed"):
    return " ".join(
        f"{prefix}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def documents(spark, rows, partitions=3, schema="doc_id bigint, text string"):
    """Build a repartitioned DataFrame from ``rows`` and add the ``CONFLICTING_COLUMNS``."""
    docs = create_literal_df(spark, rows, schema).repartition(partitions)
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def tokenise(text, fold_case=True):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if fold_case else {})
    )


def extract_shingles(text, width=5):
    words = tokenise(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }

import math
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haysift.llm import blocks, joins
from haysift.llm.katz import Discounts, KatzModel, fit_and_score
from haysift.llm.queries import katz_scores
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, tokenise

START, END = "\nstart", "\nend"


class ReferenceKatz:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.weights = {}
        for text in texts:
            for *context, word in self.ngrams(text):
                for length in range(order):
                    self.followers[tuple(context[length:])][word] += 1
        self.discounts = [
            Discounts.good_turing(
                Counter(
                    n
                    for context, counts in self.followers.items()
                    if len(context) == length
                    for n in counts.values()
                )
            ).discounted
            for length in range(order)
        ]

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + tokenise(text) + [END]
        return [
            tokens[start : start + self.order]
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, context, word):
        if context not in self.weights:
            counts = self.followers[context]
            discounted = self.discounts[len(context)]
            total = counts.total() + all(n >= len(discounted) for n in counts.values())
            seen_probs = {
                token: (discounted[n] if n < len(discounted) else n) / total
                for token, n in counts.items()
            }
            lower_order_mass = (
                math.fsum(self.probability(context[1:], token) for token in seen_probs)
                if context
                else 0
            )
            self.weights[context] = seen_probs, (1 - math.fsum(seen_probs.values())) / (
                1 - lower_order_mass
            )
        seen_probs, backoff = self.weights[context]
        return seen_probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def report(self, text):
        counts = self.followers[()]
        ngrams = self.ngrams(text)
        n_tokens = counts.total()
        base_score = sum(
            math.log10((counts[ngram[-1]] + 1) / (n_tokens + len(counts) + 1))
            for ngram in ngrams
        )
        score = sum(
            math.log10(self.probability(tuple(context), word))
            for *context, word in ngrams
        )
        return (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            base_score,
            score,
            n_tokens,
        )


def test_good_turing_discounts_reserve_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40}

    discounted = Discounts.good_turing(count_of_counts).discounted

    assert (
        discounted[1] == pytest.approx((2 * 300 / 1000 - 0.24) / 0.76)
        and len(discounted) == 6
    )
    assert sum(
        count_of_counts[count] * (count - discounted[count]) for count in range(1, 6)
    ) == pytest.approx(1000)
    assert len(Discounts.good_turing(count_of_counts | {6: 70}).discounted) == 5
    assert (
        Discounts.good_turing({1: 3, 2: 9}).discounted
        == Discounts.good_turing({}).discounted
        == (0, 0.5)
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1500)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(i, 3 * i, 400) for i in range(80)),
                generate_text(0, 20_000),
                "a b " * 9,
            ]
        )
    ]
    rows += [rows[20], rows[20], (21, "another text"), (None, "w1 w2 unseen")]
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 4], order
    )

    scores_df = fit_and_score(
        documents(spark, rows), col("doc_id") % 4 != 0, order
    ).drop("trains")

    assert_same_rows(
        scores_df.collect(),
        [(doc_id, *reference.report(text)) for doc_id, text in rows],
        1e-7,
    )


def test_scores_match_reference_with_skewed_trigram_suffix(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 10)
    rows = [(i, f"first{i} stock phrase") for i in range(600)]
    reference = ReferenceKatz([text for doc_id, text in rows if doc_id % 4], 3)
    rows.append((0, "first1 stock first2 phrase stock"))

    scores_df = fit_and_score(
        documents(spark, rows), col("doc_id") % 4 != 0, order=3
    ).drop("trains")

    assert_same_rows(
        scores_df.collect(),
        [(doc_id, *reference.report(text)) for doc_id, text in rows],
        1e-7,
    )


def test_reloaded_model_probabilities_sum_to_one(spark, tmp_path):
    train_texts = (
        ["", "", "", "a", "a", "b", "b", "a b", "b a", "a a b"] * 2
        + ["b b", "a b a"]
        + ["b"] * 30
    )
    KatzModel.fit(
        documents(spark, list(enumerate(train_texts))), str(tmp_path / "model"), order=3
    )
    texts = frontier = [""]
    for _ in range(10):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unknown")
        ]
        texts = texts + frontier

    scores_df = KatzModel.load(spark, str(tmp_path / "model")).score(
        documents(spark, list(enumerate(texts)))
    )

    assert 0.999 < scores_df.agg(F.sum(F.pow(10, "score"))).first()[0] <= 1


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = fit_and_score(
        documents(spark, [(1, "two words"), (2, None)]), lit(False)
    )

    assert sorted(untrained_df.collect()) == [
        (1, False, 3, 0, 0, 0, 0),
        (2, False, 1, 0, 0, 0, 0),
    ]
    assert fit_and_score(documents(spark, []), lit(True)).collect() == []


def test_katz_scores_holds_out_one_seventh_of_documents(spark, tiny_dir):
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    rows = [
        (doc.doc_id, zlib.crc32(str(doc.doc_id).encode()) % 7 == 2, doc.text)
        for doc in docs.itertuples()
    ]
    reference = ReferenceKatz([text for _, held_out, text in rows if not held_out], 2)

    scores_df = katz_scores(spark, tiny_dir)

    assert scores_df.columns == [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    ]
    reordered_df = scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "train_tokens",
    )
    assert_same_rows(
        reordered_df.collect(),
        [(*row[:2], *reference.report(row[2])) for row in rows],
        1e-7,
    )

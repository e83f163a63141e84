import numpy as np
import pytest
from pyspark.sql.functions import col

from haysift import cli
from haysift.llm import fingerprints, queries
from haysift.llm.fingerprints import fingerprint
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, extract_shingles


def compare_fingerprints(table, pairs):
    pairs_df = table(
        [(i, *pair) for i, pair in enumerate(pairs)], "no int, a string, b string"
    )
    a, b = col("a"), col("b")
    return (
        pairs_df.select("no", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
        .select(
            "*",
            fingerprints.resemblance(a, b).alias("resemblance"),
            fingerprints.containment(a, b).alias("containment"),
            fingerprints.distinct_shingles(a).alias("distinct"),
            fingerprints.merge(a, b).alias("merged"),
            fingerprints.as_hex(a).alias("hex"),
        )
        .orderBy("no")
        .collect()
    )


def exact_similarity(text_a, text_b):
    a = extract_shingles(text_a)
    b = extract_shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_similarity_is_exact_for_small_sets(table):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40),
        generate_text(1, 25),
        "again " * 50,
    ]
    pairs = [(a, b) for a in texts for b in texts]

    for pair, row in zip(pairs, compare_fingerprints(table, pairs), strict=True):
        assert (row.resemblance, row.containment, row.distinct) == pytest.approx(
            exact_similarity(*pair)
        )
        assert (row.a == row.b) == (
            extract_shingles(pair[0]) == extract_shingles(pair[1])
        )
        assert row.hex == "".join(
            f"{value:016x}" for value in row.a
        ) and row.a == sorted(row.a)


def test_estimates_for_long_texts_are_accurate_and_unbiased(table):
    pairs = [
        (
            generate_text(i, 3000),
            f"{generate_text(i, 50 * i)} {generate_text(-i - 100, 2000)}",
        )
        for i in range(1, 61)
    ]

    estimates = np.array(
        [
            (row.resemblance, row.containment, row.distinct)
            for row in compare_fingerprints(table, pairs)
        ]
    )

    errors = (estimates - [exact_similarity(*pair) for pair in pairs]) / [1, 1, 3000]
    assert np.abs(errors).max() < 0.3 and np.abs(errors.mean(axis=0)).max() < 0.03


def test_long_text_is_not_truncated_and_tiny_excerpt_has_null_containment(table):
    filler = "same " * 600_000
    long_text = generate_text(3, 300_000)

    changed_end, tiny_excerpt = compare_fingerprints(
        table, [(filler, f"{filler} end"), (generate_text(3, 6), long_text)]
    )

    assert changed_end.resemblance == 0.5 and changed_end.containment == 1
    assert tiny_excerpt.containment is None and len(tiny_excerpt.b) == 128


def test_merged_chunk_fingerprints_match_full_text_fingerprint(spark, table):
    words = generate_text(7, 4000).split()
    chunks = [" ".join(words[start : start + 504]) for start in range(0, 4000, 500)]
    docs = documents(
        spark, [*((1, chunk) for chunk in chunks * 2), (None, chunks[0]), (2, None)]
    )

    merged = dict(
        fingerprints.merge_fingerprints(
            docs.withColumn("fingerprint", fingerprint("text")), "doc_id"
        ).collect()
    )
    halves, whole = compare_fingerprints(
        table,
        [
            (" ".join(words[:2004]), " ".join(words[2000:])),
            (" ".join(words), chunks[0]),
        ],
    )

    assert merged == {1: whole.a, None: whole.b, 2: []} and halves.merged == whole.a


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = documents(spark, []).withColumn("fingerprint", fingerprint("text"))

    assert (
        empty_df.collect()
        == fingerprints.merge_fingerprints(empty_df, "key").collect()
        == []
    )


def test_document_fingerprints_job_runs_from_cli(spark, tmp_path):
    documents(spark, [(1, "a b c d e f"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    cli.main(
        [
            "document_fingerprints",
            "--data-dir",
            str(tmp_path),
            "--result",
            f"{tmp_path}/result",
        ],
        [queries],
    )

    assert dict(
        spark.read.parquet(f"{tmp_path}/result").drop("fingerprint").collect()
    ) == {1: 2, 2: 0}

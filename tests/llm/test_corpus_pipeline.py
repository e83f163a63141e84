import pytest

import corpus_pipeline
from haysift.llm.bpe import BytePairCodec
from tests.helpers import assert_same_rows, read_published
from tests.llm.corpus import documents, generate_text, substitute_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LEAKED_TEXT = generate_text(1, 30)


def run_pipeline(spark, rows, data_dir):
    docs = documents(
        spark, [(*row, None, len(row[1] or "")) for row in rows], schema=SCHEMA
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = documents(
        spark, [(0, LEAKED_TEXT)], schema="item_id bigint, text string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return docs, corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The password is a dummy value.
    rows = [
        (1, generate_text(2, 100), "en"),
        (2, substitute_words(generate_text(2, 100), {50}), "en"),
    ]
    rows += [(3, None, "en"), (4, "12", None)]
    rows += [
        (5, f"{generate_text(3, 80)} {LEAKED_TEXT}", "en"),
        (6, f"{generate_text(4, 50)} password=madeup123", None),
        (7, "", "en"),
    ]
    rows += [
        (8, generate_text(5, 60_000), "en"),
        (8, generate_text(5, 60_000), "en"),
        (None, generate_text(6, 40), "en"),
    ]

    docs, encoded = run_pipeline(spark, rows, tmp_path)

    outputs = [
        read_published(spark, tmp_path / "out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids = [sorted(row.doc_id or 0 for row in df.collect()) for df in outputs]
    assert ids == [[0, 1, 2, 5, 6, 8, 8], [0, 1, 5, 6, 8], [0, 1, 6, 8], [0, 1, 6, 8]]
    assert (
        all(df.dtypes == docs.dtypes for df in outputs)
        and outputs[-1].where("n_chars != length(text)").isEmpty()
    )
    decoded = encoded.select(
        "doc_id", BytePairCodec.from_file().decode("token_ids"), "round_trips"
    ).collect()
    expected = [
        rows[0][:2],
        (6, f"{generate_text(4, 50)} [REDACTED]"),
        rows[-2][:2],
        rows[-1][:2],
    ]
    assert_same_rows(decoded, [(*row, True) for row in expected])


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_corpus_without_text_returns_no_rows(spark, tmp_path, rows):
    assert run_pipeline(spark, rows, tmp_path)[1].collect() == []

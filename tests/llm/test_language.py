import random
import zlib

import numpy as np
import pandas as pd
import pytest

from haysift.llm.language import Landmarks, LanguageIdentifier, ngram_presence
from haysift.llm.queries import language_predictions
from tests.llm.corpus import documents

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first two share an alphabet, so only longer n-grams can distinguish them.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne"],
    "ak": ["akr", "itm", "onu", "ekt"],
    "zh": ["жи", "ла", "до", "ну"],
}


def generate_sentence(lang, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


TRAINING_ROWS = [
    (i, generate_sentence(lang, i), lang) for lang in SYLLABLES for i in range(40)
]
TRAINING_ROWS += [TRAINING_ROWS[0]] * 60 + [
    (None, None, "xx"),
    (1, "123", "yy"),
    (2, "no label", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier.fit(
        documents(spark, TRAINING_ROWS, schema=SCHEMA),
        examples_per_language=25,
        n_landmarks=30,
    )


def predict_languages(table, model, texts):
    df = table([(text,) for text in texts], "text string")
    return [
        tuple(prediction)
        for (prediction,) in df.select(model.predict("text")).collect()
    ]


def test_kernel_is_cosine_similarity_of_ngram_sets():
    def extract_ngrams(text):
        padded = f"   {text}    "
        return {
            padded[start : start + n]
            for start in range(len(text) + 4)
            for n in (1, 2, 3, 4)
        }

    texts = ["banana", "bandana band", "жила"]
    landmarks = Landmarks(np.arange(1 << 16), ngram_presence(texts).T)

    kernels = landmarks.kernels(["Banana!", *texts[1:]], landmarks.unit_vectors())

    ngram_sets = list(map(extract_ngrams, texts))
    assert kernels == pytest.approx(
        np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets]
                for a in ngram_sets
            ]
        )
    )


def test_predicts_language_of_short_and_long_unseen_texts(table, model):
    examples = [
        (lang, generate_sentence(lang, 1000 + i, n))
        for lang in SYLLABLES
        for i, n in enumerate([4] * 20 + [200_000])
    ]

    predictions = predict_languages(table, model, [text for _, text in examples])

    assert model.languages == ("ak", "ka", "zh") and model.weights.shape == (30, 3)
    assert [lang for lang, _ in predictions] == [lang for lang, _ in examples]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_language_is_undetermined_only_when_entire_text_has_no_letters(table, model):
    predictions = predict_languages(
        table,
        model,
        [None, "", " 12 ?! ½ 😀", "1 " * 600_000 + generate_sentence("zh", 0)],
    )

    assert predictions[:3] == [("und", 0.0)] * 3 and predictions[3][0] == "zh"


def test_fit_is_independent_of_partitioning_ids_and_duplicates(spark, model):
    deduplicated_df = documents(
        spark,
        [(0, text, lang) for _, text, lang in set(TRAINING_ROWS)],
        partitions=7,
        schema=SCHEMA,
    )

    refitted = LanguageIdentifier.fit(
        deduplicated_df, examples_per_language=25, n_landmarks=30
    )

    assert (refitted.landmarks.present == model.landmarks.present).all()
    assert refitted.weights == pytest.approx(model.weights, abs=1e-3)


def test_keep_identified_drops_only_unidentified_rows(spark, model):
    rows = [
        (1, generate_sentence("ka", 99), None),
        (1, generate_sentence("ka", 99), None),
        (2, None, "ka"),
        (3, "42", "ka"),
    ]
    docs_df = documents(spark, rows, schema=SCHEMA)

    assert (
        model.keep_identified(docs_df).collect()
        == docs_df.where("doc_id = 1").collect()
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark, table):
    empty_df = documents(spark, [], schema=SCHEMA)
    model = LanguageIdentifier.fit(empty_df)

    assert (
        predict_languages(table, model, ["words"]) == [("und", 0.0)]
        and model.keep_identified(empty_df).collect() == []
    )
    assert model.keep_identified(
        table([("words",), ("1",)], "text string")
    ).collect() == [("words",)]


def test_language_predictions_are_accurate_on_holdout_set(spark, small_dir):
    predictions = (
        language_predictions(spark, small_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{small_dir}/documents.parquet"))
    )

    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.95 and predictions.score.between(0, 1).all()

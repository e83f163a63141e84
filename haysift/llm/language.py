"""Language identification using a string kernel and kernel ridge regression.

The kernel counts the distinct character n-grams, up to length ``MAX_NGRAM_LENGTH``, shared by two texts, normalized so
that self-similarity is 1. A small subset of the training texts serves as Nystrom landmarks, and a one-vs-rest ridge
regression is fitted per language on the kernel values against those landmarks. Scoring a batch takes two matrix
products and no shuffle. N-grams are hashed into ``N_HASH_BUCKETS`` buckets to bound the model size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from haysift.cluster import collect_bounded, core_count, materialize, create_literal_df
from haysift.llm.batches import (
    BatchFunction,
    as_lists,
    as_strings,
    make_arrow_udf,
    flatten_lists,
    make_arrow_udf_with_setup,
    sizes,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_NGRAM_LENGTH = 4
N_HASH_BUCKETS = 1 << 16

_BATCH_LIMITS = {"max_size": 1 << 20, "max_rows": 128}
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SAMPLING_HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class Landmarks:
    """Landmark features: the non-empty hash buckets (``slots``) and a bucket-by-landmark mask (``present``)."""

    slots: np.ndarray
    present: np.ndarray

    def unit_vectors(self) -> np.ndarray:
        """Return the presence matrix with each landmark column L2-normalized."""
        return self.present / np.sqrt(self.present.sum(axis=0), dtype=np.float32)

    def kernels(self, texts: list[str], unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between ``texts`` and the landmarks."""
        presence = ngram_presence(texts)
        norms = np.sqrt([np.count_nonzero(row) for row in presence])
        return (
            presence.take(self.slots, axis=1).astype(np.float32)
            @ unit_vectors
            / norms[:, None]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """One-vs-rest language classifier with a column of landmark ``weights`` for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples_per_language: int = 2000,
        n_landmarks: int = 256,
        reg_param: float = 0.01,
    ) -> "LanguageIdentifier":
        """Fit the model on up to ``examples_per_language`` distinct, untruncated texts per ``lang``.

        Examples are sampled by text hash, so duplicates count once and the sample is independent of partitioning. Rows
        with no label or no letters are skipped. Landmarks are selected round-robin across languages, and the number of
        languages must not exceed ``n_landmarks``. An empty training set produces a model with no languages.
        """
        examples = materialize(
            _sample_per_language(docs, examples_per_language, n_landmarks)
        )
        if examples.isEmpty():
            return cls(
                (),
                Landmarks(np.zeros(0, int), np.zeros((0, 0), bool)),
                np.zeros((0, 0)),
            )
        landmarks = _build_landmarks(examples, n_landmarks)

        def setup() -> BatchFunction:
            vectors = landmarks.unit_vectors()
            return lambda texts: pa.array(
                list(landmarks.kernels(as_strings(texts), vectors).astype(np.float32))
            )

        kernel_row = make_arrow_udf_with_setup(setup, "array<float>", **_BATCH_LIMITS)(
            "text"
        ).alias("kernels")
        rows = examples.select("place", "lang", kernel_row).toArrow()
        rows = rows.sort_by([("place", "ascending"), ("lang", "ascending")])
        kernels = flatten_lists(rows["kernels"]).reshape(len(rows), -1).astype(float)
        languages, labels = np.unique(rows["lang"].to_numpy(), return_inverse=True)
        # The landmarks are the first examples, so the leading rows form the landmark-to-landmark kernel matrix.
        normal_matrix = kernels.T @ kernels + reg_param * kernels[: kernels.shape[1]]
        weights = np.linalg.lstsq(
            normal_matrix, kernels.T @ np.eye(len(languages))[labels], rcond=1e-10
        )[0]
        return cls(tuple(languages), landmarks, weights)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, its share of the positive regression outputs.

        Ties resolve to the language that sorts first. The result is ``UNDETERMINED`` with score 0 if the text is null,
        has no letters, or the model has no languages. Texts are never truncated. The prediction depends only on the
        text, so duplicate rows get the same result and empty input produces empty output.
        """

        def setup() -> BatchFunction:
            vectors = self.landmarks.unit_vectors()
            find_letter = regex.compile(LETTER).search
            labels = np.array([*self.languages, UNDETERMINED], object)

            def classify(batch: pa.Array) -> pa.Array:
                texts = as_strings(batch)
                outputs = self.landmarks.kernels(texts, vectors) @ self.weights
                clipped_outputs = np.maximum(outputs, 0)
                scores = clipped_outputs.max(axis=1) / np.maximum(
                    clipped_outputs.sum(axis=1), np.finfo(float).tiny
                )
                has_letter = np.array([find_letter(text) is not None for text in texts])
                langs = labels[np.where(has_letter, outputs.argmax(axis=1), -1)]
                return pa.StructArray.from_arrays(
                    [pa.array(langs), pa.array(scores * has_letter)], ["lang", "score"]
                )

            return classify

        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return make_arrow_udf_with_setup(
            setup, "struct<lang: string, score: double>", **_BATCH_LIMITS
        )(text)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows classified as a known language with a score of at least ``min_score``, keeping all columns.

        A model with no languages cannot classify, so it only drops rows whose text has no letters.
        """
        if not self.languages:
            return docs.where(col("text").rlike(LETTER))
        prediction = self.predict("text")
        return docs.where(
            (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
        )


def ngram_presence(texts: list[str]) -> np.ndarray:
    """Return a text-by-bucket mask of hashed n-grams, after lowercasing and replacing ASCII non-letters with spaces."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [f"{padding}{text.lower()} " for text in texts]
    chars = np.frombuffer(("".join(padded) + padding).encode("utf-32-le"), np.uint32)
    chars = np.where(
        (chars > 127) | ((chars >= ord("a")) & (chars <= ord("z"))),
        chars,
        np.uint32(ord(" ")),
    )
    row_offsets = np.repeat(
        np.arange(len(texts)) * N_HASH_BUCKETS, [len(text) for text in padded]
    )
    presence = np.zeros(len(texts) * N_HASH_BUCKETS, bool)
    hashes = np.zeros(len(row_offsets), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        presence[row_offsets + hashes // np.uint32((1 << 32) // N_HASH_BUCKETS)] = True
    return presence.reshape(len(texts), N_HASH_BUCKETS)


def _sample_per_language(
    docs: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, with their rank in the ``place`` column."""
    spark = docs.sparkSession
    labelled = docs.select(col("lang").cast("string"), col("text").cast("string"))
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(LETTER))
    labelled = labelled.withColumn(
        "ticket",
        pmod(xxhash64("text"), lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE,
    )
    text_counts = labelled.groupBy("lang").agg(approx_count_distinct("ticket"))
    counts = collect_bounded(text_counts, max_languages, "languages")
    # Prefilter with an oversampling margin so that each language is small enough to rank in a single task.
    thresholds = create_literal_df(
        spark,
        [(lang, (1.5 * sample_size + 50) / n) for lang, n in counts],
        "lang string, cut double",
    )
    candidates = (
        labelled.join(broadcast(thresholds), "lang").where("ticket < cut").distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("ticket", "text"))
    ranked = candidates.select("lang", "text", rank.alias("place")).where(
        col("place") <= sample_size
    )
    return ranked.repartition(core_count(spark))


def _build_landmarks(examples: DataFrame, n_landmarks: int) -> Landmarks:
    def get_ngram_buckets(texts: pa.Array) -> pa.Array:
        presence = ngram_presence(as_strings(texts))
        return as_lists(np.nonzero(presence)[1].astype(np.int32), presence.sum(axis=1))

    # Materialize, or Spark moves the UDF between the sort and the limit, which then takes whichever rows arrive first.
    landmark_docs = materialize(examples.orderBy("place", "lang").limit(n_landmarks))
    buckets = make_arrow_udf(get_ngram_buckets, "array<int>", **_BATCH_LIMITS)(
        "text"
    ).alias("slots")
    rows = (
        landmark_docs.select("place", "lang", buckets)
        .toArrow()
        .sort_by([("place", "ascending"), ("lang", "ascending")])
    )
    used_buckets, bucket_indices = np.unique(
        flatten_lists(rows["slots"]), return_inverse=True
    )
    presence = np.zeros((len(used_buckets), len(rows)), bool)
    presence[bucket_indices, np.repeat(np.arange(len(rows)), sizes(rows["slots"]))] = (
        True
    )
    return Landmarks(used_buckets, presence)

"""Base classes for classifiers and fitted models. Both process multiple models at once to share data scans."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from haysift.errors import TooLargeError
from haysift.learning.blocks import Sample
from haysift.learning.training import TrainingData
from haysift.operators.arrays import grouped_positions, to_matrix

SCORE_SCHEMA = "model_no int, row_id bigint, label int, score double"

# Maximum total size of the models shipped with one job. Remaining models are scored in additional jobs.
MODEL_BYTES_PER_JOB = 256 << 20


class Fitted(ABC):
    """A trained classifier. Scores are margins if ``is_margin`` is set, otherwise positive-class probabilities."""

    is_margin: bool = False

    @property
    def n_bytes(self) -> int:
        """Size in bytes of the arrays shipped to each scoring task."""
        return 0

    def require_sendable(self) -> None:
        """Raise ``TooLargeError`` if the model is too large to ship to each task."""
        if self.n_bytes > MODEL_BYTES_PER_JOB:
            raise TooLargeError(
                f"a model of {self.n_bytes:,} bytes is too large to send to every task"
            )

    @staticmethod
    @abstractmethod
    def score_all(
        df: DataFrame, models: Mapping[int, tuple[int, "Fitted"]]
    ) -> DataFrame:
        """Score ``df`` (``split_no``, ``row_id``, ``label``, ``features``) and return rows of ``SCORE_SCHEMA``.

        ``models`` maps each ``model_no`` to ``(split_no, model)``. Each model scores only the rows of its split.
        """

    def with_scores(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add a ``score`` column to a DataFrame with scaled ``features``."""
        self.require_sendable()
        row_id = col(id_col).cast("bigint").alias("row_id")
        input_df = df.select(
            lit(0).alias("split_no"), row_id, lit(0).alias("label"), "features"
        )
        scores_df = self.score_all(input_df, {0: (0, self)}).select(
            col("row_id").alias("_scored_id"), "score"
        )
        return df.join(scores_df, col(id_col) == col("_scored_id")).drop("_scored_id")


class CompactModel(Fitted):
    """A model whose size does not grow with the training data, so it can be shipped to tasks to avoid a shuffle."""

    @abstractmethod
    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return a score for each row of ``features``."""

    def with_scores(self, df: DataFrame, id_col: str) -> DataFrame:
        self.require_sendable()

        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(self.predict(to_matrix(features)))

        return df.withColumn("score", score("features"))

    @staticmethod
    def score_all(
        df: DataFrame, models: Mapping[int, tuple[int, "CompactModel"]]
    ) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for split_no, indices in grouped_positions(
                    batch["split_no"].to_numpy()
                ).items():
                    split_batch = batch.take(indices)
                    features = to_matrix(split_batch["features"])
                    for model_no, (model_split_no, model) in models.items():
                        if model_split_no == split_no:
                            model_nos = np.full(len(split_batch), model_no, np.int32)
                            columns = [
                                model_nos,
                                split_batch["row_id"],
                                split_batch["label"],
                                model.predict(features),
                            ]
                            yield pa.record_batch(
                                columns, names=["model_no", "row_id", "label", "score"]
                            )

        return df.mapInArrow(score_batches, SCORE_SCHEMA)


class Classifier(ABC):
    """Base class for an unfitted classifier and its hyperparameters. Subclasses are frozen dataclasses."""

    @property
    def family(self) -> tuple:
        """Grouping key: classifiers in the same family share data scans in a single ``fit_all`` call."""
        return (self.fit_all,)

    @staticmethod
    @abstractmethod
    def fit_all(
        data: TrainingData, jobs: Sequence[tuple[Sample, "Classifier"]]
    ) -> list[Fitted]:
        """Fit each classifier in a family on its training sample."""

    def _require(self, **choices: Sequence[Any]) -> None:
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {', '.join(map(repr, allowed))}, not {getattr(self, name)!r}"
                )

    def _require_positive(self, *names: str) -> None:
        for name in names:
            if getattr(self, name) is not None and not getattr(self, name) > 0:
                raise ValueError(
                    f"{name} must be positive, not {getattr(self, name)!r}"
                )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-margin)) without overflow."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute ln(1 + exp(value)) without overflow."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))

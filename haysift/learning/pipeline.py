"""Training recipes (preprocess, encode, oversample, classify), trained pipelines and multi-model experiments."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from haysift.cluster import run_concurrently
from haysift.functions.draws import DEFAULT_SEED
from haysift.functions.rates import default_prediction, predict_at_threshold
from haysift.functions.values import array_of
from haysift.learning import storage
from haysift.learning.base import MODEL_BYTES_PER_JOB, Classifier, Fitted
from haysift.learning.blocks import Sample
from haysift.learning.features import Encoder, FeatureSpec, Scaler
from haysift.learning.steps import PreprocessingConfig
from haysift.learning.training import PART, Split, TrainingData
from haysift.operators.oversampling import Smote


@dataclass(frozen=True)
class TrainedPipeline:
    """A fitted encoder, scaler and model, with optional preprocessing ``steps`` and tuned cut-off. Never oversamples."""

    encoder: Encoder
    scaler: Scaler
    model: Fitted
    cutoff: float | None = None
    steps: PipelineModel | None = None

    def transform(self, df: DataFrame, keep_features: bool = False) -> DataFrame:
        """Add ``score`` and ``prediction`` columns. No label column is required.

        Rows with non-finite numeric features after preprocessing are dropped.
        """
        spec = self.encoder.spec
        prepared_df = spec.scorable(
            df if self.steps is None else self.steps.transform(df)
        )
        scored_df = self.model.with_scores(
            prepared_df.withColumn("features", self.encoder.features(self.scaler)),
            spec.id,
        )
        if not keep_features:
            scored_df = scored_df.drop("features")
        if self.cutoff is None:
            return scored_df.withColumn(
                "prediction",
                default_prediction(col("score"), lit(self.model.is_margin)),
            )
        return scored_df.withColumn(
            "prediction", predict_at_threshold(col("score"), self.cutoff)
        )

    def with_cutoff(self, cutoff: float) -> "TrainedPipeline":
        """Return a copy that predicts 1 for scores at or above ``cutoff``."""
        return replace(self, cutoff=cutoff)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline to a new directory."""
        storage.save(spark, self, path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TrainedPipeline":
        """Load a saved pipeline."""
        return storage.load(spark, path)


@dataclass(frozen=True)
class Recipe:
    """Preprocess and encode the training rows, oversample them unless ``smote`` is None, and fit a classifier."""

    classifier: Classifier
    smote: Smote | None = Smote()
    preparation: PreprocessingConfig = PreprocessingConfig()

    def with_recall(self, recall: float) -> "Recipe":
        """Return a copy with the given target recall for SMOTE's approximate nearest-neighbour search."""
        return replace(self, smote=self.smote and replace(self.smote, recall=recall))

    def fit(
        self, df: DataFrame, spec: FeatureSpec, seed: int = DEFAULT_SEED
    ) -> TrainedPipeline:
        """Train on all trainable rows of ``df``."""
        train_df = df.withColumn(PART, lit(0))
        with Experiment(
            train_df, spec, [Split((0,))], [self.smote], seed, self.preparation
        ) as experiment:
            return experiment.pipeline(Trial(self, 0))


class Trial(NamedTuple):
    """A recipe paired with the split to train it on."""

    recipe: Recipe
    split_no: int


class Experiment(TrainingData):
    """Training data with a cache of fitted models, so each model is fitted only once."""

    def __init__(
        self,
        df: DataFrame,
        spec: FeatureSpec,
        splits: Sequence[Split],
        smotes: Iterable[Smote | None],
        seed: int = DEFAULT_SEED,
        preparation: PreprocessingConfig = PreprocessingConfig(),
    ):
        self._steps = [None] * len(splits)
        if preparation.steps:
            df = preparation.usable(df, spec)
            self._steps = [
                preparation.fit(df.where(col(PART).isin(*split.train_on)))
                for split in splits
            ]
            df, splits = _preprocess_splits(df, spec, splits, self._steps)
        super().__init__(
            df, spec, splits, smotes, seed, standardise=preparation.standardise
        )
        self._models: dict[tuple[Sample, Classifier], Fitted] = {}

    def fit(self, trials: Iterable[Trial]) -> list[Fitted]:
        """Return each trial's fitted model. Classifier families run concurrently; fits within a family share scans."""
        jobs = [
            (self.sample(split_no, recipe.smote), recipe.classifier)
            for recipe, split_no in trials
        ]
        jobs_by_family: dict[object, list] = {}
        for job in dict.fromkeys(job for job in jobs if job not in self._models):
            jobs_by_family.setdefault(job[1].family, []).append(job)
        results = run_concurrently(
            self.spark,
            *(
                partial(group[0][1].fit_all, self, group)
                for group in jobs_by_family.values()
            ),
        )
        for group, models in zip(jobs_by_family.values(), results):
            self._models.update(zip(group, models, strict=True))
        return [self._models[job] for job in jobs]

    def scores(self, trials: Sequence[Trial]) -> DataFrame:
        """Score each trial's held-out rows.

        Returns ``trial_no``, ``row_id``, ``label``, ``score`` and the ``prediction`` at the default cut-off.
        """
        models = self.fit(trials)
        models_by_scorer: dict[object, dict] = {}
        for trial_no, (trial, model) in enumerate(zip(trials, models)):
            models_by_scorer.setdefault(model.score_all, {})[trial_no] = (
                trial.split_no,
                model,
            )
        held_out_df = self.held_out()
        scored_dfs = run_concurrently(
            self.spark,
            *(
                partial(_score_in_batches, held_out_df, group)
                for group in models_by_scorer.values()
            ),
        )
        is_margin = expr(
            f"{array_of(str(model.is_margin) for model in models)}[trial_no]"
        )
        scored_df = reduce(DataFrame.unionByName, scored_dfs).withColumnRenamed(
            "model_no", "trial_no"
        )
        return scored_df.withColumn(
            "prediction", default_prediction(col("score"), is_margin)
        )

    def pipeline(self, trial: Trial) -> TrainedPipeline:
        """Build a pipeline from a trial's model and its preprocessing steps, encoder and scaler."""
        [model], split_no = self.fit([trial]), trial.split_no
        return TrainedPipeline(
            self.encoder, self.scalers[split_no], model, steps=self._steps[split_no]
        )


def _preprocess_splits(
    df: DataFrame,
    spec: FeatureSpec,
    splits: Sequence[Split],
    preprocessors: Sequence[PipelineModel],
) -> tuple[DataFrame, list[Split]]:
    """Apply each split's fitted preprocessor and union the results.

    The transformed rows differ between splits, so each split gets its own training and held-out ``PART`` values.
    """
    split_dfs, renumbered_splits = [], []
    for split_no, (split, preprocessor) in enumerate(
        zip(splits, preprocessors, strict=True)
    ):
        train_part = 2 * split_no
        held_out_part = None if split.held_out is None else 2 * split_no + 1
        part_col = when(col(PART).isin(*split.train_on), train_part).when(
            col(PART) == split.held_out, held_out_part
        )
        split_df = df.withColumn(PART, part_col).where(col(PART).isNotNull())
        split_dfs.append(preprocessor.transform(split_df).select(*spec.columns, PART))
        renumbered_splits.append(
            replace(split, train_on=(train_part,), held_out=held_out_part)
        )
    return reduce(DataFrame.unionByName, split_dfs), renumbered_splits


def _score_in_batches(
    rows: DataFrame, models: Mapping[int, tuple[int, Fitted]]
) -> DataFrame:
    """Score with models of the same type, recursively halving the batch until it is small enough to send to tasks."""
    (_, first_model), *others = models.values()
    if (
        others
        and sum(model.n_bytes for _, model in models.values()) > MODEL_BYTES_PER_JOB
    ):
        batches = (dict(list(models.items())[start::2]) for start in (0, 1))
        return reduce(
            DataFrame.unionByName, (_score_in_batches(rows, batch) for batch in batches)
        )
    first_model.require_sendable()
    return first_model.score_all(rows, models)

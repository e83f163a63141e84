"""Select recipes and cut-offs by cross-validation, and evaluate them on a holdout set or a labelled DataFrame.

``folds`` is either the number of stratified folds, or the name of a column of any type whose values define the
folds, such as months or merchant groups. Null values in that column form their own fold.

These functions scan their input several times, so checkpoint it first if it is expensive to compute.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, when

from haysift.cluster import collect_bounded, freeing_shuffles, materialize
from haysift.errors import DataError
from haysift.functions.draws import DEFAULT_SEED
from haysift.functions.rates import CONFUSION_METRICS, predict_at_threshold
from haysift.learning.base import Classifier
from haysift.learning.features import FeatureSpec
from haysift.learning.pipeline import Experiment, Recipe, TrainedPipeline, Trial
from haysift.learning.steps import PreprocessingConfig
from haysift.learning.training import PART, Split, fold_splits
from haysift.operators.cutoffs import find_best_cutoffs
from haysift.operators.oversampling import Smote
from haysift.operators.ranking import evaluate, evaluate_models, roc_curve
from haysift.operators.sampling import assign_stratified_folds, stratified_split

METRICS = ("roc_auc", "avg_precision", *CONFUSION_METRICS)
MAX_FOLDS = 1000


@dataclass(frozen=True)
class SearchSpace:
    """A hyperparameter grid over ``smote_k``, ``smote_ratio`` and the arguments of ``classifier``.

    All candidates share the same ``preparation`` and SMOTE neighbour search ``recall``.
    """

    classifier: Callable[..., Classifier]
    values: Mapping[str, Sequence[Any]]
    n_candidates: int
    preparation: PreprocessingConfig = PreprocessingConfig()
    recall: float = 1.0

    def with_recall(self, recall: float) -> "SearchSpace":
        """Return a copy with the given target recall for SMOTE's approximate nearest-neighbour search."""
        return replace(self, recall=recall)

    def draw(self, seed: int = DEFAULT_SEED) -> list[dict[str, Any]]:
        """Sample up to ``n_candidates`` distinct parameter combinations without enumerating the full grid."""
        grid_size = math.prod(map(len, self.values.values()))
        candidates = []
        for grid_index in random.Random(seed).sample(
            range(grid_size), min(self.n_candidates, grid_size)
        ):
            params = {}
            for name, values in self.values.items():
                grid_index, value_index = divmod(grid_index, len(values))
                params[name] = values[value_index]
            candidates.append(params)
        return candidates

    def recipe(self, params: Mapping[str, Any]) -> Recipe:
        """Build a recipe from the given hyperparameters."""
        smote_params = {
            name.removeprefix("smote_"): value
            for name, value in params.items()
            if name.startswith("smote_")
        }
        classifier_params = {
            name: value
            for name, value in params.items()
            if not name.startswith("smote_")
        }
        return Recipe(
            self.classifier(**classifier_params),
            Smote(**smote_params, recall=self.recall),
            self.preparation,
        )


@dataclass(frozen=True)
class CrossValidationResult:
    """Cross-validation results, with one row of all ``METRICS`` per recipe and fold.

    ``fold_values`` identifies the folds, in the same order.
    """

    n_rows: int
    n_fraud: int
    fold_values: list[Any]
    folds: list[list[Row]]
    refitted: TrainedPipeline | None = None

    def mean(self, recipe_no: int, metric: str) -> float:
        """Return a recipe's unweighted mean over the folds where ``metric`` is defined, or NaN if there are none."""
        return fmean(
            [fold[metric] for fold in self.folds[recipe_no] if fold[metric] is not None]
            or [math.nan]
        )

    def means(self, recipe_no: int, metrics: Sequence[str]) -> list[float]:
        """Return a recipe's ``mean`` for each of the given metrics."""
        return [self.mean(recipe_no, metric) for metric in metrics]

    def best(self, metric: str, recipe_nos: Sequence[int] | None = None) -> int:
        """Return the index of the recipe with the highest mean ``metric``, taking the first in case of a tie."""
        return max(
            range(len(self.folds)) if recipe_nos is None else recipe_nos,
            key=lambda i: self.mean(i, metric),
        )


@dataclass(frozen=True)
class HoldoutReport:
    """Holdout ``metrics`` and ``roc_points`` for each ``stage`` ("default" or "tuned"), plus the tuned ``model``."""

    metrics: DataFrame
    roc_points: DataFrame
    model: TrainedPipeline


def out_of_fold_scores(
    df: DataFrame,
    spec: FeatureSpec,
    recipe: Recipe,
    folds: int | str = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``row_id``, ``label``, ``fold`` and the out-of-fold ``score`` for each trainable row."""
    folds_df, fold_values, splits = _assign_folds(
        df, spec, recipe.preparation, folds, seed
    )
    with Experiment(
        folds_df, spec, splits, [recipe.smote], seed, recipe.preparation
    ) as experiment:
        scores_df = experiment.scores(_fold_trials([recipe], len(splits)))
    return scores_df.withColumn(
        "trial_no", lit(fold_values)[col("trial_no")]
    ).withColumnRenamed("trial_no", "fold")


def cross_validate(
    df: DataFrame,
    spec: FeatureSpec,
    recipes: Sequence[Recipe],
    folds: int | str = 5,
    seed: int = DEFAULT_SEED,
    refit_by: str | None = None,
    cutoff_by: str | None = None,
) -> CrossValidationResult:
    """Evaluate all recipes on the same folds.

    If ``refit_by`` is set, the best recipe by that metric is refitted on all rows. If ``cutoff_by`` is also set, the
    refitted pipeline's cut-off is tuned to maximise that metric on the held-out folds.
    """
    if refit_by not in (None, *METRICS):
        raise ValueError(
            f"unknown metric {refit_by!r}; choose one of {', '.join(METRICS)}"
        )
    recipes_by_config: dict[PreprocessingConfig, list[Recipe]] = {}
    for recipe in recipes:
        recipes_by_config.setdefault(recipe.preparation, []).append(recipe)
    folds_df, fold_values, splits = _assign_folds(
        df,
        spec,
        min(recipes_by_config, key=lambda config: len(config.steps)),
        folds,
        seed,
    )
    n_folds = len(splits)
    refit_splits = [Split(tuple(range(len(splits))))] if refit_by else []
    experiments, metrics_by_trial = {}, {}
    with freeing_shuffles(df.sparkSession), ExitStack() as stack:
        for preparation, group in recipes_by_config.items():
            experiment = Experiment(
                folds_df,
                spec,
                splits + refit_splits,
                [recipe.smote for recipe in group],
                seed,
                preparation,
            )
            experiments[preparation], trials = stack.enter_context(
                experiment
            ), _fold_trials(group, n_folds)
            metric_rows = evaluate_models(
                experiment.scores(trials), "trial_no"
            ).collect()
            metrics_by_trial |= {trials[row.trial_no]: row for row in metric_rows}
        metrics_by_recipe = [
            [metrics_by_trial[trial] for trial in _fold_trials([recipe], n_folds)]
            for recipe in recipes
        ]
        totals = (
            sum(fold[name] for fold in metrics_by_recipe[0])
            for name in ("n_rows", "n_fraud")
        )
        cv_result = CrossValidationResult(*totals, fold_values, metrics_by_recipe)
        if not refit_by:
            return cv_result
        best_recipe = recipes[cv_result.best(refit_by)]
        experiment = experiments[best_recipe.preparation]
        if cutoff_by:
            return replace(
                cv_result,
                refitted=_fit_tuned_pipeline(
                    experiment, best_recipe, cutoff_by, n_folds
                ),
            )
        return replace(
            cv_result, refitted=experiment.pipeline(Trial(best_recipe, n_folds))
        )


def random_search(
    df: DataFrame,
    spec: FeatureSpec,
    space: SearchSpace,
    metric: str = "avg_precision",
    folds: int | str = 5,
    seed: int = DEFAULT_SEED,
    cutoff_by: str | None = None,
) -> tuple[list[dict[str, Any]], CrossValidationResult]:
    """Return candidates sampled from ``space`` and their cross-validation result, refitting the best on all rows."""
    candidates = space.draw(seed)
    return candidates, cross_validate(
        df, spec, list(map(space.recipe, candidates)), folds, seed, metric, cutoff_by
    )


def fit_with_tuned_cutoff(
    df: DataFrame,
    spec: FeatureSpec,
    recipe: Recipe,
    metric: str = "hard_ap",
    folds: int | str = 5,
    seed: int = DEFAULT_SEED,
) -> TrainedPipeline:
    """Fit on all rows, using the cut-off that maximises the mean ``metric`` on held-out folds."""
    folds_df, _, splits = _assign_folds(df, spec, recipe.preparation, folds, seed)
    refit_split = Split(tuple(range(len(splits))))
    with Experiment(
        folds_df, spec, [*splits, refit_split], [recipe.smote], seed, recipe.preparation
    ) as experiment:
        return _fit_tuned_pipeline(experiment, recipe, metric, len(splits))


def evaluate_pipeline(
    pipeline: TrainedPipeline, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Evaluate a pipeline on labelled rows. Return one row of ``METRICS`` and confusion counts, and the ROC points."""
    spec = pipeline.encoder.spec
    scores_df = materialize(
        spec.trainable(pipeline.transform(df)).select(
            *spec.identity(), "score", "prediction"
        )
    )
    return evaluate(scores_df, []), roc_curve(scores_df, [])


def evaluate_on_holdout(
    df: DataFrame,
    spec: FeatureSpec,
    recipe: Recipe,
    baseline_train_df: DataFrame | None = None,
    test_size: float | int = 0.2,
    metric: str = "hard_ap",
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> HoldoutReport:
    """Evaluate the recipe on a stratified holdout of ``df``, at both the default and a tuned cut-off.

    The tuned model and its cut-off are fitted on the remaining rows. The default-stage model uses the same rows,
    unless ``baseline_train_df`` provides a separate training set. All fits share their scans.
    """
    holdout_part = n_folds
    baseline_part = n_folds + 1
    train_parts = tuple(range(n_folds))
    split_df = stratified_split(
        recipe.preparation.usable(df, spec), [spec.id], spec.label, test_size, seed
    )
    fold_col = assign_stratified_folds(
        split_df.where("subset = 'train'"), [spec.id], spec.label, n_folds, seed
    )
    parts_df = split_df.withColumn(
        PART, when(col("subset") == "test", holdout_part).otherwise(fold_col)
    )
    splits = [*fold_splits(n_folds), Split(train_parts, holdout_part)]
    if baseline_train_df is not None:
        parts_df = parts_df.unionByName(
            baseline_train_df.withColumn(PART, lit(baseline_part)),
            allowMissingColumns=True,
        )
        splits.append(Split((baseline_part,), holdout_part))

    with Experiment(
        parts_df, spec, splits, [recipe.smote], seed, recipe.preparation
    ) as experiment:
        experiment.fit(Trial(recipe, split_no) for split_no in range(len(splits)))
        pipeline = _fit_tuned_pipeline(experiment, recipe, metric, n_folds)
        scores_df = materialize(
            experiment.scores([Trial(recipe, len(splits) - 1), Trial(recipe, n_folds)])
        )

    is_tuned = col("trial_no") == 1
    stage_scores_df = scores_df.withColumns(
        {
            "stage": when(is_tuned, "tuned").otherwise("default"),
            "cutoff": when(is_tuned, pipeline.cutoff).otherwise(
                0.0 if pipeline.model.is_margin else 0.5
            ),
            "prediction": when(
                is_tuned, predict_at_threshold(col("score"), pipeline.cutoff)
            ).otherwise(col("prediction")),
        }
    )
    return HoldoutReport(
        evaluate(stage_scores_df, ["stage", "cutoff"]),
        roc_curve(stage_scores_df, ["stage"]),
        pipeline,
    )


def _assign_folds(
    df: DataFrame,
    spec: FeatureSpec,
    preparation: PreprocessingConfig,
    folds: int | str,
    seed: int,
) -> tuple[DataFrame, list[Any], list[Split]]:
    """Return the usable rows with their fold index in ``PART``, the fold values, and a split holding out each fold."""
    usable_df = preparation.usable(df, spec)
    if isinstance(folds, int):
        stratified_fold_col = assign_stratified_folds(
            usable_df, [spec.id], spec.label, folds, seed
        )
        return (
            usable_df.withColumn(PART, stratified_fold_col),
            list(range(folds)),
            fold_splits(folds),
        )
    values = [
        value
        for (value,) in collect_bounded(
            usable_df.select(folds).distinct().orderBy(folds), MAX_FOLDS, "folds"
        )
    ]
    if len(values) < 2:
        raise DataError(
            f"cross-validation needs rows in two folds or more, and {folds} has them in {len(values)}"
        )
    fold_col = coalesce(
        *(when(col(folds).eqNullSafe(value), i) for i, value in enumerate(values))
    )
    return (
        usable_df.withColumn(PART, fold_col),
        values,
        fold_splits(len(values), may_lack_a_class=True),
    )


def _fold_trials(recipes: Sequence[Recipe], n_folds: int) -> list[Trial]:
    return [Trial(recipe, fold) for recipe in recipes for fold in range(n_folds)]


def _fit_tuned_pipeline(
    experiment: Experiment, recipe: Recipe, metric: str, n_folds: int
) -> TrainedPipeline:
    trials = _fold_trials([recipe], n_folds)
    refit_trial = Trial(recipe, n_folds)
    experiment.fit([*trials, refit_trial])
    scores_df = materialize(experiment.scores(trials).withColumn("model", lit(0)))
    [best] = find_best_cutoffs(scores_df, ["model"], "trial_no", metric).collect()
    return experiment.pipeline(refit_trial).with_cutoff(best.cutoff)

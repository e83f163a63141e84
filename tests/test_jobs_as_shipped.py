"""Test the model jobs with their full configurations: hyperparameters, training rows, results and saved models.

Expected hyperparameters are hard-coded here so that a changed default or a wrong input table in a job fails a test.
"""

import math
import shutil
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from haysift.cli import discover_jobs
from haysift.learning.pipeline import Experiment, TrainedPipeline
from haysift.plans import models
from haysift.sources.tables import read_table, table_path
from tests.helpers import (
    assert_same_rows,
    average_precision,
    card_examples,
    payment_examples,
    published_path,
    read_published,
    roc_auc,
    standardise,
)

NUMERIC_COLUMNS = ["amount", "hour_of_day", "day_of_week"]
SMOTE_PARAMS = {"smote_k": 5, "smote_ratio": 1.0}
LOGISTIC = {"kind": "Logistic", "c": 1.0, "fit_intercept": True, "class_weight": "none"}
SVM = {
    "kind": "LinearSvm",
    "c": 1.0,
    "loss": "squared_hinge",
    "fit_intercept": True,
    "class_weight": "none",
}
FOREST = {
    "kind": "RandomForest",
    "n_trees": 100,
    "max_depth": None,
    "min_leaf_rows": 1,
    "min_split_rows": 2,
}
FOREST |= {"criterion": "gini", "split_features": "sqrt", "class_weight": "none"}
BOOSTING = {
    "kind": "GradientBoosting",
    "n_trees": 100,
    "learning_rate": 0.1,
    "max_depth": 3,
    "loss": "log_loss",
}
BOOSTING |= {"split_features": "all"}
EXPONENTIAL_BOOSTING = BOOSTING | {
    "learning_rate": 0.01,
    "loss": "exponential",
    "split_features": "sqrt",
}
HISTOGRAM_BOOSTING = {
    "kind": "HistogramBoosting",
    "n_trees": 100,
    "learning_rate": 0.1,
    "max_leaves": 31,
    "min_leaf_rows": 20,
}
HISTOGRAM_BOOSTING |= {"max_bins": 255, "early_stopping": None, "max_depth": None}

SMOTE_GRID = {"smote_k": (3, 5, 7), "smote_ratio": (0.2, 0.5, 1.0)}
LINEAR_OPTIONS = {"fit_intercept": (True, False), "class_weight": ("none", "balanced")}
LOGISTIC_GRID = {"c": (0.001, 0.01, 0.1, 1.0, 10.0)} | LINEAR_OPTIONS
KNN_GRID = {"n_neighbours": (20, 22, 24, 26, 28, 30)}
SVM_GRID = {
    "c": (0.001, 0.01, 0.1, 1.0, 10.0, 20.0, 30.0, 40.0),
    "loss": ("hinge", "squared_hinge"),
} | LINEAR_OPTIONS
FOREST_GRID = {"n_trees": (50, 70, 90)} | dict.fromkeys(
    ("max_depth", "min_leaf_rows", "min_split_rows"), (2, 4, 6)
)
FOREST_GRID |= {
    "criterion": ("gini", "entropy", "log_loss"),
    "split_features": ("sqrt", "log2"),
}
FOREST_GRID |= {"class_weight": ("none", "balanced", "balanced_subsample")}
BOOSTING_GRID = {
    "n_trees": (50, 100, 150, 200, 250, 300),
    "loss": ("log_loss", "exponential"),
}
BOOSTING_GRID |= {
    "criterion": ("friedman_mse", "squared_error"),
    "split_features": ("sqrt", "log2"),
}
PENALTY_GRID = {
    "alpha": (0.00001, 0.0001, 0.001, 0.01, 0.1, 1.0),
    "loss": ("hinge", "log_loss"),
}


@pytest.fixture
def fits(monkeypatch):
    """Record the hyperparameters of every model passed to Experiment.fit, in call order."""
    recorded_params, original_fit = [], Experiment.fit

    def recording_fit(experiment, trials):
        for config, _ in (trials := list(trials)):
            smote = {
                "smote_k": config.smote and config.smote.k,
                "smote_ratio": config.smote and config.smote.ratio,
            }
            recorded_params.append(
                {"kind": type(config.classifier).__name__}
                | asdict(config.classifier)
                | smote
            )
        return original_fit(experiment, trials)

    monkeypatch.setattr(Experiment, "fit", recording_fit)
    return recorded_params


def assert_fitted(fits, *expected):
    matches = np.array(
        [[settings.items() <= fit.items() for settings in expected] for fit in fits]
    )
    assert matches.any(axis=0).all() and matches.any(axis=1).all()


def to_pandas(df, schema):
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
    return df.toPandas()


def scorable(data_dir, table_name):
    payments = pd.read_parquet(table_path(data_dir, table_name))
    return payments[np.isfinite(payments[NUMERIC_COLUMNS]).all(axis=1)].sort_values(
        "txn_id"
    )


def load_published_model(spark, output_dir):
    return TrainedPipeline.load(spark, published_path(spark, output_dir, "model"))


def assert_linear_log_odds(design, scores):
    unsaturated = (scores > 1e-6) & (scores < 1 - 1e-6)
    design = np.column_stack([design, np.ones(len(scores))])[unsaturated]
    log_odds = np.log(1 / scores[unsaturated] - 1)
    assert design @ np.linalg.lstsq(design, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-6
    )


def build_objective_inputs(result, examples):
    """Return the reported coefficients and objective, the label-signed design matrix and balanced sample weights."""
    _, features, labels = examples
    schema = "feature string, center double, spread double, weight double, objective double, n_rows bigint"
    report = to_pandas(result, schema)
    assert report.center[:-1].tolist() == pytest.approx(features.mean(axis=0)) and set(
        report.n_rows
    ) == {len(labels)}
    assert report.feature.is_unique and report.feature.iloc[-1] == "intercept"
    signed_design = (
        np.column_stack([standardise(features), np.ones(len(labels))])
        * (2 * labels - 1)[:, None]
    )
    return (
        report.weight.to_numpy(),
        report.objective[0],
        signed_design,
        1 / (2 * np.bincount(labels)[labels]),
    )


def test_squared_hinge_svm_weights(spark, small_dir):
    result = models.squared_hinge_svm_weights(spark, small_dir)
    coefs, objective, signed_design, _ = build_objective_inputs(
        result, payment_examples(small_dir)
    )

    slack = np.maximum(1 - signed_design @ coefs, 0)
    gradient = coefs - 2 * slack @ signed_design

    assert objective == pytest.approx(coefs @ coefs / 2 + slack @ slack)
    assert gradient @ gradient / 2 < 1e-4 * objective


def test_log_loss_classifier_weights(spark, small_dir):
    result = models.log_loss_classifier_weights(spark, small_dir)
    coefs, objective, signed_design, sample_weights = build_objective_inputs(
        result, card_examples(small_dir)
    )
    ridge, refined_coefs = np.append(np.full(30, 0.0001), 0), coefs.copy()

    for _ in range(5):
        error_probs = np.exp(-np.logaddexp(0, signed_design @ refined_coefs))
        hessian = signed_design.T * (
            sample_weights * error_probs * (1 - error_probs)
        ) @ signed_design + np.diag(ridge)
        refined_coefs -= np.linalg.solve(
            hessian,
            ridge * refined_coefs - (sample_weights * error_probs) @ signed_design,
        )

    actual, optimal = (
        ridge @ w**2 / 2 + sample_weights @ np.logaddexp(0, -signed_design @ w)
        for w in (coefs, refined_coefs)
    )
    assert objective == pytest.approx(actual) and actual <= optimal * 1.0001


def test_hinge_classifier_weights(spark, small_dir, fits):
    result = models.hinge_classifier_weights(spark, small_dir)
    coefs, objective, signed_design, sample_weights = build_objective_inputs(
        result, card_examples(small_dir)
    )
    ridge = np.append(np.full(30, 0.0001), 0)
    refined_coefs = coefs.copy()
    objectives = []

    for step in range(1, 3000):
        objectives.append(
            ridge @ refined_coefs**2 / 2
            + sample_weights @ np.maximum(1 - signed_design @ refined_coefs, 0)
        )
        refined_coefs -= (
            ridge * refined_coefs
            - (sample_weights * (signed_design @ refined_coefs < 1)) @ signed_design
        ) / math.sqrt(step)

    assert (
        objective == pytest.approx(objectives[0])
        and objective <= min(objectives) + 0.001
    )
    assert_fitted(
        fits,
        {"alpha": 0.0001, "loss": "hinge", "class_weight": "balanced", "smote_k": None},
    )


@pytest.mark.parametrize(
    "name, settings",
    [
        ("rebalanced_logistic_scores", LOGISTIC),
        ("random_forest_scores", FOREST),
        ("gradient_boosting_scores", BOOSTING),
        ("exponential_boosting_scores", EXPONENTIAL_BOOSTING),
    ],
)
def test_holdout_payment_scores_match_saved_model(
    spark, small_dir, tmp_path, fits, name, settings
):
    result = discover_jobs()[name](spark, small_dir, str(tmp_path))

    scored = to_pandas(
        result, "txn_id bigint, is_fraud int, score double, prediction int"
    ).sort_values("txn_id")
    assert_fitted(fits, settings | SMOTE_PARAMS)
    np.testing.assert_equal(
        scored.values[:, :2],
        scorable(small_dir, "payments_test")[["txn_id", "is_fraud"]].values,
    )
    assert (
        scored.score.between(0, 1).all()
        and scored.prediction.tolist() == (scored.score > 0.5).tolist()
    )
    labelled = scored[scored.is_fraud.isin([0, 1])]
    assert (
        roc_auc(labelled.is_fraud, labelled.score) >= 0.8
        and scored.prediction[scored.is_fraud == 1].mean() >= 0.4
    )
    saved_model = load_published_model(spark, tmp_path)
    assert saved_model.scaler.centers == pytest.approx(
        payment_examples(small_dir)[1].mean(axis=0)
    )
    rescored = saved_model.transform(
        read_table(spark, small_dir, "payments_test")
    ).select("txn_id", "score")
    assert_same_rows(rescored.collect(), zip(scored.txn_id, scored.score))
    if settings is EXPONENTIAL_BOOSTING:
        losses = (1 / labelled.score - 1) ** (labelled.is_fraud - 0.5)
        assert losses.groupby(labelled.is_fraud).mean().mean() <= 0.8


def test_custom_step_scores(spark, small_dir, fits):
    train, test = (
        pd.read_parquet(table_path(small_dir, name))
        for name in ("payments_train", "payments_test")
    )
    train, test = train[train.is_fraud.isin([0, 1])], test.sort_values("txn_id")
    q1, median, q3 = (
        train[NUMERIC_COLUMNS].where(np.isfinite).quantile([0.25, 0.5, 0.75]).values
    )
    scaled_features = (
        (test[NUMERIC_COLUMNS].where(np.isfinite) - median) / (q3 - q1)
    ).fillna(0)
    indicators = [
        test.merchant_category == level
        for level in sorted(train.merchant_category.dropna().unique())
    ]

    result = models.custom_step_scores(spark, small_dir).orderBy("txn_id")

    scored = to_pandas(
        result,
        "txn_id bigint, is_fraud int, features array<double>, score double, prediction int",
    )
    assert_fitted(fits, LOGISTIC | SMOTE_PARAMS)
    assert np.stack(scored.features) == pytest.approx(
        np.column_stack([scaled_features, *indicators])
    )
    assert_linear_log_odds(np.stack(scored.features), scored.score.to_numpy())
    assert (
        roc_auc(scored.is_fraud, scored.score) >= 0.8
        and scored.prediction[scored.is_fraud == 1].mean() >= 0.4
    )


def test_score_with_saved_model(spark, small_dir, tmp_path, fits):
    later_payments = scorable(small_dir, "payments_later")

    result = models.score_with_saved_model(spark, small_dir, str(tmp_path)).orderBy(
        "txn_id"
    )

    scored = to_pandas(
        result, "txn_id bigint, score double, cutoff double, prediction int"
    )
    assert_fitted(fits, LOGISTIC | SMOTE_PARAMS)
    assert scored.txn_id.tolist() == later_payments.txn_id.tolist()
    assert set(scored.cutoff) == {load_published_model(spark, tmp_path).cutoff}
    assert scored.prediction.tolist() == (scored.score >= scored.cutoff).tolist()
    assert_linear_log_odds(
        pd.get_dummies(
            later_payments[[*NUMERIC_COLUMNS, "merchant_category"]]
        ).to_numpy(float),
        scored.score.values,
    )
    train_metrics = models.evaluate_table(
        spark, str(tmp_path), table_path(small_dir, "payments_train")
    ).first()
    assert train_metrics.roc_auc >= 0.8 and train_metrics.f1 >= 0.35


def test_evaluate_saved_model(spark, small_dir, tmp_path, fits):
    [report] = models.evaluate_saved_model(spark, small_dir, str(tmp_path)).collect()

    assert_fitted(fits, BOOSTING | SMOTE_PARAMS)
    test = read_table(spark, small_dir, "payments_test").where("is_fraud IN (0, 1)")
    labels, scores = (
        load_published_model(spark, tmp_path)
        .transform(test)
        .select("is_fraud", "score")
        .toPandas()
        .values.T
    )
    tn, fp, fn, tp = np.bincount((2 * labels + (scores > 0.5)).astype(int))
    expected = {
        "n_rows": len(labels),
        "n_fraud": tp + fn,
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
    }
    expected |= {
        "f1": 2 * tp / (2 * tp + fp + fn),
        "hard_ap": tp / (tp + fp) * tp / (tp + fn) + fn / len(labels),
    }
    expected |= {
        "avg_precision": average_precision(labels, scores),
        "roc_auc": roc_auc(labels, scores),
    }
    assert (
        report.asDict() == pytest.approx(expected)
        and list(report.asDict()) == list(expected)
        and len(fits) == 1
    )
    assert read_published(spark, tmp_path, "roc_points").count() == len(set(scores)) + 1


def test_histogram_boosting_scores(spark, small_dir, tmp_path, fits):
    ids, features, labels = card_examples(small_dir)

    result = models.histogram_boosting_scores(spark, small_dir, str(tmp_path)).orderBy(
        "txn_id"
    )

    scored = to_pandas(
        result,
        "txn_id bigint, is_fraud int, in_test boolean, score double, prediction int",
    )
    assert_fitted(fits, HISTOGRAM_BOOSTING | SMOTE_PARAMS)
    assert (
        scored.txn_id.tolist() == ids.tolist()
        and scored.is_fraud.tolist() == labels.tolist()
    )
    assert (
        scored.in_test.sum() == math.ceil(len(ids) / 5)
        and abs(labels[scored.in_test].sum() - labels.sum() / 5) < 1
    )
    assert load_published_model(spark, tmp_path).scaler.centers == pytest.approx(
        features[~scored.in_test].mean(axis=0)
    )
    held_out = labels[scored.in_test], scored.score[scored.in_test]
    assert roc_auc(*held_out) >= 0.8 and average_precision(*held_out) >= 0.4


def test_out_of_fold_scores(spark, small_dir, fits):
    ids, _, labels = card_examples(small_dir)

    result = models.out_of_fold_scores(spark, small_dir).orderBy("txn_id")

    scored = to_pandas(result, "txn_id bigint, is_fraud int, fold int, score double")
    assert_fitted(fits, LOGISTIC | SMOTE_PARAMS | {"class_weight": "balanced"})
    assert (
        scored.txn_id.tolist() == ids.tolist()
        and scored.is_fraud.tolist() == labels.tolist()
    )
    fold_sizes = pd.crosstab(scored.fold, scored.is_fraud, margins=True).iloc[:-1]
    assert (
        fold_sizes.index.tolist() == [0, 1, 2, 3, 4]
        and np.ptp(fold_sizes.values, axis=0).max() <= 1
    )
    assert (
        np.mean(
            [
                roc_auc(fold_df.is_fraud, fold_df.score)
                for _, fold_df in scored.groupby("fold")
            ]
        )
        >= 0.85
    )


@pytest.fixture(scope="module")
def fraudless_dir(spark, tiny_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("fraudless"))
    for name in ("payments_train", "payments_test", "card_txns"):
        read_table(spark, tiny_dir, name).where("is_fraud = 0").write.parquet(
            table_path(data_dir, name)
        )
    shutil.copy(table_path(tiny_dir, "payments_later"), data_dir)
    return data_dir

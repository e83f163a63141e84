"""End-to-end tests of the model jobs. Experiments use fewer trees and candidates to keep the tests fast."""

from dataclasses import replace

import numpy as np
import pytest

from haysift.cli import discover_jobs
from haysift.learning.trees.boosting import GradientBoosting
from haysift.operators import oversampling
from haysift.plans import models
from haysift.sources.tables import table_path
from haysift.statements import get_statement
from tests.helpers import (
    assert_same_rows,
    card_examples,
    payment_examples,
    roc_auc,
    standardise,
)


@pytest.mark.parametrize(
    "job, examples_of, is_balanced",
    [
        (models.logistic_weights, payment_examples, False),
        (models.balanced_logistic_weights, card_examples, True),
    ],
)
def test_reported_coefficients_minimise_objective(
    spark, awkward_dir, job, examples_of, is_balanced
):
    _, features, labels = examples_of(awkward_dir)
    design = np.column_stack([standardise(features), np.ones(len(labels))])
    signs = 2 * labels - 1
    sample_weights = (
        len(labels) / (2 * np.bincount(labels)[labels])
        if is_balanced
        else np.ones(len(labels))
    )

    report = job(spark, awkward_dir).toPandas()

    margins = signs * (design @ report.weight)
    penalised_coefs = np.append(report.weight[:-1], 0)
    objective = penalised_coefs @ penalised_coefs / 2 + sample_weights @ np.logaddexp(
        0, -margins
    )
    assert report.center[:-1].tolist() == pytest.approx(features.mean(axis=0))
    assert set(report.n_rows) == {len(labels)} and report.objective[0] == pytest.approx(
        objective
    )
    assert (
        np.abs(
            penalised_coefs - (sample_weights * signs / (1 + np.exp(margins))) @ design
        ).max()
        < 1e-4 * objective
    )


def test_tuned_cutoff_predictions_match_saved_model(spark, small_dir, tmp_path):
    result = models.tuned_cutoff_predictions(spark, small_dir, str(tmp_path))

    labelled = result.where("is_fraud IN (0, 1)").toPandas()
    assert roc_auc(labelled.is_fraud, labelled.score) > 0.8
    assert labelled.prediction.tolist() == (labelled.score >= labelled.cutoff).tolist()
    rescored = models.score_table(
        spark, str(tmp_path), table_path(small_dir, "payments_test")
    )
    assert_same_rows(
        *(
            scored.select("txn_id", "score", "prediction").collect()
            for scored in (result, rescored)
        )
    )


def test_approximate_neighbours_preserve_card_roc_auc(spark, small_dir, monkeypatch):
    exact = models.out_of_fold_scores(spark, small_dir).toPandas()
    monkeypatch.delattr(oversampling, "nearest_others")

    approx = models.out_of_fold_scores(spark, small_dir, recall=0.9).toPandas()

    assert sorted(approx.txn_id) == sorted(exact.txn_id)
    assert roc_auc(approx.is_fraud, approx.score) == pytest.approx(
        roc_auc(exact.is_fraud, exact.score), abs=0.01
    )

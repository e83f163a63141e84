"""Check that cross-validation computes exact metrics without storing or shuffling one row per score."""

import numpy as np
import pytest

from haysift.learning import linear, selection
from haysift.learning.pipeline import Recipe
from haysift.operators import ranking
from tests.disk import measure_bytes_written
from tests.helpers import assert_same_rows, make_labelled_df

N_ROWS = 20_000


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(N_ROWS, 2))
    return make_labelled_df(
        spark, features, (rng.logistic(size=N_ROWS) < features[:, 0] - 2).astype(int)
    )


def test_evaluate_models_distinguishes_extreme_and_adjacent_float_scores(table):
    magnitudes = [0.0, 5e-324, 1e-300, 1.0, float(np.nextafter(1, 2)), 1.7e308]
    scores = sorted(sign * magnitude for magnitude in magnitudes for sign in (1, -1))
    rows = [
        (0, score, i % 2, int(score > 0))
        for i, score in enumerate(scores)
        for _ in range(1 + 30 * i)
    ]
    scored = table(rows, "no int, score double, label int, prediction int").coalesce(1)

    assert_same_rows(
        ranking.evaluate_models(scored, "no").collect(),
        ranking.evaluate(scored, ["no"]).collect(),
        1e-12,
    )


def test_cross_validation_writes_few_bytes_per_score_above_fraud_broadcast_limit(
    spark, frame, monkeypatch
):
    recipes = [Recipe(linear.Logistic(c), smote=None) for c in (0.01, 0.1, 1.0, 10.0)]
    monkeypatch.setattr(ranking, "MAX_BROADCAST_FRAUDS", 0)

    n_bytes, validation = measure_bytes_written(
        spark, lambda: selection.cross_validate(*frame, recipes, folds=2)
    )

    assert validation.n_rows == N_ROWS and n_bytes < 40 * N_ROWS * len(recipes)

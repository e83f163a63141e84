"""Check that model comparison and tuning keep few copies of the training data on disk."""

import time

import numpy as np
import pytest

from haysift import cluster
from haysift.learning import blocks, selection
from haysift.learning.linear import Logistic
from haysift.learning.pipeline import Recipe
from haysift.learning.trees import boosting
from tests.disk import measure_bytes_written
from tests.helpers import make_labelled_df, predict_scores

N_ROWS = 4000


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(N_ROWS, 4))
    return make_labelled_df(
        spark, features, (rng.logistic(size=N_ROWS) < 20 * features[:, 0]).astype(int)
    )


def test_boosting_materializes_rows_once_across_margin_updates(
    spark, frame, monkeypatch
):
    recipe = Recipe(
        boosting.GradientBoosting(10, max_depth=1, split_features="sqrt"), smote=None
    )
    single_task_scores = predict_scores(recipe.fit(*frame), frame[0])
    materialized_dfs = []
    monkeypatch.setattr(
        blocks,
        "materialize",
        lambda df: materialized_dfs.append(df) or cluster.materialize(df),
    )
    monkeypatch.setattr(boosting, "ONE_TASK_VALUES", 0)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 1)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    distributed_scores = predict_scores(recipe.fit(*frame), frame[0])

    assert (
        len(materialized_dfs) == 1
        and distributed_scores.tolist() == single_task_scores.tolist()
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_cross_validation_cleans_up_shuffle_files_and_preserves_session_config(
    spark, frame
):
    recipes = [Recipe(Logistic(c / 1000), smote=None) for c in range(1, 21)]
    original_conf = spark.conf.getAll

    def cross_validate_and_wait_for_cleanup():
        cv_result = selection.cross_validate(*frame, recipes, folds=2)
        time.sleep(2)
        return cv_result

    n_bytes, cv_result = measure_bytes_written(
        spark, cross_validate_and_wait_for_cleanup
    )

    assert cv_result.n_rows == N_ROWS and n_bytes < 12.5 * N_ROWS * len(recipes)
    assert spark.conf.getAll == original_conf

"""Check each classifier family against an independent, single-machine reference implementation."""

import math
from dataclasses import replace

import numpy as np
import pytest

from haysift.errors import NotConvergedError
from haysift.learning.linear import LinearSvm, Logistic
from haysift.learning.pipeline import Recipe
from haysift.learning.training import Split
from haysift.learning.trees.boosting import GradientBoosting
from tests.helpers import make_labelled_df, roc_auc, standardise

N_ROWS = 1500


def generate_examples(seed):
    """Generate labelled examples with low-cardinality features, so binning is lossless, and one constant feature."""
    rng = np.random.default_rng(seed)
    features = np.column_stack([rng.integers(0, 60, size=(N_ROWS, 4)), np.ones(N_ROWS)])
    log_odds = (
        (features[:, 0] - 45) / 8
        + 2 * ((features[:, 1] > 40) ^ (features[:, 2] > 30))
        - 1
    )
    return features, (rng.logistic(size=N_ROWS) < log_odds).astype(int)


FEATURES, LABELS = generate_examples(0)
NEW_FEATURES, NEW_LABELS = generate_examples(1)
SCALED = standardise(FEATURES)
SIGNS = 2 * LABELS - 1


@pytest.fixture(scope="module")
def training(spark):
    return make_labelled_df(spark, FEATURES, LABELS)[0]


@pytest.fixture(scope="module")
def unseen(spark):
    return make_labelled_df(spark, NEW_FEATURES, NEW_LABELS)[0].drop("y")


def reference_tree(
    gradient, hessian, use_hessian, max_depth, max_leaves, min_leaf_rows
):
    """Grow a tree best-first using an exhaustive threshold search and return its leaves as row masks."""

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (
            hessian[mask].sum() if use_hessian else mask.sum()
        )

    def find_best_split(mask, depth):
        best = 0, mask, depth, None
        for column in (
            FEATURES.T if depth < max_depth and len(set(LABELS[mask])) == 2 else ()
        ):
            for threshold in np.unique(column[mask])[:-1]:
                left = mask & (column <= threshold)
                right = mask & (column > threshold)
                gain = score_node(left) + score_node(right) - score_node(mask)
                if min(left.sum(), right.sum()) >= min_leaf_rows and gain > best[0]:
                    best = gain, mask, depth, (left, right)
        return best

    leaves = [find_best_split(np.ones(N_ROWS, bool), 0)]
    while len(leaves) < max_leaves and leaves[-1][0] > 0:
        _, _, depth, children = leaves.pop()
        leaves = sorted(
            [*leaves, *(find_best_split(child, depth + 1) for child in children)],
            key=lambda leaf: leaf[0],
        )
    return [mask for _, mask, _, _ in leaves]


def reference_boosting(
    n_trees, learning_rate, exponential=False, tree_params=(False, 3, math.inf, 1)
):
    scale = 2 if exponential else 1
    margins = np.full(N_ROWS, math.log(LABELS.mean() / (1 - LABELS.mean())) / scale)
    for _ in range(n_trees):
        probability = 1 / (1 + np.exp(-margins))
        hessian = (
            np.exp(-SIGNS * margins) if exponential else probability * (1 - probability)
        )
        gradient = SIGNS * hessian if exponential else LABELS - probability
        for mask in reference_tree(gradient, hessian, *tree_params):
            margins[mask] += learning_rate * gradient[mask].sum() / hessian[mask].sum()
    return 1 / (1 + np.exp(-scale * margins))


def test_fit_raises_if_not_converged_within_max_scans(spark):
    with pytest.raises(NotConvergedError):
        Recipe(Logistic(max_scans=2), smote=None).fit(
            *make_labelled_df(spark, FEATURES, LABELS)
        )


@pytest.mark.parametrize(
    "classifier, change",
    [
        (Logistic(), {"c": 0}),
        (LinearSvm(), {"loss": "log_loss"}),
        (GradientBoosting(), {"n_trees": 0}),
    ],
)
def test_rejects_invalid_hyperparameters(classifier, change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(classifier, **change)

import numpy as np
import pandas as pd
import pytest

from haysift.functions.rates import CONFUSION_METRICS, rate
from haysift.operators import ranking
from haysift.operators.cutoffs import find_best_cutoffs, sweep_cutoffs
from haysift.plans import score_log
from tests.helpers import assert_same_rows, average_precision, roc_auc


@pytest.fixture(scope="module")
def hard_scores():
    """Return edge-case scores: unbounded margins, heavy ties, saturated probabilities, a constant and single-class groups."""
    rng, n_rows = np.random.default_rng(3), 12_000
    labels = (rng.random(n_rows) < 0.3).astype(int)
    signal = rng.normal(1.5 * labels)
    cases = {
        "margins": (labels, np.sinh(20 * signal)),
        "ties": (labels, signal.round()),
        "crowded": (labels, 1 / (1 + np.exp(-25 * signal))),
        "reversed": (labels, -signal),
        "constant": (labels, 0 * signal),
        "rare": (labels * (rng.random(n_rows) < 0.01), signal),
        "no_fraud": (0 * labels[:50], signal[:50]),
        "all_fraud": (0 * labels[:50] + 1, signal[:50]),
    }
    return pd.concat(
        pd.DataFrame({"run": run, "label": run_labels, "score": scores})
        for run, (run_labels, scores) in cases.items()
    )


@pytest.fixture(params=["frauds_broadcast", "scores_banded"])
def either_way(request, monkeypatch):
    if request.param == "scores_banded":
        monkeypatch.setattr(ranking, "MAX_BROADCAST_FRAUDS", 0)


def test_metrics_match_hand_computed_values(table, either_way):
    cases = {
        "plain": ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]),
        "tied": ([1, 0, 1, 0, 0], [0.9, 0.9, 0.5, 0.5, 0.1]),
        "constant": ([1, 0, 0, 0], [0.5] * 4),
    }
    rows = [
        (name, label, score, int(score > 0.5))
        for name, case in cases.items()
        for label, score in zip(*case)
    ]

    metrics = ranking.evaluate(
        table(rows, "name string, label int, score double, prediction int"), ["name"]
    )

    assert_same_rows(
        metrics.select("name", "roc_auc", "avg_precision", "f1", "hard_ap").collect(),
        [
            ("plain", 0.75, 5 / 6, 2 / 3, 0.75),
            ("tied", 2 / 3, 0.5, 0.5, 0.45),
            ("constant", 0.5, 0.25, 0.0, 0.25),
        ],
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_confusion_metrics_match_known_values_at_any_scale(table, scale):
    counts = table(
        [[scale * n for n in (78, 58, 17, 56_593)]],
        "tp bigint, fp bigint, fn bigint, tn bigint",
    )

    assert counts.select(
        *map(rate, CONFUSION_METRICS)
    ).first().asDict() == pytest.approx(
        {
            "accuracy": 0.998678,
            "fraud_precision": 0.573529,
            "fraud_recall": 0.821053,
            "f1": 0.675325,
            "hard_ap": 0.471197,
            "kappa": 0.674683,
        },
        abs=1e-6,
    )


def test_exact_and_estimated_ranking_metrics_match_brute_force(
    spark, hard_scores, either_way
):
    scored = spark.createDataFrame(hard_scores)
    expected = [
        (run, len(run_df), run_df.label.sum(), (1 - run_df.label).sum())
        + (
            roc_auc(run_df.label, run_df.score),
            average_precision(run_df.label, run_df.score),
        )
        for run, run_df in hard_scores.groupby("run")
    ]

    assert_same_rows(ranking.ranking_metrics(scored, ["run"]).collect(), expected)
    assert_same_rows(
        ranking.estimate_ranking_metrics(scored, ["run"]).collect(),
        expected,
        tolerance=0.0005,
    )


def test_ranking_metrics_without_grouping_columns(table, either_way):
    scored = table([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")

    for metrics_fn in (ranking.ranking_metrics, ranking.estimate_ranking_metrics):
        assert_same_rows(metrics_fn(scored, []).collect(), [(4, 2, 2, 0.75, 5 / 6)])


def test_downsampled_roc_curve_preserves_endpoints_and_shape(spark, hard_scores):
    curve = ranking.roc_curve(spark.createDataFrame(hard_scores), ["run"])
    full = curve.toPandas()
    downsampled = ranking.downsample_roc_curve(curve, ["run"], 200).toPandas()

    assert set(full.run) - set(downsampled.run) == {"no_fraud", "all_fraud"}
    assert len(downsampled.merge(full, on=["run", "cutoff", "tpr", "fpr"])) == len(
        downsampled
    )
    for run, run_df in downsampled.sort_values("point_no").groupby("run"):
        sampled_points = run_df[["tpr", "fpr"]].to_numpy()
        all_points = full[full.run == run][["tpr", "fpr"]].to_numpy()
        assert (
            run_df.point_no.tolist() == list(range(len(run_df))) and len(run_df) <= 200
        )
        assert sampled_points[[0, -1]].tolist() == [[0, 0], [1, 1]]
        assert (
            np.abs(all_points[:, None] - sampled_points).max(axis=2).min(axis=1).max()
            <= 2 / 199
        )


def test_approximate_jobs_match_exact_jobs(spark, awkward_dir):
    exact = score_log.roc_auc_by_run(spark, awkward_dir).collect()
    charted_run_ids = {
        row.run_id for row in score_log.chart_roc_points(spark, awkward_dir).collect()
    }
    estimated = score_log.approx_ranking_metrics(spark, awkward_dir)

    assert_same_rows(estimated.drop("avg_precision").collect(), exact, tolerance=0.0005)
    assert charted_run_ids == {row.run_id for row in exact if row.roc_auc is not None}


def test_best_cutoff_averages_interpolated_fold_curves(table):
    folds = [[0.1, 0.4, 0.35, 0.8], [0.2, 0.3, 0.6, 0.9]]
    rows = [
        ("model", fold, n // 2, score)
        for fold, scores in enumerate(folds)
        for n, score in enumerate(scores)
    ]

    best = find_best_cutoffs(
        table(rows, "name string, fold int, label int, score double"),
        ["name"],
        n_steps=5,
    )

    assert_same_rows(best.collect(), [("model", 2, 0.5, 0.875, 3, 0, 1, 4)])


def test_scores_equal_to_cutoff_are_predicted_positive(table):
    grid = [0.1 + step * ((0.7 - 0.1) / 99) for step in range(99)] + [0.7]
    rows = [(1, 1, score) for score in grid] + [
        (1, 0, float(np.nextafter(score, 0))) for score in grid[1:]
    ]

    sweep = sweep_cutoffs(table(rows, "run int, label int, score double"), ["run"])

    expected = [
        (1, step, grid[step], 100 - step, 99 - step, step, step) for step in range(100)
    ]
    assert_same_rows(sweep.collect(), expected, tolerance=0)

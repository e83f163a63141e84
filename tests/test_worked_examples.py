"""Check jobs against hand-calculated results on small tables."""

import math

import numpy as np
import pandas as pd
import pytest

from haysift.errors import TooLargeError
from haysift.learning.scorecards import score_with_models
from haysift.operators import ranking
from haysift.plans import exploration, models, preparation, score_log
from haysift.plans.inputs import PAYMENT_FEATURE_SPEC
from haysift.sources.tables import CARD_FEATURES, SCHEMAS, table_path
from tests.helpers import assert_same_rows


@pytest.fixture
def folder_with(table, tmp_path):
    def write_tables(**tables):
        for name, rows in tables.items():
            table(rows, SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write_tables


def make_score_log_rows(run_id, folds):
    """Build score log rows from folds of (label, score) pairs. Each fold's transaction IDs start at 10 * fold."""
    return [
        (10 * fold + i, run_id, fold, 1, label, score, None)
        for fold, pairs in enumerate(folds)
        for i, (label, score) in enumerate(pairs)
    ]


def make_model_term(feature, center, spread, weight):
    return {"feature": feature, "center": center, "spread": spread, "weight": weight}


def test_leaderboard_and_best_candidate(spark, folder_with):
    perfect = [(1, 0.9), (0, 0.1)]
    inverted = [(1, 0.1), (0, 0.9)]
    no_fraud = [(0, 0.5), (0, 0.4)]
    # Average precision for these folds is 1, 1/2 and 0, respectively. Run 4 is missing a fold.
    log = make_score_log_rows(
        1, [perfect] * 3 + [inverted] * 2
    ) * 2 + make_score_log_rows(2, [perfect] * 4 + [no_fraud])
    log += make_score_log_rows(3, [inverted] * 5) + make_score_log_rows(
        4, [perfect] * 4
    )
    runs = [(1, "tree", 2), (2, "tree", 1), (3, "linear", 1), (4, "linear", 2)]
    data_dir = folder_with(
        score_log=log,
        model_runs=[(id, "cards", *run, False, f"run {id}") for id, *run in runs],
    )

    assert_same_rows(
        score_log.model_leaderboard(spark, data_dir).collect(),
        [
            (1, "cards", "tree", 0.8, 0.5, 1.0, 1.6, 1),
            (2, "cards", "tree", 0.8, 0.0, 1.0, 2.0, 2),
            (3, "cards", "linear", 0.5, 0.5, 0.5, 1.0, 3),
        ],
    )
    assert_same_rows(
        score_log.best_candidate(spark, data_dir).collect(),
        [
            ("cards", "tree", 2, 1, "run 2", 0.8, 2),
            ("cards", "linear", 3, 1, "run 3", 0.5, 1),
        ],
    )


def test_precision_recall_points(spark, folder_with):
    log = make_score_log_rows(
        1,
        [
            [(1, 0.9), (0, 0.8), (1, 0.0)],
            [(1, -0.0), (0, 0.0), (0, -1.0), (1, math.nan)],
        ],
    )

    points = score_log.precision_recall_points(
        spark,
        folder_with(score_log=log + log[:1] + make_score_log_rows(2, [[(0, 0.5)]])),
    )

    assert_same_rows(
        points.collect(), [(1, 1, 0.9, 1, 1, 1.0, 1 / 3), (1, 2, 0.0, 5, 3, 0.6, 1.0)]
    )


def test_review_budgets_do_not_split_tied_scores(spark, folder_with):
    scores = [(1, 0.9), (0, 0.8), (1, 0.7), *[(1, 0.6), (0, 0.6)] * 2, *[(0, 0.1)] * 93]
    log = make_score_log_rows(1, [scores]) * 2 + make_score_log_rows(2, [[(0, 0.5)]])

    assert_same_rows(
        score_log.review_budgets(spark, folder_with(score_log=log)).collect(),
        [
            (1, 1, None, 0, 0, None, 0.0),
            (1, 10, 0.9, 1, 1, 1.0, 0.25),
            (1, 50, 0.7, 3, 2, 2 / 3, 0.5),
            (1, 100, 0.6, 7, 4, 4 / 7, 1.0),
            *((2, budget, None, 0, 0, None, None) for budget in (1, 10, 50, 100)),
        ],
    )


def test_score_calibration(spark, folder_with):
    scores = [(0, 0.0), (0, 0.05), (1, 0.1), (0, 0.9), (1, 1.0), (1, None), (-1, 0.5)]
    log = (
        make_score_log_rows(1, [scores]) * 2
        + make_score_log_rows(2, [scores])
        + make_score_log_rows(3, [[(0, -2.0), (1, 1e300)]])
    )
    runs = [
        (run_id, "cards", "linear", run_id, run_id == 2, None) for run_id in (1, 2, 3)
    ]

    actual = score_log.score_calibration(
        spark, folder_with(score_log=log, model_runs=runs)
    ).collect()

    out_of_range = [(3, 0, 1, 0, -2.0, 0.0), (3, 9, 1, 1, 1e300, 1.0)]
    assert_same_rows(
        actual,
        [
            (1, 0, 2, 0, 0.025, 0.0),
            (1, 1, 1, 1, 0.1, 1.0),
            (1, 9, 2, 1, 0.95, 0.5),
            *out_of_range,
        ],
    )


def test_payment_drift(spark, folder_with):
    training = [
        (i, 1, 10.0, hour, 1, "shop", 0) for i, hour in enumerate([1, 1, 1, None])
    ]
    later = [
        (i, 1, 12.0, hour, 1, "Shop") for i, hour in enumerate([1, None, None, None])
    ]

    actual = exploration.payment_drift(
        spark, folder_with(payments_train=training, payments_later=later)
    ).collect()

    # With additive smoothing of 0.5, the proportions are 0.7 and 0.3 for the hours and 0.9 and 0.1 for the categories.
    drifted = [
        ("hour_of_day", 4, 4, 0.8 * math.log(7 / 3), 0.0),
        ("merchant_category", 4, 4, 1.6 * math.log(9), 1.0),
    ]
    assert_same_rows(
        actual, [("amount", 4, 4, 0.0, 0.0), ("day_of_week", 4, 4, 0.0, 0.0), *drifted]
    )


def test_drift_metrics_are_null_for_empty_batch(spark, folder_with):
    data_dir = folder_with(
        payments_train=[(1, 1, math.inf, 1, 1, None, 0)], payments_later=[]
    )

    assert [
        row[1:] for row in exploration.payment_drift(spark, data_dir).collect()
    ] == [(1, 0, None, None)] * 4


def test_errors_by_category(spark, folder_with):
    payments = [
        (10.0, "shop"),
        (30.0, "shop"),
        (math.nan, "shop"),
        (5.0, "shop"),
        (7.0, "Shop"),
        (9.0, None),
    ]
    scores = [[(1, 0.5), (1, 0.2), (1, -1.0), (0, 0.6), (0, 0.0), (1, 0.9), (1, 0.9)]]
    data_dir = folder_with(
        payments_train=[
            (i, 1, amount, 1, 1, category, 0)
            for i, (amount, category) in enumerate(payments)
        ],
        score_log=make_score_log_rows(1, scores)
        + make_score_log_rows(2, scores)
        + make_score_log_rows(3, scores),
        model_runs=[
            (i, "cards" if i == 3 else "payments", "linear", i, i == 2, "")
            for i in (1, 2, 3)
        ],
    )

    assert_same_rows(
        score_log.errors_by_category(spark, data_dir).collect(),
        [
            (1, "shop", 0, 1, 3, 0, 20.0),
            (1, "Shop", 0, 0, 0, 1, None),
            (2, "shop", 2, 1, 1, 0, None),
            (2, "Shop", 0, 0, 0, 1, None),
        ],
    )


def test_value_frequencies(spark, folder_with):
    rows = [
        (1, 9, 1.0, 24, None, "a", 0),
        (2, 10, 1.0, 24, None, "B", 0),
        (3, None, 1.0, 3, None, "", 0),
    ]

    actual = exploration.value_frequencies(spark, folder_with(payments_train=rows))

    expected = [
        ("merchant_id", "10", 1, 0.5, 1),
        ("merchant_id", "9", 1, 0.5, 2),
        ("is_fraud", "0", 3, 1.0, 1),
    ]
    expected += [("hour_of_day", "24", 2, 2 / 3, 1), ("hour_of_day", "3", 1, 1 / 3, 2)]
    expected += [
        ("merchant_category", value, 1, 1 / 3, rank)
        for rank, value in enumerate(["", "B", "a"], start=1)
    ]
    assert_same_rows(actual.collect(), expected)


def test_stored_models(spark, folder_with):
    terms = [
        make_model_term("amount", 10.0, 4.0, 2.0),
        make_model_term("merchant_category_shop", 0.5, 0.0, -3.0),
    ]
    terms.append(make_model_term("colour", 0.0, 1.0, 9.0))
    data_dir = folder_with(
        payments_test=[
            (1, 1, 13.0, 1, 1, "shop", 0),
            (2, 1, 9.0, 1, 1, None, None),
            (3, 1, None, 1, 1, "shop", 1),
        ],
        stored_models=[
            (1, "margin", True, 0.0, 0.0, terms),
            (2, "odds", False, math.log(3), 0.8, terms),
        ],
    )

    assert_same_rows(
        models.score_with_stored_models(spark, data_dir).collect(),
        [
            (1, 1, 0.0, 0.0, 0, 1),
            (1, 2, 1.0, 1.0, 1, 1),
            (2, 1, math.log(3), 0.75, 1, 0),
            (2, 2, 1 + math.log(3), 3 * math.e / (3 * math.e + 1), 1, 1),
        ],
    )


def test_stored_model_with_thousands_of_terms(table):
    terms = [
        make_model_term(f"merchant_category_{i}", 0.25, 2.0, float(i))
        for i in range(4000)
    ]
    terms += [make_model_term("amount", 1.0, 1.0, 0.5)] * 600
    models_df = table([(1, "long", True, 1.0, None, terms)], SCHEMAS["stored_models"])
    payments_df = table(
        [(1, 1, 3.0, 1, 1, "3999", 0), (2, 1, 1.0, 1, 1, "other", 0)],
        SCHEMAS["payments_test"],
    )
    base_margin = 1 - sum(range(4000)) / 8

    margins = dict(
        score_with_models(payments_df, PAYMENT_FEATURE_SPEC, models_df)
        .select("txn_id", "margin")
        .collect()
    )

    assert margins == {1: base_margin + 3999 / 2 + 600, 2: base_margin}
    with pytest.raises(TooLargeError):
        score_with_models(payments_df, PAYMENT_FEATURE_SPEC, models_df, max_terms=4000)


def test_card_counts_before_and_after_oversampling(spark, folder_with):
    records = [(float(i), 0) for i in range(10)] + [(float(i), 1) for i in range(6)]
    records += [(-0.0, 0), (0.0, 1), (math.inf, 1), (50.0, None)]
    cards = [(i, i, *[value] * 30, label) for i, (value, label) in enumerate(records)]

    actual = preparation.card_resampled_label_distribution(
        spark, folder_with(card_txns=cards)
    )

    assert_same_rows(
        actual.collect(),
        [("Legit", 10, 0.625, 0, 10, 0.5), ("Fraud", 6, 0.375, 4, 10, 0.5)],
    )


def test_ranking_estimates_fall_back_to_exact_above_broadcast_limit(table, monkeypatch):
    monkeypatch.setattr(ranking, "BROADCAST_BYTES", 0)
    scored = table(
        [(7, 1, 0.9), (7, 0, 0.8), (7, 1, 0.7), (7, 0, 0.1)],
        "run int, label int, score double",
    )

    assert_same_rows(
        ranking.estimate_ranking_metrics(scored, ["run"]).collect(),
        [(7, 4, 2, 2, 0.75, 5 / 6)],
    )


def test_approx_quartiles_are_within_rank_error_tolerance(spark, small_dir):
    cards = pd.read_parquet(table_path(small_dir, "card_txns"))
    actual = exploration.approx_quartiles(spark, small_dir)

    rows = {row.feature: row for row in actual.collect()}

    assert actual.columns == [
        "feature",
        "n_values",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    ]
    assert sorted(rows) == sorted(CARD_FEATURES)
    for name, row in rows.items():
        values = np.sort(cards[name][np.isfinite(cards[name])])
        assert (row.n_values, row.min_value, row.max_value) == (
            n := len(values),
            values[0],
            values[-1],
        )
        for prob, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (
                values[math.floor((prob - 0.001) * n) - 1]
                <= estimate
                <= values[math.ceil((prob + 0.001) * n)]
            )

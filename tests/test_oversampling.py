from collections import Counter

import numpy as np
import pytest

from haysift.errors import DataError, TooFewRowsError
from haysift.operators.oversampling import (
    Smote,
    compute_balanced_weights,
    oversample,
    compute_resampled_counts,
)
from haysift.plans import preparation
from tests.helpers import (
    card_examples,
    brute_force_neighbours,
    payment_examples,
    read_published,
    rows_of,
    standardise,
)

EXAMPLES_SCHEMA = "row_id bigint, label int, features array<double>"


def assert_interpolated(synthetic_rows, ids, features, k):
    """Assert that each row is interpolated at fraction `gap` from a minority row to one of its k nearest neighbours."""
    features_by_id = dict(zip(ids, features))
    neighbour_ids = {
        id: {
            neighbour_id
            for _, neighbour_id in brute_force_neighbours(
                features_by_id[id], features[ids != id], ids[ids != id], k
            )
        }
        for id in ids
    }
    for row in synthetic_rows:
        base = features_by_id[row.base_id]
        neighbour = features_by_id[row.neighbour_id]
        assert row.neighbour_id in neighbour_ids[row.base_id] and 0 <= row.gap < 1
        assert row.features == pytest.approx(base + row.gap * (neighbour - base))


def test_synthetic_row_count():
    assert [Smote(1, ratio).n_new_rows((10, 3)) for ratio in (1.0, 0.5, 0.2)] == [
        7,
        2,
        0,
    ]
    assert Smote(1, 0.29).n_new_rows((2, 100)) == 27
    with pytest.raises(TooFewRowsError, match="class 1"):
        Smote(3).n_new_rows((10, 3))


def test_balanced_weights():
    assert compute_balanced_weights((8, 2)) == (0.625, 2.5)
    assert compute_balanced_weights((4, 0)) == (1.0, 0.0)


def test_sampling_is_uniform_and_independent_of_partitioning(table):
    minority = [(n, 0, [float(n * n), 1.0]) for n in range(6)]
    examples = table(
        minority + [(n, 1, [0.0, 0.0]) for n in range(6, 6012)], EXAMPLES_SCHEMA
    )

    synthetic_rows = sorted(
        oversample(examples, Smote(2)).where("is_synthetic").collect()
    )

    pair_counts = Counter((row.base_id, row.neighbour_id) for row in synthetic_rows)
    assert [(row.row_id, row.label) for row in synthetic_rows] == [
        (row_id, 0) for row_id in range(1, 6001)
    ]
    assert len(pair_counts) == 12 and all(
        400 < count < 600 for count in pair_counts.values()
    )
    assert np.histogram([row.gap for row in synthetic_rows], 10, (0, 1))[0].min() > 500
    assert (
        sorted(
            oversample(examples.repartition(5), Smote(2, 0.5))
            .where("is_synthetic")
            .collect()
        )
        == synthetic_rows[:2997]
    )


def test_too_few_minority_rows_raises_and_reports_no_synthetic_rows(table):
    examples = table([(n, int(n < 5), [float(n)]) for n in range(30)], EXAMPLES_SCHEMA)

    with pytest.raises(TooFewRowsError):
        oversample(examples)
    assert {
        row.n_synthetic
        for row in compute_resampled_counts(examples, "label", [0.5, 1.0]).collect()
    } == {0}


@pytest.mark.parametrize(
    "job, examples_of",
    [
        (preparation.smote_payments, payment_examples),
        (preparation.smote_cards, card_examples),
    ],
)
def test_smote_jobs_balance_classes_and_preserve_original_rows(
    spark, awkward_dir, tmp_path, job, examples_of
):
    ids, features, labels = examples_of(awkward_dir)
    n_legit, n_fraud = np.bincount(labels)

    rows = job(spark, awkward_dir, str(tmp_path)).collect()

    originals = {
        row.row_id: (row.is_fraud, row.features, row.gap)
        for row in rows
        if not row.is_synthetic
    }
    assert originals == {
        id: (label, vector.tolist(), None)
        for id, vector, label in zip(ids, features, labels)
    }
    assert Counter(row.is_fraud for row in rows) == {0: n_legit, 1: n_legit}
    assert_interpolated(
        [row for row in rows if row.is_synthetic],
        ids[labels == 1],
        features[labels == 1],
        5,
    )
    counts = read_published(spark, tmp_path, "class_counts").select(
        "class_name", "n_before", "n_after"
    )
    assert sorted(rows_of(counts)) == [
        ("Fraud", n_fraud, n_legit),
        ("Legit", n_legit, n_legit),
    ]


def test_scaled_fraud_rows_are_oversampled_to_target_ratio(spark, tiny_dir):
    ids, features, labels = card_examples(tiny_dir)
    n_legit, n_fraud = np.bincount(labels)

    rows = preparation.approx_smote_cards(spark, tiny_dir).collect()

    assert sorted(row.row_no for row in rows) == list(
        range(1, n_legit // 5 - n_fraud + 1)
    )
    assert_interpolated(rows, ids[labels == 1], standardise(features)[labels == 1], 5)
    with pytest.raises(DataError, match="no new rows"):
        preparation.approx_smote_cards(spark, tiny_dir, ratio=0.01)

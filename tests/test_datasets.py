import math

import numpy as np
import pytest

from haysift.plans import datasets
from haysift.sources.generated import generate_payments
from haysift.sources.tables import PAYMENT_COLUMNS, read_all_payments
from tests.helpers import rows_of


def assert_proportions(values, expected):
    assert set(values) == set(expected)
    for value, proportion in expected.items():
        assert abs((values == value).mean() - proportion) < 5 * math.sqrt(
            proportion * (1 - proportion) / len(values)
        )


def assert_class_distributions(payments):
    categories = ("grocery", "restaurant", "retail", "online", "travel")
    legitimate = 3.5, 1.2, range(24), (0.30, 0.25, 0.25, 0.15, 0.05)
    fraudulent = 5.5, 1.5, (0, 1, 2, 3, 4, 5, 23), (0.05, 0.05, 0.10, 0.60, 0.20)
    for label, (mean, stddev, hours, proportions) in enumerate(
        (legitimate, fraudulent)
    ):
        class_rows = payments[payments.is_fraud == label]
        log_amount = np.log(class_rows.amount)
        tolerance = 4 / math.sqrt(len(class_rows))
        assert log_amount.mean() == pytest.approx(mean, abs=stddev * tolerance)
        assert log_amount.std() == pytest.approx(stddev, abs=stddev * tolerance)
        assert (
            max(
                abs(log_amount.corr(class_rows.hour_of_day)),
                abs(class_rows.day_of_week.corr(class_rows.hour_of_day)),
            )
            < tolerance
        )
        assert_proportions(class_rows.hour_of_day, dict.fromkeys(hours, 1 / len(hours)))
        assert_proportions(class_rows.day_of_week, dict.fromkeys(range(7), 1 / 7))
        assert_proportions(
            class_rows.merchant_category, dict(zip(categories, proportions))
        )


def test_generated_payments_match_class_distributions(spark):
    payments = generate_payments(spark, 60_000, 0.2).toPandas()

    assert sorted(payments.row_no) == list(range(60_000))
    assert payments.is_fraud.sum() == 12_000
    assert abs(payments.row_no.corr(payments.is_fraud)) < 0.02
    assert_class_distributions(payments)


def test_labelled_dataset_row_count_matches_combined_payment_tables(spark, small_dir):
    n_rows = read_all_payments(spark, small_dir).count()

    payments = datasets.create_labelled_dataset(spark, small_dir).toPandas()

    assert payments.columns.tolist() == [
        "row_no",
        "subset",
        *PAYMENT_COLUMNS,
    ] and not payments.isna().any(axis=None)
    assert (
        sorted(payments.row_no) == list(range(n_rows))
        and payments.is_fraud.sum() == n_rows // 50
    )
    assert payments.subset.value_counts().to_dict() == {
        "train": round(0.8 * n_rows),
        "test": round(0.2 * n_rows),
    }
    assert_class_distributions(payments)


@pytest.mark.parametrize(
    "n_rows, fraud_ratio, n_fraud",
    [(100, 0.29, 28), (0, 0.5, 0), (7, 1.0, 7), (49, 0.02, 0)],
)
def test_fraud_count_is_rounded_down(spark, n_rows, fraud_ratio, n_fraud):
    assert (
        generate_payments(spark, n_rows, fraud_ratio).where("is_fraud = 1").count()
        == n_fraud
    )

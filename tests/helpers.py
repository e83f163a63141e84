"""Assertion helpers, test data builders and brute-force reference implementations."""

import io
import math
import zipfile

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from haysift.learning.features import FeatureSpec
from haysift.outputs import find_latest_output
from haysift.sources.tables import CARD_FEATURES, SCHEMAS

PAYMENT_HEADER = "amount,hour,day_of_week,merchant_category,is_fraud"
CARD_HEADER = ",".join(
    ["Time", *(f"V{number}" for number in range(1, 29)), "Amount", "Class"]
)


def rows_of(df):
    return [tuple(row) for row in df.collect()]


def published_path(spark, output_dir, name):
    return f"{find_latest_output(spark, str(output_dir))}/{name}"


def read_published(spark, output_dir, name):
    return spark.read.parquet(published_path(spark, output_dir, name))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order. Floats use ``tolerance``; NaN, null and infinities must match exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the tables in ``data_dir``, and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def make_zip(*members, method=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for i, member in enumerate(members):
            archive.writestr(f"cards_{i}.csv", member)
    return buffer.getvalue()


def make_card_line(time, component="0.5", amount="9.99", label="0"):
    return ",".join([str(time), *[component] * 28, amount, label])


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_diffs = scores[labels == 1, None] - scores[labels == 0]
    return (
        float((np.sign(pairwise_diffs) / 2 + 0.5).mean())
        if pairwise_diffs.size
        else None
    )


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
            or [0]
        )
    )


def brute_force_neighbours(query, points, ids, k):
    """Return (distance, id) for the k nearest neighbours, breaking ties by lowest id."""
    distances = np.sqrt(((points - query) ** 2).sum(axis=1))
    order = np.lexsort((ids, distances.round(10)))[:k]
    return list(zip(distances[order].tolist(), np.asarray(ids)[order].tolist()))


def standardise(features):
    std = features.std(axis=0)
    return (features - features.mean(axis=0)) / np.where(std > 0, std, 1)


def payment_examples(data_dir):
    """Return the ids, encoded features and labels of the valid training payments."""
    payments = pd.read_parquet(f"{data_dir}/payments_train.parquet")
    numeric_columns = ["amount", "hour_of_day", "day_of_week"]
    payments = payments[
        np.isfinite(payments[numeric_columns]).all(axis=1)
        & payments.is_fraud.isin([0, 1])
    ]
    features = pd.get_dummies(
        payments[[*numeric_columns, "merchant_category"]]
    ).to_numpy(float)
    return payments.txn_id.to_numpy(), features, payments.is_fraud.to_numpy(int)


def card_examples(data_dir):
    """Return the ids, features and labels of the deduplicated card transactions that are valid for training."""
    cards = pd.read_parquet(f"{data_dir}/card_txns.parquet").sort_values("txn_id")
    features = list(CARD_FEATURES)
    cards = cards[
        np.isfinite(cards[features]).all(axis=1) & cards.is_fraud.isin([0, 1])
    ]
    cards = cards.drop_duplicates([*features, "is_fraud"])
    return (
        cards.txn_id.to_numpy(),
        cards[features].to_numpy(),
        cards.is_fraud.to_numpy(int),
    )


def make_labelled_df(spark, features, labels):
    """Build a DataFrame with ``id``, ``y`` and one column per feature, and return it with its ``FeatureSpec``."""
    columns = {
        f"x{i}": values for i, values in enumerate(np.asarray(features, float).T)
    }
    arrow_table = pa.table(
        {"id": np.arange(len(labels)), "y": np.asarray(labels, np.int32), **columns}
    )
    return spark.createDataFrame(arrow_table), FeatureSpec("id", "y", tuple(columns))


def predict_scores(pipeline, df):
    return np.array(
        [
            score
            for _, score in sorted(
                rows_of(pipeline.transform(df).select("id", "score"))
            )
        ]
    )

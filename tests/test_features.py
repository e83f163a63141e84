import math

import numpy as np
import pytest

from haysift.errors import TooLargeError
from haysift.learning import storage
from haysift.learning.features import MAX_CATEGORIES, FeatureSummary, OneHot, Scaler
from haysift.plans import preparation
from haysift.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    payment_examples,
    published_path,
    read_published,
    rows_of,
)


def test_one_hot_columns_are_sorted_and_fixed_at_fit_time(table):
    encoder = OneHot.fit(table([("b.c",), (None,), ("a",)], "c string"), "c")

    encoded_df = encoder.transform(
        table([("b.c", 1), (None, 2), ("unseen", 3), ("a", 4)], "c string, id int")
    )

    assert encoded_df.columns == ["id", "c_a", "c_b.c"]
    assert rows_of(encoded_df) == [(1, 0, 1), (2, 0, 0), (3, 0, 0), (4, 1, 0)]


def test_all_null_column_produces_no_indicators(table):
    nulls_df = table([(None,)], "c string")

    assert rows_of(nulls_df.select(OneHot.fit(nulls_df, "c").indicators())) == [([],)]


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(TooLargeError, match="levels in id"):
        OneHot.fit(spark.range(MAX_CATEGORIES + 1), "id")


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(table):
    df = table(
        [(x, 0.1, None) for x in (1.0, 2.0, 3.0, 4.0, math.inf)],
        "x double, same double, none double",
    )

    scaler = Scaler.fit(df, df.columns)

    assert (scaler.centers, scaler.spreads) == (
        (2.5, 0.1, 0.0),
        (pytest.approx(1.118034), 1.0, 1.0),
    )
    expected = [((x - 2.5) / 1.25**0.5, 0.0, None) for x in (1, 2, 3, 4)] + [
        (None, 0.0, None)
    ]
    assert_same_rows(scaler.transform(df, df.columns).collect(), expected)


def test_pooled_group_moments_match_global_moments(table):
    values = (
        1e9
        + np.random.default_rng(0).normal(size=(100, 2))
        + np.arange(100)[:, None] // 30
    )
    df = table(
        [(i // 30, *row.tolist()) for i, row in enumerate(values)],
        "part int, a double, b double",
    )

    scaler = FeatureSummary.of(df, ["a", "b"], by=["part"]).scaler()

    assert scaler.centers == pytest.approx(values.mean(axis=0), abs=1e-5)
    assert scaler.spreads == pytest.approx(values.std(axis=0))


def test_fitted_encoder_and_scaler_are_saved(spark, awkward_dir, tmp_path):
    preparation.prepare_payment_features(spark, awkward_dir, str(tmp_path))

    encoder, scaler = storage.load(
        spark, published_path(spark, tmp_path, "preparation")
    )

    _, features, _ = payment_examples(awkward_dir)
    assert encoder.names[-2:] == ["merchant_category_￮", "merchant_category_😀"]
    assert scaler.centers == pytest.approx(features.mean(axis=0))


def test_reloaded_scaler_reproduces_scaled_output(spark, tiny_dir, tmp_path):
    scaled_df = preparation.standard_scale(spark, tiny_dir, str(tmp_path))

    feature_cols, scaler = storage.load(
        spark, published_path(spark, tmp_path, "scaler")
    )

    actual_df = scaler.transform(read_table(spark, tiny_dir, "card_txns"), feature_cols)
    assert_same_rows(
        actual_df.select(*scaled_df.columns).collect(), scaled_df.collect(), tolerance=0
    )


def test_every_card_transaction_is_written_to_training_or_quarantine(
    spark, awkward_dir, tmp_path
):
    validated_df = preparation.validated_feature_vectors(
        spark, awkward_dir, str(tmp_path)
    )

    training_df, quarantine_df = (
        read_published(spark, tmp_path, name) for name in ("training", "quarantine")
    )

    written_df = training_df.unionByName(
        quarantine_df, allowMissingColumns=True
    ).select(*validated_df.columns)
    assert_same_rows(written_df.collect(), validated_df.collect())

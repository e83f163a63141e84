"""Preprocessing jobs: validation, encoding, scaling and class rebalancing."""

import math

from pyspark.sql import DataFrame, SparkSession

from haysift.cluster import run_concurrently
from haysift.learning import storage
from haysift.learning.features import Encoder, OneHot, Scaler, fit_preprocessors
from haysift.operators.oversampling import (
    count_classes,
    oversample,
    compute_resampled_counts,
    generate_synthetic_rows,
    with_balanced_weights,
)
from haysift.operators.sampling import exact_fraction_of
from haysift.outputs import publishing
from haysift.plans.inputs import (
    CARD_FEATURE_SPEC,
    PAYMENT_FEATURE_SPEC,
    read_deduplicated_cards,
    read_training_payments,
)
from haysift.sources.tables import (
    CARD_FEATURES,
    LABEL,
    PAYMENT_CATEGORY,
    read_all_payments,
    read_table,
    write_table,
)

# Minority-to-majority ratios used in reports and hyperparameter searches.
SMOTE_RATIOS = (0.2, 0.5, 1.0)


def validated_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert card transactions to feature vectors and labels, with a rejection reason for each invalid row.

    Valid rows are written to ``training``. Invalid rows are written to ``quarantine`` with all their columns.
    """
    cards = read_table(spark, data_dir, "card_txns")
    vectors = CARD_FEATURE_SPEC.trainable(cards).select(
        "txn_id", Encoder(CARD_FEATURE_SPEC).features().alias("features"), LABEL
    )
    with publishing(spark, "validated_feature_vectors", output_dir) as version_dir:
        training, quarantine = run_concurrently(
            spark,
            lambda: write_table(vectors, f"{version_dir}/training"),
            lambda: write_table(
                CARD_FEATURE_SPEC.rejected(cards), f"{version_dir}/quarantine"
            ),
        )
    return training.unionByName(
        quarantine.select("txn_id", LABEL, "reject_reason"), allowMissingColumns=True
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the merchant category in both payment tables.

    The encoder is fitted to the training table and saved to ``encoder``.
    """
    encoder = OneHot.fit(
        read_table(spark, data_dir, "payments_train"), PAYMENT_CATEGORY
    )
    with publishing(spark, "one_hot_encode", output_dir) as version_dir:
        storage.save(spark, encoder, f"{version_dir}/encoder")
    encoded_columns = encoder.indicators().alias(
        "indicators"
    ), encoder.indicator_name().alias("indicator_name")
    return read_all_payments(spark, data_dir).select(
        "table_name", "txn_id", *encoded_columns
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale card features to zero mean and unit variance, saving the feature names and scaler to ``scaler``."""
    cards = read_table(spark, data_dir, "card_txns").select(
        "txn_id", *CARD_FEATURES, LABEL
    )
    scaler = Scaler.fit(cards, CARD_FEATURES)
    with publishing(spark, "standard_scale", output_dir) as version_dir:
        storage.save(spark, (CARD_FEATURES, scaler), f"{version_dir}/scaler")
    return scaler.transform(cards, CARD_FEATURES)


def prepare_payment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build feature vectors for the test payments using an encoder and scaler fitted only to the training payments.

    The encoder and scaler are saved to ``preparation``.
    """
    encoder, scaler = fit_preprocessors(
        read_training_payments(spark, data_dir), PAYMENT_FEATURE_SPEC
    )
    with publishing(spark, "prepare_payment_features", output_dir) as version_dir:
        storage.save(spark, (encoder, scaler), f"{version_dir}/preparation")
    examples = encoder.examples(
        PAYMENT_FEATURE_SPEC.scorable(read_table(spark, data_dir, "payments_test")),
        scaler,
    )
    return examples.selectExpr("row_id AS txn_id", f"label AS {LABEL}", "features")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled training payment so that both classes have the same total weight."""
    return with_balanced_weights(
        read_table(spark, data_dir, "payments_train").select("txn_id", LABEL), LABEL
    )


def smote_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the training payments and balance their classes with SMOTE.

    Counts before and after oversampling are written to ``class_counts``.
    """
    payments = read_training_payments(spark, data_dir)
    examples = Encoder.fit(payments, PAYMENT_FEATURE_SPEC).examples(payments)
    with publishing(spark, "smote_payments", output_dir) as version_dir:
        return _balance_classes(examples, version_dir)


def smote_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the classes of the deduplicated card transactions with SMOTE.

    Counts before and after oversampling are written to ``class_counts``.
    """
    examples = Encoder(CARD_FEATURE_SPEC).examples(
        read_deduplicated_cards(spark, data_dir)
    )
    with publishing(spark, "smote_cards", output_dir) as version_dir:
        return _balance_classes(examples, version_dir)


def approx_smote_cards(
    spark: SparkSession, data_dir: str, ratio: float = 0.2, recall: float = 0.9
) -> DataFrame:
    """Generate the standardised synthetic card fraud rows needed to reach the fraud-to-legitimate ``ratio``.

    ``recall`` is the target recall of the approximate nearest-neighbour search.
    """
    examples = standardise_cards(read_deduplicated_cards(spark, data_dir))
    n_legit, n_fraud = count_classes(examples)
    synthetic_rows = generate_synthetic_rows(
        examples,
        1,
        math.floor(exact_fraction_of(ratio, n_legit)) - n_fraud,
        recall=recall,
    )
    return synthetic_rows.withColumnsRenamed({"row_id": "row_no", "label": LABEL})


def resampled_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training payments per class before and after oversampling to each of ``SMOTE_RATIOS``."""
    return compute_resampled_counts(
        read_training_payments(spark, data_dir), LABEL, SMOTE_RATIOS
    ).drop("share_before")


def card_resampled_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated card transactions per class before and after oversampling to a 1:1 ratio."""
    records = (
        CARD_FEATURE_SPEC.trainable(read_table(spark, data_dir, "card_txns"))
        .select(*CARD_FEATURES, LABEL)
        .distinct()
    )
    return compute_resampled_counts(records, LABEL, [1.0]).drop("smote_ratio")


def standardise_cards(cards: DataFrame) -> DataFrame:
    """Convert valid card transactions to training examples, standardised with a scaler fitted to the same rows."""
    encoder, scaler = fit_preprocessors(cards, CARD_FEATURE_SPEC)
    return encoder.examples(cards, scaler)


def _balance_classes(examples: DataFrame, version_dir: str) -> DataFrame:
    balanced, _ = run_concurrently(
        examples.sparkSession,
        lambda: oversample(examples),
        lambda: write_table(
            compute_resampled_counts(examples, "label", [1.0]),
            f"{version_dir}/class_counts",
        ),
    )
    return balanced.withColumnRenamed("label", LABEL)

"""Input readers and feature specs shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from haysift.cluster import materialize
from haysift.functions.values import is_finite, is_labelled
from haysift.learning.features import FeatureSpec
from haysift.sources.archives import archive_pieces
from haysift.sources.csv_folders import card_archives_in, payment_pieces_in
from haysift.sources.deliveries import check_lines, text_pieces
from haysift.sources.layouts import CARD_CSV, PAYMENT_CSV
from haysift.sources.tables import (
    CARD_COLUMNS,
    CARD_FEATURES,
    LABEL,
    PAYMENT_CATEGORY,
    PAYMENT_NUMERIC_COLUMNS,
    read_table,
)

PAYMENT_FEATURE_SPEC = FeatureSpec(
    "txn_id", LABEL, PAYMENT_NUMERIC_COLUMNS, (PAYMENT_CATEGORY,)
)
CARD_FEATURE_SPEC = FeatureSpec("txn_id", LABEL, CARD_FEATURES)


def read_training_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training payments that have finite numeric features and a label of 0 or 1."""
    return PAYMENT_FEATURE_SPEC.trainable(read_table(spark, data_dir, "payments_train"))


def read_deduplicated_cards(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read and deduplicate the card transactions that are valid for training, keeping the lowest ``txn_id``.

    Values for ``extra_columns`` come from the retained transaction.
    """
    valid_cards = CARD_FEATURE_SPEC.trainable(read_table(spark, data_dir, "card_txns"))
    extra_aggs = (min_by(name, "txn_id").alias(name) for name in extra_columns)
    return materialize(
        valid_cards.groupBy(*CARD_COLUMNS).agg(
            F.min("txn_id").alias("txn_id"), *extra_aggs
        )
    )


def read_payment_chunks(
    spark: SparkSession, data_dir: str, from_folder: str | None = None
) -> DataFrame:
    """Read payment CSV files in chunks from ``from_folder`` if set, otherwise from the ``payment_files`` table."""
    if from_folder:
        return payment_pieces_in(spark, from_folder)
    return _split_payment_files(read_table(spark, data_dir, "payment_files"))


def read_payment_lines(
    spark: SparkSession, data_dir: str, from_folder: str | None = None
) -> DataFrame:
    """Read the payment CSV files and validate each line."""
    return check_lines(read_payment_chunks(spark, data_dir, from_folder), PAYMENT_CSV)


def read_card_archives(
    spark: SparkSession, data_dir: str, from_folder: str | None = None
) -> DataFrame:
    """Read zip archives from ``from_folder`` if set, otherwise from the ``card_archives`` table."""
    return (
        card_archives_in(spark, from_folder)
        if from_folder
        else read_table(spark, data_dir, "card_archives")
    )


def parse_payment_files(files: DataFrame) -> DataFrame:
    """Parse and validate the lines of payment files, keyed by ``file_id``, ``file_role`` and ``line_no``."""
    return check_lines(_split_payment_files(files), PAYMENT_CSV)


def parse_card_archives(archives: DataFrame) -> DataFrame:
    """Parse and validate the lines of card archives, keyed by ``archive_id`` and ``line_no``."""
    return check_lines(archive_pieces(archives, "zip_bytes", ["archive_id"]), CARD_CSV)


def select_valid_scores(score_log: DataFrame, *columns: str) -> DataFrame:
    """Select ``run_id``, ``txn_id``, ``label``, ``score`` and ``columns`` from labelled rows with a finite score.

    Retried writes produce exact duplicates, so calling ``distinct()`` leaves one row per run and transaction.
    """
    valid_scores = score_log.where(f"{is_finite('score')} AND {is_labelled(LABEL)}")
    return valid_scores.selectExpr(
        "run_id", "txn_id", f"{LABEL} AS label", "score", *columns
    )


def _split_payment_files(files: DataFrame) -> DataFrame:
    return text_pieces(files, "csv_text", ["file_id", "file_role"])

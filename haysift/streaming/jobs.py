"""Streaming jobs that use the same operators as their batch counterparts and produce the same results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from haysift.cluster import create_literal_df
from haysift.functions.rates import class_counts, confusion_matrix_aggs, rate
from haysift.functions.values import is_finite
from haysift.learning.scorecards import score_with_models
from haysift.operators.duplicates import canonical_records, distinct_in_stream
from haysift.operators.statistics import compute_scaling_statistics
from haysift.outputs import resolve_output_dir
from haysift.plans.inputs import (
    PAYMENT_FEATURE_SPEC,
    select_valid_scores,
    parse_payment_files,
)
from haysift.plans.score_log import with_default_prediction
from haysift.sources.deliveries import delivery_accounts, with_verdict
from haysift.sources.tables import (
    CARD_COLUMNS,
    CARD_FEATURES,
    LABEL,
    read_table,
    stream_table,
)
from haysift.streaming.sinks import append_rows, publish_snapshots, state_on_disk


def stream_load_payment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new payment file exactly once, and return a load summary for every file ingested so far.

    The ``lines`` table stores payments in the ``verdict=accepted`` partition, and rejected files and lines with their
    reason in ``verdict=quarantined``. Both are written in one commit, and the summary is computed from that output.
    """
    job_dir = resolve_output_dir(spark, "stream_load_payment_files", output_dir)
    parsed_lines = with_verdict(
        parse_payment_files(stream_table(spark, data_dir, "payment_files"))
    )
    n_fraud = expr(f"count_if(verdict = 'accepted' AND {LABEL} = 1) AS n_fraud")
    return delivery_accounts(
        append_rows(parsed_lines, job_dir, "lines", "verdict"), "file_id", n_fraud
    )


def stream_dedupe_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the first occurrence of each card record to ``cards``, dropping duplicates however late they arrive."""
    records = distinct_in_stream(
        canonical_records(stream_table(spark, data_dir, "card_txns"), CARD_COLUMNS)
    )
    with state_on_disk(spark):
        return append_rows(
            records,
            resolve_output_dir(spark, "stream_dedupe_cards", output_dir),
            "cards",
        )


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new payments with the stored models, and append a row to ``alerts`` per model and flagged payment."""
    payments = stream_table(spark, data_dir, "payments_test")
    models = read_table(spark, data_dir, "stored_models")
    flagged = score_with_models(payments, PAYMENT_FEATURE_SPEC, models).where(
        "tuned_prediction = 1"
    )
    alerts = flagged.select("model_id", "txn_id", "merchant_id", "amount", "score")
    return append_rows(
        alerts, resolve_output_dir(spark, "stream_fraud_alerts", output_dir), "alerts"
    )


def stream_class_counts_by_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain class counts and fraud rate per event-time hour in ``hourly_counts``, including late-arriving rows."""
    valid_txns = stream_table(spark, data_dir, "card_txns").where(is_finite("time_s"))
    counts = valid_txns.groupBy(expr("floor(time_s / 3600) AS hour_no")).agg(
        *class_counts(LABEL)
    )
    return publish_snapshots(
        counts,
        resolve_output_dir(spark, "stream_class_counts_by_hour", output_dir),
        "hourly_counts",
    )


def stream_confusion_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the confusion matrix and F1 per run and day in ``daily_confusion``, deduplicating retried writes."""
    scores = select_valid_scores(
        stream_table(spark, data_dir, "score_log"), "date(scored_at) AS scored_on"
    )
    predictions = with_default_prediction(
        distinct_in_stream(scores), read_table(spark, data_dir, "model_runs")
    )
    metrics = (
        predictions.groupBy("run_id", "scored_on")
        .agg(*confusion_matrix_aggs())
        .select("*", rate("f1"))
    )
    with state_on_disk(spark):
        return publish_snapshots(
            metrics,
            resolve_output_dir(spark, "stream_confusion_by_day", output_dir),
            "daily_confusion",
        )


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain missing-value counts and scaling statistics for every card feature in ``feature_statistics``."""
    job_dir = resolve_output_dir(spark, "stream_feature_statistics", output_dir)
    statistics = compute_scaling_statistics(
        stream_table(spark, data_dir, "card_txns"), CARD_FEATURES
    )
    snapshot = publish_snapshots(statistics, job_dir, "feature_statistics")
    all_features = create_literal_df(
        spark, [(name,) for name in CARD_FEATURES], "feature string"
    )
    return all_features.join(snapshot, "feature", "left").fillna(
        0, ["n_missing", "n_values"]
    )

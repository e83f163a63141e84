"""Jobs that evaluate previous model runs from their logged held-out scores.

All jobs filter to rows with a finite score and a label of 0 or 1, and count each (run, transaction) pair once. At the
default cutoff, a row is predicted as fraud if its probability exceeds 0.5 or its margin exceeds 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from haysift.cluster import materialize
from haysift.functions.rates import (
    CONFUSION_METRICS,
    confusion_matrix_aggs,
    default_prediction,
    rate,
)
from haysift.functions.values import finite_or_null
from haysift.operators import ranking
from haysift.operators.cutoffs import find_best_cutoffs, sweep_cutoffs
from haysift.plans.inputs import select_valid_scores
from haysift.sources.tables import PAYMENT_CATEGORY, read_table

FOLDS_PER_RUN = 5
REVIEWS_PER_THOUSAND = (1, 10, 50, 100)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of every run and fold at the default cutoff."""
    return (
        _read_predictions(spark, data_dir, "fold")
        .groupBy("run_id", "fold")
        .agg(*confusion_matrix_aggs())
    )


def classification_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1, hard-label average precision and kappa per run at the default cutoff."""
    counts = (
        _read_predictions(spark, data_dir)
        .groupBy("run_id")
        .agg(expr("count(*) AS n_rows"), *confusion_matrix_aggs())
    )
    return counts.select("run_id", "n_rows", *map(rate, CONFUSION_METRICS))


def errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and mean false-negative amount per payment run and merchant category."""
    runs = read_table(spark, data_dir, "model_runs").where("dataset = 'payments'")
    payments = read_table(spark, data_dir, "payments_train").where(
        f"{PAYMENT_CATEGORY} IS NOT NULL"
    )
    mean_missed_amount = expr(
        f"avg(if(label = 1 AND prediction = 0, {finite_or_null('amount')}, NULL)) AS mean_missed_amount"
    )
    return (
        with_default_prediction(_read_distinct_scores(spark, data_dir), runs)
        .join(payments.select("txn_id", PAYMENT_CATEGORY, "amount"), "txn_id")
        .groupBy("run_id", PAYMENT_CATEGORY)
        .agg(*confusion_matrix_aggs(), mean_missed_amount)
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each run's exact ROC curve."""
    return ranking.roc_curve(
        _read_distinct_scores(spark, data_dir),
        ["run_id"],
        _read_score_log(spark, data_dir),
    )


def chart_roc_points(
    spark: SparkSession, data_dir: str, max_points: int = 1000
) -> DataFrame:
    """Downsample each run's ROC curve for plotting, preserving its shape."""
    return ranking.downsample_roc_curve(
        roc_points(spark, data_dir), ["run_id"], max_points
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points of each run's precision-recall curve."""
    return ranking.precision_recall_curve(
        _read_distinct_scores(spark, data_dir),
        ["run_id"],
        _read_score_log(spark, data_dir),
    )


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return _compute_ranking_metrics(spark, data_dir).select(
        "run_id", "n_fraud", "n_legit", "roc_auc"
    )


def average_precision_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision of every run and fold."""
    return _compute_ranking_metrics(spark, data_dir, "fold").select(
        "run_id", "fold", "n_rows", "n_fraud", "avg_precision"
    )


def metrics_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision per run and merchant, regardless of the merchant's volume."""
    scores = _read_distinct_scores(spark, data_dir, "merchant_id").where(
        "merchant_id IS NOT NULL"
    )
    metrics = ranking.ranking_metrics(
        scores, ["run_id", "merchant_id"], _read_score_log(spark, data_dir)
    )
    return metrics.select(
        "run_id", "merchant_id", "n_rows", "n_fraud", "roc_auc", "avg_precision"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC and average precision from a histogram, without sorting its scores."""
    return ranking.estimate_ranking_metrics(
        _read_distinct_scores(spark, data_dir), ["run_id"]
    ).drop("n_rows")


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean ROC AUC, average precision and F1 across folds."""
    fold_metrics = ranking.evaluate(
        _read_predictions(spark, data_dir, "fold"),
        ["run_id", "fold"],
        _read_score_log(spark, data_dir),
    )
    runs = read_table(spark, data_dir, "model_runs").select("run_id")
    return (
        runs.join(fold_metrics, "run_id", "left")
        .groupBy("run_id")
        .agg(
            expr("int(count(fold)) AS n_folds"),
            expr("avg(roc_auc) AS mean_roc_auc"),
            expr("avg(avg_precision) AS mean_ap"),
            expr("avg(f1) AS mean_f1"),
        )
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the finished run with the highest mean average precision for each dataset and model family."""
    partition_by = "dataset, model_family"
    return (
        _summarise_finished_runs(spark, data_dir)
        .withColumn(
            "n_candidates", expr(f"int(count(*) OVER (PARTITION BY {partition_by}))")
        )
        .withColumn("place", _rank_by_mean_ap(partition_by, "candidate_no, run_id"))
        .where("place = 1")
        .select(
            "dataset",
            "model_family",
            "run_id",
            "candidate_no",
            "run_settings",
            "mean_ap",
            "n_candidates",
        )
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the finished runs on each dataset, with their ``lift`` over a random baseline."""
    ranked = _summarise_finished_runs(spark, data_dir).withColumn(
        "ap_rank", _rank_by_mean_ap("dataset", "run_id")
    )
    return ranked.select(
        "run_id",
        "dataset",
        "model_family",
        "mean_ap",
        "worst_ap",
        "best_ap",
        "lift",
        "ap_rank",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the predictions of every run and fold at 100 evenly spaced cutoffs."""
    sweep = sweep_cutoffs(_read_fold_scores(spark, data_dir), ["run_id", "fold"])
    return sweep.select("*", rate("f1"), rate("hard_ap"))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's cutoff by mean hard-label average precision and report the resulting confusion matrix."""
    return find_best_cutoffs(_read_fold_scores(spark, data_dir), ["run_id"])


def review_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's cutoff, precision and recall at manual review budgets of 0.1%, 1%, 5% and 10% of its rows."""
    scores = _read_distinct_scores(spark, data_dir)
    return ranking.find_cutoffs_for_budgets(
        scores, ["run_id"], REVIEWS_PER_THOUSAND, _read_score_log(spark, data_dir)
    )


def score_calibration(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compare each run's predicted probabilities, which oversampling inflates, with the observed fraud rate.

    Uses equal-width bins over [0, 1] and clamps out-of-range scores to the nearest bin. Empty bins and runs that
    output margins are excluded.
    """
    runs = read_table(spark, data_dir, "model_runs").where("NOT is_margin")
    bin_no = expr(f"int(least(greatest(score * {n_bins}, 0), {n_bins - 1})) AS bin_no")
    binned = (
        _read_distinct_scores(spark, data_dir)
        .join(runs, "run_id", "left_semi")
        .groupBy("run_id", bin_no)
    )
    return binned.agg(
        expr("count(*) AS n_rows"),
        expr("sum(label) AS n_fraud"),
        expr("avg(score) AS mean_score"),
        expr("avg(label) AS fraud_rate"),
    )


def with_default_prediction(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter scores to the given runs and add a ``prediction`` column using the default cutoff."""
    prediction = default_prediction(col("score"), col("is_margin"))
    return scores.join(runs.select("run_id", "is_margin"), "run_id").withColumn(
        "prediction", prediction
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _read_distinct_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return select_valid_scores(_read_score_log(spark, data_dir), *columns).distinct()


def _read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and materialize the per-fold scores, because a cutoff sweep reads its input twice."""
    return materialize(_read_distinct_scores(spark, data_dir, "fold").drop("txn_id"))


def _read_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return with_default_prediction(
        _read_distinct_scores(spark, data_dir, *columns),
        read_table(spark, data_dir, "model_runs"),
    )


def _compute_ranking_metrics(
    spark: SparkSession, data_dir: str, *within_run: str
) -> DataFrame:
    scores = _read_distinct_scores(spark, data_dir, *within_run)
    return ranking.ranking_metrics(
        scores, ["run_id", *within_run], _read_score_log(spark, data_dir)
    )


def _summarise_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    folds_by_run = average_precision_by_fold(spark, data_dir).groupBy("run_id")
    summary = folds_by_run.agg(
        expr("count(*) AS n_folds"),
        expr("avg(avg_precision) AS mean_ap"),
        expr("min(avg_precision) AS worst_ap"),
        expr("max(avg_precision) AS best_ap"),
        expr("try_divide(avg(avg_precision), sum(n_fraud) / sum(n_rows)) AS lift"),
    )
    return summary.where(f"n_folds = {FOLDS_PER_RUN}").join(
        read_table(spark, data_dir, "model_runs"), "run_id"
    )


def _rank_by_mean_ap(partition_by: str, tie_breakers: str) -> Column:
    """Rank runs by descending ``mean_ap``, rounded so that floating-point summation order does not break ties."""
    return expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round(mean_ap, 9) DESC, {tie_breakers})"
    )

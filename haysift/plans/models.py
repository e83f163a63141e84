"""Jobs that train a single model or apply saved ones. Trained pipelines are saved to ``model``.

When ``recall`` is below 1, the card jobs oversample using approximate nearest neighbours; see ``Smote``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haysift.cluster import create_literal_df, spread
from haysift.errors import DataError
from haysift.functions.rates import CONFUSION_CELLS
from haysift.learning import selection
from haysift.learning.base import Classifier
from haysift.learning.features import FeatureSpec
from haysift.learning.linear import (
    LinearClassifier,
    LinearSvm,
    Logistic,
    PenalisedLinear,
)
from haysift.learning.pipeline import Recipe, TrainedPipeline
from haysift.learning.scorecards import score_with_models
from haysift.learning.steps import PreprocessingConfig, RobustScaler
from haysift.learning.trees.boosting import GradientBoosting, HistogramBoosting
from haysift.learning.trees.forest import RandomForest
from haysift.operators.ranking import evaluate
from haysift.operators.sampling import stratified_split
from haysift.outputs import find_latest_output, publishing
from haysift.plans.inputs import (
    CARD_FEATURE_SPEC,
    PAYMENT_FEATURE_SPEC,
    read_deduplicated_cards,
    read_training_payments,
)
from haysift.sources.tables import LABEL, read_table, write_table

_WEIGHTS_SCHEMA = "feature string, center double, spread double, weight double, objective double, n_rows bigint"


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2 logistic regression to the training payments and return its coefficients."""
    return _fit_coefficients(
        read_training_payments(spark, data_dir), PAYMENT_FEATURE_SPEC, Logistic()
    )


def balanced_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted L2 logistic regression to deduplicated card transactions and return its coefficients."""
    return _fit_coefficients(
        read_deduplicated_cards(spark, data_dir),
        CARD_FEATURE_SPEC,
        Logistic(class_weight="balanced"),
    )


def squared_hinge_svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a squared-hinge support vector machine to the training payments and return its coefficients."""
    return _fit_coefficients(
        read_training_payments(spark, data_dir), PAYMENT_FEATURE_SPEC, LinearSvm()
    )


def hinge_classifier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted hinge-loss classifier to deduplicated card transactions and return its coefficients."""
    return _fit_coefficients(
        read_deduplicated_cards(spark, data_dir),
        CARD_FEATURE_SPEC,
        PenalisedLinear(class_weight="balanced"),
    )


def log_loss_classifier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted log-loss classifier to deduplicated card transactions and return its coefficients."""
    classifier = PenalisedLinear(loss="log_loss", class_weight="balanced")
    return _fit_coefficients(
        read_deduplicated_cards(spark, data_dir), CARD_FEATURE_SPEC, classifier
    )


def rebalanced_logistic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic regression on the rebalanced training payments and score the test payments."""
    return _train_and_score(
        spark, data_dir, Logistic(), "rebalanced_logistic_scores", output_dir
    )


def random_forest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest (100 unpruned trees) on the rebalanced training payments and score the test payments."""
    return _train_and_score(
        spark, data_dir, RandomForest(), "random_forest_scores", output_dir
    )


def gradient_boosting_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loss: str = "log_loss",
) -> DataFrame:
    """Train gradient-boosted trees on the rebalanced training payments and score the test payments.

    ``loss`` is either "log_loss" or "exponential".
    """
    return _train_and_score(
        spark,
        data_dir,
        GradientBoosting(loss=loss),
        "gradient_boosting_scores",
        output_dir,
    )


def exponential_boosting_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees with exponential loss and score the test payments.

    Uses a low learning rate and subsamples features at each split.
    """
    classifier = GradientBoosting(
        learning_rate=0.01, loss="exponential", split_features="sqrt"
    )
    return _train_and_score(
        spark, data_dir, classifier, "exponential_boosting_scores", output_dir
    )


def custom_step_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every test payment using a rebalanced logistic model with robust scaling and missing-value imputation."""
    recipe = Recipe(
        Logistic(),
        preparation=PreprocessingConfig(
            (RobustScaler(PAYMENT_FEATURE_SPEC.numeric),), standardise=False
        ),
    )
    pipeline = recipe.fit(
        read_table(spark, data_dir, "payments_train"), PAYMENT_FEATURE_SPEC
    )
    with publishing(spark, "custom_step_scores", output_dir) as version_dir:
        pipeline.save(spark, f"{version_dir}/model")
    scored = pipeline.transform(
        read_table(spark, data_dir, "payments_test"), keep_features=True
    )
    return scored.select("txn_id", LABEL, "features", "score", "prediction")


def histogram_boosting_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Train boosted trees with early stopping on 80% of the deduplicated card transactions and score both splits."""
    cards = stratified_split(
        read_deduplicated_cards(spark, data_dir), ["txn_id"], LABEL
    )
    pipeline = (
        Recipe(HistogramBoosting())
        .with_recall(recall)
        .fit(cards.where("subset = 'train'"), CARD_FEATURE_SPEC)
    )
    with publishing(spark, "histogram_boosting_scores", output_dir) as version_dir:
        pipeline.save(spark, f"{version_dir}/model")
    return pipeline.transform(cards).selectExpr(
        "txn_id", LABEL, "subset = 'test' AS in_test", "score", "prediction"
    )


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, recall: float = 1.0
) -> DataFrame:
    """Compute out-of-fold logistic regression scores for the deduplicated card transactions."""
    recipe = Recipe(Logistic(class_weight="balanced")).with_recall(recall)
    scores = selection.out_of_fold_scores(
        read_deduplicated_cards(spark, data_dir), CARD_FEATURE_SPEC, recipe
    )
    return scores.selectExpr("row_id AS txn_id", f"label AS {LABEL}", "fold", "score")


def tuned_cutoff_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune a logistic model's cutoff by cross-validation on the training payments and classify the test payments."""
    pipeline = selection.fit_with_tuned_cutoff(
        read_training_payments(spark, data_dir),
        PAYMENT_FEATURE_SPEC,
        Recipe(Logistic()),
    )
    with publishing(spark, "tuned_cutoff_predictions", output_dir) as version_dir:
        pipeline.save(spark, f"{version_dir}/model")
    scored = pipeline.transform(read_table(spark, data_dir, "payments_test"))
    return scored.select(
        "txn_id", LABEL, "score", lit(pipeline.cutoff).alias("cutoff"), "prediction"
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a logistic model with a tuned cutoff, then reload it to classify later, unlabelled payments."""
    pipeline = selection.fit_with_tuned_cutoff(
        read_training_payments(spark, data_dir),
        PAYMENT_FEATURE_SPEC,
        Recipe(Logistic()),
    )
    with publishing(spark, "score_with_saved_model", output_dir) as version_dir:
        pipeline.save(spark, f"{version_dir}/model")
    reloaded = TrainedPipeline.load(spark, f"{version_dir}/model")
    scored = reloaded.transform(read_table(spark, data_dir, "payments_later"))
    return scored.select(
        "txn_id", "score", lit(reloaded.cutoff).alias("cutoff"), "prediction"
    )


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a gradient boosting model, then reload and evaluate it on the labelled test payments.

    Also writes ``roc_points`` to the output directory.
    """
    with publishing(spark, "evaluate_saved_model", output_dir) as version_dir:
        Recipe(GradientBoosting()).fit(
            read_training_payments(spark, data_dir), PAYMENT_FEATURE_SPEC
        ).save(spark, f"{version_dir}/model")
        reloaded = TrainedPipeline.load(spark, f"{version_dir}/model")
        metrics, roc_points = selection.evaluate_pipeline(
            reloaded, read_table(spark, data_dir, "payments_test")
        )
        write_table(roc_points, f"{version_dir}/roc_points")
    return metrics.select(
        "n_rows",
        "n_fraud",
        *CONFUSION_CELLS,
        "f1",
        "hard_ap",
        "avg_precision",
        "roc_auc",
    )


def score_table(spark: SparkSession, model_dir: str, table: str) -> DataFrame:
    """Score a Parquet table with the latest pipeline saved to ``model_dir`` by a training, search or study job."""
    return _load_latest_pipeline(spark, model_dir).transform(spark.read.parquet(table))


def evaluate_table(spark: SparkSession, model_dir: str, table: str) -> DataFrame:
    """Evaluate the latest pipeline saved to ``model_dir`` on a labelled Parquet table, without refitting."""
    metrics, _ = selection.evaluate_pipeline(
        _load_latest_pipeline(spark, model_dir), spark.read.parquet(table)
    )
    return metrics


def score_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test payments with each stored linear model, at both the default and the tuned cutoff."""
    payments, models = (
        read_table(spark, data_dir, name) for name in ("payments_test", "stored_models")
    )
    scored = score_with_models(payments, PAYMENT_FEATURE_SPEC, models)
    return scored.select(
        "model_id", "txn_id", "margin", "score", "prediction", "tuned_prediction"
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored linear model on the labelled test payments, using the margin as the ranking score."""
    payments, models = (
        read_table(spark, data_dir, name) for name in ("payments_test", "stored_models")
    )
    scored = score_with_models(
        PAYMENT_FEATURE_SPEC.trainable(payments), PAYMENT_FEATURE_SPEC, models
    )
    margins = scored.selectExpr(
        "model_id", f"{LABEL} AS label", "margin AS score", "prediction"
    )
    metrics = evaluate(margins, ["model_id"])
    zero_fill_columns = [*CONFUSION_CELLS, "f1", "hard_ap", "avg_precision"]
    all_model_metrics = (
        models.select("model_id")
        .join(metrics, "model_id", "left")
        .fillna(0, zero_fill_columns)
    )
    return all_model_metrics.select("model_id", *zero_fill_columns, "roc_auc")


def _load_latest_pipeline(spark: SparkSession, model_dir: str) -> TrainedPipeline:
    if (version_dir := find_latest_output(spark, model_dir)) is None:
        raise DataError(f"no job has finished with {model_dir} as its output folder")
    return TrainedPipeline.load(spark, f"{version_dir}/model")


def _fit_coefficients(
    df: DataFrame, spec: FeatureSpec, classifier: LinearClassifier
) -> DataFrame:
    """Fit a linear model and return one row per standardised feature, plus one for the intercept.

    Each row includes the objective value at the fitted weights.
    """
    pipeline = Recipe(classifier, smote=None).fit(df, spec)
    model, scaler = pipeline.model, pipeline.scaler
    terms = [
        *zip(
            pipeline.encoder.names,
            scaler.centers,
            scaler.spreads,
            model.weights.tolist(),
        )
    ]
    terms.append(("intercept", None, None, model.intercept))
    return create_literal_df(
        df.sparkSession,
        [(*term, model.objective, model.n_rows) for term in terms],
        _WEIGHTS_SCHEMA,
    )


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    job: str,
    output_dir: str | None,
) -> DataFrame:
    pipeline = Recipe(classifier).fit(
        read_training_payments(spark, data_dir), PAYMENT_FEATURE_SPEC
    )
    with publishing(spark, job, output_dir) as version_dir:
        pipeline.save(spark, f"{version_dir}/model")
    scored = pipeline.transform(
        spread(read_table(spark, data_dir, "payments_test"), "txn_id")
    )
    return scored.select("txn_id", LABEL, "score", "prediction")

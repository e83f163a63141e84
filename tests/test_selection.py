import numpy as np
import pytest
from pyspark.ml.feature import Imputer, SQLTransformer
from pyspark.sql.functions import array, col, expr, lit

from haysift.errors import DataError
from haysift.learning import selection
from haysift.learning.linear import Logistic
from haysift.learning.pipeline import Recipe, TrainedPipeline
from haysift.learning.selection import SearchSpace
from haysift.learning.steps import PreprocessingConfig
from haysift.operators.oversampling import Smote
from haysift.operators.sampling import stratified_split
from tests.helpers import make_labelled_df, roc_auc, predict_scores

RNG = np.random.default_rng(0)
LABELS = (np.arange(800) % 8 == 0).astype(int)
FEATURES = RNG.normal(size=(800, 3)) * (1, 50, 1) + LABELS[:, None] * (2, 60, 0)
RECIPE = Recipe(Logistic(), Smote(3, 0.5))


@pytest.fixture(scope="module")
def frame(spark):
    return make_labelled_df(spark, FEATURES, LABELS)


@pytest.fixture(scope="module")
def out_of_fold(frame):
    return (
        selection.out_of_fold_scores(*frame, RECIPE, folds=3)
        .toPandas()
        .sort_values("row_id")
    )


def test_small_search_space_is_searched_exhaustively():
    assert (
        len(SearchSpace(Logistic, {"c": (1.0, 2.0), "smote_k": (3,)}, 20).draw()) == 2
    )


def test_out_of_fold_scores_cover_exactly_the_original_rows(out_of_fold):
    assert (
        out_of_fold.row_id.tolist() == list(range(800))
        and out_of_fold.label.tolist() == LABELS.tolist()
    )
    assert np.ptp(out_of_fold.groupby("fold").label.sum()) <= 1


def test_random_search_refits_best_candidate_on_all_rows(frame):
    space = SearchSpace(
        Logistic, {"smote_k": (3,), "smote_ratio": (0.5,), "c": (1e-6, 1.0)}, 2
    )

    candidates, validation = selection.random_search(*frame, space, "f1", folds=3)

    assert candidates[validation.best("f1")]["c"] == 1.0
    assert validation.refitted.model.n_rows == 700 + 350
    assert validation.refitted.model.weights == pytest.approx(
        RECIPE.fit(*frame).model.weights
    )


def test_tuned_cutoff_maximizes_mean_f1_across_folds(frame, out_of_fold):
    def f1(labels, predictions):
        return 2 * (labels & predictions).sum() / (labels.sum() + predictions.sum())

    grid = np.linspace(out_of_fold.score.min(), out_of_fold.score.max(), 100)
    curves = []
    for _, fold_pdf in out_of_fold.groupby("fold"):
        cutoffs = np.linspace(fold_pdf.score.min(), fold_pdf.score.max(), 100)
        curves.append(
            np.interp(
                grid,
                cutoffs,
                [f1(fold_pdf.label, fold_pdf.score >= cutoff) for cutoff in cutoffs],
            )
        )

    pipeline = selection.fit_with_tuned_cutoff(*frame, RECIPE, "f1", folds=3)

    assert pipeline.cutoff == pytest.approx(grid[np.mean(curves, axis=0).argmax()])


def test_holdout_is_evaluated_without_leaking_into_model_or_cutoff(spark, frame):
    holdout_ids = [
        row.id
        for row in stratified_split(frame[0], ["id"], "y")
        .where("subset = 'test'")
        .collect()
    ]
    perturbed_features = FEATURES.copy()
    perturbed_features[holdout_ids] = 1e6

    report = selection.evaluate_on_holdout(*frame, RECIPE, n_folds=3)
    perturbed = selection.evaluate_on_holdout(
        *make_labelled_df(spark, perturbed_features, LABELS), RECIPE, n_folds=3
    )

    assert perturbed.model.cutoff == pytest.approx(report.model.cutoff)
    assert perturbed.model.model.weights == pytest.approx(report.model.model.weights)
    scores = predict_scores(report.model, frame[0])[holdout_ids]
    labels = LABELS[holdout_ids]
    stages = {row.stage: row for row in report.metrics.collect()}
    assert {stage: row.cutoff for stage, row in stages.items()} == {
        "default": 0.5,
        "tuned": report.model.cutoff,
    }
    for row in stages.values():
        assert (row.n_rows, row.n_fraud, row.tp) == (
            160,
            20,
            labels[scores >= row.cutoff].sum(),
        )
        assert row.roc_auc == pytest.approx(roc_auc(labels, scores))


def test_folds_can_be_defined_by_any_column(spark, frame, out_of_fold):
    (df, spec), names = frame, array(lit(None), lit("april"), lit("may"))
    folds = spark.createDataFrame(out_of_fold).select(
        col("row_id").alias("id"), names[col("fold")].alias("month")
    )
    monthly_df = df.join(folds, "id")

    scores = (
        selection.out_of_fold_scores(monthly_df, spec, RECIPE, "month")
        .toPandas()
        .sort_values("row_id")
    )
    validation = selection.cross_validate(
        monthly_df, spec, [RECIPE], "month", refit_by="roc_auc", cutoff_by="f1"
    )

    assert scores.fold.tolist() == [
        (None, "april", "may")[fold] for fold in out_of_fold.fold
    ]
    assert scores.score.tolist() == pytest.approx(out_of_fold.score.tolist())
    assert validation.fold_values == [None, "april", "may"]
    assert validation.refitted.cutoff == pytest.approx(
        selection.fit_with_tuned_cutoff(*frame, RECIPE, "f1", 3).cutoff
    )


def test_fold_column_allows_single_class_fold_but_requires_two_folds(frame):
    (df, spec), fold_expr = frame, expr("if(id % 8 = 1, 9, id % 3)")

    validation = selection.cross_validate(
        df.withColumn("own", fold_expr), spec, [RECIPE], "own"
    )

    assert [fold.roc_auc is None for fold in validation.folds[0]] == [
        False,
        False,
        False,
        True,
    ]
    assert (
        validation.mean(0, "roc_auc") > 0.9
        and validation.folds[0][3].avg_precision == 0
    )
    with pytest.raises(DataError, match="two folds"):
        selection.fit_with_tuned_cutoff(
            df.withColumn("own", lit(1)), spec, RECIPE, folds="own"
        )


def test_mllib_steps_run_in_order_and_are_saved_with_the_model(spark, frame, tmp_path):
    df, spec = frame
    df_with_nulls = df.withColumn("x0", expr("if(id < 80, NULL, x0)"))
    cube = SQLTransformer(
        statement="SELECT * EXCEPT (x0), x0 * x0 * x0 AS x0 FROM __THIS__"
    )
    steps = PreprocessingConfig((Imputer(inputCol="x0", outputCol="x0"), cube))
    expected_features = FEATURES.copy()
    expected_features[:, 0] = (
        np.where(np.arange(800) < 80, FEATURES[80:, 0].mean(), FEATURES[:, 0]) ** 3
    )
    prepared = make_labelled_df(spark, expected_features, LABELS)

    Recipe(RECIPE.classifier, RECIPE.smote, steps).fit(df_with_nulls, spec).save(
        spark, str(tmp_path)
    )

    reloaded = TrainedPipeline.load(spark, str(tmp_path))
    assert predict_scores(reloaded, df_with_nulls) == pytest.approx(
        predict_scores(RECIPE.fit(*prepared), prepared[0])
    )


def test_fit_supports_smote_with_approximate_neighbours(frame):
    approximate = Recipe(Logistic(), Smote(3, 0.5, recall=0.9)).fit(*frame)

    assert approximate.model.weights == pytest.approx(
        RECIPE.fit(*frame).model.weights, rel=0.05
    )

"""Use any MLlib binary classifier as the final stage of a recipe."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from haysift.cluster import materialize
from haysift.learning.base import Classifier, Fitted
from haysift.learning.blocks import Sample
from haysift.learning.training import TrainingData


@dataclass(frozen=True, eq=False)
class MllibModel(Fitted):
    """A fitted MLlib model. Scores are probabilities if the model provides them, otherwise margins."""

    model: PipelineModel
    is_margin: bool

    @staticmethod
    def score_all(
        df: DataFrame, models: Mapping[int, tuple[int, "MllibModel"]]
    ) -> DataFrame:
        vectors_df = df.withColumn("features", array_to_vector("features"))

        def score_model(model_no: int, split_no: int, fitted: MllibModel) -> DataFrame:
            score_col = vector_to_array(
                "rawPrediction" if fitted.is_margin else "probability"
            )[1]
            scored_df = fitted.model.transform(
                vectors_df.where(f"split_no = {split_no}")
            )
            return scored_df.select(
                lit(model_no).alias("model_no"),
                "row_id",
                "label",
                score_col.alias("score"),
            )

        return reduce(
            DataFrame.unionByName,
            (score_model(model_no, *pair) for model_no, pair in models.items()),
        )


@dataclass(frozen=True)
class Mllib(Classifier):
    """Wraps an MLlib classifier that uses the default column names. Each fit scans the data separately."""

    estimator: Estimator

    @staticmethod
    def fit_all(
        data: TrainingData, jobs: Sequence[tuple[Sample, "Mllib"]]
    ) -> list[MllibModel]:
        columns = "label", array_to_vector("features").alias("features")
        samples = dict.fromkeys(sample for sample, _ in jobs)
        train_dfs = {
            sample: materialize(data.rows_of([[sample]]).select(*columns))
            for sample in samples
        }
        return [classifier._fit(train_dfs[sample]) for sample, classifier in jobs]

    def _fit(self, train_df: DataFrame) -> MllibModel:
        return MllibModel(
            Pipeline(stages=[self.estimator]).fit(train_df),
            not self.estimator.hasParam("probabilityCol"),
        )

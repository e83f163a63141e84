"""User-defined preprocessing steps that run before feature encoding. Any ``pyspark.ml`` stage is supported."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from haysift.functions.values import double, finite_or_null, is_labelled, quoted
from haysift.learning.features import FeatureSpec
from haysift.operators.statistics import describe


@dataclass(frozen=True)
class PreprocessingConfig:
    """The ``steps`` to apply in order, and whether to ``standardise`` the encoded features afterwards.

    Steps may clean, replace or create feature columns, so numeric features only need to be finite after they run.
    Steps are fitted on the labelled training rows of each split and saved with the model.
    """

    steps: tuple[Estimator | Transformer, ...] = ()
    standardise: bool = True

    def usable(self, df: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Return the rows that are valid for training or evaluation."""
        return df.where(is_labelled(spec.label)) if self.steps else spec.trainable(df)

    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit the steps in order, each on the output of the previous one."""
        return Pipeline(stages=list(self.steps)).fit(train_df)


class RobustScaler(Estimator):
    """Centres columns on their exact median and scales them by their interquartile range, which is robust to outliers.

    An IQR of 0 is treated as 1. Non-finite values become 0, as does any column that had no finite values at fit time.
    """

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = tuple(columns)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        stats_by_column = {
            row.column_name: row for row in describe(dataset, self.columns).collect()
        }

        def build_scaled_sql(name: str) -> str:
            stats = stats_by_column[name]
            if not stats.n_values:
                return f"0D AS {quoted(name)}"
            centred_sql = f"({finite_or_null(name)} - {double(stats.q2)})"
            return f"coalesce({centred_sql} / {double(stats.q3 - stats.q1 or 1)}, 0D) AS {quoted(name)}"

        excluded_sql = ", ".join(map(quoted, self.columns))
        scaled_sql = ", ".join(map(build_scaled_sql, self.columns))
        return SQLTransformer(
            statement=f"SELECT * EXCEPT ({excluded_sql}), {scaled_sql} FROM __THIS__"
        )

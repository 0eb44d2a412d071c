"""Shared helpers for fitting, saving and applying linear models."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIDGE = 1e-3


def split_off_latest_season(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into earlier seasons for training and the latest season for prediction."""
    latest_season = df.agg(F.max("season")).first()[0]
    return df.filter(F.col("season") < latest_season), df.filter(
        F.col("season") == latest_season
    )


@dataclass(frozen=True)
class LinearModel:
    """A regression of ``label`` on named SQL feature expressions, with null features imputed as 0.

    If ``logistic``, the label is boolean and the prediction is the probability that it is true.
    """

    features: Mapping[str, str]
    label: str
    logistic: bool = False
    weight: str = "1"

    def _values(self) -> Column:
        return F.array(
            *(F.expr(f"zeroifnull(double({sql}))") for sql in self.features.values())
        )

    def fit(self, df: DataFrame, model_dir: str) -> str:
        """Train on ``df``, save a timestamped model under ``model_dir``, and return its path.

        Two synthetic rows with all-zero features, labelled 0 and 1, act as a weak prior. They keep
        the model finite even if the training data is empty or contains only one class.
        """
        examples = df.select(
            self._values().alias("values"),
            F.expr(f"double({self.label}) AS label"),
            F.expr(f"double({self.weight}) AS weight"),
        )
        prior_examples = df.sparkSession.range(2, numPartitions=1).selectExpr(
            f"array_repeat(0d, {len(self.features)})", "double(id)", "1d"
        )
        train_df = examples.union(prior_examples).withColumn(
            "features", array_to_vector(F.col("values"))
        )
        estimator_cls = LogisticRegression if self.logistic else LinearRegression
        model_path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        estimator_cls(regParam=_RIDGE, weightCol="weight").fit(train_df).save(
            model_path
        )
        return model_path

    def predict(self, df: DataFrame, model_path: str, output_col: str) -> DataFrame:
        """Load the model from ``model_path`` and add its predictions as ``output_col``."""
        model = (
            LogisticRegressionModel if self.logistic else LinearRegressionModel
        ).load(model_path)
        scored = model.transform(
            df.withColumn("features", array_to_vector(self._values()))
        )
        prediction = (
            vector_to_array("probability")[1] if self.logistic else F.col("prediction")
        )
        return scored.select(*df.columns, prediction.alias(output_col))

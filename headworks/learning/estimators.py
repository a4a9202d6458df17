"""Fit any MLlib regressor or classifier on named columns, and score batch or streaming DataFrames with it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, when

from headworks.functions.encoding import map_values
from headworks.functions.numeric import round_half_even

log = logging.getLogger(__name__)

PROBABILITY_DECIMALS = 4

# Forecasting models are trained on data through this year and tested on the following year.
LAST_TRAINING_YEAR = 2023

# Robust regression stops once an iteration reduces the loss by less than this fraction.
_MIN_GAIN = 0.01


class NoTrainingDataError(ValueError):
    """Raised when the training set is empty."""


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the named columns into the vector column ``features``, replacing nulls with 0."""
    values = expr(
        "array({})".format(
            ", ".join(f"coalesce(double(`{name}`), 0D)" for name in features)
        )
    )
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(features)}}
    )


@dataclass(frozen=True)
class Model:
    """A fitted MLlib model and its feature columns."""

    fitted: Transformer
    features: Sequence[str]

    def _with_output(self, df: DataFrame, output: Column) -> DataFrame:
        return self.fitted.transform(
            df.select("*", feature_vector(self.features))
        ).select(*df.columns, output)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the predicted value, class or cluster."""
        return self._with_output(df, col("prediction").alias(output_col))

    def class_probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with the probability of each class."""
        return self._with_output(
            df, vector_to_array(col("probability")).alias(output_col)
        )

    def probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1, rounded to the published precision so derived flags stay consistent."""
        positive_prob = vector_to_array(col("probability"))[1]
        return self._with_output(
            df, round_half_even(positive_prob, PROBABILITY_DECIMALS).alias(output_col)
        )

    def save(self, path: str) -> None:
        PipelineModel([self.fitted]).save(path)

    @classmethod
    def load(cls, path: str, features: Sequence[str]) -> Model:
        return cls(PipelineModel.load(path), features)


def _fit(
    estimator: Estimator,
    rows: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column,
) -> Model:
    train_df = rows.select(feature_vector(features), label, weight.alias("weight"))
    fitted = estimator.fit(train_df, {estimator.getParam("weightCol"): "weight"})
    if (
        isinstance(estimator, LogisticRegression)
        and fitted.summary.totalIterations >= estimator.getMaxIter()
    ):
        log.warning(
            "A logistic fit was still short of its tolerance after %d iterations",
            estimator.getMaxIter(),
        )
    return Model(fitted, features)


def fit_regressor(
    estimator: Estimator,
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    weight: Column | None = None,
) -> Model:
    """Fit a regression model. ``rows`` may be scanned several times, so it should be materialized."""
    if rows.isEmpty():
        raise NoTrainingDataError(f"No rows to learn {label} from")
    target = col(label).cast("double").alias("label")
    return _fit(
        estimator, rows, features, target, lit(1.0) if weight is None else weight
    )


def huber_weight(residual: Column, tolerance: float) -> Column:
    """Return the Huber weight: 1 for residuals within ``tolerance``, otherwise ``tolerance / abs(residual)``."""
    return tolerance / greatest(F.abs(residual), lit(tolerance))


def fit_robust_regressor(
    estimator: Estimator,
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    tolerance: float,
    first_guess: Column | None = None,
) -> Model:
    """Minimise the Huber loss (linear beyond ``tolerance``) by iteratively reweighting until convergence."""
    abs_error = F.abs(col(label) - col("_fitted"))
    huber_loss = avg(
        when(abs_error <= tolerance, abs_error * abs_error).otherwise(
            tolerance * (2 * abs_error - tolerance)
        )
    )
    scored_df = rows.withColumn(
        "_fitted", col(label) if first_guess is None else first_guess
    )
    loss = float("inf")
    while True:
        model = fit_regressor(
            estimator, scored_df, features, label, huber_weight(abs_error, tolerance)
        )
        scored_df = model.predict(rows, "_fitted")
        loss, prev_loss = scored_df.agg(huber_loss).first()[0], loss
        if not loss < (1 - _MIN_GAIN) * prev_loss:
            return model


def fit_classifier(
    estimator: Estimator,
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int = 2,
    balanced: bool = False,
) -> Model:
    """Fit a classifier on zero-based labels. With ``balanced``, each class in ``rows`` gets equal total weight.

    The number of classes is declared explicitly, so a class missing from ``rows`` still gets a probability of 0.
    """
    class_counts = dict(rows.groupBy(label).count().collect())
    if not class_counts:
        raise NoTrainingDataError(f"No rows to learn {label} from")
    if len(class_counts) == 1:
        # Use a constant model for a single class: MLlib's logistic regression would predict 1 even if the class is 0.
        estimator = DecisionTreeClassifier(maxDepth=0)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    target = col(label).cast("double").alias("label", metadata=label_metadata)
    weights = {
        code: sum(class_counts.values()) / (len(class_counts) * count)
        for code, count in class_counts.items()
    }
    return _fit(
        estimator,
        rows,
        features,
        target,
        map_values(label, weights) if balanced else lit(1.0),
    )

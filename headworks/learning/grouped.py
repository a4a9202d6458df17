"""Fit a linear or logistic model per group, for all groups at once.

MLlib fits one model at a time, and ``applyInPandas`` would load a whole group into one task. Least squares
only needs the sums of feature cross-products, which are ordinary aggregates. A single pass therefore handles any
number of groups of any size, and each group's normal equations are solved within its result row.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, log1p

from headworks.functions.numeric import clip, round_half_even, weighted_sum
from headworks.learning.estimators import PROBABILITY_DECIMALS
from headworks.operators.joins import broadcast_if_small
from headworks.session import materialize

log = logging.getLogger(__name__)

# A logistic fit has converged when no group's mean log-loss changes by more than this in one iteration.
LOSS_TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 50

# Small ridge penalty on the diagonal, which keeps the system solvable with constant or collinear features.
_RIDGE = 1e-9

# Clip log-odds to this magnitude so that row weights stay nonzero when classes are perfectly separated.
_MAX_LOG_ODDS = 15.0

# Gauss-Jordan elimination. The matrix is positive definite, so it needs no pivoting.
_SOLVE = """
    transform(
        aggregate(sequence(0, size(equations) - 1), equations, (m, k) ->
            transform(m, (equation, i) -> transform(equation, (term, j) ->
                if(i = k, term / m[k][k], term - equation[k] * m[k][j] / m[k][k])))),
        solved -> element_at(solved, -1))
"""


@dataclass(frozen=True)
class GroupModels:
    """A materialized table of per-group ``model`` coefficients, intercept first. Null features are treated as 0."""

    table: DataFrame
    by: Sequence[str]
    features: Sequence[str]

    def output(self, terms: Sequence[Column]) -> Column:
        """Return the linear predictor for the feature columns ``terms``, for rows joined to the model table."""
        return weighted_sum(
            (term, col("model")[i]) for i, term in enumerate([lit(1.0), *terms])
        )

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add a prediction column using each row's group model. Rows in groups without a model are dropped."""
        prediction = self.output(
            [expr(term) for term in _design_terms(self.features)[1:]]
        )
        return df.join(broadcast_if_small(self.table), list(self.by)).select(
            *df.columns, prediction.alias(name)
        )

    def probability(self, df: DataFrame, name: str) -> DataFrame:
        """Add a logistic model's probability of class 1, rounded to the published precision."""
        prob = round_half_even(_sigmoid(col(name)), PROBABILITY_DECIMALS)
        return self.predict(df, name).withColumn(name, prob)


def _design_terms(features: Sequence[str]) -> list[str]:
    return ["1D", *(f"coalesce(double(`{name}`), 0D)" for name in features)]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_linear_by_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    *summed: str,
) -> GroupModels:
    """Fit a weighted least squares model per group in a single pass. The label must not be null.

    The model table also includes the per-group sums of the ``summed`` columns.
    """
    terms = [*_design_terms(features), f"double(`{label}`)"]
    design_df = df.select(
        *by,
        *summed,
        (col(weight) if weight else lit(1.0)).alias("w"),
        *(expr(f"{term} AS x{i}") for i, term in enumerate(terms)),
    )

    def matrix_entry_sql(i: int, j: int) -> str:
        product_sum = f"sum(w * x{min(i, j)} * x{max(i, j)})"
        return (
            f"{product_sum} + {_RIDGE}D * ({product_sum} + sum(w))"
            if i == j
            else product_sum
        )

    equations = (
        ", ".join(matrix_entry_sql(i, j) for j in range(len(terms)))
        for i in range(len(terms) - 1)
    )
    system = expr(
        "array({})".format(", ".join(f"array({equation})" for equation in equations))
    )
    sums_df = design_df.groupBy(*by).agg(
        system.alias("equations"), *(F.sum(name).alias(name) for name in summed)
    )
    models_df = sums_df.select(*by, *summed, expr(_SOLVE).alias("model"))
    return GroupModels(materialize(models_df), by, features)


def fit_logistic_by_group(
    df: DataFrame, by: Sequence[str], features: Sequence[str], label: str, weight: str
) -> GroupModels:
    """Fit a logistic regression on a 0/1 label per group, using iteratively reweighted least squares (IRLS).

    ``df`` should be materialized, because every iteration reads it.
    """
    log_odds = clip("_log_odds", -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    prob = _sigmoid(log_odds)
    variance = prob * (1 - prob)
    irls = {
        "_response": col("_log_odds") + (col(label) - prob) / variance,
        "_weight": col(weight) * variance,
        "_loss": col(weight) * (log1p(exp(log_odds)) - col(label) * log_odds),
        "_size": col(weight),
    }

    scored = df.withColumn("_log_odds", lit(0.0))
    previous = None
    for _ in range(MAX_NEWTON_STEPS):
        models = fit_linear_by_group(
            scored.withColumns(irls),
            by,
            features,
            "_response",
            "_weight",
            "_loss",
            "_size",
        )
        losses = models.table.select(*by, (col("_loss") / col("_size")).alias("loss"))
        if (
            previous
            and losses.join(previous, list(by))
            .where(f"abs(loss - before) > {LOSS_TOLERANCE}")
            .isEmpty()
        ):
            return models
        scored = models.predict(df, "_log_odds")
        previous = losses.withColumnRenamed("loss", "before")
    log.warning(
        "The logistic fit of %s was still short of its tolerance after %d steps",
        label,
        MAX_NEWTON_STEPS,
    )
    return models

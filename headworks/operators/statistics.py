"""Correlations and significance tests, each computed in a single pass from mergeable moments."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from headworks.functions.distributions import student_t_p_value

SIGNIFICANCE_LEVEL = 0.05


def has_multiple_values(column: Column | str) -> Column:
    """Return whether a group has multiple distinct values. Unlike variance, this is immune to rounding error."""
    return F.min(column) < F.max(column)


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Pearson's ``r`` for each pair of columns, over the ``n`` rows where both are non-null.

    Returns one row per pair, identified by ``variable_a`` and ``variable_b``; ``r`` is null if either is constant.
    """
    stack_args = ", ".join(
        f"{i}, double(`{a}`), double(`{b}`)" for i, (a, b) in enumerate(pairs)
    )
    stacked = df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"
    ).dropna()
    pair_ids = df.sparkSession.range(len(pairs), numPartitions=1).select(
        col("id").cast("int").alias("pair")
    )
    r = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    correlations = (
        stacked.unionByName(pair_ids, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            count("x").alias("n"),
            when(has_multiple_values("x") & has_multiple_values("y"), r).alias("r"),
        )
    )
    name_a, name_b = (lit(list(names))[col("pair")] for names in zip(*pairs))
    is_perfect = F.abs("r") > 1 - 1e-15
    exact_r = when(is_perfect | (name_a == name_b), signum("r")).otherwise(col("r"))
    return correlations.select(
        name_a.alias("variable_a"), name_b.alias("variable_b"), "n", exact_r.alias("r")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`compute_correlations` for every ordered pair of columns by mirroring the upper triangle."""
    upper_triangle = compute_correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    mirrored = struct(
        col("variable_b").alias("variable_a"), col("variable_a").alias("variable_b")
    )
    symmetric_pairs = array_distinct(
        array(struct("variable_a", "variable_b"), mirrored)
    )
    return upper_triangle.select(inline(symmetric_pairs), "n", "r")


def correlation_tests(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add a two-sided ``p_value`` to :func:`compute_correlations`. ``r`` and ``p_value`` are null if ``n < 3``."""
    r, dof = col("r"), col("n") - 2
    correlations = compute_correlations(df, pairs).withColumn("r", when(dof > 0, r))
    correlations = correlations.withColumn("_t", r * sqrt(try_divide(dof, 1 - r * r)))
    p_value = when(F.abs(r) == 1, 0.0).otherwise(student_t_p_value("_t", dof))
    return correlations.withColumn("p_value", p_value).drop("_t")


def pooled_t_test(
    df: DataFrame, column: str, in_first_group: Column, names: tuple[str, str]
) -> DataFrame:
    """Run a pooled-variance two-sample t-test comparing the rows matching ``in_first_group`` with the rest.

    Returns one row: ``n_<name>`` and ``mean_<name>`` for both groups, ``t_statistic``, ``p_value`` and
    ``significant``. The statistic and p-value are null if either group is empty or both are constant.
    """
    samples = dict(
        zip(
            names,
            (when(in_first_group, col(column)), when(~in_first_group, col(column))),
        )
    )
    sum_squares = [
        when(has_multiple_values(x), var_pop(x) * count(x)).otherwise(0.0)
        for x in samples.values()
    ]
    moments = df.agg(
        *(count(x).alias(f"n_{name}") for name, x in samples.items()),
        *(avg(x).alias(f"mean_{name}") for name, x in samples.items()),
        (sum_squares[0] + sum_squares[1]).alias("_squares"),
    )
    n_a, n_b = (col(f"n_{name}").cast("double") for name in names)
    mean_a, mean_b = (col(f"mean_{name}") for name in names)
    dof = n_a + n_b - 2
    standard_error = sqrt(
        try_divide("_squares", dof) * try_divide(n_a + n_b, n_a * n_b)
    )
    return (
        moments.withColumn("t_statistic", try_divide(mean_a - mean_b, standard_error))
        .withColumn("p_value", student_t_p_value("t_statistic", dof))
        .withColumn(
            "significant", coalesce(col("p_value") < SIGNIFICANCE_LEVEL, lit(False))
        )
        .drop("_squares")
    )

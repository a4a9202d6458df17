import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, reverse

from headworks.functions import numeric
from headworks.functions.forecasting import explode_forecast, recursive_forecast
from tests.support import evaluate_expression, create_df


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-2000, 20_000) / 1000
    assert (
        evaluate_expression(spark, numeric.round_half_even("x", 2), "x double", values)
        == np.round(values, 2).tolist()
    )


def test_round_to_bigint_rounds_ties_to_even(spark):
    assert evaluate_expression(
        spark, numeric.round_to_bigint("x"), "x double", [0.5, 1.5, 2.5, None]
    ) == [0, 2, 2, None]


def test_round_columns_rounds_only_doubles_or_specified_columns(spark):
    df = create_df(spark, "a double, b double, n int", [(1.234, 5.678, 9)])
    assert tuple(numeric.round_columns(df, 1).first()) == (1.2, 5.7, 9)
    assert tuple(numeric.round_columns(df, {"b": 2}).first()) == (1.234, 5.68, 9)


def test_clip_preserves_nulls(spark):
    assert evaluate_expression(
        spark, numeric.clip("x", 0, 250), "x double", [-1, 7, 300, None]
    ) == [0, 7, 250, None]


def test_flag_is_zero_for_null(spark):
    assert evaluate_expression(
        spark, numeric.flag(col("x") > 0), "x int", [1, 0, None]
    ) == [1, 0, 0]


def test_exceeds_ignores_floating_point_error(spark):
    values = [10.0, 10 + 1e-12, 10.001, None]
    assert evaluate_expression(spark, numeric.exceeds("x", 10), "x double", values) == [
        False,
        False,
        True,
        False,
    ]


def test_division_by_zero_does_not_raise(spark):
    numerator = lit(6.0)
    assert evaluate_expression(
        spark, numeric.safe_ratio(numerator, "x", 1), "x double", [2, -1, None]
    ) == [2, None, None]
    assert evaluate_expression(
        spark, numeric.share(numerator, "x"), "x double", [12, 0, None]
    ) == [0.5, 0, 0]
    assert evaluate_expression(
        spark, numeric.pct_change(numerator, "x"), "x double", [4, 0, None]
    ) == [50, None, None]


def test_weighted_sum_propagates_nulls(spark):
    score = numeric.weighted_sum([("x", 0.25), (lit(8), 0.75)])
    assert evaluate_expression(spark, score, "x double", [4, None]) == [7, None]


def test_array_mean_skips_nulls(spark):
    mean = numeric.array_mean(array(col("x"), lit(None), col("x") * 3))
    assert evaluate_expression(spark, mean, "x double", [1, None]) == [2, None]


def test_recursive_forecast_uses_previous_predictions(spark):
    forecast = recursive_forecast(
        lit([2, 4]),
        lambda series: numeric.array_mean(F.slice(reverse(series), 1, 4)),
        4,
    )
    forecast_df = spark.range(1).select(explode_forecast(forecast, "value"))
    assert [tuple(row) for row in forecast_df.collect()] == [
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 3.25),
    ]

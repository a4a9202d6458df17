import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from headworks.operators.statistics import (
    correlation_matrix,
    correlation_tests,
    pooled_t_test,
)
from tests.support import create_df


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 3)).cumsum(axis=1), columns=list("abc")
    ).mask(rng.random((200, 3)) < 0.2)
    cells = correlation_matrix(spark.createDataFrame(pdf), "abc").collect()
    assert len(cells) == 9
    for a, b, n, r in cells:
        assert n == (pdf[a] + pdf[b]).count()
        assert r == pytest.approx(pdf[a].corr(pdf[b]))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(x / 10, 0.7 - 3 * x / 10) for x in range(3)], (3, -1, 0)),
        ([(1, 1), (2, 3), (3, 2)], (3, pytest.approx(0.5), pytest.approx(2 / 3))),
        ([(1, 2), (2, 1), (3, None)], (2, None, None)),
        ([(0.1, y) for y in range(9)], (9, None, None)),
        ([], (0, None, None)),
    ],
    ids=["perfect", "partial", "too few", "constant", "empty"],
)
def test_correlation_tests(spark, rows, expected):
    result = correlation_tests(
        create_df(spark, "x double, y double", rows), [("x", "y")]
    )
    assert tuple(result.select("n", "r", "p_value").first()) == expected


@pytest.mark.parametrize(
    ("first", "second", "t", "p", "significant"),
    [
        ([9, 11], [1, 3], 32**0.5, 1 - (32 / 34) ** 0.5, True),
        ([3], [1, 3], 3**-0.5, 2 / 3, False),
        ([2, 2], [5, 5], None, None, False),
        ([2], [5], None, None, False),
        ([], [1, 2, 3], None, None, False),
    ],
    ids=["different", "single row", "no variance", "no freedom", "empty group"],
)
def test_pooled_t_test(spark, first, second, t, p, significant):
    rows = [(True, x) for x in first] + [(False, x) for x in (*second, None)]
    result = pooled_t_test(
        create_df(spark, "first boolean, x int", rows), "x", col("first"), ("a", "b")
    ).first()
    assert (result.n_a, result.n_b, result.significant) == (
        len(first),
        len(second),
        significant,
    )
    assert (result.t_statistic, result.p_value) == pytest.approx((t, p))

import math

import pytest
from pyspark.sql.functions import lit

from headworks.functions.distributions import student_t_p_value
from tests.support import evaluate_expression

T_VALUES = [0.0, 0.3, -1.0, 2.5, 6.0]


@pytest.mark.parametrize(
    ("dof", "closed_form"),
    [
        (1, lambda t: 1 - 2 * math.atan(t) / math.pi),
        (2, lambda t: 1 - t / math.sqrt(2 + t * t)),
        (4, lambda t: 1 - t * (t * t + 6) / (t * t + 4) ** 1.5),
        (10**15, lambda t: math.erfc(t / math.sqrt(2))),
    ],
)
def test_p_value_matches_closed_form(spark, dof, closed_form):
    actual = evaluate_expression(
        spark, student_t_p_value("t", lit(dof)), "t double", T_VALUES
    )
    assert actual == pytest.approx(
        [closed_form(abs(t)) for t in T_VALUES], rel=1e-8, abs=0
    )


def test_p_value_is_zero_if_negligible_and_null_if_undefined(spark):
    assert evaluate_expression(
        spark, student_t_p_value("t", lit(1000)), "t double", [9.0, 1e200, None]
    ) == [0, 0, None]
    assert (
        evaluate_expression(
            spark, student_t_p_value(lit(1.0), "dof"), "dof int", [0, -2, None]
        )
        == [None] * 3
    )

"""Tail probabilities for significance tests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    atan2,
    exp,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    tan,
    transform,
    try_divide,
    when,
)

from headworks.functions.numeric import as_column

MIN_P_VALUE = 1e-12

_SIMPSON_INTERVALS = 4096
_STANDARD_DEVIATIONS = 9.0


def student_t_p_value(t: Column | str, degrees_of_freedom: Column | str) -> Column:
    """Return the two-sided p-value of a Student's t statistic, or 0 if it is below ``MIN_P_VALUE``.

    With ``t = sqrt(dof) * tan(angle)``, the density is proportional to ``cos(angle) ** (dof - 1)``. The
    p-value is the fraction of that curve's area beyond the observed angle, so no gamma function is needed and
    the result stays accurate for trillions of degrees of freedom. Intended for aggregated data, as it takes
    a few milliseconds per row.
    """
    dof = as_column(degrees_of_freedom).cast("double")
    angle = atan2(F.abs(t), sqrt(dof))
    p_value = try_divide(_integrate_tail(angle, dof), _integrate_tail(lit(0.0), dof))
    thresholded = transform(
        array(p_value), lambda p: when(p < MIN_P_VALUE, 0.0).otherwise(p)
    )[0]
    return when((dof >= 1) & angle.isNotNull(), thresholded)


def _integrate_tail(start: Column, dof: Column) -> Column:
    """Integrate ``cos ** (dof - 1)`` using Simpson's rule, from ``start`` until the integrand is negligible."""
    end = least(lit(math.pi / 2), start + _STANDARD_DEVIATIONS / sqrt(dof))
    width = (end - start) / _SIMPSON_INTERVALS

    def add_node(acc: Column, node: Column) -> Column:
        weight = when(node.isin(0, _SIMPSON_INTERVALS), 1).otherwise(2 + 2 * (node % 2))
        log_secant_squared = log1p(F.pow(tan(start + node * width), 2))
        return acc + weight * exp((1 - dof) / 2 * log_secant_squared)

    return (
        aggregate(sequence(lit(0), lit(_SIMPSON_INTERVALS)), lit(0.0), add_node)
        * width
        / 3
    )

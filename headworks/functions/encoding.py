"""Categorical encoding and numeric binning. String comparisons are always exact."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from headworks.functions.numeric import as_column, flag


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching (condition, result) pair."""
    first, *rest = cases
    case_expr = when(*first)
    for condition, result in rest:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def map_values(
    column: Column | str, mapping: Mapping, default: object = None
) -> Column:
    """Replace values using ``mapping``, returning ``default`` for null and unmapped values."""
    value = as_column(column)
    return first_match(((value == old, new) for old, new in mapping.items()), default)


def ordinal_code(
    column: Column | str, levels: Sequence[str], default: int | None = None
) -> Column:
    """Encode a category as its zero-based index in ``levels``."""
    return map_values(
        column, {level: code for code, level in enumerate(levels)}, default
    )


def ordinal_label(code: Column | str, levels: Sequence[str]) -> Column:
    """Return the label for an ordinal code; the inverse of :func:`ordinal_code`."""
    return map_values(code, dict(enumerate(levels)))


def one_hot(
    column: Column | str, prefix: str, categories: Iterable[str]
) -> dict[str, Column]:
    """Return a 0/1 column per category, named ``<prefix>_<category in snake case>`` and sorted by category.

    Categories are declared rather than inferred, so a misspelling in the data never changes the schema.
    """
    value = as_column(column)
    return {
        f"{prefix}_{re.sub('[^a-z0-9]+', '_', category.lower())}": flag(
            value == category
        )
        for category in sorted(categories)
    }


def bin_right_closed(
    column: Column | str, edges: Sequence[float], labels: Sequence
) -> Column:
    """Label values by bin: ``(edges[0], edges[1]]``, ``(edges[1], edges[2]]`` and so on; null if out of range."""
    value = as_column(column)
    intervals = ((value > low) & (value <= high) for low, high in pairwise(edges))
    return first_match(zip(intervals, labels, strict=True))


def threshold_label(
    column: Column | str, thresholds: Mapping[object, float], default: object = None
) -> Column:
    """Return the label of the highest threshold met, or ``default`` if the value is null or below all of them."""
    value = as_column(column)
    labels_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return first_match(
        ((value >= thresholds[label], label) for label in labels_desc), default
    )


def flags_to_int(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1, preserving nulls."""
    return df.withColumns(
        {name: col(name).cast("int") for name, dtype in df.dtypes if dtype == "boolean"}
    )

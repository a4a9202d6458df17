"""Exact nearest neighbours in a few dimensions, without comparing all pairs.

1. Points are sorted along a Z-order curve. The ones just before a point are usually close to it, and the k-th
   closest of them gives a radius within which all its k nearest neighbours must lie. Just after a jump of the
   curve that radius can take in most of the points, so the smallest of several shifted curves is used.
2. Each point picks the grid whose cells are about as wide as that radius, and is joined to the points in the
   few cells that its ball touches. Dense regions thus use fine grids and sparse regions coarse ones.

Only a bounded number of points in any cell can have a radius as large as that cell, so the comparisons grow
with the number of points times the number of grids, and never with the square of a cluster's size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from headworks.functions.encoding import map_values
from headworks.functions.numeric import clip, weighted_sum
from headworks.operators.aggregates import latest_per_key
from headworks.operators.joins import join_dimension
from headworks.operators.medians import compute_column_ranges
from headworks.operators.skew import SALT_COLUMN, get_task_count
from headworks.operators.windows import OrderedGroups, trailing_window
from headworks.session import materialize

_GRID_BITS = 40
_CURVE_POINTS_PER_NEIGHBOUR = 8
_NUM_CURVES = 3

# Salting one level may repeat its spots until they make up this share of all spots.
_SALTING_BUDGET = 0.02


@dataclass(frozen=True)
class _Grid:
    """Nested grids over the points' bounding cube. A cell of level L is ``2 ** L`` units wide."""

    axes: Sequence[str]
    origin: Sequence[float]
    unit: float

    @classmethod
    def around(cls, points: DataFrame, axes: Sequence[str]) -> _Grid:
        bounds = [
            (found.low or 0.0, found.high or 0.0)
            for found in compute_column_ranges(points, axes).values()
        ]
        width = max(high - low for low, high in bounds) or 1.0
        return cls(axes, [low for low, _ in bounds], width / (2**_GRID_BITS - 1))

    def coordinates(self, offset: Column | float = 0.0) -> list[Column]:
        """The whole units along each axis to a point, after moving it by ``offset``."""
        return [
            clip(
                (col(axis) + offset - low) / self.unit, 0.0, 2.0**_GRID_BITS - 1
            ).cast("bigint")
            for axis, low in zip(self.axes, self.origin)
        ]

    def cell(self, level: Column, offset: Column | float = 0.0) -> list[Column]:
        return [
            call_function("shiftright", units, level)
            for units in self.coordinates(offset)
        ]

    def level_for(self, radius: Column) -> Column:
        """The finest level whose cells are at least ``radius`` wide."""
        return ceil(log2(clip(radius / self.unit, 1.0, 2.0**_GRID_BITS))).cast("int")

    def curve_position(self, coordinates: Sequence[str]) -> Column:
        """The Z-order key: the bits of the named columns in turn, from the coarsest, packed into a few numbers."""
        bits = [
            f"bigint(getbit({name}, {level}))"
            for level in range(_GRID_BITS, -1, -1)
            for name in coordinates
        ]
        words = (
            enumerate(reversed(bits[first : first + 63]))
            for first in range(0, len(bits), 63)
        )
        return array(
            *(
                expr(" | ".join(f"shiftleft({bit}, {place})" for place, bit in word))
                for word in words
            )
        )

    def squared_distance(self, other: Column) -> Column:
        gaps = [other[axis] - col(axis) for axis in self.axes]
        return weighted_sum((gap, gap) for gap in gaps)


def find_nearest_neighbours(
    stored: DataFrame, row_id: str, features: Sequence[str], k: int
) -> DataFrame:
    """Add ``neighbours``: the id and features of the ``k`` nearest other rows, nearest first.

    Distance is Euclidean over ``features``, which are finite doubles. Each further feature roughly triples the
    cells that a point visits, so this suits up to about six.
    """
    grid = _Grid.around(stored, features)
    # Of any number of rows in one spot, k + 1 can stand for all: they are equally near to every point.
    points = materialize(
        latest_per_key(stored.select(row_id, *features), features, [row_id], rows=k + 1)
    )

    pairs = _pairs_within_reach(
        materialize(_compute_search_radii(points, grid, row_id, k)),
        points,
        grid,
        row_id,
    )
    closest = latest_per_key(
        pairs.withColumn("_near", -col("_gap")), features, ["_near", "_other"], k + 1
    )
    found = closest.groupBy(*features).agg(
        sort_array(collect_list(struct("_gap", "_other")))["_other"].alias("neighbours")
    )
    others = F.filter("neighbours", lambda other: other[row_id] != col(row_id))
    return join_dimension(stored, found, features, "neighbours").withColumn(
        "neighbours", F.slice(others, 1, k)
    )


def _compute_search_radii(
    points: DataFrame, grid: _Grid, row_id: str, k: int
) -> DataFrame:
    """For each occupied spot, a squared distance ``_reach`` within which lie at least k + 1 points."""
    depth = _CURVE_POINTS_PER_NEIGHBOUR * k
    # An odd fraction of the cube is no whole number of cells at any level, so the curves jump in different places.
    shifts = explode(
        lit([2**_GRID_BITS * number // _NUM_CURVES for number in range(_NUM_CURVES)])
    )
    shifted = {
        f"_units_{i}": units + col("_shift")
        for i, units in enumerate(grid.coordinates())
    }
    points = points.withColumn("_shift", shifts).withColumns(shifted)
    points = materialize(
        points.withColumn("_curve", grid.curve_position(list(shifted))).drop(*shifted)
    )
    curve = OrderedGroups.measure(points, "_shift", ["_curve", *grid.axes, row_id])
    nearby = collect_list(struct(*grid.axes))
    trailed = curve.look_back(
        points,
        depth,
        lambda rows: {"_nearby": nearby.over(trailing_window(rows, depth + 1))},
    )
    reach = get(sort_array(transform("_nearby", grid.squared_distance)), k)
    return trailed.groupBy(*grid.axes).agg(
        coalesce(F.min(reach), lit(float("inf"))).alias("_reach")
    )


def _salt_counts_by_level(spots: DataFrame) -> dict[int, int]:
    """The levels in use, and into how many pieces to split the cells of each.

    A coarse cell can hold most of the points. But few spots search that widely, so those are cheap to repeat.
    """
    counts = dict(spots.groupBy("_level").count().collect()) or {0: 1}
    budget = _SALTING_BUDGET * sum(counts.values())
    tasks = get_task_count(spots.sparkSession)
    return {
        level: min(math.ceil(budget / count), tasks) for level, count in counts.items()
    }


def _pairs_within_reach(
    spots: DataFrame, points: DataFrame, grid: _Grid, row_id: str
) -> DataFrame:
    """Pair each spot with every ``_other`` point whose squared distance ``_gap`` is within its reach."""
    radius = sqrt("_reach") * (1 + 1e-9) + grid.unit
    level = col("_level")
    cell_names = [f"_cell_{i}" for i in range(len(grid.axes))]

    visits = spots.withColumn("_level", grid.level_for(radius))
    salts = _salt_counts_by_level(visits)
    pieces = map_values(level, salts)
    for name, first, last in zip(
        cell_names, grid.cell(level, -radius), grid.cell(level, radius)
    ):
        visits = visits.withColumn(name, explode(sequence(first, last)))
    visits = visits.withColumn(SALT_COLUMN, explode(sequence(lit(0), pieces - 1)))

    residents = points.withColumn("_level", explode(lit(list(salts)))).select(
        level,
        *(cell.alias(name) for cell, name in zip(grid.cell(level), cell_names)),
        pmod(F.hash(row_id), pieces).alias(SALT_COLUMN),
        struct(row_id, *grid.axes).alias("_other"),
    )
    # Size estimates ignore how much both sides were exploded, so neither is left to be broadcast.
    met = residents.join(visits.hint("merge"), ["_level", *cell_names, SALT_COLUMN])
    return met.withColumn("_gap", grid.squared_distance(col("_other"))).where(
        "_gap <= _reach"
    )

import numpy as np
import pytest

from headworks.operators import neighbours
from headworks.operators.neighbours import find_nearest_neighbours
from tests.support import create_df

RNG = np.random.default_rng(5)

POINT_CLOUDS = {
    "uniform": RNG.random((1500, 3)),
    "dense cluster and far outliers": np.vstack(
        [
            RNG.normal(0, 1e-4, (900, 3)),
            RNG.normal(5, 2, (300, 3)),
            [[1e6, 0, 0], [0, -1e6, 3]],
        ]
    ),
    "a third in one spot": np.vstack([np.ones((400, 3)), RNG.integers(0, 6, (800, 3))]),
    "on a line": np.outer(RNG.random(700), [1, 0, 2]),
    "all equal": np.zeros((20, 3)),
    "just enough": RNG.random((6, 3)),
    "too few": RNG.random((3, 3)),
}


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_nearest_neighbours_match_brute_force_search(spark, cloud):
    points = POINT_CLOUDS[cloud].astype(float)
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    df = create_df(
        spark,
        "id int, x double, y double, z double",
        [(i, *point) for i, point in enumerate(points)],
    )

    actual = find_nearest_neighbours(df, "id", ["x", "y", "z"], k=5).collect()

    assert sorted(row.id for row in actual) == list(range(len(points)))
    for row in actual:
        neighbour_ids = [neighbour.id for neighbour in row.neighbours]
        assert row.id not in neighbour_ids and len(set(neighbour_ids)) == len(
            neighbour_ids
        )
        np.testing.assert_allclose(
            distances[row.id, neighbour_ids], np.sort(distances[row.id])[1:6]
        )


def test_candidate_pair_count_is_bounded(spark, monkeypatch):
    pairs = []
    find_pairs = neighbours._pairs_within_reach
    monkeypatch.setattr(
        neighbours,
        "_pairs_within_reach",
        lambda *args: pairs.append(find_pairs(*args)) or pairs[0],
    )
    rows = [
        (i, *point)
        for i, point in enumerate(np.random.default_rng(6).normal(size=(8000, 4)))
    ]
    find_nearest_neighbours(
        create_df(spark, "id int, w double, x double, y double, z double", rows),
        "id",
        list("wxyz"),
        k=5,
    )
    assert pairs[0].count() < 25 * len(rows)

import numpy as np
import pandas as pd
import pytest

from headworks.operators.medians import (
    compute_column_ranges,
    compute_exact_medians,
    median_per_key,
)
from headworks.operators.scaling import (
    fill_with_medians,
    min_max_scale,
    standardize_columns,
)
from tests.support import collect_column, create_df


@pytest.mark.parametrize("rows", [1, 2, 20_000, 20_001, 150_000, 150_001])
def test_medians_are_exact_for_edge_case_distributions(spark, rows):
    rng = np.random.default_rng(rows)
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=rows),
            "constant": 0.1,
            "two_halves": np.arange(rows) % 2,
            "mostly_zero": rng.random(rows) * (rng.random(rows) < 0.3),
            "far_outliers": np.where(
                np.arange(rows) % 1000 == 1, 1e30, rng.random(rows)
            ),
            "many_magnitudes": 10.0 ** rng.uniform(-20, 20, rows),
            "adjacent_doubles": 1 + rng.integers(0, 5, rows) * 2.0**-52,
            "with_gaps": np.where(
                np.arange(rows) % 3 == 1, np.nan, rng.integers(-50, 50, rows)
            ),
            "empty": np.nan,
        }
    )
    df = spark.createDataFrame(pdf).coalesce(4)
    assert (
        compute_exact_medians(df, compute_column_ranges(df, df.columns))
        == pdf.drop(columns="empty").median().to_dict()
    )


def test_median_per_key_handles_hot_key(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"key": ["hot"] * 6000 + list("aabbbc"), "x": rng.normal(size=6006).round(3)}
    )
    medians = median_per_key(spark.createDataFrame(pdf), "key", "x")
    assert dict(medians.collect()) == pytest.approx(
        pdf.groupby("key").x.median().to_dict()
    )


def test_median_imputation_and_min_max_scaling(spark):
    df = create_df(
        spark,
        "id int, x int, same double, none double",
        [(1, 1, 5, None), (2, None, 5, None), (3, 4, 5, None)],
    )
    ranges = compute_column_ranges(df, ["x", "same", "none"])
    imputed = fill_with_medians(df, ranges)
    assert collect_column(imputed, "x", order_by="id") == [1, 2.5, 4]
    scaled = imputed.orderBy("id").select(
        *(min_max_scale(name, column_range) for name, column_range in ranges.items())
    )
    assert [tuple(row) for row in scaled.collect()] == [
        (0, 0, None),
        (0.5, 0, None),
        (1, 0, None),
    ]


def test_z_scores_use_population_standard_deviation(spark):
    df = create_df(spark, "x double, same double", [(1, 0.1), (2, 0.1), (1, 0.1)])
    z_scores = np.array(df.select(*standardize_columns(df, df.columns)).collect())
    np.testing.assert_allclose(
        z_scores, [[-(0.5**0.5), 0], [2**0.5, 0], [-(0.5**0.5), 0]]
    )

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from headworks.learning import boosting, estimators, grouped
from headworks.learning.clustering import fit_best_k_means
from headworks.learning.importance import feature_contributions, shapley_values
from headworks.learning.oversampling import generate_smote_rows
from tests.support import collect_column, create_df


@pytest.fixture
def table() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    return pd.DataFrame(
        {
            "zone": ["a", "b"] * 300,
            "x": rng.normal(size=600),
            "z": rng.normal(1000, 200, 600),
        }
    )


def test_grouped_linear_regression_handles_constant_collinear_and_null_features(
    spark, table
):
    table["y"] = np.where(table.zone == "a", 1 + 2 * table.x, 0.01 * table.z - table.x)
    df = spark.createDataFrame(table.assign(constant=3.0, twin=table.x)).withColumn(
        "unknown", lit(None)
    )
    models = grouped.fit_linear_by_group(
        df, ["zone"], ["x", "z", "constant", "twin", "unknown"], "y"
    )
    scored_pdf = models.predict(df, "predicted").select("y", "predicted").toPandas()
    np.testing.assert_allclose(scored_pdf.predicted, scored_pdf.y, atol=1e-5)


def test_grouped_logistic_regression_matches_mllib(spark, table):
    odds = np.exp(np.where(table.zone == "a", 2, -1) * table.x + (table.z - 1000) / 400)
    table["y"] = (np.random.default_rng(1).random(600) < odds / (1 + odds)).astype(int)
    df = spark.createDataFrame(table.assign(w=1.0))
    scored_df = grouped.fit_logistic_by_group(
        df, ["zone"], ["x", "z"], "y", "w"
    ).probability(df, "ours")
    for zone in "ab":
        zone_df = scored_df.where(col("zone") == zone)
        result_df = estimators.fit_classifier(
            LogisticRegression(), zone_df, ["x", "z"], "y"
        ).probability(zone_df, "theirs")
        assert (
            result_df.agg(F.max(F.abs(col("ours") - col("theirs")))).first()[0] < 1e-3
        )


def test_separable_and_single_class_groups_get_valid_probabilities(spark):
    rows = [("split", float(x), int(x > 0), 1.0) for x in (-2, -1, 1, 2)] + [
        ("single", 1.0, 1, 1.0)
    ]
    df = create_df(spark, "zone string, x double, y int, w double", rows)
    for row in (
        grouped.fit_logistic_by_group(df, ["zone"], ["x"], "y", "w")
        .probability(df, "p")
        .collect()
    ):
        assert row.p == pytest.approx(row.y, abs=0.05)


def test_balancing_gives_minority_class_equal_weight(spark):
    df = create_df(spark, "x double, y int", [(0, 0)] * 9 + [(0, 1)])
    unweighted_df, balanced_df = (
        estimators.fit_classifier(
            DecisionTreeClassifier(), df, ["x"], "y", balanced=balanced
        ).probability(df, "p")
        for balanced in (False, True)
    )
    assert (unweighted_df.first().p, balanced_df.first().p) == (0.1, 0.5)


@pytest.mark.parametrize("learner", [DecisionTreeClassifier, LogisticRegression])
def test_unseen_class_has_zero_probability(spark, learner):
    df = create_df(spark, "x double, y int", [(1, 0), (None, 0)])
    assert collect_column(
        estimators.fit_classifier(learner(), df, ["x"], "y").probability(df, "p"), "p"
    ) == [0, 0]


def test_fit_classifier_raises_on_empty_training_data(spark):
    with pytest.raises(estimators.NoTrainingDataError):
        estimators.fit_classifier(
            LogisticRegression(),
            create_df(spark, "x double, y int", []),
            ["x"],
            "y",
            balanced=True,
        )


def test_robust_regressor_tolerates_label_outliers(spark, table):
    df = spark.createDataFrame(
        table.assign(y=np.where(table.index % 20 == 0, -40, 2 * table.x))
    )
    ols_model = estimators.fit_regressor(LinearRegression(), df, ["x"], "y").fitted
    robust_model = estimators.fit_robust_regressor(
        LinearRegression(), df, ["x"], "y", tolerance=1.0
    ).fitted
    assert abs(robust_model.intercept) < 0.2 < 1 < abs(ols_model.intercept)


def test_linear_model_contributions_match_shapley_values(spark, table):
    def predict(df, output_column):
        return df.withColumn(output_column, 3 * col("x") + col("z") / 1000)

    ranking = feature_contributions(
        spark.createDataFrame(table), predict, {"z": ["z"], "x": ["x"]}
    )
    expected = [
        (weight * (values - values.mean())).abs().mean()
        for weight, values in ((3, table.x), (0.001, table.z))
    ]
    assert collect_column(ranking, "feature", order_by="rank") == ["x", "z"]
    assert collect_column(
        ranking, "mean_abs_contribution", order_by="rank"
    ) == pytest.approx(expected)


def test_silhouette_score_selects_true_cluster_count(spark):
    centers = np.repeat([[0, 0], [0, 1000], [1, 0], [1, 1000]], 30, axis=0)
    points = centers + np.random.default_rng(0).normal(0, [0.02, 20], centers.shape)
    df = create_df(
        spark,
        "blob int, x double, y double",
        [(i // 30, *point) for i, point in enumerate(points)],
    )
    clustering = fit_best_k_means(df, ["x", "y"], [3, 4, 5])

    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    distance_sums = np.sort(
        np.linalg.norm(scaled[:, None] - scaled, axis=2).reshape(120, 4, 30).sum(axis=2)
    )
    expected = (1 - (distance_sums[:, 0] / 29) / (distance_sums[:, 1] / 30)).mean()
    assert clustering.silhouettes.orderBy(desc("silhouette")).first() == (
        4,
        pytest.approx(expected, abs=0.01),
    )
    assert sorted(
        collect_column(
            clustering.assigned.select("blob", "cluster_id").distinct(), "cluster_id"
        )
    ) == [0, 1, 2, 3]


def test_clustering_is_empty_with_too_few_distinct_points(spark):
    clustering = fit_best_k_means(
        create_df(spark, "x double", zip(list(range(6)) * 5)), ["x"], [3, 6]
    )
    assert clustering.assigned.isEmpty() and clustering.silhouettes.isEmpty()


def test_smote_oversamples_only_minority_classes_with_enough_rows(spark):
    labels = [0] * 7000 + [1] * 6 + [2] * 5
    df = create_df(
        spark,
        "id string, x double, label int",
        [(f"r{i}", i, label) for i, label in enumerate(labels)],
    )
    synthetic_pdf = generate_smote_rows(df, "id", ["x"], "label").toPandas()
    assert synthetic_pdf.label.value_counts().to_dict() == {1: 6994}
    assert synthetic_pdf.synthetic_id.is_unique
    assert set(synthetic_pdf.parent_id.value_counts()) == {1165, 1166}
    assert synthetic_pdf.x.between(7000, 7005).all()


def test_logistic_fit_converges_on_nearly_separable_data_and_warns_at_max_iterations(
    spark, table, caplog, monkeypatch
):
    table["y"] = (table.x + np.random.default_rng(1).logistic(0, 0.02, 600) > 0).astype(
        int
    )
    df = spark.createDataFrame(table.assign(w=1.0, zone="a"))
    intercept, slope = (
        grouped.fit_logistic_by_group(df, ["zone"], ["x"], "y", "w").table.first().model
    )
    residuals = table.y - 1 / (1 + np.exp(-intercept - slope * table.x))
    assert slope > 25 and abs(residuals @ table.x) < 1e-3 and not caplog.records

    monkeypatch.setattr(grouped, "MAX_NEWTON_STEPS", 2)
    grouped.fit_logistic_by_group(df, ["zone"], ["x"], "y", "w")
    estimators.fit_classifier(LogisticRegression(maxIter=2), df, ["x"], "y")
    assert caplog.text.count("short of its tolerance") == 2


def test_grouped_forests_fit_nonlinear_data_and_match_mllib_predictions(
    spark, table, monkeypatch
):
    mllib_models, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *args: mllib_models.append(model := original_fit(*args)) or model,
    )
    df = spark.createDataFrame(
        table.assign(y=np.where(table.zone == "a", abs(table.x), 10 - abs(table.x)))
    )
    scored_df = boosting.fit_forests_by_group(df, ["zone"], ["z", "x"], "y").predict(
        df, "ours"
    )
    for i, model in enumerate(mllib_models):
        scored_df = estimators.Model(model, ["z", "x"]).predict(scored_df, f"theirs{i}")
    scored_pdf = scored_df.toPandas()
    assert (scored_pdf.ours - scored_pdf.y).abs().mean() < 0.1
    assert (
        np.isclose(scored_pdf.ours, scored_pdf.theirs0)
        ^ np.isclose(scored_pdf.ours, scored_pdf.theirs1)
    ).all()


@pytest.mark.parametrize("log_odds", [False, True])
def test_large_table_boosting_matches_mllib_without_row_cache(
    spark, table, monkeypatch, log_odds
):
    rng = np.random.default_rng(2)
    pdf = table.assign(
        x=(3 * table.x).round(),
        z=table.z.round(-2),
        same=1.0,
        w=rng.uniform(0.5, 2, 600),
    )
    y = abs(pdf.x) * pdf.z / 1000 + rng.normal(size=600)
    df = spark.createDataFrame(
        pdf.assign(y=(y > 2).astype(float) if log_odds else y, x=pdf.x.replace(0, None))
    )
    features = ["same", "x", "z"]

    def fit_and_predict():
        forest = boosting.fit_forest(df, features, "y", col("w"), log_odds)
        prediction = boosting.predict_forest([forest], lit(0), list(map(col, features)))
        return collect_column(
            df.fillna(0).withColumn("output", prediction), "output", order_by="w"
        )

    expected = fit_and_predict()
    monkeypatch.setattr(boosting, "MAX_UNPACKED_ROWS", 100)
    monkeypatch.delattr(boosting, "fit_regressor")
    np.testing.assert_allclose(fit_and_predict(), expected, atol=1e-9)


def test_shapley_values_split_interaction_and_sum_to_prediction_minus_baseline(spark):
    def predict(df, output_column):
        return df.withColumn(output_column, expr("a * b + 10 * c"))

    df = create_df(
        spark, "id int, a double, b double, c double", [(1, 4, 6, 1), (2, 0, 0, -1)]
    )
    values = (
        shapley_values(df, predict, ["a", "b", "c"], "id")
        .orderBy("id")
        .drop("id")
        .collect()
    )
    np.testing.assert_allclose(values, [[9, 9, 10], [-3, -3, -10]])
    np.testing.assert_allclose(np.sum(values, axis=1), [34 - 6, -10 - 6])


def test_k_means_seeded_from_sample_converges_and_is_partition_invariant(spark, table):
    df = spark.createDataFrame(table.reset_index())
    first_fit, second_fit = (
        fit_best_k_means(df.repartition(n), ["x", "z"], [3, 4], seeding_points=200)
        for n in (3, 7)
    )
    cluster_ids = np.array(
        collect_column(first_fit.assigned, "cluster_id", order_by="index")
    )
    assert cluster_ids.tolist() == collect_column(
        second_fit.assigned, "cluster_id", order_by="index"
    )
    scaled = (table[["x", "z"]] - table[["x", "z"]].mean()) / table[["x", "z"]].std(
        ddof=0
    )
    centroid_offsets = (
        scaled.to_numpy()[:, None] - scaled.groupby(cluster_ids).mean().to_numpy()
    )
    assert (
        np.linalg.norm(centroid_offsets, axis=2).argmin(axis=1) == cluster_ids
    ).mean() >= 0.98

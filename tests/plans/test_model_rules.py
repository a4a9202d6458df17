"""Tests for model training, validation and publishing rules, using hand-built inputs."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.regression import GBTRegressor

from headworks.plans.models import (
    briefing,
    bursts,
    clusters,
    comparison,
    complaints,
    demand,
    drought,
    severity,
    water_use,
)
from headworks.sources.store import Store
from tests.support import (
    MEDIUM,
    SMALL,
    TINY,
    assert_same_rows,
    build_input,
    collect_column,
    create_df,
    make_disruption,
    compute_pairwise_auc,
    read_export,
    read_metrics,
    read_raw,
)


def make_weekly_estimates(
    ward_id: str, values, last_day=date(2024, 6, 1), **extra_fields
) -> list[dict]:
    days = [
        last_day - timedelta(weeks=weeks_ago)
        for weeks_ago in reversed(range(len(values)))
    ]
    return [
        {
            "demand_id": f"{ward_id}-{day}",
            "ward_id": ward_id,
            "city_id": "C1",
            "date": day,
            "year": day.year,
            "month": day.month,
            "estimated_demand_mld": value,
            **extra_fields,
        }
        for day, value in zip(days, values)
    ]


def test_forecast_failing_holdout_validation_is_not_published(spark, tmp_path, output):
    noisy_rows = make_weekly_estimates(
        "W1", np.random.default_rng(0).uniform(1, 10, 120)
    )
    with pytest.raises(demand.ForecastRejectedError, match="must be < 10"):
        demand.city_demand_forecast(
            spark, build_input(tmp_path, daily_demand=noisy_rows), output
        )
    assert Store(spark, output).read_table(demand.CITY_FORECAST) is None
    assert read_metrics(output, demand.CITY_FORECAST).value.mape_pct > 10


def test_holdout_year_does_not_leak_into_demand_training(spark, tmp_path):
    weekly_demand = np.random.default_rng(1).uniform(4, 5, 120)
    perturbed_demand = np.concatenate([weekly_demand[:-8], 3 * weekly_demand[-8:]])
    baseline_df, perturbed_df = (
        demand.demand_model_holdout(
            spark,
            build_input(
                tmp_path / name, daily_demand=make_weekly_estimates("W1", values)
            ),
        )
        for name, values in (("plain", weekly_demand), ("changed", perturbed_demand))
    )
    assert baseline_df.where("month(date) = 1").count() == 4
    assert_same_rows(
        baseline_df.where("month(date) = 1"), perturbed_df.where("month(date) = 1")
    )


def test_holdout_outages_do_not_leak_into_prediction_intervals(spark, tmp_path):
    def predict_intervals(holdout_complaints: int):
        features = {
            "population_affected": 900,
            "num_wards_affected": 1,
            "estimated_supply_loss_mld": 1.0,
            "cause": "Trip",
        }
        counts = [10 * i + i % 3 for i in range(16)] + [holdout_complaints] * 4
        outages = [
            make_disruption(
                f"X{i:02}", "W1", duration_hours=i, complaint_count=n, **features
            )
            for i, n in enumerate(counts)
        ]
        input_dir = build_input(
            tmp_path / str(holdout_complaints), supply_disruptions=outages
        )
        return complaints.complaint_volume_intervals(spark, input_dir).drop("actual")

    baseline_df = predict_intervals(1)
    assert collect_column(baseline_df, "disruption_id", order_by="disruption_id") == [
        "X16",
        "X17",
        "X18",
        "X19",
    ]
    assert_same_rows(baseline_df, predict_intervals(100_000))


def test_constant_demand_gives_flat_forecast_without_weather_data(spark, tmp_path):
    constant_rows = make_weekly_estimates("W1", [2.0] * 60) + make_weekly_estimates(
        "W2", [3.0, None], last_day=date(2019, 5, 1)
    )
    forecast_df = demand.city_demand_forecast(
        spark, build_input(tmp_path, daily_demand=constant_rows)
    )
    assert tuple(forecast_df.first()) == ("C1", 2, *[5.0] * 12)


@pytest.mark.parametrize(
    ("roll_mean", "second_week"), [(False, 13.2), (True, 1.1 * (11 * 12 + 13.2) / 12)]
)
def test_predictions_update_rolling_mean_only_when_enabled(
    spark, roll_mean, second_week
):
    scaled_mean_model = demand.DemandModel(0.0, (0, 0, 1.1, 0, 0, 0, 0))
    features_df = create_df(
        spark, ", ".join(f"{name} double" for name in demand.FEATURES), [(12, 12, 12)]
    )
    predictions = features_df.select(scaled_mean_model.forecast(roll_mean)).first()[0]
    assert predictions[:2] == pytest.approx([13.2, second_week])


def test_wide_equity_gap_triggers_alerts_only_with_sufficient_history(
    spark, tmp_path, output
):
    wards = [
        {"ward_id": "W1", "ward_type": "Residential"},
        {"ward_id": "W2", "ward_type": "Slum/Informal"},
    ]
    residential_rows = make_weekly_estimates("W1", [2.0] * 90, lpcd_used=400.0)
    slum_rows = make_weekly_estimates("W2", [1.0] * 90, lpcd_used=40.26)

    short_history_dir = build_input(
        tmp_path / "short", wards=wards, daily_demand=residential_rows + slum_rows[:49]
    )
    assert water_use.lpcd_equity_alerts(spark, short_history_dir, output).isEmpty()
    assert Store(spark, output).revisions("csv", "lpcd_equity_alerts").current() is None

    full_history_dir = build_input(
        tmp_path / "full", wards=wards, daily_demand=residential_rows + slum_rows
    )
    assert set(
        collect_column(
            water_use.lpcd_equity_alerts(spark, full_history_dir, output), "gap"
        )
    ) == {209.74}
    assert read_export(output, "lpcd_equity_alerts").values.tolist() == [
        [w, 40.3, 250, 209.7] for w in range(1, 13)
    ]

    water_use.lpcd_equity_alerts(spark, short_history_dir, output)
    assert read_export(output, "lpcd_equity_alerts").empty


@pytest.mark.parametrize(
    ("slum_shares", "names"),
    [
        (
            [0.1, 0.5, 0.2, 0.3],
            [
                "Well-Served",
                "Underserved",
                "Moderately Served 1",
                "Moderately Served 2",
            ],
        ),
        (
            [0.1, 0.2, 0.9, 0.9],
            ["Well-Served", "Underserved", "Slum-Heavy", "Moderately Served 2"],
        ),
        (
            [0.9, 0.8, 0.1, 0.1],
            [
                "Well-Served",
                "Underserved",
                "Moderately Served 1",
                "Moderately Served 2",
            ],
        ),
    ],
)
def test_cluster_names(spark, slum_shares, names):
    access_features = [(90, 90, 20), (10, 10, 2), (50, 60, 8), (60, 50, 8)]
    schema = "cluster_id int, has_slum_pocket double, " + ", ".join(
        f"{c} double" for c in clusters.ACCESS_FEATURES
    )
    profiles_df = create_df(
        spark,
        schema,
        [(i, share, *access_features[i]) for i, share in enumerate(slum_shares)],
    )
    assert (
        collect_column(
            clusters.label_clusters(profiles_df), "cluster_name", order_by="cluster_id"
        )
        == names
    )


def test_burst_risk_supports_gbt_classifier(spark):
    risks_pdf = bursts.pipe_burst_risk(
        spark, SMALL, estimator=GBTClassifier(maxIter=5, maxDepth=2, seed=1)
    ).toPandas()
    assert compute_pairwise_auc(risks_pdf.burst_label, risks_pdf.risk_score) >= 0.75


def test_complaint_intervals_support_gbt_regressor(spark, output):
    complaints.complaint_volume_intervals(
        spark, SMALL, output, estimator=GBTRegressor(maxIter=10, seed=1)
    )
    assert read_metrics(output, "complaint_volume_intervals").met.r2_log


def test_severity_classifier_supports_random_forest(spark, output):
    severity.deficit_severity_classifier(
        spark, TINY, output, estimator=RandomForestClassifier(seed=1)
    )
    assert (
        read_export(output, "deficit_severity_classifier_metrics").macro_f1[0] >= 0.85
    )


def test_briefing_includes_all_four_models(spark):
    briefings = collect_column(
        briefing.operations_briefing_run(spark, TINY), "briefing"
    )
    assert len(briefings) == 60
    assert not any("yet." in text for text in briefings)
    assert all(4 <= text.count(". ") + 1 <= 6 for text in briefings)


def test_briefing_tolerates_rejected_forecast_without_using_stale_one(
    spark, monkeypatch, output
):
    assert not demand.city_demand_forecast(spark, TINY, output).isEmpty()
    monkeypatch.setattr(demand, "MAX_MAPE_PCT", 0)
    briefings = collect_column(
        briefing.operations_briefing_run(spark, TINY, output), "briefing"
    )
    assert all(
        "There is no demand forecast." in text and "yet." not in text
        for text in briefings
    )


def test_complaint_models_fit_high_cardinality_cause_feature(spark, tmp_path, output):
    rng = np.random.default_rng(0)
    hourly_rates = np.exp(rng.uniform(0, 4, 100))
    features = {"population_affected": 900, "num_wards_affected": 1}
    outages = [
        make_disruption(
            f"X{i:04}",
            "W1",
            cause=f"cause {i % 100}",
            duration_hours=hours,
            estimated_supply_loss_mld=1.0,
            **features,
        )
        | {"complaint_count": round(hours * hourly_rates[i % 100])}
        for i, hours in enumerate(rng.integers(20, 30, 2000).tolist())
    ]
    input_dir = build_input(tmp_path, supply_disruptions=outages)
    complaints.complaint_volume_model(spark, input_dir, output)
    complaints.complaint_volume_intervals(spark, input_dir, output)
    assert read_metrics(output, "complaint_volume_model").value.r2 > 0.95
    assert read_metrics(output, "complaint_volume_intervals").value.r2_log > 0.95


@pytest.mark.parametrize("learner", ["linear", "trees"])
def test_seasonal_demand_spikes_are_predicted_at_full_magnitude(
    spark, tmp_path, output, learner
):
    factors = [2.0 if week % 5 == 4 else 1.0 for week in range(200)]
    weekly_rows = [
        row | {"seasonal_factor": row["estimated_demand_mld"]}
        for row in make_weekly_estimates("W1", factors)
    ]
    input_dir = build_input(tmp_path, daily_demand=weekly_rows)
    spikes_df = demand.demand_model_holdout(spark, input_dir, learner=learner).where(
        "actual_mld = 2"
    )
    assert collect_column(spikes_df, "predicted_mld") == pytest.approx(
        [2] * 5, rel=0.02
    )
    assert demand.city_demand_forecast(
        spark, input_dir, learner=learner
    ).first().week_1 == pytest.approx(2, rel=0.02)


def test_recursive_water_use_forecast_uses_previous_prediction(spark, tmp_path):
    demands = [*np.random.default_rng(0).uniform(1, 3, 146), 2, 2, 2, 2]
    weekly_rows = [
        row | {"lpcd_used": 100 + 20 * prev}
        for row, prev in zip(make_weekly_estimates("W1", demands), [2, *demands])
    ]
    input_dir = build_input(
        tmp_path,
        wards=[{"ward_id": "W1", "ward_type": "Mixed"}],
        daily_demand=weekly_rows,
    )
    forecast = collect_column(
        water_use.lpcd_forecast_by_ward_type(spark, input_dir),
        "lpcd_forecast",
        order_by="forecast_week",
    )
    assert forecast[0] == pytest.approx(140, abs=3) and forecast[1] > forecast[0] + 10


def test_holdout_year_does_not_leak_into_drought_threshold_selection(spark, tmp_path):
    rainfall_table = read_raw(TINY, "rainfall_data")
    rainfall_pdf = rainfall_table.to_pandas()
    rainfall_pdf.loc[
        rainfall_pdf.year == 2024, ["rainfall_mm", "departure_from_normal_pct"]
    ] *= -0.5
    perturbed_dir = build_input(
        tmp_path,
        TINY,
        rainfall_data=pa.Table.from_pandas(rainfall_pdf, rainfall_table.schema),
    )
    baseline_df, perturbed_df = (
        drought.drought_risk_forecast(spark, input_dir)
        for input_dir in (TINY, perturbed_dir)
    )
    assert_same_rows(
        baseline_df.select("city_id", "threshold"),
        perturbed_df.select("city_id", "threshold"),
    )
    assert max(collect_column(perturbed_df, "test_auc")) < min(
        collect_column(baseline_df, "test_auc")
    )


def test_ward_clusters_do_not_depend_on_partitioning(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    results = []
    for num_partitions in (3, 4, 7):
        configure("spark.sql.shuffle.partitions", num_partitions)
        results.append(clusters.ward_access_clusters(spark, MEDIUM))
    assert_same_rows(results[0], results[1])
    assert_same_rows(results[0], results[2])


def test_both_learners_meet_acceptance_criteria_for_all_tasks(spark, output):
    results_by_task = dict(
        iter(
            comparison.learner_comparison(spark, SMALL, output)
            .toPandas()
            .groupby("task")
        )
    )
    metrics_pdf = (
        read_export(output, "learner_comparison_metrics")
        .set_index(["task", "learner"])
        .sort_index()
    )
    for learner, prediction_col in comparison.PREDICTION_COLUMNS.items():
        task_pdf = results_by_task["demand"].query("actual > 0")
        mape = (task_pdf[prediction_col] / task_pdf.actual - 1).abs().mean(skipna=False)
        assert mape < 0.1 and metrics_pdf.mape_pct[
            "demand", learner
        ].item() == pytest.approx(100 * mape)
        task_pdf = results_by_task["water_use"]
        baseline_residuals = task_pdf.actual - task_pdf.groupby(
            "group_name"
        ).actual.transform("median")
        assert np.linalg.norm(
            task_pdf[prediction_col] - task_pdf.actual
        ) < 0.95 * np.linalg.norm(baseline_residuals)
        assert (
            compute_pairwise_auc(
                results_by_task["drought"].actual,
                results_by_task["drought"][prediction_col],
            )
            >= 0.85
        )
    assert all(
        (task_pdf.linear_prediction != task_pdf.tree_prediction).any()
        for task_pdf in results_by_task.values()
    )

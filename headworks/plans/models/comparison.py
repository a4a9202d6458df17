"""Model comparisons on held-out data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from headworks.learning.boosting import LEARNERS
from headworks.learning.estimators import LAST_TRAINING_YEAR
from headworks.learning.metrics import (
    CLASS_REPORT_SCHEMA,
    null_unless_positive,
    mape_pct,
    rmse,
    roc_auc,
)
from headworks.operators.aggregates import union_all
from headworks.operators.sampling import with_class_weights
from headworks.plans.models import (
    anomalies,
    bursts,
    demand,
    drought,
    tankers,
    water_use,
)
from headworks.plans.warehouse.dimensions import filter_wards_by_type
from headworks.session import run_concurrently, materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

PREDICTION_COLUMNS = dict(zip(LEARNERS, ("linear_prediction", "tree_prediction")))


def _to_comparison_schema(
    scored: DataFrame, task: str, id_col: str, group_expr: str, actual_col: str
) -> DataFrame:
    key_exprs = (
        f"'{task}' AS task",
        f"{id_col} AS record_id",
        f"{group_expr} AS group_name",
    )
    return scored.selectExpr(
        *key_exprs, f"double({actual_col}) AS actual", *PREDICTION_COLUMNS.values()
    )


def _demand(raw: RawTables, last_training_year: int) -> DataFrame:
    examples = demand.build_demand_examples(raw)
    scored = examples.where(col("year") == last_training_year + 1)
    for learner, prediction_col in PREDICTION_COLUMNS.items():
        scored = demand.fit_demand(
            examples.where(col("year") <= last_training_year), learner
        ).predict(scored, prediction_col)
    return _to_comparison_schema(scored, "demand", "demand_id", "'all'", demand.TARGET)


def _water_use(raw: RawTables, last_training_year: int) -> DataFrame:
    examples = materialize(
        water_use.use_examples(raw, filter_wards_by_type(raw["wards"]))
    )
    scored = water_use.build_test_examples(examples, last_training_year + 1)
    for learner, prediction_col in PREDICTION_COLUMNS.items():
        models = water_use.fit_by_ward_type(
            examples.where(col("year") <= last_training_year), learner
        )
        scored = water_use.predict_use(models, scored, prediction_col)
    return _to_comparison_schema(
        scored, "water_use", "demand_id", "ward_type", "actual_lpcd"
    )


def _drought(raw: RawTables, last_training_year: int) -> DataFrame:
    examples = drought.build_forecast_examples(raw, last_training_year)
    train_df = with_class_weights(
        examples.where(col("year") <= last_training_year), drought.LABEL, [drought.ZONE]
    )
    scored = examples.where(col("year") == last_training_year + 1)
    for learner, prediction_col in PREDICTION_COLUMNS.items():
        models = drought.fit_drought(
            train_df, [drought.ZONE], drought.FORECAST_FEATURES, learner
        )
        scored = models.probability(scored, prediction_col)
    return _to_comparison_schema(
        scored, "drought", "rain_id", drought.ZONE, drought.LABEL
    )


def _figures(compared: DataFrame, learner: str) -> DataFrame:
    prediction_col = PREDICTION_COLUMNS[learner]
    is_drought = col("task") == "drought"
    regression_metrics = (
        compared.where(~is_drought)
        .groupBy("task", "group_name")
        .agg(
            mape_pct(null_unless_positive("actual"), prediction_col).alias("mape_pct"),
            rmse("actual", prediction_col).alias("rmse"),
        )
    )
    auc_metrics = roc_auc(
        compared.where(is_drought), col("actual") == 1, prediction_col, by="group_name"
    )
    metrics = union_all(
        [
            regression_metrics,
            auc_metrics.selectExpr("'drought' AS task", "group_name", "auc"),
        ]
    )
    return metrics.select(lit(learner).alias("learner"), "*")


def learner_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Compare the linear learner with boosted trees on demand, water use and drought, for model selection.

    Both are trained on the same years and score every row of the following year. Metrics are exported per group.
    """
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    predictions = run_concurrently(
        spark,
        *(
            partial(task, raw, last_training_year)
            for task in (_demand, _water_use, _drought)
        ),
    )
    compared = store.write_table("learner_comparison", union_all(predictions))
    metrics = union_all(
        run_concurrently(
            spark, *(partial(_figures, compared, learner) for learner in LEARNERS)
        )
    )
    store.write_csv(
        "learner_comparison_metrics",
        metrics,
        order_by=["task", "group_name", "learner"],
    )
    return compared


def classifier_class_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report per-class precision, recall and F1 for the burst, anomaly and tanker models.

    The three jobs run unmodified, so the metrics describe the published models on their own test sets.
    """
    store = Store(spark, output_dir)
    jobs = (
        bursts.pipe_burst_risk,
        anomalies.supply_anomaly_detection,
        tankers.tanker_schedule,
    )
    run_concurrently(
        spark, *(partial(job, spark, input_dir, store.root.path) for job in jobs)
    )
    reports = {
        job.__name__: store.read_csv(f"{job.__name__}_classes", CLASS_REPORT_SCHEMA)
        for job in jobs
    }
    named_reports = (
        report.select(lit(name).alias("model_name"), "*")
        for name, report in reports.items()
    )
    return store.publish(
        "classifier_class_reports",
        union_all(named_reports),
        order_by=["model_name", "class_value"],
    )

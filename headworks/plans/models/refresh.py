"""Pipeline that trains, evaluates and publishes all nine models from the persisted prepared tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from headworks.learning.boosting import LINEAR
from headworks.learning.estimators import LAST_TRAINING_YEAR
from headworks.operators.aggregates import union_all
from headworks.plans.models import (
    anomalies,
    bursts,
    clusters,
    complaints,
    demand,
    drought,
    severity,
    tankers,
    water_use,
)
from headworks.plans.warehouse.preprocess import prepare_tables
from headworks.session import run_concurrently, releasing_scratch
from headworks.sources.raw import RawTables
from headworks.sources.schemas import PREPARED_TABLES
from headworks.sources.store import Store


@dataclass(frozen=True)
class _ModelJob:
    """A model job and the SQL aggregate expression that extracts its primary score from its exported metrics."""

    job: Callable[..., DataFrame]
    score: str


def _metric_sql(name: str) -> str:
    return f"max(double(value)) FILTER (WHERE metric = '{name}')"


_MODELS = (
    _ModelJob(demand.city_demand_forecast, _metric_sql("mape_pct")),
    _ModelJob(
        water_use.lpcd_forecast_by_ward_type,
        "try_divide(sum(double(mape_pct) * n_tested), sum(n_tested))",
    ),
    _ModelJob(bursts.pipe_burst_risk, _metric_sql("auc")),
    _ModelJob(drought.drought_risk_forecast, "min(double(test_auc))"),
    _ModelJob(anomalies.supply_anomaly_detection, _metric_sql("precision_score")),
    _ModelJob(tankers.tanker_schedule, _metric_sql("precision_score")),
    _ModelJob(severity.deficit_severity_classifier, "max(double(macro_f1))"),
    _ModelJob(complaints.complaint_volume_intervals, _metric_sql("r2_log")),
    _ModelJob(clusters.ward_access_clusters, "max(double(silhouette))"),
)
MODELS = {model.job.__name__: model for model in _MODELS}


def _fit_once(
    run: Store, prepared_dir: str, name: str, options: Mapping[str, object]
) -> None:
    """Run a model job and write its score, skipping it if an earlier attempt of this run already completed it."""
    if run.is_finished(f"{name}_score"):
        return
    model = MODELS[name]
    job_kwargs = {
        key: value
        for key, value in options.items()
        if key in inspect.signature(model.job).parameters
    }
    with releasing_scratch():
        row_count = model.job(
            run.spark, prepared_dir, run.root.path, **job_kwargs
        ).count()
    summary_cols = lit(name).alias("output_name"), lit(row_count).cast("bigint").alias(
        "row_count"
    )
    metrics = run.read_csv(f"{name}_metrics")
    run.write_table(
        f"{name}_score", metrics.select(*summary_cols, expr(model.score).alias("score"))
    )


def models_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    models: Sequence[str] = tuple(MODELS),
    last_training_year: int = LAST_TRAINING_YEAR,
    learner: str = LINEAR,
) -> DataFrame:
    """Fit and publish the nine models from the prepared tables, returning each output's row count and holdout score.

    Prepared tables are stored in ``prepared_dir`` (default: the output directory) and are built only if they are
    missing or their input has changed. ``input_dir`` may also point to prepared tables. A model failure, such as a
    rejected demand forecast, fails the run without stopping the other models. A rerun fits only the unfinished ones.
    """
    source, store = RawTables(spark, input_dir), Store(spark, output_dir)
    source.require(*PREPARED_TABLES)
    if source.prepared("daily_demand") is None:
        warehouse = Store(spark, prepared_dir or store.root.path)
        prepare_tables(
            source, warehouse, *(table.name for table in PREPARED_TABLES.values())
        )
        source = RawTables(spark, warehouse.root.path)
        source.require(*PREPARED_TABLES)

    options = {"last_training_year": last_training_year, "learner": learner}
    with store.resumable_run(
        "models",
        f"{source.fingerprint(*PREPARED_TABLES)}-{last_training_year}-{learner}",
    ) as run:
        try:
            run_concurrently(
                spark,
                *(
                    partial(_fit_once, run, source.folder.path, name, options)
                    for name in models
                ),
            )
        finally:
            score_dfs = [
                run.read_table(f"{name}_score")
                for name in models
                if run.is_finished(f"{name}_score")
            ]
            scores = (
                store.publish(
                    "model_scores", union_all(score_dfs), order_by=["output_name"]
                )
                if score_dfs
                else None
            )
    return scores

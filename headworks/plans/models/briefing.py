"""Per-city operations briefings built from the stored outputs of four models. No external service is called."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    when,
)

from headworks.functions.numeric import as_column
from headworks.learning.estimators import LAST_TRAINING_YEAR
from headworks.operators.joins import join_dimension
from headworks.plans.models.anomalies import ANOMALY_SCORES, supply_anomaly_detection
from headworks.plans.models.bursts import BURST_RISK, pipe_burst_risk
from headworks.plans.models.demand import (
    CITY_FORECAST,
    ForecastRejectedError,
    city_demand_forecast,
    get_last_rejection_reason,
)
from headworks.plans.models.tankers import TANKER_SCHEDULE, tanker_schedule
from headworks.session import run_concurrently, releasing_scratch
from headworks.sources.raw import RawTables, empty_table
from headworks.sources.store import Store

log = logging.getLogger(__name__)

RISK_LABELS = ("Critical", "High", "Medium", "Low")


@dataclass(frozen=True)
class _ModelOutput:
    """A model's output table, its read schema, and the SQL aggregates used in the briefing."""

    table: str
    schema: str
    counts: dict[str, str]
    measures: dict[str, str]


_MODEL_OUTPUTS = (
    _ModelOutput(
        ANOMALY_SCORES,
        "city_id string, supply_efficiency_pct double, predicted_anomaly int",
        counts={"n_anomalies": "count_if(predicted_anomaly = 1)"},
        measures={
            "min_efficiency": "min(supply_efficiency_pct) FILTER (WHERE predicted_anomaly = 1)"
        },
    ),
    _ModelOutput(
        BURST_RISK,
        "city_id string, risk_label string",
        counts={
            f"n_{label.lower()}": f"count_if(risk_label = '{label}')"
            for label in RISK_LABELS
        },
        measures={},
    ),
    _ModelOutput(
        TANKER_SCHEDULE,
        "city_id string, tanker_needed int, recommended_tankers bigint",
        counts={
            "n_tanker_wards": "count_if(tanker_needed = 1)",
            "n_tankers": "sum(if(tanker_needed = 1, recommended_tankers, 0))",
        },
        measures={},
    ),
    _ModelOutput(
        CITY_FORECAST,
        "city_id string, week_1 double, week_12 double",
        counts={},
        measures={"week_1": "max(week_1)", "week_12": "max(week_12)"},
    ),
)


def compute_briefing_metrics(store: Store, cities: DataFrame) -> DataFrame:
    """Aggregate model outputs by city. A count is 0 if the model found nothing there, and null if it has not run.

    If the latest demand forecast was rejected, the stored forecast is stale and is excluded.
    """
    metrics = cities.select("city_id", "city_name")
    for output in _MODEL_OUTPUTS:
        output_df = store.read_table(output.table, output.schema)
        defaults = dict.fromkeys(output.counts, 0)
        if output_df is None or (
            output.table == CITY_FORECAST and get_last_rejection_reason(store)
        ):
            output_df = empty_table(store.spark, output.schema)
            defaults = {}
        aggregates = output.counts | output.measures
        by_city = output_df.groupBy("city_id").agg(
            *(expr(sql).alias(name) for name, sql in aggregates.items())
        )
        metrics = join_dimension(
            metrics, by_city, "city_id", *aggregates, defaults=defaults
        )
    return metrics


def _format_sentence(template: str, *values: Column | str) -> Column:
    """Format ``template`` with ``values``, or return null if the first value is null."""
    return when(as_column(values[0]).isNotNull(), format_string(template, *values))


def _format_count(count_col: str, noun: str) -> Column:
    """Format a count with a singular or plural noun, such as "1 ward" or "1,200 wards"."""
    return _format_sentence(
        f"%,d {noun}%s", count_col, when(col(count_col) == 1, "").otherwise("s")
    )


def format_fact_sheet() -> Column:
    """Format a city's non-null metrics as lines of text, as input for a human author or a text generator."""
    risk_cols = [f"n_{label.lower()}" for label in RISK_LABELS]
    return concat_ws(
        "\n",
        _format_sentence("%s (%s)", "city_name", "city_id"),
        _format_sentence("- anomalous readings: %d", "n_anomalies"),
        _format_sentence("- worst efficiency among them: %.1f%%", "min_efficiency"),
        _format_sentence(
            "- wards by burst risk: %d critical, %d high, %d medium, %d low", *risk_cols
        ),
        _format_sentence(
            "- tankers next week: %s for %s",
            _format_count("n_tankers", "load"),
            _format_count("n_tanker_wards", "ward"),
        ),
        _format_sentence(
            "- expected demand: %.2f mld next week, %.2f mld in twelve weeks",
            "week_1",
            "week_12",
        ),
    )


@dataclass(frozen=True)
class _Topic:
    """Briefing text for one model: ``action`` if the ``work`` count is positive, or ``all_clear`` if it is 0."""

    name: str
    work: Column
    action: Column
    all_clear: str

    def call_to_action(self) -> Column:
        return when(self.work > 0, self.action)

    def remark(self) -> Column:
        return when(self.work.isNull(), f"There is no {self.name} yet.").when(
            self.work == 0, self.all_clear
        )


def _build_topics() -> list[_Topic]:
    """Return the topics in order of urgency: water shortages, pipe burst risk, then past supply anomalies."""
    loads = _format_count("n_tankers", "tanker load")
    tanker_wards = _format_count("n_tanker_wards", "ward")
    critical_wards = _format_count("n_critical", "ward")
    anomalies = _format_count("n_anomalies", "anomalous reading")
    return [
        _Topic(
            "tanker schedule",
            work=col("n_tanker_wards"),
            action=_format_sentence("Send %s to %s next week.", loads, tanker_wards),
            all_clear="No ward needs tankers next week.",
        ),
        _Topic(
            "burst risk assessment",
            work=col("n_critical") + col("n_high"),
            action=_format_sentence(
                "Inspect the pipes of %s at critical and %,d at high burst risk.",
                critical_wards,
                "n_high",
            ),
            all_clear="No ward is at critical or high risk of a pipe burst.",
        ),
        _Topic(
            "anomaly check",
            work=col("n_anomalies"),
            action=_format_sentence(
                "Look into %s, with efficiency as low as %.1f%%.",
                anomalies,
                "min_efficiency",
            ),
            all_clear="No supply reading was anomalous.",
        ),
    ]


def format_briefing() -> Column:
    """Format a five-sentence briefing: one sentence per model, action items first, followed by a disclaimer."""
    topics = _build_topics()
    forecast_text = _format_sentence(
        "Plan for %,.2f million litres a day next week and %,.2f in twelve weeks.",
        "week_1",
        "week_12",
    )
    return concat_ws(
        " ",
        *(topic.call_to_action() for topic in topics),
        coalesce(forecast_text, lit("There is no demand forecast.")),
        *(topic.remark() for topic in topics),
        _format_sentence(
            "These figures for %s are model estimates, so confirm them on the ground.",
            "city_name",
        ),
    )


def publish_fact_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-city metrics from the model outputs in ``output_dir`` and export them as text."""
    store = Store(spark, output_dir)
    metrics = compute_briefing_metrics(store, RawTables(spark, input_dir)["cities"])
    metrics = store.write_table("city_briefing_facts", metrics)
    store.write_csv(
        "city_briefing_facts",
        metrics.select("city_id", format_fact_sheet().alias("facts")),
    )
    return metrics


def publish_briefings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a short briefing per city from the model outputs in ``output_dir``, most urgent action first."""
    store = Store(spark, output_dir)
    metrics = compute_briefing_metrics(store, RawTables(spark, input_dir)["cities"])
    briefings = metrics.select(
        "city_id", "city_name", format_briefing().alias("briefing")
    )
    return store.publish("city_briefing_text", briefings)


def _forecast_if_accurate(
    spark: SparkSession, input_dir: str, output_dir: str, last_training_year: int
) -> None:
    try:
        city_demand_forecast(spark, input_dir, output_dir, last_training_year)
    except ForecastRejectedError as exc:
        log.warning("The briefing goes out without a demand forecast: %s", exc)


def operations_briefing_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Run the anomaly, burst, tanker and demand models concurrently, then publish a briefing for each city.

    A demand forecast that fails its accuracy check does not block the other, more urgent results.
    """
    shared_dir = Store(spark, output_dir).root.path
    forecast_job = partial(_forecast_if_accurate, last_training_year=last_training_year)
    jobs = (supply_anomaly_detection, pipe_burst_risk, tanker_schedule, forecast_job)
    run_concurrently(
        spark,
        *(
            partial(releasing_scratch()(job), spark, input_dir, shared_dir)
            for job in jobs
        ),
    )
    return publish_briefings(spark, input_dir, shared_dir)

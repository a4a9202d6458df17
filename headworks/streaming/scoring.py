"""Streaming inference of tanker need from supply readings, using a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headworks.functions.numeric import flag
from headworks.functions.water import TANKER_PROBABILITY
from headworks.learning.estimators import LAST_TRAINING_YEAR, Model, fit_classifier
from headworks.operators.joins import join_dimension
from headworks.plans.models.tankers import LABEL, SERVICE_FEATURES, tanker_learner
from headworks.plans.warehouse.cleaning import supply_readings
from headworks.session import materialize
from headworks.sources.revisions import mark_complete
from headworks.streaming.feed import Feed
from headworks.streaming.supply import READINGS_TABLE

FEATURES = (*SERVICE_FEATURES, "has_slum_pocket")


def _with_slum_pocket(job: Feed, readings: DataFrame) -> DataFrame:
    """Add ``has_slum_pocket`` for wards where it is true. Other rows get null, which the model treats as false."""
    slum_wards = job.raw["wards"].where("has_slum_pocket")
    hot_wards = job.hot_keys(READINGS_TABLE, "ward_id")
    return join_dimension(
        readings,
        slum_wards,
        "ward_id",
        "has_slum_pocket",
        hot=hot_wards,
        row_id="supply_id",
    )


def _load_or_train_model(job: Feed, training_readings: DataFrame) -> Model:
    """Load the job's model, training and saving it first if none exists."""
    model_revisions = job.store.revisions("models", job.name)
    if model_revisions.current() is None:
        labelled_df = supply_readings(
            training_readings, "ward_id", *SERVICE_FEATURES, LABEL
        ).dropna()
        train_df = materialize(
            _with_slum_pocket(job, labelled_df).select(*FEATURES, LABEL)
        )
        revision = model_revisions.next()
        fit_classifier(tanker_learner(), train_df, FEATURES, LABEL).save(revision.path)
        mark_complete(revision)
    return Model.load(model_revisions.current().path, FEATURES)


def stream_tanker_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Score tanker need exactly once for each new reading dated after the training period.

    The model is trained on the first run and then reused, so identical readings always get identical scores.
    """
    job = Feed(spark, "tanker_scoring", input_dir, output_dir)
    in_training_period = col("date") <= f"{last_training_year}-12-31"
    model = _load_or_train_model(job, job.raw[READINGS_TABLE].where(in_training_period))

    keys = ("supply_id", "ward_id", "city_id", "date")
    non_null_df = (
        job.arrivals(READINGS_TABLE)
        .where(~in_training_period)
        .select(*keys, *SERVICE_FEATURES)
        .dropna()
    )
    readings = _with_slum_pocket(job, job.first_deliveries(non_null_df, READINGS_TABLE))
    is_flagged = flag(col("tanker_probability") >= TANKER_PROBABILITY).alias(
        "model_flag"
    )
    scores = model.probability(readings, "tanker_probability").select(
        *keys, "tanker_probability", is_flagged
    )
    return job.append(scores)

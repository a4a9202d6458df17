"""Streaming join of supply readings with demand estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headworks.functions.water import deficit_ratio
from headworks.operators.aggregates import union_all
from headworks.operators.joins import broadcast_if_small, salted_join
from headworks.operators.skew import find_hot_keys
from headworks.session import materialize, releasing_scratch
from headworks.sources.store import Store
from headworks.streaming.feed import Feed

ESTIMATES = "estimates"
MATCHES = "matches"
WAITING = "waiting_readings"

_ESTIMATE_FIELDS = ("ward_id", "city_id", "date", "estimated_demand_mld")
_READING_FIELDS = ("actual_supply_mld", "supply_deficit_mld")


def _select_match_columns(joined_df: DataFrame) -> DataFrame:
    ratio = deficit_ratio("estimated_demand_mld").alias("deficit_ratio")
    return joined_df.select(
        "supply_id", "demand_id", *_ESTIMATE_FIELDS, *_READING_FIELDS, ratio
    )


@releasing_scratch()
def _match_batch(batch: DataFrame, store: Store) -> None:
    """Store the new estimates, match the new and the waiting readings, and keep those that still have no partner.

    ``store`` skips what it has already written for this batch, so a batch that comes again after a stop is harmless.
    """
    if store.is_finished(WAITING):
        return
    batch_df = materialize(batch)
    new_estimates = batch_df.where("supply_id IS NULL").select(
        "demand_id", *_ESTIMATE_FIELDS
    )
    store.append(ESTIMATES, new_estimates)
    readings = batch_df.where("supply_id IS NOT NULL").select(
        "supply_id", "demand_id", *_READING_FIELDS
    )
    if (pending_readings := store.read_table(WAITING)) is not None:
        readings = readings.union(pending_readings)

    # Broadcast the readings when they are small enough, so the estimate history is scanned but not shuffled.
    estimates = store.read_appends(ESTIMATES, new_estimates.schema)
    hot_keys = find_hot_keys(readings, "demand_id")
    joined_df = salted_join(
        readings if hot_keys else broadcast_if_small(readings),
        estimates,
        hot_keys,
        "supply_id",
        "inner",
    )
    matched_df = store.append(MATCHES, _select_match_columns(joined_df))
    store.write_table(WAITING, readings.join(matched_df, "supply_id", "left_anti"))


def stream_demand_supply_match(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each reading to its demand estimate, regardless of arrival order, and compute the deficit ratio.

    Unmatched readings are buffered in a small table with no expiry and removed once they are matched.
    """
    job = Feed(spark, "demand_supply_match", input_dir, output_dir)
    estimates = job.arrivals("daily_demand").select("demand_id", *_ESTIMATE_FIELDS)
    readings = job.arrivals("supply_records").select(
        "supply_id", "demand_id", *_READING_FIELDS
    )
    readings = job.first_deliveries(
        readings.where("demand_id IS NOT NULL"), "supply_records"
    )
    stream_df = union_all([readings, job.first_deliveries(estimates, "daily_demand")])
    job.for_each_batch(
        stream_df, lambda batch, batch_id: _match_batch(batch, job.own_store(batch_id))
    )
    return job.own_store().read_appends(
        MATCHES, _select_match_columns(stream_df).schema
    )

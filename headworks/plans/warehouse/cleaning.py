"""Cleaned projections of the three large raw tables, for jobs that need no lag or rolling features.

Deliveries contain duplicates, and rows that share an id are identical. These views deduplicate them and cap
implausible readings. Deduplication requires a shuffle, so callers list the columns they need and only those are
shuffled. Rows from a prepared directory are already deduplicated and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence, size

from headworks.functions.encoding import flags_to_int
from headworks.functions.water import READING_CAPS, affected_ward_items, cap_reading
from headworks.operators.joins import salted_join
from headworks.operators.skew import deduplicate_colocated, find_hot_keys
from headworks.sources.raw import DEDUPLICATED_METADATA

WARD_ROWS = "ward_rows"


def clean_values(df: DataFrame) -> DataFrame:
    """Cap the readings that have a plausible maximum, and cast flags to 0/1."""
    return flags_to_int(df).withColumns(
        {name: cap_reading(name) for name in READING_CAPS if name in df.columns}
    )


def _clean_and_deduplicate(
    df: DataFrame, by_ward: bool, ward_details: DataFrame | None
) -> DataFrame:
    if ward_details is None and df.schema[0].metadata == DEDUPLICATED_METADATA:
        return clean_values(df)
    if not by_ward and ward_details is None:
        return clean_values(df.distinct())
    hot_keys = find_hot_keys(df, "ward_id")
    cleaned = clean_values(deduplicate_colocated(df, hot_keys))
    return (
        cleaned
        if ward_details is None
        else salted_join(cleaned, ward_details, hot_keys, df.columns[0], "left")
    )


def supply_readings(
    supply_records: DataFrame,
    *columns: str,
    by_ward: bool = False,
    ward_details: DataFrame | None = None,
) -> DataFrame:
    """Return ``supply_id`` and ``columns`` for each distinct reading.

    ``by_ward`` leaves the rows partitioned by ward, which avoids a shuffle in a downstream aggregation by ward.
    ``ward_details`` is a lookup table with one row per ward, joined as part of the same shuffle.
    """
    return _clean_and_deduplicate(
        supply_records.select("supply_id", *columns), by_ward, ward_details
    )


def demand_estimates(
    daily_demand: DataFrame,
    *columns: str,
    by_ward: bool = False,
    ward_details: DataFrame | None = None,
) -> DataFrame:
    """Return ``demand_id`` and ``columns`` for each distinct estimate; see :func:`supply_readings`."""
    return _clean_and_deduplicate(
        daily_demand.select("demand_id", *columns), by_ward, ward_details
    )


def outage_events(
    supply_disruptions: DataFrame, *columns: str, per_ward: bool = True
) -> DataFrame:
    """Return ``disruption_id``, ``columns`` and the ``ward_rows`` weight for each distinct outage.

    Outage reports count an event once per listed ward, matching the disruption fact. The weight gives the same
    results without exploding or shuffling the ward lists. With ``per_ward=False`` the weight is 1, so reports
    count each event once.
    """
    weight = size(affected_ward_items()) if per_ward else lit(1)
    events = supply_disruptions.select(
        "disruption_id", *columns, weight.cast("bigint").alias(WARD_ROWS)
    )
    return flags_to_int(events.distinct())


def repeat_per_ward(events: DataFrame) -> DataFrame:
    """Repeat each event ``ward_rows`` times, for statistics that do not support weights."""
    repeats = explode(sequence(lit(1), WARD_ROWS))
    return events.withColumn(WARD_ROWS, repeats).drop(WARD_ROWS)

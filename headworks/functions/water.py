"""Category values and business rules shared by batch jobs, models and streaming jobs.

Units: mld is million litres per day, lpcd is litres per capita per day, and nrw is non-revenue water (lost or
unbilled) as a percentage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, coalesce, col, lit, split

from headworks.functions.encoding import first_match, ordinal_code, ordinal_label
from headworks.functions.numeric import clip, safe_ratio, round_to_bigint

# Ordinal-encoded categories: each value's code is its zero-based index.
WARD_TYPES = ("Residential", "Commercial", "Industrial", "Mixed", "Slum/Informal")
PIPE_CONDITIONS = ("Poor", "Fair", "Good")
DEFICIT_LABELS = ("No Deficit", "Low", "Medium", "High")
OUTAGE_SEVERITIES = ("Low", "Medium", "High", "Critical")

# Nominal (unordered) categories.
PIPE_MATERIALS = ("AC", "CI", "DI", "GI", "HDPE", "MS", "PVC")
CLIMATE_ZONES = ("Coastal", "Delta", "Desert", "Highland", "Steppe")
GEOGRAPHIC_ZONES = ("Central", "East", "North", "South", "West")

RESIDENTIAL = "Residential"
SLUM = "Slum/Informal"

# Readings above these limits are implausible and are capped.
READING_CAPS = {"nrw_pct": 55.0, "lpcd_used": 250.0}

ANOMALY_EFFICIENCY_PCT = 50
CHRONIC_EFFICIENCY_PCT = 60
LOW_SUPPLY_HOURS = 4
MEDIUM_DEFICIT_MLD = 0.5
HIGH_DEFICIT_MLD = 2.0
OLD_PIPE_YEARS = 40
EQUITY_GAP_LPCD = 80

TANKER_KL = 10
TANKER_DEFICIT_MLD = 1.5
TANKER_DEFICIT_RATIO = 0.4
TANKER_PROBABILITY = 0.35

# Epsilon added to demand to avoid division by zero.
DEMAND_PADDING = 0.000001


def cap_reading(name: str) -> Column:
    """Cap the reading in column ``name`` at its plausible maximum."""
    return clip(name, upper=READING_CAPS[name])


def ward_type_code() -> Column:
    return ordinal_code("ward_type", WARD_TYPES)


def pipe_condition_code() -> Column:
    return ordinal_code("pipeline_condition", PIPE_CONDITIONS)


def has_deficit() -> Column:
    return col("supply_deficit_mld") > 0


def is_anomaly() -> Column:
    """Check whether a ward's supply met less than half of its demand."""
    return col("supply_efficiency_pct") < ANOMALY_EFFICIENCY_PCT


def is_chronic_deficit() -> Column:
    return col("supply_efficiency_pct") < CHRONIC_EFFICIENCY_PCT


def has_low_hours() -> Column:
    return col("hours_of_supply") < LOW_SUPPLY_HOURS


def deficit_severity() -> Column:
    """Return the deficit severity code, from 0 (none) to 3 (high), or null if the deficit is null."""
    deficit = col("supply_deficit_mld")
    return first_match(
        [
            (deficit == 0, 0),
            (deficit < MEDIUM_DEFICIT_MLD, 1),
            (deficit < HIGH_DEFICIT_MLD, 2),
            (deficit >= HIGH_DEFICIT_MLD, 3),
        ]
    )


def deficit_severity_label() -> Column:
    return ordinal_label(deficit_severity(), DEFICIT_LABELS)


def deficit_ratio(demand: Column | str) -> Column:
    """Return the unmet fraction of demand, clipped to [0, 1]."""
    return clip(safe_ratio("supply_deficit_mld", demand, DEMAND_PADDING), 0.0, 1.0)


def meets_tanker_rule(demand: Column | str, has_slum_pocket: Column) -> Column:
    """Check whether a reading qualifies for tanker dispatch based on business rules alone.

    The rule matches a large deficit with low supply hours, a supply anomaly in a ward with a slum pocket, or
    a chronic deficit with a high deficit ratio.
    """
    return (
        ((col("supply_deficit_mld") > TANKER_DEFICIT_MLD) & has_low_hours())
        | (is_anomaly() & has_slum_pocket)
        | (is_chronic_deficit() & (deficit_ratio(demand) > TANKER_DEFICIT_RATIO))
    )


def recommended_tankers() -> Column:
    """Convert the daily deficit to the nearest whole number of tanker loads."""
    return round_to_bigint(
        clip(col("supply_deficit_mld") * 1000 / TANKER_KL, lower=0.0)
    )


def has_old_pipes() -> Column:
    return col("pipe_age_years") > OLD_PIPE_YEARS


def has_poor_pipes() -> Column:
    return col("pipeline_condition") == "Poor"


def affected_ward_items() -> Column:
    """Split an outage's ``|``-delimited ward list into distinct raw items. A null list yields one empty string."""
    return array_distinct(split(coalesce("affected_wards", lit("")), r"\|"))

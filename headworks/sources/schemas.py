"""Schemas and keys of the source tables delivered by water utilities."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    source: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns that are missing from ``source``."""
    available = set(actual_columns)
    missing = [column for column in required_columns if column not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class TableSchema:
    """A table's schema as Spark DDL, with its primary key and foreign keys."""

    ddl: str
    primary_key: tuple[str, ...]
    foreign_keys: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


# The parent table referenced by each foreign key. The column has the same name in both tables.
PARENT_TABLES = {
    "city_id": "cities",
    "ward_id": "wards",
    "demand_id": "daily_demand",
    "source_id": "water_sources",
}

RAW_TABLES = {
    "cities": TableSchema(
        """city_id string, city_name string, state string, zone string, census_2011_population bigint,
        area_km2 int, num_wards int, annual_rainfall_mm int, climate_zone string, actual_lpcd int,
        nrw_pct int, daily_supply_mld int, daily_demand_mld int, supply_deficit_mld int,
        avg_hours_supply_per_day int, metering_pct int, population_density_per_km2 double,
        water_board string""",
        primary_key=("city_id",),
    ),
    "wards": TableSchema(
        """ward_id string, city_id string, ward_number int, ward_name string, ward_type string,
        population_2019 int, area_km2 double, num_households int, piped_connection_coverage_pct double,
        metered_connections_pct double, has_slum_pocket boolean""",
        primary_key=("ward_id",),
        foreign_keys=("city_id",),
    ),
    "water_sources": TableSchema(
        """source_id string, city_id string, source_name string, source_type string,
        installed_capacity_mld double, current_capacity_mld double, distance_from_city_km double,
        year_commissioned int, last_upgraded_year int, is_active boolean, treatment_plant_present boolean""",
        primary_key=("source_id",),
        foreign_keys=("city_id",),
    ),
    "infrastructure": TableSchema(
        """infra_id string, ward_id string, city_id string, pipeline_length_km double,
        pipeline_material string, pipe_age_years int, pipeline_condition string, num_pumping_stations int,
        storage_tank_capacity_kl int, num_service_reservoirs int, last_major_repair_year int,
        estimated_leakage_pct double, num_valves int, electrification_pct double,
        has_scada_monitoring boolean""",
        primary_key=("infra_id",),
        foreign_keys=("city_id", "ward_id"),
    ),
    "rainfall_data": TableSchema(
        """rain_id string, city_id string, year int, month int, month_name string, rainfall_mm double,
        rainy_days int, departure_from_normal_pct double, is_drought_year boolean, is_flood_year boolean,
        source string""",
        primary_key=("rain_id",),
        foreign_keys=("city_id",),
    ),
    "population_growth": TableSchema(
        """city_id string, year int, population bigint, annual_growth_rate_pct double,
        est_daily_water_demand_mld double, projected boolean, data_source string""",
        primary_key=("city_id", "year"),
        foreign_keys=("city_id",),
    ),
    "water_tariff": TableSchema(
        """tariff_id string, city_id string, slab_number int, consumption_lower_kl int,
        consumption_upper_kl int, rate_per_kl_inr double, fixed_monthly_charge_inr int,
        connection_charge_inr int, effective_from_year int, category string, water_board string""",
        primary_key=("tariff_id",),
        foreign_keys=("city_id",),
    ),
    "daily_demand": TableSchema(
        """demand_id string, ward_id string, city_id string, date date, year int, month int,
        month_name string, day_of_week string, is_weekend boolean, estimated_demand_mld double,
        lpcd_used double, seasonal_factor double, covid_adjustment boolean""",
        primary_key=("demand_id",),
        foreign_keys=("city_id", "ward_id"),
    ),
    "supply_records": TableSchema(
        """supply_id string, demand_id string, ward_id string, city_id string, date date,
        actual_supply_mld double, demand_mld double, supply_deficit_mld double, supply_efficiency_pct double,
        hours_of_supply double, nrw_pct double, source_id string, is_tanker_supplement boolean""",
        primary_key=("supply_id",),
        foreign_keys=("city_id", "ward_id", "demand_id", "source_id"),
    ),
    "supply_disruptions": TableSchema(
        """disruption_id string, city_id string, affected_wards string, num_wards_affected int,
        start_date date, duration_hours int, cause string, severity string, estimated_supply_loss_mld double,
        population_affected int, complaint_count int, resolved boolean, resolution_action string""",
        primary_key=("disruption_id",),
        foreign_keys=("city_id",),
    ),
}

# Incremental feeds of additions and corrections to supply_records. They are not part of the star schema.
SUPPLY_FEEDS = {
    "supply_corrections": TableSchema(
        "correction_id bigint, corrected_at timestamp_ntz, is_void boolean, "
        + RAW_TABLES["supply_records"].ddl,
        primary_key=("correction_id",),
    ),
    "supply_csv_lines": TableSchema(
        "line_id bigint, file_name string, line_number int, line_text string",
        primary_key=("line_id",),
    ),
}

SCHEMAS = {**RAW_TABLES, **SUPPLY_FEEDS}


@dataclass(frozen=True)
class PreparedTable:
    """A dimension or fact table used in place of a raw table, and the columns that jobs read from it."""

    name: str
    columns: tuple[str, ...]


def _define_prepared_table(
    raw_table: str, name: str, derived_columns: str = ""
) -> tuple[str, PreparedTable]:
    source_columns = (
        column for column in RAW_TABLES[raw_table].columns if column != "affected_wards"
    )
    return raw_table, PreparedTable(name, (*source_columns, *derived_columns.split()))


PREPARED_TABLES = dict(
    [
        _define_prepared_table("cities", "dim_cities"),
        _define_prepared_table("wards", "dim_wards"),
        _define_prepared_table("infrastructure", "dim_infrastructure"),
        _define_prepared_table("water_sources", "dim_sources"),
        _define_prepared_table("rainfall_data", "dim_rainfall"),
        _define_prepared_table("population_growth", "dim_population"),
        _define_prepared_table("water_tariff", "dim_tariff"),
        _define_prepared_table(
            "daily_demand",
            "fact_demand",
            """demand_lag_1w demand_lag_2w demand_roll_4w_avg demand_roll_12w_avg
            rainfall_mm rain_3m_sum is_drought_year""",
        ),
        _define_prepared_table(
            "supply_records",
            "fact_supply",
            "is_anomaly deficit_severity supply_lag_1w supply_roll_4w_avg deficit_roll_4w_avg nrw_vs_benchmark",
        ),
        _define_prepared_table("supply_disruptions", "fact_disruptions", "ward_id"),
    ]
)

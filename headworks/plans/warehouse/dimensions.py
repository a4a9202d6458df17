"""Star schema dimensions: raw reference tables enriched with categorical encodings and rainfall history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, make_date

from headworks.functions import water
from headworks.functions.calendar import is_monsoon_month
from headworks.functions.encoding import flags_to_int, one_hot
from headworks.functions.numeric import zero_if_null
from headworks.operators.aggregates import latest_per_key
from headworks.operators.windows import trailing_window
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

CITY_MONTH = ("city_id", "year", "month")


def city_dimension(cities: DataFrame) -> DataFrame:
    """One-hot encode each city's zones. An unknown or misspelt zone gets 0 in every indicator."""
    climate_columns = one_hot("climate_zone", "climate", water.CLIMATE_ZONES)
    return cities.withColumns(
        climate_columns | one_hot("zone", "zone", water.GEOGRAPHIC_ZONES)
    )


def ward_dimension(wards: DataFrame) -> DataFrame:
    """Encode each ward's type. An unknown or misspelt type gets a null code and 0 in every indicator."""
    type_encoding = {"ward_type_encoded": water.ward_type_code()}
    return flags_to_int(wards).withColumns(
        type_encoding | one_hot("ward_type", "wt", water.WARD_TYPES)
    )


def infrastructure_dimension(infrastructure: DataFrame) -> DataFrame:
    """Add an ordinal pipe condition code, ascending from Poor to Good, and one-hot encode the material."""
    condition_encoding = {"pipeline_condition_encoded": water.pipe_condition_code()}
    material_columns = one_hot("pipeline_material", "mat", water.PIPE_MATERIALS)
    return flags_to_int(infrastructure).withColumns(
        condition_encoding | material_columns
    )


def rainfall_dimension(rainfall_data: DataFrame) -> DataFrame:
    """Add rolling sums and a lag to monthly rainfall. Windows are row-based, so missing months are not filled in."""
    city_window = Window.partitionBy("city_id").orderBy("year", "month", "rain_id")
    return flags_to_int(rainfall_data).withColumns(
        {
            "date": make_date("year", "month", lit(1)),
            "rain_3m_sum": F.sum("rainfall_mm").over(trailing_window(city_window, 3)),
            "rain_6m_sum": F.sum("rainfall_mm").over(trailing_window(city_window, 6)),
            "rain_lag_1m": zero_if_null(lag("rainfall_mm").over(city_window)),
            "is_monsoon_month": is_monsoon_month("month"),
        }
    )


def filter_wards_by_type(wards: DataFrame, *types: str) -> DataFrame:
    """Return ``ward_id`` and ``ward_type`` for the given types, or by default any non-empty type, even if misspelt."""
    ward_type = col("ward_type")
    return wards.select("ward_id", ward_type).where(
        ward_type.isin(*types) if types else ward_type != ""
    )


def latest_pipes_by_ward(infrastructure: DataFrame) -> DataFrame:
    """Return the latest pipe record for each ward, so that joins cannot duplicate fact rows."""
    return latest_per_key(infrastructure, ["ward_id"], ["infra_id"])


def latest_rainfall_by_month(rainfall_data: DataFrame) -> DataFrame:
    """Return the latest rainfall dimension row for each city and month, for joining to facts."""
    return latest_per_key(rainfall_dimension(rainfall_data), CITY_MONTH, ["rain_id"])


def dim_cities_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``dim_cities``: every city with its climate zone and geographic zone one-hot encoded."""
    cities = RawTables(spark, input_dir)["cities"]
    return Store(spark, output_dir).write_table("dim_cities", city_dimension(cities))


def dim_wards_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``dim_wards``: every ward with its type as a numeric code and as one-hot columns."""
    wards = RawTables(spark, input_dir)["wards"]
    return Store(spark, output_dir).write_table("dim_wards", ward_dimension(wards))


def dim_infrastructure_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``dim_infrastructure``: every pipe record with a condition code and one-hot material columns."""
    pipes = RawTables(spark, input_dir)["infrastructure"]
    return Store(spark, output_dir).write_table(
        "dim_infrastructure", infrastructure_dimension(pipes)
    )


def dim_rainfall_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``dim_rainfall``: every city-month with 3- and 6-month rolling sums, a 1-month lag and a monsoon flag."""
    rainfall = RawTables(spark, input_dir)["rainfall_data"]
    return Store(spark, output_dir).write_table(
        "dim_rainfall", rainfall_dimension(rainfall)
    )

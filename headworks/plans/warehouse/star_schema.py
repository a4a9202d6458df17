"""Table definitions, key validation and loading for the star schema of seven dimensions and three facts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from headworks.functions.encoding import flags_to_int
from headworks.operators.aggregates import union_all
from headworks.operators.quality import find_key_violations
from headworks.plans.warehouse import dimensions, facts
from headworks.session import run_concurrently
from headworks.sources.catalog import ExternalTable, build_database_ddl
from headworks.sources.database import replace_database_table
from headworks.sources.raw import RawTables
from headworks.sources.schemas import PARENT_TABLES, RAW_TABLES
from headworks.sources.store import Store

DATABASE = "headworks"


@dataclass(frozen=True)
class StarTable:
    """A table's build function, source tables, key and, for facts, the sort order within each city partition."""

    build: Callable[[RawTables], DataFrame]
    sources: tuple[str, ...]
    key: str
    sort_by: tuple[str, ...] = ()


def _define_dimension(
    source: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> StarTable:
    return StarTable(
        lambda raw: transform(raw[source]),
        (source,),
        ", ".join(RAW_TABLES[source].primary_key),
    )


DIMENSIONS = {
    "dim_cities": _define_dimension("cities", dimensions.city_dimension),
    "dim_wards": _define_dimension("wards", dimensions.ward_dimension),
    "dim_infrastructure": _define_dimension(
        "infrastructure", dimensions.infrastructure_dimension
    ),
    "dim_sources": _define_dimension("water_sources", flags_to_int),
    "dim_rainfall": _define_dimension("rainfall_data", dimensions.rainfall_dimension),
    "dim_population": _define_dimension("population_growth"),
    "dim_tariff": _define_dimension("water_tariff"),
}
FACTS = {
    "fact_demand": StarTable(
        facts.demand_fact,
        ("daily_demand", "cities", "wards", "infrastructure", "rainfall_data"),
        "demand_id",
        ("date",),
    ),
    # Sort by year, then ward, so that filters on either date or ward can skip most of a file.
    "fact_supply": StarTable(
        facts.supply_fact,
        ("supply_records", "cities"),
        "supply_id",
        ("year(date)", "ward_id", "date"),
    ),
    "fact_disruptions": StarTable(
        facts.outage_fact,
        ("supply_disruptions",),
        "disruption_id, ward_id",
        ("start_date",),
    ),
}
STAR_TABLES = DIMENSIONS | FACTS


def star_schema_key_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the raw rows that violate a primary key or foreign key constraint.

    Nothing is modified or dropped: the load accepts these rows, and this check only reports how many there are.
    """
    raw = RawTables(spark, input_dir)
    tables = {name: raw[name] for name in RAW_TABLES}

    def get_child_tables(parent: str) -> list[str]:
        return [
            name
            for name, table in RAW_TABLES.items()
            if parent in map(PARENT_TABLES.get, table.foreign_keys)
        ]

    return union_all(
        find_key_violations(tables, name, table.primary_key, get_child_tables(name))
        for name, table in RAW_TABLES.items()
    )


def _load_table(
    raw: RawTables, store: Store, database: str, name: str
) -> ExternalTable:
    definition = STAR_TABLES[name]
    qualified_name = f"{database}.{name}"
    df = definition.build(raw)
    if name in FACTS:
        store.write_table_by_city(
            qualified_name, df, [expr(sort_expr) for sort_expr in definition.sort_by]
        )
    else:
        store.write_table(qualified_name, df)
    table = ExternalTable(
        database,
        name,
        df.dtypes,
        location=store.revisions("tables", qualified_name).current().absolute(),
        comment=f"Key: {definition.key}",
        partition_column="city_id" if name in FACTS else None,
    )
    replace_database_table(name, table.register(raw.spark))
    return table


def star_schema_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Load the star schema into catalog tables for reporting tools, and count each table's rows by city.

    Dimensions are loaded before facts, and facts are partitioned by city. The DDL is also saved as a SQL script,
    which another session or catalog can run to register the same files or refresh from an earlier load.
    Each table name is a view over its latest load; see :mod:`headworks.sources.catalog`.
    """
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    database_ddl = build_database_ddl(database, store.root / "databases")
    for statement in database_ddl:
        spark.sql(statement)
    tables = []
    for group in (DIMENSIONS, FACTS):
        tables += run_concurrently(
            spark, *(partial(_load_table, raw, store, database, name) for name in group)
        )

    script = [
        *database_ddl,
        *(statement for table in tables for statement in table.statements()),
    ]
    store.revisions("scripts", "star_schema").save_text(
        "star_schema.sql", ";\n\n".join(script) + ";\n"
    )
    loaded = union_all(
        spark.table(table.full_name).select(
            lit(table.name).alias("table_name"), "city_id"
        )
        for table in tables
    )
    counts = loaded.groupBy("table_name", "city_id").agg(count("*").alias("row_count"))
    return store.write_table("star_schema_counts", counts)

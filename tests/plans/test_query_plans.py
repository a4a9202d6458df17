"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

from pyspark.sql.functions import spark_partition_id

from headworks.operators import skew
from headworks.operators.aggregates import latest_per_key
from headworks.plans import models
from headworks.plans.models.baselines import demand_baseline_forecast
from headworks.plans.reports import lockdown, supply, water_loss
from headworks.plans.warehouse import cleaning, facts, uploads
from headworks.sources.raw import RawTables
from tests.support import SMALL, assert_matches_sql, get_executed_plan, read_job_sql


def get_shuffle_keys(df) -> list[str]:
    """Return the partitioning keys of each hash shuffle in the executed plan."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_executed_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_supply_fact_is_shuffled_once(spark):
    assert get_shuffle_keys(facts.supply_fact(RawTables(spark, SMALL))) == ["ward_id"]


def test_demand_fact_is_shuffled_once_without_broadcasting_ward_tables(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = facts.demand_fact(RawTables(spark, SMALL))
    demand_ward_pipe_keys = ["ward_id"] * 3
    rainfall_keys = ["city_id"]
    assert sorted(get_shuffle_keys(fact_df)) == rainfall_keys + demand_ward_pipe_keys
    assert not re.search("Python|Cartesian|NestedLoop", get_executed_plan(fact_df))


def test_skewed_ward_is_spread_across_partitions(spark, configure, skewed_input):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    skewed_ward_df = facts.demand_fact(RawTables(spark, skewed_input)).where(
        "ward_id = 'W00000007'"
    )
    partition_sizes = (
        skewed_ward_df.selectExpr("spark_partition_id() AS task", "*")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < partition_sizes.sum() / 5


def test_monthly_loss_runs_reuse_deduplication_shuffle(spark):
    raw = RawTables(spark, SMALL)
    losses_df = cleaning.supply_readings(
        raw["supply_records"], "ward_id", "city_id", "date", "nrw_pct", by_ward=True
    )
    assert get_shuffle_keys(
        water_loss.find_chronic_wards(
            water_loss.monthly_loss_runs(losses_df, raw["cities"])
        )
    ) == ["ward_id"]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_executed_plan(lockdown.covid_supply_comparison(spark, SMALL))
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,2020-04-01\)", plan
    )
    assert (
        "ReadSchema: struct<supply_id:string,date:date,hours_of_supply:double,nrw_pct:double>"
        in plan
    )


def test_ward_counts_do_not_shuffle_on_ward_lists_or_ids(spark):
    events_df = cleaning.outage_events(
        RawTables(spark, SMALL)["supply_disruptions"], "cause"
    )
    assert get_shuffle_keys(events_df) == ["disruption_id, cause, ward_rows"]
    assert not any(
        "ward_id" in keys
        for keys in get_shuffle_keys(supply.approx_wards_affected(spark, SMALL))
    )


def test_latest_per_key_drops_older_rows_before_shuffle(spark):
    latest_df = latest_per_key(
        RawTables(spark, SMALL)["supply_records"], ["ward_id"], ["date", "supply_id"]
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(latest_df))


def test_uploaded_lines_are_split_once(spark):
    valid_df = uploads.parse_supply_lines(
        RawTables(spark, SMALL)["supply_csv_lines"]
    ).where("status = 'ok'")
    assert get_executed_plan(valid_df).count("split(") == 1


def test_baseline_forecast_scales_partitions_of_single_ward_shuffle_for_large_input(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_DISTINCT_ROWS_PER_TASK", 1000)
    forecast_df = demand_baseline_forecast(spark, SMALL)
    assert re.findall(
        r"Exchange hashpartitioning\(ward_id#\d+, (\d+)\)",
        get_executed_plan(forecast_df),
    ) == ["32"]
    assert_matches_sql(
        forecast_df, read_job_sql(models, "demand_baseline_forecast"), SMALL
    )


def test_baseline_forecast_salts_large_skewed_input(spark, monkeypatch, skewed_input):
    monkeypatch.setattr(skew, "MAX_DISTINCT_ROWS_PER_TASK", 1000)
    forecast_df = demand_baseline_forecast(spark, skewed_input)
    assert get_shuffle_keys(forecast_df)[:3] == [
        "city_id, forecast_week",
        "ward_id",
        "ward_id, _salt",
    ]
    assert_matches_sql(
        forecast_df, read_job_sql(models, "demand_baseline_forecast"), skewed_input
    )


def test_moderately_skewed_key_in_large_table_does_not_overload_one_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_DISTINCT_ROWS_PER_TASK", 1000)
    df = spark.range(100_000).selectExpr(
        "id", "if(id % 16 = 0, -1, id div 50) AS ward_id"
    )
    deduplicated_df = skew.deduplicate_colocated(df, skew.find_hot_keys(df, "ward_id"))
    partition_sizes = [
        size
        for _, size in deduplicated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 2500


def test_heavily_duplicated_large_table_is_deduplicated_before_salted_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_DISTINCT_ROWS_PER_TASK", 1000)
    ids_df = spark.range(20_000).selectExpr("if(id < 12000, id div 2, NULL) AS id")
    df = ids_df.selectExpr("id", "id div 50 AS ward_id", "id / 3 AS demand")
    deduplicated_df = skew.deduplicate_colocated(df, skew.find_hot_keys(df, "ward_id"))
    assert get_shuffle_keys(deduplicated_df) == [
        "ward_id, _salt",
        "id, ward_id, demand, _row_hash",
    ]
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        set(df.collect()), key=str
    )

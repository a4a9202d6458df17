import pytest
from pyspark.sql.functions import col, count_distinct

from headworks.operators import joins
from headworks.operators.skew import HotKeys, find_hot_keys
from headworks.session import materialize
from tests.support import assert_same_rows, collect_column, create_df, get_executed_plan


def test_detects_only_hot_keys_including_null(spark):
    df = spark.range(60_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    )
    assert set(find_hot_keys(df, "key").values) == {"hot", None}
    assert not find_hot_keys(spark.range(60_000), "id")
    assert not find_hot_keys(df.limit(0), "key")


@pytest.mark.parametrize("hot", [None, HotKeys("key", ["a", "c"], spread=4)])
def test_defaults_apply_only_to_unmatched_rows(spark, hot):
    facts = create_df(
        spark, "id int, key string", [(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "a")]
    )
    dimension = create_df(
        spark, "key string, name string", [("a", "Alpha"), ("b", None)]
    )
    joined = joins.join_dimension(
        facts, dimension, "key", "name", defaults={"name": ""}, hot=hot, row_id="id"
    )
    assert joined.columns == ["id", "key", "name"]
    assert collect_column(joined, "name", order_by="id") == [
        "Alpha",
        None,
        "",
        "",
        "Alpha",
    ]


def test_duplicate_lookup_keys_do_not_add_rows(spark):
    df = create_df(spark, "key int", zip([1, 2]))
    lookup = create_df(spark, "key int", zip([2, 2]))
    flagged = joins.with_match_flag(df, lookup, "key", "hit")
    assert collect_column(flagged, "hit", order_by="key") == [0, 1]


@pytest.mark.parametrize(("keep_childless", "how"), [(False, "inner"), (True, "right")])
def test_join_children_handles_skewed_parent_keys(
    spark, configure, keep_childless, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    parents = spark.range(100).selectExpr("id AS parent", "id * 2 AS payload")
    children = spark.range(12_000).selectExpr(
        "CASE WHEN id < 4000 THEN 7 WHEN id < 8000 THEN 8 WHEN id < 9000 THEN NULL ELSE id % 150 + 50 END AS parent",
        "if(id BETWEEN 4000 AND 7999, -1, id) AS child",
    )
    joined = joins.join_children(parents, children, "parent", "child", keep_childless)
    assert_same_rows(joined, children.distinct().join(parents, "parent", how))


def test_broadcasts_only_tables_within_size_limit(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    facts = spark.range(10)
    dimension = materialize(spark.range(1000))
    assert "BroadcastHashJoin" in get_executed_plan(
        facts.join(joins.broadcast_if_small(dimension), "id")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_executed_plan(
        facts.join(joins.broadcast_if_small(dimension), "id")
    )


def test_salting_applies_only_to_hot_keys(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    salt_counts = (
        HotKeys("key", [1], spread=5)
        .scatter(df, "id")
        .groupBy("key")
        .agg(count_distinct("_salt").alias("n"))
    )
    assert collect_column(salt_counts, "n", order_by="key") == [1, 5]

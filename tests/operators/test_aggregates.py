from pyspark.sql import functions as F

from headworks.operators import aggregates
from headworks.operators.quality import profile_columns, find_key_violations
from tests.support import collect_column, create_df


def test_weighted_aggregates_match_repeated_rows(spark):
    df = create_df(spark, "x int, weight bigint", [(10, 3), (None, 5), (2, 1)])
    actual = df.agg(
        aggregates.weighted_mean("x", "weight"),
        aggregates.weighted_total("x", "weight"),
    ).first()
    assert tuple(actual) == (8, 32)


def test_all_null_input_gives_null_mean_and_zero_total(spark):
    df = create_df(spark, "x int, weight bigint", [(None, 5)])
    actual = df.agg(
        aggregates.weighted_mean("x", "weight"),
        aggregates.weighted_total("x", "weight"),
    ).first()
    assert tuple(actual) == (None, 0)


def test_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    df = create_df(
        spark,
        "action string, n bigint",
        [(None, 9), ("apply", 2), ("Zap", 2), ("Aid", 1)],
    )
    assert df.agg(aggregates.mode_from_counts("action", "n")).first()[0] == "Zap"


def test_last_non_null_skips_trailing_nulls(spark):
    df = create_df(spark, "year int, x int", [(2020, 1), (2021, 2), (2022, None)])
    assert df.agg(aggregates.last_non_null("x", "year")).first()[0] == 2


def test_recent_rows_are_ordered_oldest_first(spark):
    df = create_df(
        spark,
        "key string, at int, x int",
        [("a", 3, None), ("a", 1, 10), ("a", 2, 20), ("b", 1, 5)],
    )
    recent = aggregates.collect_recent_rows(df, "key", ["at"], 2).select(
        "key", "recent.x"
    )
    assert collect_column(recent, "x", order_by="key") == [[20, None], [5]]


def test_total_scope_includes_rows_with_null_group_key(spark):
    df = create_df(spark, "zone string, x int", [("East", 1), (None, 2)])
    totals = aggregates.with_scopes(df, "zone", "zone").groupBy("scope").agg(F.sum("x"))
    assert dict(totals.collect()) == {"all": 3, "zone:East": 1}


def test_column_profile_measures_length_in_code_points(spark):
    profile = profile_columns(
        create_df(spark, "text string, n int", [("जल𝒲", None), (None, None)])
    )
    assert [tuple(row) for row in profile.collect()] == [
        ("text", 2, 1, 3),
        ("n", 2, 2, None),
    ]


def test_key_violations_count_rows_and_distinct_keys(spark):
    tables = {
        "parent": create_df(spark, "id string", zip("aaab")),
        "child": create_df(spark, "id string", zip(["a", "A", "A", "z", None])),
    }
    violations = [
        tuple(row)
        for row in find_key_violations(tables, "parent", ["id"], ["child"]).collect()
    ]
    assert violations == [("parent", "primary_key", 4, 2, 1), ("child", "id", 5, 3, 2)]

"""Window results over sliced groups must match a single pass over each full group, for any slice boundaries."""

import random
from itertools import accumulate, groupby

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, spark_partition_id

from headworks.operators.skew import HotKeys
from headworks.operators.windows import (
    OrderedGroups,
    average_rank,
    trailing_window,
    with_global_row_number,
)
from tests.support import collect_column, create_df

SCHEMA = "key string, at int, value int"

tables = st.dictionaries(
    st.tuples(st.sampled_from(["hot", "cold", None]), st.none() | st.integers(0, 15)),
    st.none() | st.integers(-3, 9),
    min_size=15,
)
cut_points = st.sets(st.integers(0, 15))
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
single_row_slices_example = example(
    {("hot", position): 1 for position in range(12)}, set(range(12))
)


def make_sliced_groups(boundaries) -> OrderedGroups:
    keys = ["hot", None]
    boundary_rows = [
        {"key": key, "at": position} for key in keys for position in (None, *boundaries)
    ]
    return OrderedGroups("key", ["at"], HotKeys("key", keys, cuts=boundary_rows))


def group_sorted_rows(table):
    """Group (key, at, value) rows by key, sorting each group by `at` with nulls first."""
    rows = [(key, position, value) for (key, position), value in table.items()]
    rows.sort(key=lambda row: (str(row[0]), row[1] is not None, row[1]))
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def collect_by_key_and_position(df, *columns):
    rows = df.collect()
    result = {
        (row.key, row.at): tuple(row[column] for column in columns) for row in rows
    }
    assert len(result) == len(rows)
    return result


@few_examples
@single_row_slices_example
@given(tables, cut_points)
def test_look_back_spans_slices_and_deduplicates_rows(spark, table, boundaries):
    def build_columns(window):
        return {
            "lag": lag("value", 3).over(window),
            "sum": F.sum("value").over(trailing_window(window, 4)),
        }

    groups = group_sorted_rows(table)
    expected = {}
    for group in groups:
        for i, (key, position, _) in enumerate(group):
            non_null = [
                value for *_, value in group[max(0, i - 3) : i + 1] if value is not None
            ]
            expected[key, position] = (
                group[i - 3][2] if i >= 3 else None,
                sum(non_null) if non_null else None,
            )

    duplicated = create_df(
        spark, SCHEMA, [row for group in groups for row in group] * 2
    )
    assert (
        collect_by_key_and_position(
            make_sliced_groups(boundaries).look_back(duplicated, 3, build_columns),
            "lag",
            "sum",
        )
        == expected
    )


@few_examples
@single_row_slices_example
@given(tables, cut_points)
def test_running_sum_and_run_length_span_slices(spark, table, boundaries):
    groups = group_sorted_rows(table)
    sliced_groups = make_sliced_groups(boundaries)
    expected_sums, expected_runs = {}, {}
    for group in groups:
        row_keys, values = [row[:2] for row in group], [row[2] or 0 for row in group]
        expected_sums |= zip(row_keys, zip(accumulate(values)))
        expected_runs |= zip(
            row_keys,
            zip(
                accumulate(
                    (int(v > 0) for v in values), lambda acc, flag: (acc + 1) * flag
                )
            ),
        )

    df = create_df(spark, SCHEMA, [row for group in groups for row in group])
    assert (
        collect_by_key_and_position(
            sliced_groups.running_sum(df, "found", col("value")), "found"
        )
        == expected_sums
    )
    assert (
        collect_by_key_and_position(
            sliced_groups.run_length(df, "found", col("value") > 0), "found"
        )
        == expected_runs
    )


def test_run_length_resets_on_restart_condition(spark):
    df = create_df(
        spark,
        SCHEMA,
        [("a", position, value) for position, value in enumerate([1, 1, 0, 1, 1, 1])],
    )
    runs = OrderedGroups("key", ["at"]).run_length(
        df, "run", col("value") == 1, restarts=col("at") == 4
    )
    assert collect_column(runs, "run", order_by="at") == [1, 2, 0, 1, 1, 2]


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id AS at"
    )
    lagged = OrderedGroups.measure(df, "key", ["at"]).look_back(
        df, 1, lambda w: {"before": lag("at").over(w)}
    )
    hot_key_counts = (
        lagged.where("key = -1")
        .groupBy(spark_partition_id())
        .agg(count_if(expr("at - before = 3")).alias("n"))
    )
    rows_per_partition = collect_column(hot_key_counts, "n")
    assert sum(rows_per_partition) == 30_000 - 1
    assert max(rows_per_partition) < 30_000 / 5


def test_position_scales_to_large_slice_count(spark):
    df = spark.range(100_000).selectExpr("'hot' AS key", "int(id) AS at")
    numbered = make_sliced_groups(range(0, 100_000, 5)).position(df, "n")
    assert numbered.where("n != at + 1").count() == 0


def test_global_row_numbers_are_contiguous_with_ties_and_nulls(spark):
    scores = random.Random(1).choices([None, -0.5, 0.0, 7.25], k=2000)
    score = col("score")
    numbered = with_global_row_number(
        create_df(spark, "id int, score double", enumerate(scores)),
        "n",
        [score.isNull(), -score, "id"],
    )
    expected_order = sorted(
        range(len(scores)), key=lambda i: (scores[i] is None, -(scores[i] or 0), i)
    )
    assert sorted((row.n, row.id) for row in numbered.collect()) == list(
        enumerate(expected_order, start=1)
    )


def test_ties_receive_average_rank(spark):
    df = create_df(spark, "x int", zip([10, 20, 20, 30])).withColumn(
        "rank", average_rank("x", Window.partitionBy())
    )
    assert collect_column(df, "rank", order_by="x") == [1, 2.5, 2.5, 4]

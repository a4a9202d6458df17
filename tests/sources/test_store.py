import gzip
import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, current_timestamp, raise_error, when

from headworks.session import (
    run_concurrently,
    fresh_shared_folder,
    materialize,
    releasing_scratch,
)
from headworks.sources.files import Location
from headworks.sources.keyed_table import KeyedTable
from headworks.sources.store import OUTPUT_SETTING, Store
from tests.support import (
    assert_same_rows,
    collect_column,
    get_latest_revision,
    create_df,
    read_export,
)


def make_failing_df(spark):
    return spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("stop")).alias("id")
    )


def test_write_publishes_new_revision_and_retains_previous(spark, output):
    store = Store(spark, output)
    assert store.read_table("numbers") is None
    first_revision_df = store.write_table("numbers", spark.range(3))
    store.write_table("numbers", spark.range(5))
    assert (first_revision_df.count(), store.read_table("numbers").count()) == (3, 5)


def test_failed_write_is_not_visible_to_readers(spark, output):
    store = Store(spark, output)
    store.write_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="stop"):
        store.write_table("numbers", make_failing_df(spark))
    assert store.read_table("numbers").count() == 3
    assert not list(store.superseded())
    assert store.write_table("numbers", spark.range(4)).count() == 4


def test_output_dir_defaults_to_spark_config(spark, configure, output):
    configure(OUTPUT_SETTING, output)
    assert Store(spark).root.path == output


def test_publish_rounds_and_sorts_export_but_preserves_table_precision(spark, output):
    df = (
        spark.range(500)
        .selectExpr("499 - id AS rank", "id / 3 AS share")
        .repartition(5)
    )
    published_df = Store(spark, output).publish(
        "shares", df, decimals=1, order_by=["rank"]
    )
    assert_same_rows(published_df, df)
    export = read_export(output, "shares")
    assert export["rank"].tolist() == list(range(500))
    assert export.share.iloc[0] == 166.3


def test_small_exports_are_not_coalesced(spark, output):
    Store(spark, output).publish("few", spark.range(6, numPartitions=3))
    assert len(list(get_latest_revision(output, "csv", "few").glob("part-*.csv"))) == 3


def test_documents_include_all_fields_and_are_partitioned_by_city(spark, output):
    rows = [("007", " जल ", None), ("007", "", 0.1 + 0.2), ("a/b=c", None, -1e-300)]
    df = create_df(spark, "city_id string, note string, x double", rows)
    store = Store(spark, output)
    store.write_documents("notes", df, sort_by=["note"])

    assert sorted(
        store.read_documents("notes", df.schema).collect(), key=str
    ) == sorted(df.collect(), key=str)
    assert store.read_documents("notes", df.schema, city_id="007").count() == 2
    (part_file,) = get_latest_revision(output, "documents", "notes").glob(
        "city_folder=007/part-*"
    )
    assert [
        json.loads(line)
        for line in gzip.decompress(part_file.read_bytes()).splitlines()
    ] == [
        {"city_id": "007", "note": "", "x": 0.1 + 0.2},
        {"city_id": "007", "note": " जल ", "x": None},
    ]


def test_append_skips_existing_keys(spark, output):
    store = Store(spark, output)
    store.append_new_rows("numbers", spark.range(3), "id")
    assert sorted(
        collect_column(store.append_new_rows("numbers", spark.range(2, 5), "id"), "id")
    ) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize(
    ("finished", "second_input", "rows"),
    [(False, "same", 1), (False, "changed", 2), (True, "same", 2)],
)
def test_resumes_only_incomplete_runs_with_unchanged_input(
    spark, output, finished, second_input, rows
):
    store = Store(spark, output)
    try:
        with store.resumable_run("nightly", "same") as run:
            run.write_table("numbers", spark.range(1))
            if not finished:
                raise InterruptedError
    except InterruptedError:
        pass
    with store.resumable_run("nightly", second_input) as run:
        assert run.write_table("numbers", spark.range(2)).count() == rows


def test_upserts_keep_latest_row_per_key_across_compaction(spark, output):
    def make_notes_df(*rows):
        return create_df(spark, "id bigint, text string", rows)

    table = KeyedTable(
        Store(spark, output), "notes", ["id"], make_notes_df().schema, compact_after=3
    )
    assert table.read().isEmpty()
    expected = {}
    for batch in (
        [(1, "a"), (2, "a")],
        [(2, "b"), (3, "b")],
        [(2, None)],
        [],
        [(1, "e")],
    ):
        table.upsert(make_notes_df(*batch))
        expected |= batch
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert [
        location.path.removeprefix(output) for location in table.store.superseded()
    ] == [
        "/snapshots/notes/revision=00000001",
        "/upserts/notes/after-revision-00000001",
    ]


def test_read_merges_upserts_and_does_not_expose_base_snapshot(spark, output):
    store = Store(spark, output)
    with pytest.raises(FileNotFoundError, match="numbers"):
        KeyedTable(store, "numbers", ["id"])
    for batch_df in (spark.range(2), spark.range(5)):
        KeyedTable(store, "numbers", ["id"], batch_df.schema).upsert(batch_df)
    assert KeyedTable(store, "numbers", ["id"]).read().count() == 5
    assert store.read_table("numbers") is None


def test_failed_upsert_leaves_table_unchanged(spark, output):
    table = KeyedTable(Store(spark, output), "numbers", ["id"], spark.range(0).schema)
    table.upsert(spark.range(2))
    with pytest.raises(Exception, match="stop"):
        table.upsert(make_failing_df(spark))
    assert table.read().count() == 2


def test_materialize_truncates_lineage(spark):
    materialized_df = materialize(spark.range(10).withColumn("at", current_timestamp()))
    shared_dir = (
        fresh_shared_folder(spark, "probe")
        .path.rpartition("/")[0]
        .removeprefix("file:")
    )
    assert all(shared_dir in path for path in materialized_df.inputFiles())
    assert sorted(materialized_df.collect()) == sorted(materialized_df.collect())


def test_releasing_scratch_deletes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with releasing_scratch():
        inner_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
    assert [
        Location(spark, df.inputFiles()[0]).exists() for df in (outer_df, *inner_dfs)
    ] == [True, False, False]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        fresh_shared_folder(SimpleNamespace(sparkContext=context, conf={}), "scratch")


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

from headworks.sources.catalog import ExternalTable, build_database_ddl
from headworks.sources.store import Store
from tests.support import create_df


def test_ddl_switches_table_to_new_revision_atomically(spark, output):
    store = Store(spark, output)

    def write_revision(rows: list[tuple]) -> ExternalTable:
        readings_df = create_df(spark, "litres int, city_id string", rows)
        location = store.write_table_by_city("readings", readings_df, []).absolute()
        return ExternalTable(
            "moving",
            "readings",
            readings_df.dtypes,
            location,
            "The city's readings",
            "city_id",
        )

    for statement in build_database_ddl("moving", store.root / "databases"):
        spark.sql(statement)
    old_rows = [(1, "C1"), (2, "C2")]
    new_rows = [(3, "C2"), (4, "C3")]
    write_revision(old_rows).register(spark)
    snapshots = []
    for statement in write_revision(new_rows).statements():
        spark.sql(statement)
        snapshots.append(sorted(map(tuple, spark.table("moving.readings").collect())))
    assert snapshots == [old_rows] * (len(snapshots) - 1) + [new_rows]

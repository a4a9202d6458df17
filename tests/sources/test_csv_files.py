import random

import pytest

from headworks.sources.csv_files import csv_writer, read_csv
from headworks.sources.schemas import MissingColumnsError, TableSchema
from tests.support import create_df

NOTES_SCHEMA = TableSchema(
    "first string, id int, x double, last string", primary_key=("id",)
)


def test_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random strings from characters that CSV dialects treat specially.
    rng = random.Random(0)
    tokens = [
        *",\"\\\n\r\t #|'a",
        "\r\n",
        '""',
        "जल",
        "𝒲",
        "\u2028",
        "\0",
        "\ufeff",
        "null",
        "NaN",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)]
    rows = [
        (text, i, rng.uniform(-1, 1) * 10 ** rng.randint(-9, 9), texts[-i])
        for i, text in enumerate(texts)
    ]
    csv_writer(create_df(spark, NOTES_SCHEMA.ddl, rows)).save(str(tmp_path / "notes"))
    assert [
        tuple(row)
        for row in read_csv(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
        .orderBy("id")
        .collect()
    ] == rows


def test_empty_strings_become_null_and_all_null_rows_are_preserved(spark, tmp_path):
    csv_writer(
        create_df(spark, NOTES_SCHEMA.ddl, [("", None, None, ""), (None,) * 4])
    ).save(str(tmp_path / "notes"))
    assert [
        tuple(row)
        for row in read_csv(spark, str(tmp_path / "notes"), NOTES_SCHEMA).collect()
    ] == [(None,) * 4] * 2


def test_resolves_columns_by_name_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(
        b"x,extra,id,first,last\r\n1.5,ignored,7,a,b\r\n"
    )
    assert tuple(
        read_csv(spark, str(tmp_path / "notes.csv"), NOTES_SCHEMA).first()
    ) == ("a", 7, 1.5, "b")


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,first\n1,a\n")
    with pytest.raises(MissingColumnsError, match="x, last"):
        read_csv(spark, str(tmp_path / "notes.csv"), NOTES_SCHEMA)


def test_type_mismatch_raises_malformed_record_error(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("first,id,x,last\na,seven,1.5,b\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path / "notes.csv"), NOTES_SCHEMA).collect()


def test_splits_files_unless_they_contain_multiline_records(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    notes = {"plain file": 'a "quoted", word', "broken file": "two\nlines"}
    for name, note in notes.items():
        escaped = note.replace('"', '""')
        lines = (f'"{escaped}",{row_id},0.5,{name}\n' for row_id in range(2000))
        (tmp_path / f"{name}.csv").write_text("first,id,x,last\n" + "".join(lines))
    rows = (
        read_csv(spark, str(tmp_path), NOTES_SCHEMA)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert rows.groupby(["last", "first"]).id.nunique().to_dict() == dict.fromkeys(
        notes.items(), 2000
    )
    partitions_per_file = rows.groupby("last").task.nunique()
    assert (
        len(rows) == 4000
        and partitions_per_file["broken file"] == 1
        and partitions_per_file["plain file"] > 5
    )

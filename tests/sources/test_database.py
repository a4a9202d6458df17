"""Test JDBC writes with dummy URLs and mocked responses, without starting a database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter

from headworks.sources import database
from headworks.sources.store import Store
from tests.support import read_export


def test_skips_write_without_jdbc_url(spark):
    assert not database.replace_database_table("numbers", spark.range(3))


def mock_connection_failure(
    spark, monkeypatch, sql_state: str, network_error: bool = False
) -> None:
    java = spark._jvm.java
    cause = (
        java.net.ConnectException("refused")
        if network_error
        else java.lang.Exception("other")
    )

    def raise_sql_exception(*_, **__):
        raise Py4JJavaError(
            "no connection", java.sql.SQLException("no connection", sql_state, cause)
        )

    monkeypatch.setattr(DataFrameReader, "load", raise_sql_exception)


@pytest.mark.parametrize(
    "sql_state",
    [None, "28000", "42601"],
    ids=["missing driver", "wrong password", "dialect"],
)
def test_non_network_errors_raise_on_write(spark, configure, monkeypatch, sql_state):
    configure(database.SETTINGS_PREFIX + "url", "jdbc:nothing://db.invalid/water")
    if sql_state:
        mock_connection_failure(spark, monkeypatch, sql_state)
    with pytest.raises(Py4JJavaError, match="No suitable"):
        database.replace_database_table("numbers", spark.range(3))


@pytest.mark.parametrize("failure", [("08001", True), ("08S01", False)])
def test_publish_succeeds_when_database_is_unreachable(
    spark, configure, monkeypatch, output, caplog, failure
):
    configure(database.SETTINGS_PREFIX + "url", "jdbc:nothing://db.invalid/water")
    mock_connection_failure(spark, monkeypatch, *failure)
    Store(spark, output).publish("numbers", spark.range(3), database=True)
    assert len(read_export(output, "numbers")) == 3
    assert "cannot be reached" in caplog.text


def test_overwrites_table_when_database_is_reachable(spark, configure, monkeypatch):
    writes = []
    monkeypatch.setattr(database, "_is_reachable", lambda *_: True)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: writes.append(options)
    )
    configure(database.SETTINGS_PREFIX + "url", "jdbc:nothing://db.invalid/water")
    configure(database.SETTINGS_PREFIX + "numPartitions", 2)

    assert database.replace_database_table("numbers", spark.range(3))
    assert writes == [
        {
            "format": "jdbc",
            "mode": "overwrite",
            "url": "jdbc:nothing://db.invalid/water",
            "dbtable": "numbers",
            "batchsize": "5000",
            "numPartitions": "2",
        }
    ]

from __future__ import annotations

import pytest

from headworks.operators.skew import MIN_HOT_ROWS_SETTING
from headworks.session import build_session
from tests.messy_data import build_messy_input
from tests.support import build_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "headworks-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            MIN_HOT_ROWS_SETTING: "500",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def messy_input(tmp_path_factory) -> str:
    return build_messy_input(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def skewed_input(tmp_path_factory) -> str:
    return build_messy_input(tmp_path_factory.mktemp("skewed"), skewed=True)


@pytest.fixture(scope="session")
def empty_input(tmp_path_factory) -> str:
    return build_input(tmp_path_factory.mktemp("empty"))

"""Shared test helpers for sample data, DuckDB connections, input builders and assertions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from headworks.sources.schemas import SCHEMAS

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TINY, SMALL, MEDIUM = (str(DATA_DIR / size) for size in ("sf0.001", "sf0.01", "sf0.1"))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that scans do not start Python workers."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, values: Iterable
) -> list:
    """Evaluate an expression for each value of a single input column."""
    return [
        row[0]
        for row in create_df(spark, schema, zip(values)).select(expression).collect()
    ]


def run_concurrently(jobs: Mapping[str, Callable]) -> dict[str, Future]:
    """Run jobs in a thread pool. Jobs are mostly idle on small inputs, so this saves minutes."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def make_reading(
    supply_id: str,
    day: str = "2024-01-01",
    ward_id: str = "W1",
    city_id: str = "C1",
    **values,
) -> dict:
    return {
        "supply_id": supply_id,
        "date": date.fromisoformat(day),
        "ward_id": ward_id,
        "city_id": city_id,
        **values,
    }


def make_disruption(
    disruption_id: str, wards: str | None, day: str = "2021-01-01", **values
) -> dict:
    base_fields = {
        "city_id": "C1",
        "affected_wards": wards,
        "start_date": date.fromisoformat(day),
    }
    return {"disruption_id": disruption_id, **base_fields, **values}


def connect_duckdb(
    input_dir: str | Path, **dataframes: DataFrame
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with views for the raw tables in ``input_dir`` and the given DataFrames."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def read_raw(input_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(input_dir) / f"{name}.parquet")


def append_raw_rows(
    input_dir: Path, name: str, rows: pa.Table | Iterable[Mapping]
) -> None:
    """Append rows to a raw table as a new Parquet file. Columns omitted from a row default to null."""
    if not isinstance(rows, pa.Table):
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in SCHEMAS[name].types.items()
        )
        rows = pa.Table.from_pylist(list(rows), schema)
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def build_input(
    input_dir: Path, base_dir: str | None = None, **tables: pa.Table | Iterable[Mapping]
) -> str:
    """Write the given tables to ``input_dir``. Other tables are copied from ``base_dir`` if set, or left empty."""
    for name in SCHEMAS:
        append_raw_rows(
            input_dir,
            name,
            (
                tables[name]
                if name in tables
                else read_raw(base_dir, name) if base_dir else []
            ),
        )
    return str(input_dir)


def get_latest_revision(output_dir: str | Path, output_type: str, name: str) -> Path:
    return max(
        marker.parent
        for marker in (Path(output_dir) / output_type / name).glob("*/_SUCCESS")
    )


def read_export(output_dir: str | Path, name: str) -> pd.DataFrame:
    """Read a CSV export with pandas, concatenating part files in filename order."""
    part_files = sorted(get_latest_revision(output_dir, "csv", name).glob("part-*.csv"))
    options = {
        "keep_default_na": False,
        "na_values": [""],
        "float_precision": "round_trip",
    }
    return pd.concat(
        (pd.read_csv(path, **options) for path in part_files), ignore_index=True
    )


def read_documents(output_dir: str | Path, name: str) -> pd.DataFrame:
    """Read JSON documents with pandas, adding the partition directory name as a ``folder`` column."""
    part_files = get_latest_revision(output_dir, "documents", name).glob("*/part-*")
    options = {"lines": True, "precise_float": True}
    return pd.concat(
        pd.read_json(path, **options).assign(folder=path.parent.name)
        for path in part_files
    )


def read_metrics(output_dir: str | Path, job: str) -> pd.DataFrame:
    return read_export(output_dir, f"{job}_metrics").set_index("metric")


def collect_column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    return [row[name] for row in (df.orderBy(order_by) if order_by else df).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_pairwise_auc(is_positive: Iterable[bool], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[is_positive, None] - scores[None, ~is_positive]).mean() + 1) / 2
    )


def _sort_canonically(table: pa.Table) -> pa.Table:
    exact_columns = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    float_columns = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    return table.sort_by(
        [(name, "ascending") for name in exact_columns + float_columns]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        _sort_canonically(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name}: nulls differ"
        if pa.types.is_list(actual_col.type) and pa.types.is_floating(
            actual_col.type.value_type
        ):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"{name}: lengths differ"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name}: values differ"


def read_job_sql(package: ModuleType, job: str) -> str:
    return (Path(package.__file__).parent / "sql" / f"{job}.sql").read_text(
        encoding="utf-8"
    )


def assert_matches_sql(
    actual: DataFrame | pa.Table,
    sql: str,
    input_dir: str | Path,
    allow_extra_columns: bool = False,
) -> None:
    expected = connect_duckdb(input_dir).sql(sql).to_arrow_table()
    assert_same_rows(
        actual.select(expected.column_names) if allow_extra_columns else actual,
        expected,
    )

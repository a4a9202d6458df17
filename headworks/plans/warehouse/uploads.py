"""Validate uploaded CSV lines of supply readings, then load or quarantine each line."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    greatest,
    inline,
    lit,
    size,
    split,
    struct,
    when,
)

from headworks.functions.encoding import first_match
from headworks.operators.aggregates import union_all
from headworks.session import run_concurrently
from headworks.sources.raw import RawTables
from headworks.sources.schemas import RAW_TABLES
from headworks.sources.store import Store

FIELD_TYPES = RAW_TABLES["supply_records"].types
KEY_FIELDS = ("supply_id", "ward_id", "city_id", "date")

# Accepted format for each data type. A cast alone would also accept padding, "NaN", "2025-1" or "yes".
VALUE_PATTERNS = {
    "string": r"[^,]+",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "double": r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
}
LINE_PATTERN = (
    r"\A"
    + ",".join(f"(?:{VALUE_PATTERNS[dtype]})?" for dtype in FIELD_TYPES.values())
    + r"\z"
)


def _pushdown_barrier(*columns: Column) -> Column:
    """Wrap columns in a single-row generator to block predicate pushdown, which would re-evaluate them."""
    return inline(array(struct(*columns)))


def parse_supply_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's validation ``status`` and typed fields. The fields are valid only when the status is ``ok``.

    Lines are split on every comma, with no quote handling or trimming. Empty fields become null.
    """
    line = F.col("line_text")
    fields = F.col("_fields")
    raw_cols = {name: get(fields, i) for i, name in enumerate(FIELD_TYPES)}
    typed_cols = (
        when(col != "", col).try_cast(FIELD_TYPES[name]).alias(name)
        for name, col in raw_cols.items()
    )
    typed_df = lines_df.select(
        "*", _pushdown_barrier(split(line, ",").alias("_fields"))
    ).select("*", _pushdown_barrier(*typed_cols))

    is_invalid_date = F.col("date").isNull()
    has_overflow = greatest(
        *(F.abs(name) for name, dtype in FIELD_TYPES.items() if dtype == "double")
    ) == float("inf")
    status = first_match(
        [
            (line.isNull() | (line == ""), "blank"),
            (raw_cols["supply_id"] == "supply_id", "header"),
            (size(fields) != len(FIELD_TYPES), "bad_field_count"),
            (lit("").isin(*(raw_cols[name] for name in KEY_FIELDS)), "missing_key"),
            (~line.rlike(LINE_PATTERN) | is_invalid_date | has_overflow, "bad_value"),
        ],
        default="ok",
    )
    return typed_df.select(*lines_df.columns, status.alias("status"), *FIELD_TYPES)


def supply_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid uploaded supply lines into a typed table and quarantine the rest with a rejection reason.

    Both tables are append-only, and lines processed by an earlier run are skipped. Returns the ``status`` of
    every line processed so far, with the parsed values of the loaded lines.
    """
    store = Store(spark, output_dir)
    lines_df = RawTables(spark, input_dir)["supply_csv_lines"]
    parsed_df = parse_supply_lines(lines_df)
    is_valid = F.col("status") == "ok"
    valid_df = parsed_df.where(is_valid).select("line_id", *FIELD_TYPES)
    rejected_df = parsed_df.where(~is_valid).select(
        *lines_df.columns, F.col("status").alias("reason")
    )
    loaded_df, quarantined_df = run_concurrently(
        spark,
        partial(store.append_new_rows, "supply_uploads", valid_df, "line_id"),
        partial(
            store.append_new_rows, "supply_uploads_quarantine", rejected_df, "line_id"
        ),
    )
    status_dfs = [
        quarantined_df.withColumnRenamed("reason", "status"),
        loaded_df.withColumn("status", lit("ok")),
    ]
    return union_all(status_dfs).select("line_id", "status", *FIELD_TYPES)

"""Lossless reading and writing of RFC 4180 CSV files in UTF-8 with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    size,
    split,
    translate,
)

from headworks.sources.schemas import TableSchema, require_columns

# Spark's defaults trim whitespace on write, escape quotes with a backslash, and drop NUL characters.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap each file at a size that a single task can handle.
_MAX_ROWS_PER_FILE = 1_000_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        **_DIALECT, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_DIALECT)


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of files with multiline values, detected by an odd number of quotes on a line."""
    lines_df = spark.read.text(path).where(col("value").contains('"'))
    unbalanced_df = lines_df.where(regexp_count("value", lit('"')) % 2 == 1)
    return [
        row.file_path
        for row in unbalanced_df.select("_metadata.file_path").distinct().collect()
    ]


def read_csv(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read the schema's columns by name from a CSV file or a directory of files with the same header.

    Empty strings become null. A malformed value or a mismatched header fails the scan. Files are split
    across tasks unless they contain multiline values.
    """
    header = csv_reader(spark).csv(path).columns
    require_columns(path, header, schema.columns)
    types = schema.types
    read_schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in header)

    def scan(multiline: bool) -> DataFrame:
        return csv_reader(spark).csv(
            path, read_schema, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
        )

    df = scan(multiline=False)
    if multiline_files := _find_multiline_files(spark, path):
        is_multiline_file = col("_metadata.file_path").isin(multiline_files)
        df = df.where(~is_multiline_file).union(
            scan(multiline=True).where(is_multiline_file)
        )
    return df.select(*schema.columns)


def require_columns_in_every_file(
    spark: SparkSession, path: str, schema: TableSchema
) -> None:
    """Raise an error naming the file and its missing columns if any header lacks required columns.

    This scans every file, so use it to diagnose a failed load rather than as a check before each load.
    """
    lines_df = spark.read.text(path).where(col("_metadata.file_block_start") == 0)
    indexed_df = lines_df.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("position")
    )
    header = split(translate(min_by("value", "position"), '"', ""), ",")
    headers_df = indexed_df.groupBy("file_path").agg(header.alias("header"))
    invalid_headers_df = headers_df.where(
        size(array_except(lit(schema.columns), "header")) > 0
    )
    first_invalid = invalid_headers_df.orderBy("file_path").first()
    if first_invalid:
        require_columns(
            first_invalid["file_path"], first_invalid["header"], schema.columns
        )

"""Register tables in the session catalog for SQL reporting tools.

Each load is registered as a separate external table in the ``<name>_loads`` database. Tools query a view, which is
repointed to the new table in a single statement once that table is complete. Readers therefore see either the old
load or the new one, and nothing is ever dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headworks.sources.files import Location

_LOADS_SUFFIX = "_loads"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_database_ddl(database: str, base_dir: Location) -> list[str]:
    """Return the DDL statements that create a database and its companion ``_loads`` database."""
    return [
        f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_sql_string((base_dir / name).absolute())}"
        for name in (database, database + _LOADS_SUFFIX)
    ]


@dataclass(frozen=True)
class ExternalTable:
    """Name and schema of an external (unmanaged) Parquet table."""

    database: str
    name: str
    columns: Sequence[tuple[str, str]]
    location: str
    comment: str
    partition_column: str | None = None

    @property
    def full_name(self) -> str:
        return f"`{self.database}`.`{self.name}`"

    def statements(self) -> list[str]:
        """Return the DDL statements that create the external table and create or repoint its view."""
        load_table = f"`{self.database}{_LOADS_SUFFIX}`.`{self.name}_{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}`"
        columns_ddl = ",\n".join(
            f"  `{name}` {dtype.upper()}" for name, dtype in self.columns
        )
        create_ddl = f"CREATE TABLE IF NOT EXISTS {load_table} (\n{columns_ddl}\n)\nUSING parquet\nLOCATION {_quote_sql_string(self.location)}"
        partitioned_ddl = (
            f"{create_ddl}\nPARTITIONED BY (`{self.partition_column}`)",
            f"ALTER TABLE {load_table} RECOVER PARTITIONS",
        )
        return [
            *(partitioned_ddl if self.partition_column else [create_ddl]),
            f"CREATE VIEW IF NOT EXISTS {self.full_name} COMMENT {_quote_sql_string(self.comment)} AS SELECT * FROM {load_table}",
            f"ALTER VIEW {self.full_name} AS SELECT * FROM {load_table}",
        ]

    def register(self, spark: SparkSession) -> DataFrame:
        """Run the DDL and return the view as a DataFrame. Raises ``ValueError`` if a table already has its name."""
        if (
            spark.catalog.tableExists(self.full_name)
            and spark.catalog.getTable(self.full_name).tableType != "VIEW"
        ):
            raise ValueError(
                f"{self.full_name} is not a view; replacing it could delete data, so drop it yourself"
            )
        for statement in self.statements():
            spark.sql(statement)
        return spark.table(self.full_name)

"""Data quality checks: column profiling, primary key uniqueness and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from headworks.operators.aggregates import union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count and, for strings, total character count."""

    def build_profile_sql(name: str, dtype: str) -> str:
        char_count = (
            f"coalesce(sum(length(`{name}`)), 0)"
            if dtype == "string"
            else "bigint(NULL)"
        )
        return f"'{name}', count(*), count(*) - count(`{name}`), {char_count}"

    stack_args = ", ".join(build_profile_sql(name, dtype) for name, dtype in df.dtypes)
    return df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, row_count, null_count, text_chars)"
    )


def find_key_violations(
    tables: Mapping[str, DataFrame],
    parent_table: str,
    key: Sequence[str],
    child_tables: Sequence[str] = (),
) -> DataFrame:
    """Check that ``key`` is unique in ``parent_table`` and is a valid foreign key in ``child_tables``.

    Returns one row for the ``primary_key`` rule and one per child table, with counts of ``rows_checked``,
    ``violations`` and distinct ``bad_keys``. All tables are counted by key in a single aggregation with no
    join, so skewed keys are partially aggregated before the shuffle.
    """
    names = [parent_table, *child_tables]
    all_keys = union_all(
        tables[name].select(*key, lit(i).alias("_table"))
        for i, name in enumerate(names)
    )
    key_counts = all_keys.groupBy(*key).agg(
        *(expr(f"count_if(_table = {i}) AS n{i}") for i in range(len(names)))
    )

    def build_rule_sql(table_index: int, rule_name: str, violations: str) -> str:
        totals = f"coalesce(sum(n{table_index}), 0), coalesce(sum({violations}), 0), count_if({violations} > 0)"
        return f"'{names[table_index]}', '{rule_name}', {totals}"

    is_orphan = " AND ".join(["n0 = 0", *(f"`{column}` IS NOT NULL" for column in key)])
    rules = [build_rule_sql(0, "primary_key", "greatest(n0 - 1, 0)")]
    rules += [
        build_rule_sql(i, ",".join(key), f"if({is_orphan}, n{i}, 0)")
        for i in range(1, len(names))
    ]
    return key_counts.selectExpr(
        f"stack({len(rules)}, {', '.join(rules)}) AS (table_name, rule, rows_checked, violations, bad_keys)"
    )

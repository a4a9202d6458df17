"""Build a copy of the sample tables with synthetic data quality issues for testing.

The copy has extra nulls, random row order, duplicates across files, and negative and boundary values. In the skewed
variant, one ward, one demand ID and one duplicated record each account for a large fraction of a table.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headworks.sources.schemas import SCHEMAS
from tests.support import SMALL, append_raw_rows, read_raw

NON_NULLABLE_COLUMNS = {
    *(
        "city_id",
        "ward_id",
        "supply_id",
        "city_name",
        "slab_number",
        "file_name",
        "line_number",
    ),
    *("date", "start_date", "year", "month", "corrected_at", "is_void"),
}

EDGE_CASE_VALUES = {
    "supply_records": {
        "supply_deficit_mld": [-0.25, 0.0, 0.005, 0.025, 0.5, 1.5, 2.0],
        "supply_efficiency_pct": [50.0, 60.0],
        "hours_of_supply": [4.0],
        "demand_mld": [-0.000001, 0.0],
        "source_id": ["", "SRC9999"],
    },
    "wards": {"ward_type": ["", "SLUM/INFORMAL"]},
    "infrastructure": {"pipe_age_years": [0, 10, 25, 40, 100, 101]},
    "supply_disruptions": {
        "affected_wards": ["", "|", "W00000001|W00000001|", " W00000002|é|𝒲"],
        "cause": [""],
        "resolution_action": ["", ' "padded", \\ and\r\nbroken\r '],
    },
}


def _replace(table: pa.Table, column: str, mask: np.ndarray, value: object) -> pa.Table:
    updated = pc.if_else(mask, pa.scalar(value, table[column].type), table[column])
    return table.set_column(table.column_names.index(column), column, updated)


def _corrupt_table(name: str, rng: np.random.Generator, skewed: bool) -> pa.Table:
    table, primary_key = read_raw(SMALL, name), SCHEMAS[name].primary_key
    table = table.filter(~table.select(primary_key).to_pandas().duplicated().to_numpy())

    def random_mask(fraction: float) -> np.ndarray:
        return rng.random(len(table)) < fraction

    for column, values in EDGE_CASE_VALUES.get(name, {}).items():
        for value in values:
            table = _replace(table, column, random_mask(0.006), value)
    for column in table.column_names:
        if column not in NON_NULLABLE_COLUMNS and column not in primary_key:
            table = _replace(table, column, random_mask(0.02), None)

    is_fact = name in (
        "daily_demand",
        "supply_records",
        "supply_disruptions",
        "supply_corrections",
    )
    if is_fact and skewed and "ward_id" in table.column_names:
        table = _replace(table, "ward_id", random_mask(0.4), "W00000007")
    if name == "supply_records" and skewed:
        table = _replace(table, "demand_id", random_mask(0.4), "D0000000100")

    row_indices = [np.arange(len(table))]
    if is_fact:
        row_indices.append(np.flatnonzero(random_mask(0.05)))
        row_indices.append(np.full(len(table) // 2 if skewed else 0, len(table) - 1))
    return table.take(rng.permutation(np.concatenate(row_indices)))


def build_messy_input(output_dir: Path, skewed: bool = False) -> str:
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = _corrupt_table(name, rng, skewed)
        append_raw_rows(output_dir, name, table.slice(0, len(table) // 2))
        append_raw_rows(output_dir, name, table.slice(len(table) // 2))
    return str(output_dir)

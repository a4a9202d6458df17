"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    get,
    least,
    lit,
    sequence,
    struct,
)

from headworks.functions.numeric import flag
from headworks.operators.aggregates import union_all
from headworks.operators.neighbours import find_nearest_neighbours
from headworks.operators.sampling import uniform
from headworks.operators.windows import with_global_row_number
from headworks.session import materialize

NEIGHBOURS = 5

_ROWS_PER_BLOCK = 1024


def generate_smote_rows(
    df: DataFrame, row_id: str, features: Sequence[str], label: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Generate the synthetic rows needed to oversample every class to the size of the majority class.

    Each row is interpolated at a random ``weight`` between a parent and one of its ``k`` nearest neighbours in the
    same class. Samples are allocated evenly across parents, and each parent's weights are stratified from 0 to 1.
    Classes with at most ``k`` rows are skipped. The label must be a low-cardinality class code.
    """
    input_df = df.select(row_id, *features, label)
    class_sizes = dict(input_df.groupBy(label).count().collect())
    max_size = max(class_sizes.values(), default=0)
    parent_dfs = [
        _select_parent_rows(
            input_df.where(col(label) == value),
            row_id,
            features,
            k,
            size,
            wanted=max_size - size,
        )
        for value, size in class_sizes.items()
        if k < size < max_size
    ]
    empty_df = input_df.limit(0).withColumns(
        {"neighbours": array(struct(row_id, *features)), "_turns": lit(0)}
    )
    return _interpolate(union_all([empty_df, *parent_dfs]), row_id, features, label)


def _select_parent_rows(
    df: DataFrame, row_id: str, features: Sequence[str], k: int, size: int, wanted: int
) -> DataFrame:
    """Add neighbours and a sample count (``_turns``) to each row of a class. The remainder is allocated at random."""
    numbered_df = with_global_row_number(
        materialize(df), "_lot", [uniform("parent", row_id), row_id]
    )
    n_samples = lit(wanted // size) + flag(col("_lot") <= wanted % size)
    return find_nearest_neighbours(
        numbered_df.withColumn("_turns", n_samples).drop("_lot"), row_id, features, k
    )


def _interpolate(
    parents_df: DataFrame, row_id: str, features: Sequence[str], label: str
) -> DataFrame:
    # A very small class needs many samples per parent, so distribute them across partitions in blocks.
    last_index = col("_turns").cast("bigint") - 1
    block_start = col("_block")
    blocks_df = parents_df.where("_turns > 0").withColumn(
        "_block",
        explode(sequence(lit(0), last_index, lit(_ROWS_PER_BLOCK).cast("bigint"))),
    )
    n_partitions = int(parents_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded_df = blocks_df.repartition(n_partitions, row_id, block_start).withColumn(
        "_turn",
        explode(
            sequence(block_start, least(block_start + _ROWS_PER_BLOCK - 1, last_index))
        ),
    )
    neighbour_index = (
        uniform("neighbour", row_id, "_turn") * F.size("neighbours")
    ).cast("int")
    weight = (col("_turn") + uniform("gap", row_id, "_turn")) / col("_turns")
    samples_df = exploded_df.withColumns(
        {"_towards": get("neighbours", neighbour_index), "weight": weight}
    )
    neighbour = col("_towards")
    return samples_df.select(
        concat_ws("-", row_id, "_turn").alias("synthetic_id"),
        col(row_id).alias("parent_id"),
        neighbour[row_id].alias("neighbour_id"),
        "weight",
        *(
            (col(name) + col("weight") * (neighbour[name] - col(name))).alias(name)
            for name in features
        ),
        label,
    )

"""Surrogate ids for appended rows, increasing with the sort order, without a single task.

A global ``row_number`` would move every row into one task. Instead the rows are
range-partitioned by the sort order, each task numbers its own rows, and a tiny
table of per-partition counts gives each task its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PARTITION = "_part"
POSITION = "_pos"


def tag_positions(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sorts globally and tags each row with its partition and position in it.

    Materialize the result (stage or checkpoint) before :func:`assign_ids` so that the
    tags cannot change when a task is recomputed.
    """
    ordered = df.orderBy(*order_by)
    # The low 33 bits of the monotonically increasing id count rows within a partition.
    return ordered.select(
        "*",
        F.spark_partition_id().alias(PARTITION),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(POSITION),
    )


def assign_ids(tagged: DataFrame, start: int, id_col: str = "id") -> DataFrame:
    """Gives tagged rows the ids ``start + 1, start + 2, ...`` in their sort order."""
    counts = tagged.groupBy(PARTITION).agg(F.count("*").alias("_n"))
    before = Window.orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        PARTITION, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition of the sorted data: bounded by the partition count.
    with_offset = tagged.join(F.broadcast(offsets), PARTITION)
    ids = F.lit(start) + F.col("_offset") + F.col(POSITION) + F.lit(1)
    return with_offset.select(
        ids.cast("long").alias(id_col),
        *[F.col(f"`{c}`") for c in tagged.columns if c not in (PARTITION, POSITION)],
    )

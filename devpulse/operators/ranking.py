"""Consecutive positions in a global order without funnelling rows through one task.

Rows are range-partitioned and sorted, the sorted rows are materialised with a reliable
checkpoint, and each row's position is its group's running count in earlier partitions
plus its index inside its own partition. Only a table of per-partition counts (one row
per Spark partition and group) is aggregated, and it is broadcast back after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.session import checkpoint_root

# Largest per-partition count table that is broadcast; beyond it the join shuffles.
MAX_BROADCAST_ROWS = 200_000


def positions_in_order(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    name: str = "position",
    start: int = 0,
) -> DataFrame:
    """Adds ``name``: ``start``, ``start + 1``, ... in ``order`` within each group.

    ``order`` must make rows unique within a group, so positions are deterministic.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in group_cols]
    sorted_rows = (
        df.orderBy(*keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = sorted_rows.groupBy("_pid", *group_cols).agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first_row")
    )
    w = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy("_pid")
    blocks = blocks.withColumn(
        "_base", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    if blocks.count() <= MAX_BROADCAST_ROWS:
        blocks = F.broadcast(blocks)
    joined = sorted_rows.join(blocks, ["_pid", *group_cols], "inner", )
    position = F.lit(start) + F.col("_base") + F.col("_row") - F.col("_first_row")
    return joined.withColumn(name, position.cast("bigint")).drop("_pid", "_row", "_first_row", "_base")

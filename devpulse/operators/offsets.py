"""Consumer offsets: resume points, lag, rewinds, reads from saved offsets and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIPLE = ["group_id", "topic", "partition"]

# Micro-batch length used to cut broker records into batches, in milliseconds.
BATCH_MILLIS = 5000


def latest_commits(commits: DataFrame) -> DataFrame:
    """Current resume point per (group, topic, partition): the latest commit wins, even a rewind.

    Among commits with the same time the larger offset wins.
    """
    order = F.struct("committed_at", "until_offset")
    return commits.groupBy(*TRIPLE).agg(
        F.max_by(F.struct("until_offset", "committed_at"), order).alias("_last"),
        F.count("*").alias("commits"),
    ).select(*TRIPLE, "_last.until_offset", "_last.committed_at", "commits")


def commit_anomalies(commits: DataFrame) -> DataFrame:
    """Commits that move a partition backwards relative to the commit just before."""
    w = Window.partitionBy(*TRIPLE).orderBy("committed_at", "until_offset")
    with_prev = commits.withColumn("previous_offset", F.lag("until_offset").over(w))
    return with_prev.where(F.col("until_offset") < F.col("previous_offset")).select(
        *TRIPLE,
        "committed_at",
        "previous_offset",
        "until_offset",
        (F.col("previous_offset") - F.col("until_offset")).alias("rewound"),
    )


def partition_extents(records: DataFrame) -> DataFrame:
    """First offset and end offset (last plus one) of each (topic, partition)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition of the topics it commits for."""
    groups = commits.select("group_id", "topic").distinct()
    extents = partition_extents(records)
    latest = latest_commits(commits).select(*TRIPLE, F.col("until_offset").alias("committed"))
    lag = F.col("end_offset") - F.coalesce(F.col("committed"), F.col("first_offset"))
    return (
        groups.join(extents, "topic")
        .join(latest, TRIPLE, "left")
        .select(*TRIPLE, "first_offset", "end_offset", "committed", lag.alias("lag"))
    )


def saved_offsets(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Saved resume point per partition of one group and topic."""
    mine = commits.where((F.col("group_id") == group) & (F.col("topic") == topic))
    return latest_commits(mine).select("partition", F.col("until_offset").alias("_saved"))


def read_from_saved(records: DataFrame, saved: DataFrame) -> DataFrame:
    """Records at or after their partition's saved offset; partitions never saved read all.

    The saved table has one row per partition, so it is broadcast.
    """
    joined = records.join(F.broadcast(saved), "partition", "left")
    return joined.where(F.col("_saved").isNull() | (F.col("offset") >= F.col("_saved"))).drop(
        "_saved"
    )


def next_offsets(read: DataFrame, saved: DataFrame, all_partitions: DataFrame) -> DataFrame:
    """New resume point per partition after a run: last offset read plus one, else unchanged."""
    consumed = read.groupBy("partition").agg((F.max("offset") + 1).alias("_read_end"))
    parts = all_partitions.select("partition").unionByName(saved.select("partition")).distinct()
    return (
        parts.join(consumed, "partition", "left")
        .join(F.broadcast(saved), "partition", "left")
        .select("partition", F.coalesce("_read_end", "_saved").alias("until_offset"))
    )


def batch_id(ts_col: str = "timestamp") -> F.Column:
    """Micro-batch number: 5-second windows of the record timestamp."""
    return F.floor(F.unix_millis(F.col(ts_col)) / F.lit(BATCH_MILLIS)).cast("bigint")


def offset_ranges(records: DataFrame) -> DataFrame:
    """Half-open offset range and record count per (batch, partition)."""
    return (
        records.withColumn("batch_id", batch_id())
        .groupBy("batch_id", "partition")
        .agg(
            F.min("offset").alias("from_offset"),
            (F.max("offset") + 1).alias("until_offset"),
            F.count("*").alias("records"),
        )
    )


def batch_row_counts(checked: DataFrame, winners: DataFrame) -> DataFrame:
    """Records read, valid records and first launches written per (batch, partition).

    ``checked`` has every record with ``reason`` (null when valid); ``winners`` has the
    ``partition`` and ``offset`` of each first launch per day.
    """
    marked = checked.select("partition", "offset", "timestamp", "reason").join(
        winners.select("partition", "offset", F.lit(True).alias("_won")),
        ["partition", "offset"],
        "left",
    )
    return (
        marked.withColumn("batch_id", batch_id())
        .groupBy("batch_id", "partition")
        .agg(
            F.count("*").alias("records_in"),
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.coalesce("_won", F.lit(False))).alias("written"),
        )
    )

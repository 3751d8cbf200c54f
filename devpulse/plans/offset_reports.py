"""Consumer offset reports and the offset bookkeeping of a consumer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import launches, offsets
from devpulse.session import scratch_path
from devpulse.sinks import partitioned
from devpulse.sources import tables

COMMITS_SCHEMA = "group_id STRING, topic STRING, partition INT, until_offset BIGINT, committed_at TIMESTAMP"


def latest_committed_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.latest_commits(tables.consumer_offsets(spark, base_dir))


def offset_commit_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.commit_anomalies(tables.consumer_offsets(spark, base_dir))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.consumer_lag(
        tables.topic_records(spark, base_dir), tables.consumer_offsets(spark, base_dir)
    )


def read_from_saved_offsets(
    spark: SparkSession, base_dir: str, topic: str = "app_start", group: str = "dau_app"
) -> DataFrame:
    records = launches.of_topic(tables.topic_records(spark, base_dir), topic)
    saved = offsets.saved_offsets(tables.consumer_offsets(spark, base_dir), group, topic)
    return offsets.read_from_saved(records, saved).select("partition", "offset", "timestamp", "value")


def save_offsets_after_run(
    spark: SparkSession,
    records: DataFrame,
    commits: DataFrame,
    commits_path: str,
    topic: str = "app_start",
    group: str = "dau_app",
) -> DataFrame:
    """Commits the group's new resume points after a run, one new commit row per partition.

    Call it only after the run's data write has succeeded. Returns the saved points.
    """
    topic_records = launches.of_topic(records, topic)
    saved = offsets.saved_offsets(commits, group, topic)
    read = offsets.read_from_saved(topic_records, saved)
    points = offsets.next_offsets(read, saved, topic_records.select("partition").distinct())
    rows = points.select(
        F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", "until_offset",
        F.current_timestamp().alias("committed_at"),
    )
    partitioned.append(rows, commits_path)
    return rows.drop("committed_at")


def save_consumer_offsets(
    spark: SparkSession, base_dir: str, topic: str = "app_start", group: str = "dau_app"
) -> DataFrame:
    path = scratch_path(spark, "commits")
    save_offsets_after_run(
        spark, tables.topic_records(spark, base_dir), tables.consumer_offsets(spark, base_dir),
        path, topic, group,
    )
    return spark.read.schema(COMMITS_SCHEMA).parquet(path).select(
        "group_id", "topic", "partition", "until_offset"
    )

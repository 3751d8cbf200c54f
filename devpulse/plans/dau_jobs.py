"""The daily-active-devices job in batch, and the jobs around its per-day index.

``dau_batch_job`` reads a launch topic, quarantines invalid records, keeps each device's
first-arriving launch per event day, inserts it into a table partitioned by ``dt`` and
keyed by ``(dt, mid)``, and only then commits the consumed offsets for its group. A device
already written for a day is never written again, so a rerun or a replay changes nothing.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions import time_labels as tl
from devpulse.operators import index, launches, offsets
from devpulse.plans import launch_reports as reports
from devpulse.session import scratch_path
from devpulse.sinks import partitioned
from devpulse.sinks.first_launches import (
    DAU_TABLE,
    FirstLaunchOutputs,
    write_first_launches,
)
from devpulse.sources import tables

DAY_TABLE = (
    "mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, dt STRING, hr STRING, mi STRING, "
    "ts BIGINT, day STRING"
)


def read_dau(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAU_TABLE).parquet(path).select(*schemas.DAU_RECORD_COLUMNS)


def dau_batch_job(
    spark: SparkSession,
    topic_path: str,
    output_root: str,
    topic: str = "app_start",
    group: str = "dau_app",
    tz: str = "UTC",
) -> FirstLaunchOutputs:
    """Runs the daily-active job over a stored topic and commits offsets after the write."""
    out = FirstLaunchOutputs(output_root.rstrip("/"))
    records = launches.of_topic(tables.read_parquet(spark, topic_path, schemas.TOPIC_RECORDS), topic)
    write_first_launches(spark, records, out, tz, group=group)
    return out


def dau_batch(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    out = dau_batch_job(
        spark, tables.table_path(base_dir, "topic_records"), scratch_path(spark, "dau_batch"), tz=tz
    )
    return read_dau(spark, out.table)


def daily_partitioned_write(
    spark: SparkSession, base_dir: str, by: str = "event", tz: str = "UTC"
) -> DataFrame:
    """First launches written to one folder per day: the event day, or the processing day."""
    if by not in ("event", "processing"):
        raise ValueError("by must be 'event' or 'processing'")
    w = reports.winners(spark, base_dir, tz)
    day = F.col("dt") if by == "event" else tl.arrival_day(F.col("timestamp"), tz)
    rows = w.withColumn("day", day).select(
        "mid", "uid", "ar", "ch", "vc", "dt", "hr", F.lit("00").alias("mi"), "ts", "day"
    )
    path = scratch_path(spark, "daily_write")
    partitioned.overwrite_partitions(rows, path, ["day"])
    return spark.read.schema(DAY_TABLE).parquet(path).select(
        "day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"
    )


def _dau_rows(spark: SparkSession, base_dir: str, tz: str) -> DataFrame:
    return launches.dau_record(reports.winners(spark, base_dir, tz))


def keyed_upsert(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Merges recomputed first launches into the existing index by ``(dt, mid)``."""
    root = scratch_path(spark, "upsert")
    target = index.index_by_device_day(tables.dau_docs(spark, base_dir)).select(
        *schemas.DAU_RECORD_COLUMNS
    )
    partitioned.overwrite_partitions(target, f"{root}/table", ["dt"])
    partitioned.upsert(
        spark, _dau_rows(spark, base_dir, tz), f"{root}/table", f"{root}/staging",
        DAU_TABLE, ["dt", "mid"], "dt",
    )
    return read_dau(spark, f"{root}/table")


def new_devices_increment(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """First launches whose ``(dt, mid)`` the existing index does not hold under any name."""
    return index.unseen(_dau_rows(spark, base_dir, tz), tables.dau_docs(spark, base_dir)).select(
        *schemas.DAU_RECORD_COLUMNS
    )


def dau_legacy_layout(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """First launches stored the legacy way: one index per processing day, keyed by device."""
    return index.legacy_layout(reports.winners(spark, base_dir, tz), tz)


def dau_index_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    indexed = index.index_by_device_day(tables.dau_docs(spark, base_dir))
    return index.reconcile(indexed, reports.winners(spark, base_dir, "UTC"))


def dau_index_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return index.index_inventory(tables.dau_docs(spark, base_dir))


def resume_job(
    spark: SparkSession,
    topic_records: DataFrame,
    commits: DataFrame,
    seen_index: DataFrame,
    output_root: str,
    topic: str = "app_start",
    group: str = "dau_app",
    tz: str = "UTC",
) -> FirstLaunchOutputs:
    """Restarts the daily-active job after a stop.

    Reads each partition from the group's saved offset, keeps first launches whose
    ``(dt, mid)`` the existing index does not hold, writes them, quarantines invalid records,
    and only then commits the new offsets. Rerunning it, or crashing between the write and the commit, leaves
    the same rows in the target.
    """
    out = FirstLaunchOutputs(output_root.rstrip("/"))
    records = launches.of_topic(topic_records, topic)
    saved = offsets.saved_offsets(commits, group, topic)
    to_read = offsets.read_from_saved(records, saved)
    write_first_launches(spark, to_read, out, tz, known=seen_index, group=group)
    return out


def stream_resume(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    out = resume_job(
        spark,
        tables.topic_records(spark, base_dir),
        tables.consumer_offsets(spark, base_dir),
        tables.dau_docs(spark, base_dir),
        scratch_path(spark, "resume"),
        tz=tz,
    )
    return read_dau(spark, out.table)

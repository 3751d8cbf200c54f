"""The collector job and its reports over the landing data (``raw_logs``).

``collect_app_logs_job`` is the restartable batch job: it archives every request verbatim
by arrival day, appends launch and event bodies to their topics and stores quarantined
requests with a reason. Each sink is keyed by the request number, so a rerun after a stop
writes nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions import time_labels as tl
from devpulse.operators import collector, launches
from devpulse.session import scratch_path
from devpulse.sinks import partitioned
from devpulse.sources import tables

ARCHIVE_SCHEMA = "req_seq BIGINT, body STRING, ingest_dt STRING"
TOPIC_SINK_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING, "
    "req_seq BIGINT, day STRING"
)
QUARANTINE_SCHEMA = "req_seq BIGINT, received_at TIMESTAMP, body STRING, reason STRING, ingest_dt STRING"
DAU_SCHEMA = (
    "mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, hr STRING, mi STRING, ts BIGINT, dt STRING"
)


@dataclass(frozen=True)
class CollectorOutputs:
    """Folders written by the collector under one output root."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def ingest_raw_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing data read with its declared schema, one row per request number."""
    return collector.distinct_requests(tables.raw_logs(spark, base_dir))


def route_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return collector.classify(ingest_raw_logs(spark, base_dir)).select("req_seq", "route")


def route_counts_by_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return collector.route_counts_by_day(collector.classify(ingest_raw_logs(spark, base_dir), tz))


def repeated_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return collector.repeated_bodies(ingest_raw_logs(spark, base_dir))


def message_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return collector.field_profile(ingest_raw_logs(spark, base_dir))


def extract_common_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return collector.common_fields(ingest_raw_logs(spark, base_dir))


def write_archive(requests: DataFrame, path: str, tz: str = "UTC") -> None:
    """Stores each request verbatim under its arrival day; rewriting a day replaces that day."""
    rows = requests.select(
        "req_seq", "body", tl.arrival_day(F.col("received_at"), tz).alias("ingest_dt")
    )
    partitioned.overwrite_partitions(rows, path, ["ingest_dt"])


def archive_raw_logs(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    path = scratch_path(spark, "archive")
    write_archive(ingest_raw_logs(spark, base_dir), path, tz)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select("ingest_dt", "req_seq", "body")


def publish_topics(spark: SparkSession, base_dir: str, partitions: int = 4) -> DataFrame:
    """Routed requests as topic records, written split by topic and read back."""
    routed = collector.classify(ingest_raw_logs(spark, base_dir))
    records = collector.publish_records(routed, partitions)
    path = scratch_path(spark, "topics")
    partitioned.append(records, path, ["topic"], gather=False)
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(path).select(
        "topic", "partition", "offset", "timestamp", "value"
    )


def publish_new(
    spark: SparkSession,
    routed: DataFrame,
    out: CollectorOutputs,
    partitions: int,
    launch_topic: str,
    event_topic: str,
) -> None:
    """Appends routed requests not yet published, continuing each partition's offsets."""
    fresh = routed.where(F.col("route") != "quarantine").withColumnRenamed("ingest_dt", "day")
    existing = partitioned.read_table(spark, out.topics, TOPIC_SINK_SCHEMA)
    if existing is not None:
        seen = partitioned.rows_in_partitions(existing, fresh, "day").select("req_seq")
        fresh = fresh.join(seen, "req_seq", "left_anti")
    records = collector.publish_records(fresh, partitions, launch_topic, event_topic, carry=("day",))
    if existing is not None:
        bases = existing.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_base"))
        records = records.join(F.broadcast(bases), ["topic", "partition"], "left").withColumn(
            "offset", F.col("offset") + F.coalesce("_base", F.lit(0))
        )
    columns = spark.createDataFrame([], TOPIC_SINK_SCHEMA).columns
    # Records come by topic, partition and arrival, so a task has few days and makes few files.
    partitioned.append(records.select(*columns), out.topics, ["topic", "day"], gather=False)


def collect_app_logs_job(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    launch_topic: str = collector.LAUNCH_TOPIC,
    event_topic: str = collector.EVENT_TOPIC,
    tz: str = "UTC",
    partitions: int = 4,
) -> CollectorOutputs:
    """Archives, routes and publishes the landing data at ``input_path``.

    Every request is archived as it came before any is parsed. Each sink skips requests it
    already holds, so rerunning after a failure at any point completes the work without
    duplicates.
    """
    out = CollectorOutputs(output_root.rstrip("/"))
    raw = tables.read_parquet(spark, input_path, schemas.RAW_LOGS)
    requests = collector.distinct_requests(raw)
    archive_rows = requests.select("req_seq", "body", tl.arrival_day(F.col("received_at"), tz).alias("ingest_dt"))
    partitioned.insert_new_keys(
        spark, archive_rows, out.archive, ARCHIVE_SCHEMA, ["req_seq"], "ingest_dt"
    )
    # Two sinks read the routed requests; lost blocks are computed again from the landing data.
    routed = collector.classify(requests, tz).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_new(spark, routed, out, partitions, launch_topic, event_topic)
        bad = launches.parse_messages(
            routed.where(F.col("route") == "quarantine"), value_col="body"
        ).select("req_seq", "received_at", "body", "reason", "ingest_dt")
        partitioned.insert_new_keys(
            spark, bad, out.quarantine, QUARANTINE_SCHEMA, ["req_seq"], "ingest_dt"
        )
    finally:
        routed.unpersist()
    return out


def collected_requests(
    spark: SparkSession, out: CollectorOutputs, launch_topic: str = collector.LAUNCH_TOPIC
) -> DataFrame:
    """Reads the sinks back as ``req_seq, ingest_dt, route, body``."""
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(out.archive)
    topics = spark.read.schema(TOPIC_SINK_SCHEMA).parquet(out.topics).select(
        "req_seq", F.when(F.col("topic") == launch_topic, "launch").otherwise("event").alias("_r")
    )
    quarantined = spark.read.schema(QUARANTINE_SCHEMA).parquet(out.quarantine).select(
        "req_seq", F.lit("quarantine").alias("_q")
    )
    return (
        archive.join(topics, "req_seq", "left")
        .join(quarantined, "req_seq", "left")
        .select("req_seq", "ingest_dt", F.coalesce("_r", "_q").alias("route"), "body")
    )


def collect_app_logs(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    out = collect_app_logs_job(
        spark, tables.table_path(base_dir, "raw_logs"), scratch_path(spark, "collector"), tz=tz
    )
    return collected_requests(spark, out)


def dau_backfill_from_archive(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Rebuilds the daily-active table from archived launch requests.

    Invalid launches are quarantined with a reason; only the produced ``dt`` partitions of
    the target are replaced.
    """
    root = scratch_path(spark, "backfill")
    routed = collector.classify(ingest_raw_logs(spark, base_dir), tz).where(F.col("route") == "launch")
    checked = launches.parse_messages(routed, value_col="body")
    bad = checked.where(F.col("reason").isNotNull()).select("req_seq", "received_at", "body", "reason", "ingest_dt")
    partitioned.overwrite_partitions(bad, f"{root}/quarantine", ["ingest_dt"])
    valid = checked.where(F.col("reason").isNull()).withColumns(
        {"dt": tl.event_day(F.col("ts"), tz), "hr": tl.event_hour(F.col("ts"), tz)}
    )
    firsts = launches.first_per_key(valid, ["dt", "mid"], [F.col("received_at").asc(), F.col("req_seq").asc()])
    partitioned.overwrite_partitions(launches.dau_record(firsts), f"{root}/dau", ["dt"])
    return spark.read.schema(DAU_SCHEMA).parquet(f"{root}/dau").select(
        "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"
    )

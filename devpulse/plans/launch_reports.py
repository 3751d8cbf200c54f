"""Reports over the launch topic. Each function reads the tables under ``base_dir``.

All of them start from the same chain: the topic's records, validated and typed
(``parse_app_log``), labelled with event day and hour, and, where first launches are
needed, reduced to the first-arriving launch per device and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions import time_labels as tl
from devpulse.operators import activity, expiry, index, launches, offsets, sketches
from devpulse.session import scratch_path
from devpulse.sinks.partitioned import overwrite_partitions
from devpulse.sources import tables

LAUNCH_TOPIC = "app_start"

# Upper bounds of the arrival-delay buckets, in milliseconds.
DELAY_BUCKETS = [(0, "early"), (60_000, "<1m"), (3_600_000, "<1h"), (86_400_000, "<1d")]


def launch_records(spark: SparkSession, base_dir: str, topic: str = LAUNCH_TOPIC) -> DataFrame:
    return launches.of_topic(tables.topic_records(spark, base_dir), topic)


def valid_launches(
    spark: SparkSession, base_dir: str, tz: str = "UTC", topic: str = LAUNCH_TOPIC
) -> DataFrame:
    return launches.valid_launches(launch_records(spark, base_dir, topic), tz)


def winners(spark: SparkSession, base_dir: str, tz: str = "UTC", topic: str = LAUNCH_TOPIC) -> DataFrame:
    return launches.first_launch_per_day(valid_launches(spark, base_dir, tz, topic))


def parse_app_log(spark: SparkSession, base_dir: str, topic: str = LAUNCH_TOPIC) -> DataFrame:
    """Valid launch messages as typed envelope rows."""
    parsed = launches.parse_messages(launch_records(spark, base_dir, topic))
    return parsed.where(F.col("reason").isNull()).select(
        "partition", "offset", *launches.ENVELOPE_COLUMNS
    )


def quarantine_app_logs(spark: SparkSession, base_dir: str, topic: str = LAUNCH_TOPIC) -> DataFrame:
    """Rejected launch messages with the first reason; also stored as their own table."""
    rejected = launches.rejected_launches(launch_records(spark, base_dir, topic)).select(
        "partition", "offset", "value", "reason"
    )
    path = scratch_path(spark, "quarantine")
    overwrite_partitions(rejected, path, ["reason"])
    return spark.read.schema(rejected.schema).parquet(path).select("partition", "offset", "value", "reason")


def quarantine_reason_counts(spark: SparkSession, base_dir: str, topic: str = LAUNCH_TOPIC) -> DataFrame:
    rejected = launches.rejected_launches(launch_records(spark, base_dir, topic))
    return rejected.groupBy("partition", "reason").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def event_day_hour(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return valid_launches(spark, base_dir, tz).select("partition", "offset", "ts", "dt", "hr")


def dau_record(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Every valid launch flattened to the daily-active record, before de-duplication."""
    v = valid_launches(spark, base_dir, tz)
    return v.select(
        "partition", "offset", "mid", "uid", "ar", "ch", "vc", "dt", "hr",
        F.lit("00").alias("mi"), "ts",
    )


def processing_day_index_name(
    spark: SparkSession, base_dir: str, prefix: str = index.INDEX_PREFIX, tz: str = "UTC"
) -> DataFrame:
    """Target collection of every record, named after its processing (arrival) day."""
    return launch_records(spark, base_dir).select(
        "partition",
        "offset",
        F.concat(F.lit(prefix), tl.arrival_day(F.col("timestamp"), tz)).alias("index_name"),
    )


def first_launch_per_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return winners(spark, base_dir, tz).select(
        "partition", "offset", "mid", "uid", "ar", "ch", "vc", "start", "dt", "hr", "ts"
    )


def daily_active_devices(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.daily_active_devices(valid_launches(spark, base_dir, tz))


def daily_active_devices_local_tz(
    spark: SparkSession, base_dir: str, tz: str = "Asia/Shanghai"
) -> DataFrame:
    """DAU with days cut in a local zone, as a deployment's default zone would cut them."""
    return activity.daily_active_devices(valid_launches(spark, base_dir, tz))


def daily_device_set(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """The seen set, stored partitioned by ``dt`` so a batch reads only its own days."""
    pairs = activity.daily_device_set(valid_launches(spark, base_dir, tz))
    path = scratch_path(spark, "device_set")
    overwrite_partitions(pairs, path, ["dt"])
    return spark.read.schema("mid STRING, dt STRING").parquet(path).select("dt", "mid")


def dau_by_hour(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.dau_by_hour(winners(spark, base_dir, tz))


def dau_by_area(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.dau_by_area(winners(spark, base_dir, tz))


def dau_by_channel(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.dau_by_channel(winners(spark, base_dir, tz))


def dau_rollup_channel_version(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.dau_rollup_channel_version(winners(spark, base_dir, tz))


def device_first_seen_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.device_first_seen_day(valid_launches(spark, base_dir, tz))


def _device_days(spark: SparkSession, base_dir: str, tz: str) -> DataFrame:
    return activity.daily_device_set(valid_launches(spark, base_dir, tz))


def new_devices_per_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.new_devices_per_day(_device_days(spark, base_dir, tz))


def next_day_retention(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.next_day_retention(_device_days(spark, base_dir, tz))


def rolling_7day_active_devices(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.rolling_active_devices(_device_days(spark, base_dir, tz), 7)


def monthly_active_devices(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.monthly_active_devices(_device_days(spark, base_dir, tz))


def launch_heavy_devices(spark: SparkSession, base_dir: str, k: int = 10, tz: str = "UTC") -> DataFrame:
    return activity.launch_heavy_devices(valid_launches(spark, base_dir, tz), k)


def arrival_vs_event_winners(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return activity.arrival_vs_event_winners(valid_launches(spark, base_dir, tz))


def _delays(spark: SparkSession, base_dir: str, tz: str) -> DataFrame:
    v = valid_launches(spark, base_dir, tz)
    return v.withColumn("delay_ms", F.unix_millis("timestamp") - F.col("ts"))


def late_arrival_profile(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Launch counts and largest delay per event day and delay bucket."""
    d = _delays(spark, base_dir, tz)
    bucket = F.lit(">=1d")
    for limit, label in reversed(DELAY_BUCKETS):
        bucket = F.when(F.col("delay_ms") < limit, F.lit(label)).otherwise(bucket)
    return d.withColumn("bucket", bucket).groupBy("dt", "bucket").agg(
        F.count("*").alias("records"), F.max("delay_ms").alias("max_delay_ms")
    )


def arrival_delay_quantiles(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return sketches.arrival_delay_quantiles(_delays(spark, base_dir, tz))


def approx_daily_active_devices(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return sketches.approx_daily_active_devices(valid_launches(spark, base_dir, tz))


def approx_dau_by_channel(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return sketches.approx_dau_by_channel(valid_launches(spark, base_dir, tz))


def approx_monthly_active_devices(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return sketches.approx_monthly_active_devices(_device_days(spark, base_dir, tz))


def approx_heavy_devices(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return sketches.approx_heavy_devices(valid_launches(spark, base_dir, tz))


def stream_late_arrivals(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """First launches that arrived after their event day ended, which a watermark would drop."""
    w = winners(spark, base_dir, tz).withColumn("_end", tl.day_end_instant(F.col("dt"), tz))
    late = w.where(F.col("timestamp") >= F.col("_end"))
    hours = F.floor((F.unix_micros("timestamp") - F.unix_micros("_end")) / F.lit(3_600_000_000))
    return late.select(
        "mid", "dt", "ts", F.col("timestamp").alias("arrived_at"), hours.cast("bigint").alias("hours_late")
    )


def stream_state_expiry(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Launches emitted under the legacy 24-hour idle expiry of each day's device set."""
    emitted = expiry.expiring_first_launches(valid_launches(spark, base_dir, tz))
    return emitted.select(
        "partition", "offset", "mid", "uid", "ar", "ch", "vc", "dt", "hr", F.lit("00").alias("mi"), "ts"
    )


def offset_ranges(spark: SparkSession, base_dir: str, topic: str = LAUNCH_TOPIC) -> DataFrame:
    """Offset range per 5-second batch and partition, stored as an audit table."""
    ranges = offsets.offset_ranges(launch_records(spark, base_dir, topic))
    path = scratch_path(spark, "offset_ranges")
    overwrite_partitions(ranges, path, ["partition"])
    return spark.read.schema(ranges.schema).parquet(path).select(
        "batch_id", "partition", "from_offset", "until_offset", "records"
    )


def batch_row_counts(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    records = launch_records(spark, base_dir)
    checked = launches.parse_messages(records)
    valid = checked.where(F.col("reason").isNull()).withColumns(
        {"dt": tl.event_day(F.col("ts"), tz), "hr": tl.event_hour(F.col("ts"), tz)}
    )
    return offsets.batch_row_counts(checked, launches.first_launch_per_day(valid))

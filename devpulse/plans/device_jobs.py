"""Reports that look back over each device's past: its attributes in time, and what led to a payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions import json_fields as jf
from devpulse.functions import time_labels as tl
from devpulse.operators import activity, event_details, history, launches
from devpulse.plans.event_jobs import EVENT_TOPIC
from devpulse.plans.launch_reports import LAUNCH_TOPIC
from devpulse.session import scratch_path
from devpulse.sinks import partitioned
from devpulse.sources import tables

ATTRIBUTES = ["uid", "ar", "ch", "vc"]
PAYMENT_PAGE = "payment"


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` read back from a table of their own, so that messages are parsed once."""
    path = scratch_path(spark, name)
    partitioned.append(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def device_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of equal user, area, channel and app version of each device, for lookups of any past moment."""
    records = launches.of_topic(tables.topic_records(spark, base_dir), LAUNCH_TOPIC)
    valid = launches.parse_messages(records).where(F.col("reason").isNull())
    known = valid.select("mid", *history.RECORD_ORDER, *ATTRIBUTES).withColumn("ch", activity.clean_channel(F.col("ch")))
    return history.attribute_periods(_written(spark, known, "device_attributes"), ATTRIBUTES)


def _entry(parsed: Column) -> Column:
    path = f"{jf.MESSAGE}.start.entry"
    return F.when(jf.json_type(parsed, path) == "STRING", jf.text_at(parsed, path))


def launch_attribution(spark: SparkSession, base_dir: str, tz: str = "UTC", page: str = PAYMENT_PAGE) -> DataFrame:
    """How often each way of opening the app led to a payment, per day of the launch.

    A payment, a view of ``page``, is credited to the device's latest launch at or before it.
    """
    records = tables.topic_records(spark, base_dir).where(F.col("topic").isin(LAUNCH_TOPIC, EVENT_TOPIC))
    page_id = event_details.readers(F.col("value"))[event_details.PAGE_ID]
    valid = launches.parse_messages(records, also={"entry": _entry, "page_id": page_id}).where(F.col("reason").isNull())
    is_launch = F.col("topic") == LAUNCH_TOPIC
    launch = F.when(is_launch, F.struct(*history.RECORD_ORDER, "entry"))
    rows = _written(spark, valid.where(is_launch | (F.col("page_id") == page)).select("mid", "ts", launch.alias("launch")), "launches_and_payments")
    started, payments = rows.where(F.col("launch").isNotNull()), rows.where(F.col("launch").isNull()).select("mid", "ts")
    credited = history.credited_launches(started, payments)
    group = [tl.event_day(F.col("launch.ts"), tz).alias("dt"), F.col("launch.entry").alias("entry")]
    none = F.lit(0).cast("long")
    counted = started.select(*group, F.lit(1).cast("long").alias("launches"), none.alias("payments"), none.alias("paying")).unionByName(
        credited.select(*group, none.alias("launches"), F.col("events").alias("payments"), F.lit(1).cast("long").alias("paying"))
    )
    totals = counted.groupBy("dt", "entry").agg(*[F.sum(c).alias(c) for c in ("launches", "payments", "paying")])
    return totals.withColumn("rate", F.col("paying") / F.col("launches"))

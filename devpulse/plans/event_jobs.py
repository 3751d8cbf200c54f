"""Jobs and reports over event messages: detail tables, visits and the way to a purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions import time_labels as tl
from devpulse.operators import event_details, launches, visits
from devpulse.plans.launch_reports import LAUNCH_TOPIC
from devpulse.session import scratch_path
from devpulse.sinks import partitioned
from devpulse.sinks.first_launches import QUARANTINE_TABLE
from devpulse.sources import tables

EVENT_TOPIC = "app_event"
DETAIL_TABLE = (
    "partition INT, offset BIGINT, pos INT, mid STRING, page_id STRING, code STRING, item_type STRING, "
    "item STRING, kind STRING, dt STRING"
)


def event_tables_job(
    spark: SparkSession, topic_path: str, output_root: str, topic: str = EVENT_TOPIC, tz: str = "UTC"
) -> str:
    """Writes the details of a stored event topic and returns their folder.

    Under ``details`` each kind has a folder of its own, partitioned by ``dt``. Messages that are
    not valid go to ``quarantine`` with the reason. A rerun adds what is new and nothing twice.
    """
    root = output_root.rstrip("/")
    records = launches.of_topic(tables.read_parquet(spark, topic_path, schemas.TOPIC_RECORDS), topic)
    checked = launches.parse_messages(records, also=event_details.readers(F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = checked.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason", "topic")
        partitioned.insert_new_keys(
            spark, bad, f"{root}/quarantine", QUARANTINE_TABLE, ["topic", "partition", "offset"], "topic"
        )
        valid = checked.where(F.col("reason").isNull()).withColumn("dt", tl.event_day(F.col("ts"), tz))
        partitioned.insert_new_keys(
            spark, event_details.explode_details(valid), f"{root}/details", DETAIL_TABLE,
            ["partition", "offset", "kind", "pos"], "dt", tables=["kind"],
        )
    finally:
        checked.unpersist()
    return f"{root}/details"


def event_detail_tables(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Every page view, display, action and error of the event topic, from their written tables."""
    path = event_tables_job(spark, tables.table_path(base_dir, "topic_records"), scratch_path(spark, "events"), tz=tz)
    return spark.read.schema(DETAIL_TABLE).parquet(path).select(
        "partition", "offset", "kind", "pos", "mid", "dt", "page_id", "code", "item_type", "item"
    )


def product_daily_stats(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """How often each product was shown, opened, acted on and put in the cart per day, and by how many devices."""
    details = event_detail_tables(spark, base_dir, tz)
    products = details.where((F.col("item_type") == "sku_id") & F.col("item").isNotNull())
    # Summed per device first, so that counting the devices needs no set of them.
    of_kind = {name: F.count_if(F.col("kind") == kind) for name, kind in (("displays", "display"), ("views", "page"), ("actions", "action"))}
    added = F.count_if((F.col("kind") == "action") & (F.col("code") == "cart_add"))
    per_device = products.groupBy("dt", "item", "mid").agg(*(c.alias(n) for n, c in of_kind.items()), added.alias("cart_adds"))
    sums = [F.sum(c).alias(c) for c in ("displays", "views", "actions", "cart_adds")]
    return per_device.groupBy("dt", "item").agg(*sums, F.count("*").alias("devices"))


def device_sessions(
    spark: SparkSession, base_dir: str, idle_millis: int = visits.IDLE_MILLIS, tz: str = "UTC"
) -> DataFrame:
    """Visits of each device, cut where launches and events pause for longer than ``idle_millis``."""
    records = tables.topic_records(spark, base_dir).where(F.col("topic").isin(LAUNCH_TOPIC, EVENT_TOPIC))
    valid = launches.parse_messages(records).where(F.col("reason").isNull())
    found = visits.sessions(valid.select("mid", "ts", (F.col("topic") == LAUNCH_TOPIC).alias("is_launch")), idle_millis)
    return found.select("mid", "started_ts", "ended_ts", tl.event_day(F.col("started_ts"), tz).alias("dt"), "launches", "events")


def purchase_funnel(spark: SparkSession, base_dir: str, pages: Sequence[str] = visits.PURCHASE_PATH) -> DataFrame:
    """How many devices get from the first page to the last, and where the others leave."""
    records = launches.of_topic(tables.topic_records(spark, base_dir), EVENT_TOPIC)
    parsed = launches.parse_messages(records, also=event_details.readers(F.col("value"))).where(F.col("reason").isNull())
    views = parsed.select("mid", F.col(event_details.PAGE_ID).alias("page_id"), F.struct("ts", "partition", "offset").alias("at"))
    path = scratch_path(spark, "page_views")
    # Written once: every step reads only its own page.
    partitioned.append(views.where(F.col("page_id").isin(*pages)), path, ["page_id"])
    return visits.funnel(spark.read.schema(views.schema).parquet(path), pages)

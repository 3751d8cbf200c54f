"""The legacy 24-hour idle expiry of each day's device set, computed in batch.

Each event day has one device set. When the previous record of that day (any device)
arrived 24 hours or more before a record, the set is emptied first. A record is emitted
when its device is not in the set. The day's records are never sorted in one task:
arrivals are bucketed by hour, the first and last arrival per (day, hour) form a small
table, and the idle gaps (which always span buckets) are found there. Each record then
belongs to a (day, segment), and the first launch per (day, segment, device) is emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.operators.launches import ARRIVAL_ORDER, first_per_key

IDLE_MICROS = 24 * 3600 * 1_000_000
BUCKET_MICROS = 3600 * 1_000_000
MAX_BROADCAST_BUCKETS = 2_000_000


def idle_segments(launches: DataFrame) -> DataFrame:
    """``(dt, _bucket, _segment)``: the segment number of each arrival-hour bucket of a day."""
    bucketed = launches.withColumn("_us", F.unix_micros("timestamp")).withColumn(
        "_bucket", F.floor(F.col("_us") / BUCKET_MICROS)
    )
    spans = bucketed.groupBy("dt", "_bucket").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last")
    )
    w = Window.partitionBy("dt").orderBy("_bucket")
    gap = F.col("_first") - F.lag("_last").over(w)
    spans = spans.withColumn("_new", F.coalesce((gap >= IDLE_MICROS).cast("int"), F.lit(0)))
    return spans.withColumn(
        "_segment", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).select("dt", "_bucket", "_segment")


def expiring_first_launches(launches: DataFrame) -> DataFrame:
    """Launches emitted under the idle expiry; a device can appear more than once per day."""
    segments = idle_segments(launches)
    if segments.count() <= MAX_BROADCAST_BUCKETS:
        segments = F.broadcast(segments)
    bucketed = launches.withColumn(
        "_bucket", F.floor(F.unix_micros("timestamp") / BUCKET_MICROS)
    )
    tagged = bucketed.join(segments, ["dt", "_bucket"])
    firsts = first_per_key(tagged, ["dt", "_segment", "mid"], [F.col(c).asc() for c in ARRIVAL_ORDER])
    return firsts.drop("_bucket", "_segment")

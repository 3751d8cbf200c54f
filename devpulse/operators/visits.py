"""Visits cut by idle time, and how far devices get along a path of pages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDLE_MILLIS = 1_800_000
PURCHASE_PATH = ("home", "detail", "cart", "trade", "payment")


def sessions(records: DataFrame, idle_millis: int = IDLE_MILLIS) -> DataFrame:
    """One row per visit of a device, from ``mid``, ``ts`` and ``is_launch`` of its records.

    A visit ends when nothing follows for more than ``idle_millis``. Records within one idle
    limit always belong together, so they are summed up before they are shuffled: a device that
    sends a third of all records still gives few rows.
    """
    if idle_millis < 1:
        raise ValueError("idle_millis must be positive")
    # Division rounds towards zero, so negative times need spans of their own.
    spans = records.groupBy("mid", F.expr(f"ts div {idle_millis}").alias("_span"), (F.col("ts") < 0).alias("_old")).agg(
        F.min("ts").alias("_from"), F.max("ts").alias("_to"),
        F.count_if("is_launch").alias("_launches"), F.count_if(~F.col("is_launch")).alias("_events"),
    )
    in_order = Window.partitionBy("mid").orderBy("_from")
    idle = F.try_subtract("_from", F.lag("_to").over(in_order))
    # No difference: the first span, or times too far apart for a long.
    begins = F.coalesce(idle > idle_millis, F.lit(True))
    numbered = spans.withColumn("_begins", begins.cast("int")).withColumn("_visit", F.sum("_begins").over(in_order))
    return numbered.groupBy("mid", "_visit").agg(
        F.min("_from").alias("started_ts"), F.max("_to").alias("ended_ts"),
        F.sum("_launches").alias("launches"), F.sum("_events").alias("events"),
    ).drop("_visit")


def funnel(views: DataFrame, pages: Sequence[str] = PURCHASE_PATH) -> DataFrame:
    """How many devices saw the first 1, 2, ... ``pages`` in this order, others in between allowed.

    ``views`` has ``mid``, ``page_id`` and ``at``, a sortable value that tells views apart. For each step only
    the earliest view after the step before is kept, one row per device.
    """
    if not pages:
        raise ValueError("a path needs a page")
    reached, counts = None, []
    for number, page in enumerate(pages, 1):
        seen = views.where(F.col("page_id") == page).select("mid", "at")
        if reached is not None:
            seen = seen.join(reached.withColumnRenamed("at", "_before"), "mid").where(F.col("at") > F.col("_before"))
        reached = seen.groupBy("mid").agg(F.min("at").alias("at"))
        counts.append(reached.agg(F.count("*").alias("devices")).select(
            F.lit(number).alias("step"), F.lit(page).alias("page_id"), "devices"
        ))
    steps = reduce(DataFrame.unionByName, counts)
    first = F.max(F.when(F.col("step") == 1, F.col("devices"))).over(Window.partitionBy())
    return steps.withColumn("rate", F.try_divide("devices", first))

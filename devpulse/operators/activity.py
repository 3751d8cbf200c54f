"""Daily active device reports built from valid launches or first launches per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions import time_labels as tl


def daily_device_set(launches: DataFrame) -> DataFrame:
    """Distinct ``(dt, mid)`` pairs: the state that decides whether a launch is new."""
    return launches.select("dt", "mid").distinct()


def daily_active_devices(launches: DataFrame) -> DataFrame:
    """Distinct devices per event day (DAU)."""
    return daily_device_set(launches).groupBy("dt").agg(F.count("*").alias("devices"))


def dau_by_hour(winners: DataFrame) -> DataFrame:
    """First launches of the day per event hour."""
    return winners.groupBy("dt", "hr").agg(F.count("*").alias("devices"))


def dau_by_area(winners: DataFrame) -> DataFrame:
    """Winners per (day, area) with the area's share of the day."""
    per_area = winners.groupBy("dt", "ar").agg(F.count("*").alias("devices"))
    per_day = winners.groupBy("dt").agg(F.count("*").alias("_day_total"))
    return (
        per_area.join(per_day, "dt")
        .withColumn("share", F.col("devices") / F.col("_day_total"))
        .drop("_day_total")
    )


def clean_channel(ch: Column) -> Column:
    """A channel name without white space around it, in lower case; null stays null."""
    return F.lower(F.regexp_replace(ch, r"(?U)\A\s+|\s+\z", ""))


def dau_by_channel(winners: DataFrame) -> DataFrame:
    """Winners per day and channel, counting names together that differ in case or outer blanks."""
    return winners.groupBy("dt", clean_channel(F.col("ch")).alias("ch")).agg(F.count("*").alias("devices"))


def dau_rollup_channel_version(winners: DataFrame) -> DataFrame:
    """Winners by (dt, ch, vc) with subtotals per (dt, ch), per dt and overall."""
    level = (
        F.when(F.grouping_id() == 0, "dt_ch_vc")
        .when(F.grouping_id() == 1, "dt_ch")
        .when(F.grouping_id() == 3, "dt")
        .otherwise("all")
    )
    return winners.rollup("dt", "ch", "vc").agg(
        level.alias("level"), F.count("*").alias("devices")
    ).select("level", "dt", "ch", "vc", "devices")


def device_first_seen_day(launches: DataFrame) -> DataFrame:
    """Per device: first and last active day, distinct active days and launches."""
    return launches.groupBy("mid").agg(
        F.min_by("dt", tl.day_order(F.col("dt"))).alias("first_dt"),
        F.max_by("dt", tl.day_order(F.col("dt"))).alias("last_dt"),
        F.count_distinct("dt").alias("active_days"),
        F.count("*").alias("launches"),
    )


def new_devices_per_day(device_days: DataFrame) -> DataFrame:
    """Active, new and returning devices per day from distinct ``(dt, mid)`` pairs."""
    active = device_days.groupBy("dt").agg(F.count("*").alias("active"))
    first_days = device_days.groupBy("mid").agg(F.min_by("dt", tl.day_order(F.col("dt"))).alias("dt"))
    new = first_days.groupBy("dt").agg(F.count("*").alias("new_devices"))
    return (
        active.join(new, "dt", "left")
        .withColumn("new_devices", F.coalesce("new_devices", F.lit(0)).cast("bigint"))
        .withColumn("returning", F.col("active") - F.col("new_devices"))
    )


def next_day_retention(device_days: DataFrame) -> DataFrame:
    """Share of each day's devices that are active again on the next calendar day."""
    today = device_days.select("dt", "mid")
    tomorrow = device_days.select(
        tl.add_days(F.col("dt"), -1).alias("dt"), "mid", F.lit(1).alias("_back")
    )
    joined = today.join(tomorrow, ["dt", "mid"], "left")
    return (
        joined.groupBy("dt")
        .agg(F.count("*").alias("active"), F.count("_back").alias("retained"))
        .withColumn("rate", F.col("retained") / F.col("active"))
    )


def rolling_active_devices(device_days: DataFrame, days: int = 7) -> DataFrame:
    """Distinct devices active in the trailing ``days`` calendar days ending on each day.

    Every pair is copied to the window ends it falls into, so the distinct count per end
    day is one ordinary aggregation; only end days that have data are kept.
    """
    ends = device_days.select(
        "dt", "mid", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_later")
    ).select(tl.add_days(F.col("dt"), F.col("_later")).alias("dt"), "mid")
    counted = ends.distinct().groupBy("dt").agg(F.count("*").alias("devices_7d"))
    present = device_days.select("dt").distinct()
    return counted.join(present, "dt")


def monthly_active_devices(device_days: DataFrame) -> DataFrame:
    """Distinct devices and active days per calendar month ('yyyy-MM')."""
    return (
        device_days.withColumn("month", tl.month_label(F.col("dt")))
        .groupBy("month")
        .agg(F.count_distinct("mid").alias("devices"), F.count_distinct("dt").alias("active_days"))
    )


def launch_heavy_devices(launches: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` devices by launches per day, with their share of the day's launches."""
    per_device = launches.groupBy("dt", "mid").agg(F.count("*").alias("launches"))
    per_day = launches.groupBy("dt").agg(F.count("*").alias("_day_launches"))
    w = Window.partitionBy("dt").orderBy(F.col("launches").desc(), F.col("mid").asc())
    top = per_device.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(per_day, "dt").select(
        "dt", "rank", "mid", "launches", (F.col("launches") / F.col("_day_launches")).alias("share")
    )


def arrival_vs_event_winners(launches: DataFrame) -> DataFrame:
    """Device-days whose first-arriving launch is not their earliest-event launch."""
    arrival_key = F.struct("timestamp", "partition", "offset")
    event_key = F.struct("ts", "timestamp", "partition", "offset")
    payload = F.struct("partition", "offset", "ts")
    firsts = launches.groupBy("dt", "mid").agg(
        F.min_by(payload, arrival_key).alias("a"), F.min_by(payload, event_key).alias("e")
    )
    differ = firsts.where(
        (F.col("a.partition") != F.col("e.partition")) | (F.col("a.offset") != F.col("e.offset"))
    )
    return differ.select(
        "dt", "mid",
        F.col("a.partition").alias("arrival_partition"), F.col("a.offset").alias("arrival_offset"),
        F.col("a.ts").alias("arrival_ts"),
        F.col("e.partition").alias("event_partition"), F.col("e.offset").alias("event_offset"),
        F.col("e.ts").alias("event_ts"),
    )

"""Launch messages: validation, typed envelope, event-time labels and first launch per day."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions import json_fields as jf
from devpulse.functions import time_labels as tl
from devpulse.session import allow_repeated_keys

# Arrival order of broker records: append time, then partition, then offset.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")

ENVELOPE_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "start", "ts"]


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic; the predicate reaches the Parquet scan."""
    return records.where(F.col("topic") == F.lit(topic))


def parse_messages(
    records: DataFrame, value_col: str = "value", also: Mapping[str, Callable[[Column], Column]] | None = None
) -> DataFrame:
    """Adds the typed envelope and a rejection ``reason`` (null for valid messages).

    ``also`` names more columns, each made from the parsed message in the same pass.

    Keeps every input column. ``mid, uid, ar, ch, vc`` are the ``common`` fields as text,
    ``start`` is the start value as text and ``ts`` the event time in epoch milliseconds.
    """
    allow_repeated_keys(records.sparkSession)
    value = F.col(value_col)
    # The task id is non-deterministic, so the optimizer cannot push filters below the
    # projection that holds it; ``reason`` depends on it (always true), so filters on the
    # reason stay above the parse instead of inlining the parse into every test.
    staged = records.withColumn("_json", jf.parse(value)).withColumn("_task", F.spark_partition_id())
    j = F.col("_json")
    staged = staged.withColumns(
        {
            "_object": jf.is_json_object(value, j),
            "ts": jf.event_time_millis(j),
            "_common": jf.common_fields(j),
        }
    )
    also = also or {}
    kept = [c for c in records.columns if c not in (*ENVELOPE_COLUMNS, "reason", *also)]
    return staged.select(
        *kept,
        *jf.exact_common_fields(value, j, F.col("_common")),
        jf.start_text(j).alias("start"),
        F.col("ts"),
        *[read(j).alias(name) for name, read in also.items()],
        F.when(
            F.col("_task") >= 0,
            jf.launch_reason(F.col("_object"), j, F.col("ts"), F.col("_common")),
        ).alias("reason"),
    )


def valid_launches(records: DataFrame, tz: str = "UTC", value_col: str = "value") -> DataFrame:
    """Valid launch messages with ``dt`` and ``hr`` of ``ts`` in ``tz``; ``value`` is dropped."""
    parsed = parse_messages(records, value_col).where(F.col("reason").isNull())
    return parsed.drop("reason", value_col).withColumns(
        {"dt": tl.event_day(F.col("ts"), tz), "hr": tl.event_hour(F.col("ts"), tz)}
    )


def rejected_launches(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages that fail validation, with the first reason that applies."""
    parsed = parse_messages(records, value_col).where(F.col("reason").isNotNull())
    return parsed.drop(*ENVELOPE_COLUMNS)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """The first row of each key in the given order.

    Planned as a partial WindowGroupLimit before the shuffle, so a hot key ships at most
    one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def first_launch_per_day(
    launches: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keeps the first-arriving launch row of every ``(dt, mid)``."""
    return first_per_key(launches, ["dt", "mid"], [F.col(c).asc() for c in order])


def dau_record(launches: DataFrame) -> DataFrame:
    """The nine-field daily-active record; ``mi`` is the constant '00'."""
    return launches.select(
        "mid", "uid", "ar", "ch", "vc", "dt", "hr", F.lit("00").alias("mi"), "ts"
    )

"""The collector: de-duplicated landing requests, routing, topic records and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import json_fields as jf
from devpulse.session import allow_repeated_keys
from devpulse.functions import time_labels as tl
from devpulse.operators.ranking import positions_in_order

LAUNCH_TOPIC = "app_start"
EVENT_TOPIC = "app_event"

#: Repeated request numbers are marked in this many bits (16 MB at most), by their remainder.
MARKED_NUMBERS = 1 << 27


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per ``req_seq``; landing files loaded twice repeat whole rows.

    Stored requests are read once more for their numbers alone, so that only those whose number
    may occur again are shuffled with their bodies.
    """
    if raw.isStreaming:
        return raw.dropDuplicates(["req_seq"])
    numbered = raw.withColumn("_bit", F.pmod("req_seq", F.lit(MARKED_NUMBERS)) + 1)  # Bitmaps count from 1.
    numbered = numbered.withColumn("_bucket", F.bitmap_bucket_number("_bit"))
    repeated = numbered.groupBy("req_seq", "_bit", "_bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    bitmaps = repeated.groupBy("_bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    place = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    again = F.col("req_seq").isNull() | F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = numbered.join(F.broadcast(bitmaps), "_bucket", "left").withColumn("_again", again)
    single = marked.where(~F.col("_again")).select(*raw.columns)
    return single.unionByName(marked.where("_again").select(*raw.columns).dropDuplicates(["req_seq"]))


def with_parsed_body(requests: DataFrame) -> DataFrame:
    """Adds ``_json`` (VARIANT or null) and ``_object`` (is exactly one JSON object).

    ``_object`` depends on the non-deterministic task id (always true), which keeps later
    filters on routes and fields above the parse, so each body is parsed once.
    """
    allow_repeated_keys(requests.sparkSession)
    parsed = requests.withColumn("_json", jf.parse(F.col("body"))).withColumn(
        "_task", F.spark_partition_id()
    )
    is_object = jf.is_json_object(F.col("body"), F.col("_json"))
    return parsed.withColumn("_object", F.when(F.col("_task") >= 0, is_object)).drop("_task")


def classify(requests: DataFrame, tz: str = "UTC") -> DataFrame:
    """Adds ``ingest_dt`` (arrival day in ``tz``) and ``route`` to each request."""
    parsed = with_parsed_body(requests)
    return parsed.withColumns(
        {
            "ingest_dt": tl.arrival_day(F.col("received_at"), tz),
            "route": jf.route(F.col("_object"), F.col("_json")),
        }
    ).drop("_json", "_object")


def route_counts_by_day(routed: DataFrame) -> DataFrame:
    """Requests, launches, events and quarantined requests per arrival day."""
    return routed.groupBy("ingest_dt").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("route") == "launch").alias("launches"),
        F.count_if(F.col("route") == "event").alias("events"),
        F.count_if(F.col("route") == "quarantine").alias("quarantined"),
    )


def publish_records(
    routed: DataFrame,
    partitions: int = 4,
    launch_topic: str = LAUNCH_TOPIC,
    event_topic: str = EVENT_TOPIC,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Broker-like records of routed requests.

    Messages carry no key, so the partition is a hash of the request number (stable under
    replays). Offsets count 0, 1, 2, ... per (topic, partition) in order of arrival, then
    request number. ``req_seq`` is kept as a record header, with any ``carry`` columns.
    """
    route = F.col("route")
    published = routed.where(route != "quarantine").select(
        F.when(route == "launch", F.lit(launch_topic)).otherwise(F.lit(event_topic)).alias("topic"),
        F.pmod(F.xxhash64("req_seq"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("received_at").alias("timestamp"),
        F.col("body").alias("value"),
        "req_seq",
        *carry,
    )
    ordered = positions_in_order(
        published,
        [F.col("timestamp").asc(), F.col("req_seq").asc()],
        group_cols=["topic", "partition"],
        name="offset",
    )
    return ordered.select("topic", "partition", "offset", "timestamp", "value", "req_seq", *carry)


def repeated_bodies(requests: DataFrame) -> DataFrame:
    """Bodies sent in two or more requests, compared byte for byte.

    Candidates are found on a 64-bit hash first, so only bodies whose hash repeats are
    shuffled whole; the final grouping is on the body itself and therefore exact.
    """
    hashed = requests.withColumn("_h", F.xxhash64("body"))
    repeated_hashes = (
        hashed.groupBy("_h").agg(F.count("*").alias("_n")).where(F.col("_n") >= 2).select("_h")
    )
    candidates = hashed.join(repeated_hashes, "_h", "left_semi")
    return (
        candidates.groupBy("body")
        .agg(
            F.count("*").alias("copies"),
            F.min("req_seq").alias("first_req_seq"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count_distinct("collector").alias("collectors"),
        )
        .where(F.col("copies") >= 2)
    )


def field_profile(requests: DataFrame) -> DataFrame:
    """Per top-level key and ``common.`` key: requests having it, null and string values."""
    objects = with_parsed_body(requests).where("_object")
    top = objects.select(
        F.explode(F.try_variant_get("_json", jf.MESSAGE, "map<string,variant>")).alias("path", "_v")
    )
    common = objects.select(
        F.explode(F.try_variant_get("_json", f"{jf.MESSAGE}.common", "map<string,variant>")).alias("_k", "_v")
    ).select(F.concat(F.lit("common."), "_k").alias("path"), "_v")
    fields = top.unionByName(common)
    return fields.groupBy("path").agg(
        F.count("*").alias("requests"),
        F.count_if(F.is_variant_null("_v")).alias("null_values"),
        F.count_if(F.schema_of_variant("_v") == "STRING").alias("string_values"),
    )


def common_fields(requests: DataFrame) -> DataFrame:
    """Device context fields of every JSON-object request, as text."""
    objects = with_parsed_body(requests).where("_object")
    common = jf.common_fields(F.col("_json"))
    return objects.select("req_seq", *jf.exact_common_fields(F.col("body"), F.col("_json"), common))

"""The per-day index of first launches: inventory, reconciliation, increments and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import time_labels as tl
from devpulse.operators.launches import first_per_key
from devpulse.schemas import DAU_RECORD_COLUMNS

INDEX_PREFIX = "dau_info_"


def index_inventory(docs: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Per index: documents, devices, event-day span, off-day documents and null uids."""
    index_day = F.regexp_replace(F.col("index_name"), "^" + prefix, "")
    return docs.groupBy("index_name").agg(
        F.count("*").alias("docs"),
        F.count_distinct("mid").alias("devices"),
        F.min("dt").alias("min_dt"),
        F.max("dt").alias("max_dt"),
        F.count_if(F.col("dt") != index_day).alias("off_day_docs"),
        F.count_if(F.col("uid").isNull()).alias("null_uid_docs"),
    )


def index_by_device_day(docs: DataFrame) -> DataFrame:
    """One index row per ``(dt, mid)``: the smallest ``ts``, then index name, then document id."""
    return first_per_key(docs, ["dt", "mid"], [F.col(c).asc() for c in ("ts", "index_name", "doc_id")])


def reconcile(index_rows: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Device-days present on one side only, or on both with different ``ts``.

    The recomputed side is restricted to the event days the index covers.
    """
    idx = index_rows.select("dt", "mid", F.col("ts").alias("index_ts"))
    days = idx.select("dt").distinct()
    rec = recomputed.join(days, "dt", "left_semi").select(
        "dt", "mid", F.col("ts").alias("recomputed_ts")
    )
    both = idx.join(rec, ["dt", "mid"], "full_outer")
    status = (
        F.when(F.col("recomputed_ts").isNull(), F.lit("index_only"))
        .when(F.col("index_ts").isNull(), F.lit("recomputed_only"))
        .when(F.col("index_ts") != F.col("recomputed_ts"), F.lit("ts_differs"))
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "dt", "mid", "status", "index_ts", "recomputed_ts"
    )


def unseen(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose ``(dt, mid)`` is not in ``seen``."""
    return batch.join(seen.select("dt", "mid"), ["dt", "mid"], "left_anti")


def merge_by_key(target: DataFrame, source: DataFrame, keys=("dt", "mid")) -> DataFrame:
    """Every source row plus every target row whose key the source does not have."""
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return source.unionByName(kept.select(*source.columns))


def legacy_layout(winners: DataFrame, tz: str = "UTC", prefix: str = INDEX_PREFIX) -> DataFrame:
    """The legacy store: one index per processing day, documents keyed by ``mid`` alone.

    When one index receives a device twice, the later arrival overwrites the earlier.
    """
    named = winners.withColumn(
        "index_name", F.concat(F.lit(prefix), tl.arrival_day(F.col("timestamp"), tz))
    ).withColumn("doc_id", F.col("mid"))
    last = first_per_key(
        named,
        ["index_name", "doc_id"],
        [F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()],
    )
    return last.select("index_name", "doc_id", *DAU_RECORD_COLUMNS[:7], F.lit("00").alias("mi"), "ts")

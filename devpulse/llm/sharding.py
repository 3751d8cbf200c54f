"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Rows with equal texts are one indivisible group and stay in one shard. Differencing starts
with one partial partition for each unit, which holds the unit's bytes in one shard and
nothing in the others. It repeatedly takes the two partitions with the largest spread and
joins the fullest shards of one with the emptiest of the other.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.staging import staged

ROW_BYTES = 16


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each unit."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(shards, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    # An entry's columns, in rising order of bytes; merges[k] tells which columns entry
    # len(sizes) + k took from its two parts.
    merges: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        sums = left + right[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(sums[-1] - sums[0]), len(sizes) + len(merges) - 1, sums))
    shard_of = {heap[0][1]: np.arange(shards)} if heap else {}
    for k in reversed(range(len(merges))):
        a, b, order = merges[k]
        column = np.empty(shards, np.int64)
        column[order] = shard_of.pop(len(sizes) + k)
        shard_of[a], shard_of[b] = column, column[::-1]
    return [int(shard_of[i][-1]) for i in range(len(sizes))]


def shard_by_bytes(documents: DataFrame, shards: int, units: int = 8192, slot_rows: int = 200_000) -> DataFrame:
    """Each row's doc_id, size, text_crc32, law, shard, slot and grown_shard (always null).

    A row's size is the UTF-8 bytes of its text and 16 more; null counts as an empty text.
    ``slot`` numbers a shard's rows from 0 without gaps. Repeated rows and ids are kept.
    A group that has more than one ``units``-th of all bytes is a unit by itself, so there
    are fewer than ``units`` of those; smaller groups travel in at most ``units`` bundles,
    chosen by the hash of their text. The sizes of the units are all that differencing needs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("_text"),
    )
    rows = staged(sized, "sized-rows")
    groups = rows.groupBy("_text").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size"), F.count("*")).first()
    heavy = groups.where(F.col("bytes") > F.lit((total[0] or 0) // units))
    heavy = [(bytes(r["_text"]), r["bytes"]) for r in heavy.orderBy("_text").collect()]
    spark = documents.sparkSession
    alone = F.broadcast(spark.createDataFrame(heavy, "_text binary, _heavy long").select("_text", F.lit(True).alias("_alone")))
    bundle = F.pmod(F.xxhash64("_text"), F.lit(units))
    rows = rows.join(alone, "_text", "left")
    bundles = rows.where("_alone is null").groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("bytes"))
    light = [(r["bundle"], r["bytes"]) for r in bundles.orderBy("bundle").collect()]
    chosen = difference([size for _, size in heavy + light], shards)
    of_heavy = [(key, shard) for (key, _), shard in zip(heavy, chosen)]
    of_light = [(key, shard) for (key, _), shard in zip(light, chosen[len(heavy) :])]
    placed = (
        rows.withColumn("_bundle", F.when(F.col("_alone").isNull(), bundle))
        .join(F.broadcast(spark.createDataFrame(of_heavy, "_text binary, _a int")), "_text", "left")
        .join(F.broadcast(spark.createDataFrame(of_light, "_bundle long, _b int")), "_bundle", "left")
        .withColumn("shard", F.coalesce("_a", "_b"))
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard")
    )
    parts = max(1, -(-(total[1] or 0) // slot_rows))
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return numbered(placed, "shard", order, parts).withColumn("grown_shard", F.lit(None).cast("int"))


def numbered(rows: DataFrame, group: str, order: list[Column], parts: int) -> DataFrame:
    """Adds ``slot``: 0, 1, ... within each group, whose rows are counted in ``parts`` parts.

    The order of the slots is by part, a hash of ``order``, and then by ``order``.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (
        rows.withColumn("_row", within)
        .join(bases, [group, "_part"])
        .withColumn("slot", (F.col("_base") + F.col("_row") - 1).cast("long"))
        .drop("_part", "_row", "_base")
    )

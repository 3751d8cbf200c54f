"""Fixity audit of web archives: Merkle trees over records, compared from the roots down.

A record's digest covers its bytes. The digest of an offset range covers its records with
their offsets and lengths, that of a larger range its smaller ones. Replicas agree where
digests agree, so only ranges that differ are opened until the damaged records are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.staging import staged

#: Bits of offset in the smallest range (64 KB) and how many more each level above covers.
RANGE_BITS, LEVEL_BITS, LEVELS = 16, 4, 12


def warc_record(url: Column, body: Column) -> Column:
    """Bytes of a WARC resource record; nulls count as empty."""
    body = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def archived(pages: DataFrame, pages_per_archive: int = 4096) -> DataFrame:
    """archive, offset, length, digest and page_id of each page's record in its archive file.

    Pages are dealt to archives by page_id (null: archive -1) and ordered by it there, then by
    url and digest, so repeated rows are records of their own.
    """
    record = warc_record(F.col("url"), F.col("html"))
    archive = F.coalesce(F.floor(F.col("page_id") / pages_per_archive), F.lit(-1)).cast("long")
    small = pages.select("page_id", "url", archive.alias("archive"), F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("page_id", "url", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return small.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "digest", "page_id")


def tree(records: DataFrame) -> DataFrame:
    """level, archive, range and digest of all nodes; the highest level has one node per archive.

    A range holds at most 16 smaller ones, and the smallest holds the records that begin in
    64 KB, so no node is made from an unbounded list. Offsets have to be below 2**60.
    """

    def above(nodes: DataFrame, bits: int, order: str, part: Column) -> DataFrame:
        listed = F.sort_array(F.collect_list(F.struct(order, part.alias("part"))))
        return (
            nodes.groupBy("archive", F.shiftright(order, bits).alias("range"))
            .agg(F.sha2(F.to_json(listed).cast("binary"), 256).alias("digest"))
        )

    level = staged(above(records, RANGE_BITS, "offset", F.concat_ws(":", "length", "digest")), "ranges")
    nodes = level.withColumn("level", F.lit(0))
    for n in range(1, LEVELS):
        level = above(level, LEVEL_BITS, "range", F.col("digest"))
        nodes = nodes.unionByName(level.withColumn("level", F.lit(n)))
    return staged(nodes, "merkle-tree")


def differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """archive, offset, kind, left_digest and right_digest of each record that differs.

    Both are records as ``archived`` returns them. ``kind`` is changed, missing (only in
    ``left``) or added (only in ``right``). Equal replicas give no rows.
    """
    left, right = staged(left, "left-records"), staged(right, "right-records")
    left_tree, right_tree = tree(left), tree(right)
    suspects = None
    for n in reversed(range(LEVELS)):
        a, b = left_tree.where(F.col("level") == n), right_tree.where(F.col("level") == n)
        if suspects is not None:
            parents = suspects.select("archive", F.col("range").alias("parent"))
            a, b = (
                x.withColumn("parent", F.shiftright("range", LEVEL_BITS)).join(parents, ["archive", "parent"], "left_semi")
                for x in (a, b)
            )
        both = a.select("archive", "range", F.col("digest").alias("a")).join(b.select("archive", "range", F.col("digest").alias("b")), ["archive", "range"], "full")
        suspects = both.where(~F.col("a").eqNullSafe(F.col("b"))).select("archive", "range")
        if n % 4 == 0:
            suspects = staged(suspects, "differing-ranges")

    def opened(records: DataFrame, name: str) -> DataFrame:
        ranged = records.withColumn("range", F.shiftright("offset", RANGE_BITS)).join(suspects, ["archive", "range"], "left_semi")
        return ranged.select("archive", "offset", F.col("digest").alias(name))

    pairs = opened(left, "left_digest").join(opened(right, "right_digest"), ["archive", "offset"], "full")
    kind = F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "added").otherwise("changed")
    return pairs.where(~F.col("left_digest").eqNullSafe(F.col("right_digest"))).select("archive", "offset", kind.alias("kind"), "left_digest", "right_digest")

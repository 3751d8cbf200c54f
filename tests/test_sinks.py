"""Keyed upserts, partition overwrites and versioned collections are idempotent."""

from __future__ import annotations

import tempfile
from devpulse.operators import documents
from devpulse.sinks import versioned

COLS = ["mid", "uid", "ar", "ch", "vc", "hr", "mi", "ts", "dt"]


def test_document_puts_and_versions(spark):
    # Puts made up for the test; two share a time and the larger change_id wins.
    changes = spark.createDataFrame(
        [
            (1, "k1", "10", "A", "p", "2021-02-01 00:00:00"),
            (2, "k1", None, " B ", None, "2021-02-01 00:00:00"),
            (3, "k2", "11", "C", "q", "2021-02-01 00:00:01"),
        ],
        "change_id BIGINT, doc_id STRING, id STRING, movie_name STRING, name STRING, changed_at STRING",
    ).withColumn("changed_at", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp("changed_at"))
    applied = documents.apply_puts(changes)
    got = {r.doc_id: (r.id, r.movie_name, r.name, r.change_id, r.puts) for r in applied.collect()}
    assert got == {"k1": (None, " B ", None, 2, 2), "k2": ("11", "C", "q", 3, 1)}
    root = tempfile.mkdtemp(prefix="versions-")
    v1 = versioned.write_new_version(spark, applied, root)
    v2 = versioned.write_new_version(spark, applied, root)
    assert v1 != v2 and spark.read.parquet(v1).count() == 2
    assert versioned.latest_version(spark, root) == v2

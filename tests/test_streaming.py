"""Streams equal their batch forms for any in-order split, after restarts and replays."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from devpulse.operators import index, launches
from devpulse.plans import dau_jobs, offset_reports
from devpulse.sources import tables
from devpulse.streaming import  progress


def _write_slices(table, order, folder, parts):
    """Writes a table as ``parts`` files in the given order, oldest first."""
    ordered = table.sort_by(order)
    n = ordered.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(ordered.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{folder}/part-{i:03d}.parquet")


def _forget_last_commit(checkpoint):
    """Leaves a checkpoint as a crash between a batch's write and its commit would."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def _launch_slices(sf, folder, parts, only=None):
    """The launch topic in arrival order as files ``folder``/part-*.parquet; ``only`` picks some of them."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(f"{sf}/topic_records.parquet")
    table = table.filter(pc.equal(table["topic"], "app_start"))
    table = table.sort_by([(c, "ascending") for c in ("timestamp", "partition", "offset")])
    bounds = [round(i * table.num_rows / parts) for i in range(parts + 1)]
    for i in only or range(parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{folder}/part-{i:03d}.parquet")


def test_resume_quarantines_invalid_records(spark, sf001, tmp_path):
    read = offset_reports.read_from_saved_offsets(spark, sf001)
    for _ in range(2):
        out = dau_jobs.resume_job(
            spark, tables.topic_records(spark, sf001), tables.consumer_offsets(spark, sf001), tables.dau_docs(spark, sf001), str(tmp_path)
        )
    bad = launches.rejected_launches(read).select("partition", "offset", "reason")
    assert spark_rows(spark.read.parquet(out.quarantine), bad.columns) == spark_rows(bad, bad.columns)

"""The collector as a continuous stream: one checkpointed query per sink.

The archive, topic and quarantine queries read the same landing stream, each with its
own checkpoint, and each micro-batch is written with the keyed, idempotent sink steps of
the batch collector. A request number already held by a sink (a landing file loaded
again, even in a later batch) adds nothing, and a restart resumes from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators import collector, launches
from devpulse.plans import collector_jobs as jobs
from devpulse.sinks import partitioned
from devpulse.streaming.runner import DEFAULT_TRIGGER, with_trigger


def start_collector_streams(
    spark: SparkSession,
    landing: DataFrame,
    out: jobs.CollectorOutputs,
    checkpoint_root: str,
    launch_topic: str = collector.LAUNCH_TOPIC,
    event_topic: str = collector.EVENT_TOPIC,
    tz: str = "UTC",
    partitions: int = 4,
    trigger: str | None = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Starts the archive, topic and quarantine queries over a landing stream."""

    def routed(batch: DataFrame) -> DataFrame:
        return collector.classify(collector.distinct_requests(batch), tz)

    def archive(batch: DataFrame, _batch_id: int) -> None:
        rows = routed(batch).select("req_seq", "body", "ingest_dt")
        partitioned.insert_new_keys(spark, rows, out.archive, jobs.ARCHIVE_SCHEMA, ["req_seq"], "ingest_dt")

    def topics(batch: DataFrame, _batch_id: int) -> None:
        jobs.publish_new(spark, routed(batch), out, partitions, launch_topic, event_topic)

    def quarantine(batch: DataFrame, _batch_id: int) -> None:
        bad = launches.parse_messages(
            routed(batch).where(F.col("route") == "quarantine"), value_col="body"
        ).select("req_seq", "received_at", "body", "reason", "ingest_dt")
        partitioned.insert_new_keys(spark, bad, out.quarantine, jobs.QUARANTINE_SCHEMA, ["req_seq"], "ingest_dt")

    queries = []
    for name, step in (("archive", archive), ("topics", topics), ("quarantine", quarantine)):
        writer = landing.writeStream.foreachBatch(step).option(
            "checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}"
        )
        queries.append(with_trigger(writer, trigger).start())
    return queries

"""De-duplication of launches by keyed streaming state.

The state holds the first-arriving launch of every ``(dt, mid)`` and never expires, so late
launches are still checked against their own day. Nothing that was written is read again. On
long runs keep the state in RocksDB: ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators.launches import ARRIVAL_ORDER
from devpulse.sinks import partitioned
from devpulse.sinks.first_launches import FirstLaunchOutputs
from devpulse.streaming.runner import DEFAULT_TRIGGER, with_trigger

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_seen(valid: DataFrame) -> DataFrame:
    """The first launch of each ``(dt, mid)`` and the times of the first and last batch with any.

    The time of a batch is the same for all of its rows, also when it runs again.
    """
    kept = [c for c in valid.columns if c not in ("dt", "mid")]
    return valid.withColumn("_batch", F.current_timestamp()).groupBy("dt", "mid").agg(
        F.min_by(F.struct(*kept), F.struct(*ARRIVAL_ORDER)).alias("_first"),
        F.min("_batch").alias("_since"),
        F.max("_batch").alias("_latest"),
    )


def start_first_seen_stream(
    valid: DataFrame, out: FirstLaunchOutputs, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Writes each device's first launch of a day once, in the batch in which it arrives.

    ``valid`` is a stream of valid launches in arrival order. A replayed batch replaces its rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_since") == F.col("_latest")).select("dt", "mid", "_first.*")
        rows = new.select(*out.columns, F.lit(batch_id).cast("bigint").alias("batch_id"))
        partitioned.overwrite_partitions(rows, out.table, ["dt", "batch_id"])

    writer = first_seen(valid).writeStream.outputMode("update").foreachBatch(write_batch)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()

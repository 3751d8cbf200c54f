"""Publishing collected messages to a broker as a restartable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators import collector
from devpulse.streaming.runner import DEFAULT_TRIGGER, with_trigger

MESSAGE_TABLE = "req_seq BIGINT, topic STRING, key STRING, value STRING"


def messages(
    landing: DataFrame, launch_topic: str = collector.LAUNCH_TOPIC, event_topic: str = collector.EVENT_TOPIC
) -> DataFrame:
    """``req_seq, topic, key, value`` of each launch and event request of a landing stream.

    Requests that were loaded again are dropped, across batches too: the stream remembers every
    request number. Messages have no key and their text is the body as it came.
    """
    routed = collector.classify(collector.distinct_requests(landing)).where(F.col("route") != "quarantine")
    topic = F.when(F.col("route") == "launch", launch_topic).otherwise(event_topic)
    return routed.select("req_seq", topic.alias("topic"), F.lit(None).cast("string").alias("key"), F.col("body").alias("value"))


def start_publishing(
    sent: DataFrame,
    checkpoint: str,
    table: str | None = None,
    brokers: str | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Sends ``messages`` to the Kafka ``brokers``, or appends them to the folder ``table``.

    On Kafka the request number travels as the header ``req_seq``: after a crash a batch is sent
    again, and readers recognise repeated messages by it. The folder gets each message once; read
    it with Spark, which leaves out files of unfinished batches. Needs Spark's Kafka connector.
    """
    if (table is None) == (brokers is None):
        raise ValueError("name either brokers or a table")
    if brokers is not None:
        number = F.struct(F.lit("req_seq").alias("key"), F.col("req_seq").cast("string").cast("binary").alias("value"))
        writer = sent.select("topic", "key", "value", F.array(number).alias("headers")).writeStream
        writer = writer.format("kafka").option("kafka.bootstrap.servers", brokers)
    else:
        writer = sent.writeStream.format("parquet").option("path", table)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()

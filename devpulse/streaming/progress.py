"""Live totals of running streams, counted while the batches are processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

#: Name under which a stream of parsed messages reports its totals.
MESSAGES = "messages"


def message_totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.max("timestamp").alias("last_arrival"),
    ]


class MessageTotals(StreamingQueryListener):
    """Hands the totals of every finished micro-batch to ``report``, for logs or a monitor.

    Register it with ``spark.streams.addListener``. ``report`` takes the query's id, the batch
    number and a dict with records_in, valid and last_arrival.
    """

    def __init__(self, report: Callable[[str, int, dict], None]):
        self._report = report

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        totals = event.progress.observedMetrics.get(MESSAGES)
        if totals is not None:
            self._report(str(event.progress.id), event.progress.batchId, totals.asDict())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

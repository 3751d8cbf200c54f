"""What was known of a device at any moment, and which launch came before an event.

Both look back over a device's whole past. A device may send a third of all records, so its time is
cut into spans: rows are compared within their span, and one row per span carries over what the
earlier ones leave behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MILLIS = 3_600_000
RECORD_ORDER = ("ts", "partition", "offset")
SPAN = ["mid", "_span"]


def _spans(records: DataFrame, span_millis: int) -> DataFrame:
    if span_millis < 1:
        raise ValueError("span_millis must be positive")
    return records.withColumn("_span", F.expr(f"ts div {span_millis}"))


def _earlier_spans():
    return Window.partitionBy("mid").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)


def attribute_periods(records: DataFrame, attributes: Sequence[str], span_millis: int = HOUR_MILLIS) -> DataFrame:
    """One row per period in which a device's ``attributes`` stayed the same.

    ``records`` has ``mid``, ``ts``, ``partition``, ``offset`` and the attributes, and is read twice. A null
    attribute keeps the last known value. Periods count from 1 and end where the next one begins,
    the last one never (null).
    """
    rows = _spans(records, span_millis)
    latest = [F.max(F.when(F.col(a).isNotNull(), F.struct(*RECORD_ORDER, F.col(a).alias("value")))).alias(a) for a in attributes]
    earlier = _earlier_spans()
    known = rows.groupBy(*SPAN).agg(*latest).select(
        *SPAN,
        (F.count("*").over(earlier) > 0).alias("_seen"),
        *[F.last(F.col(a)["value"], ignorenulls=True).over(earlier).alias(f"_{a}") for a in attributes],
    )
    in_order = Window.partitionBy(*SPAN).orderBy(*RECORD_ORDER)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.join(known, SPAN).withColumns(
        {a: F.coalesce(F.last(a, ignorenulls=True).over(so_far), f"_{a}") for a in attributes} | {"_place": F.row_number().over(in_order)}
    )
    # The first record of a span follows the last known values of the spans before.
    now = F.struct(*attributes)
    before = F.when(F.col("_place") > 1, F.lag(now).over(in_order)).when(F.col("_seen"), F.struct(*[F.col(f"_{a}").alias(a) for a in attributes]))
    begun = filled.withColumn("_begins", (~before.eqNullSafe(now)).cast("long"))
    pieces = begun.withColumn("_part", F.sum("_begins").over(so_far)).groupBy(*SPAN, "_part", *attributes).agg(
        F.min("ts").alias("from_ts"), F.count("*").alias("launches"), F.max("_begins").alias("_begins")
    )
    numbered = pieces.withColumn(
        "period", F.sum("_begins").over(Window.partitionBy("mid").orderBy("_span", "_part").rowsBetween(Window.unboundedPreceding, 0))
    )
    periods = numbered.groupBy("mid", "period", *attributes).agg(F.min("from_ts").alias("from_ts"), F.sum("launches").alias("launches"))
    until = F.lead("from_ts").over(Window.partitionBy("mid").orderBy("period"))
    return periods.select("mid", "period", "from_ts", until.alias("until_ts"), *attributes, "launches")


def credited_launches(launches: DataFrame, events: DataFrame, span_millis: int = HOUR_MILLIS) -> DataFrame:
    """``launch`` and ``events``: how many events each launch is the latest one before, if any.

    Both inputs have ``mid`` and ``ts``; ``launches`` also has ``launch``, a struct that begins with the fields
    of ``RECORD_ORDER``. A launch at the very time of an event counts as before it.
    """
    both = _spans(launches.select("mid", "ts", "launch").unionByName(events.select("mid", "ts"), allowMissingColumns=True), span_millis)
    carried = both.groupBy(*SPAN).agg(F.max("launch").alias("_last")).select(*SPAN, F.max("_last").over(_earlier_spans()).alias("_before"))
    # Ordered by time alone, the frame includes all records of the same time.
    within = F.max("launch").over(Window.partitionBy(*SPAN).orderBy("ts"))
    found = both.withColumn("_within", within).where(F.col("launch").isNull()).join(carried, SPAN)
    credited = found.select("mid", F.coalesce("_within", "_before").alias("launch")).where(F.col("launch").isNotNull())
    return credited.groupBy("mid", "launch").agg(F.count("*").alias("events"))

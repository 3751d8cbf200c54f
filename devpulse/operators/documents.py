"""Whole-document puts to a keyed collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_puts(changes: DataFrame) -> DataFrame:
    """The collection after applying puts in order of ``changed_at``, then ``change_id``.

    Each put replaces the whole document under its ``doc_id``; fields are never merged.
    The aggregation is partial, so a document that takes most of the puts stays cheap.
    """
    order = F.struct("changed_at", "change_id")
    body = F.struct("id", "movie_name", "name", "changed_at", "change_id")
    return changes.groupBy("doc_id").agg(
        F.max_by(body, order).alias("_last"), F.count("*").alias("puts")
    ).select(
        "doc_id", "_last.id", "_last.movie_name", "_last.name", "_last.changed_at",
        "_last.change_id", "puts",
    )


COLLECTION_SCHEMA = (
    "doc_id STRING, id STRING, movie_name STRING, name STRING, changed_at TIMESTAMP, "
    "change_id BIGINT, puts BIGINT"
)

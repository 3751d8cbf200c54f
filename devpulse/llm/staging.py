"""Written intermediates, so that a lost executor never forces a whole job to start again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from devpulse.session import scratch_path
from devpulse.sinks.files import fs_and_path

_made: list[list[str]] = []


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the checkpoint root, read back."""
    path = scratch_path(df.sparkSession, name)
    if _made:
        _made[-1].append(path)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._staged_in = path
    return table


def discard(table: DataFrame) -> None:
    """Deletes the folder of a table that ``staged`` returned, once nothing reads it any more."""
    fs, path = fs_and_path(table.sparkSession, table._staged_in)
    fs.delete(path, True)


def outlasting(table: DataFrame) -> DataFrame:
    """Keeps a table that ``staged`` returned when the innermost ``intermediates`` end; outer ones delete it."""
    _made[-1].remove(table._staged_in)
    if len(_made) > 1:
        _made[-2].append(table._staged_in)
    return table


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Deletes what ``staged`` wrote inside, at the end; results must have been written by then."""
    _made.append([])
    try:
        yield
    finally:
        for made in _made.pop():
            fs, path = fs_and_path(spark, made)
            fs.delete(path, True)

"""Collections written as numbered versions; earlier versions stay readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.sinks import files


def versions(spark: SparkSession, root: str) -> list[int]:
    names = files.child_dirs(spark, root)
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))


def write_new_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Writes ``df`` as the next version under ``root`` and returns its folder."""
    existing = versions(spark, root)
    number = (existing[-1] + 1) if existing else 1
    path = f"{root.rstrip('/')}/version={number}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    existing = versions(spark, root)
    return f"{root.rstrip('/')}/version={existing[-1]}" if existing else None

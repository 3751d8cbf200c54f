"""Day-partitioned Parquet tables with idempotent writes.

Writes replace only the partitions they touch (dynamic partition overwrite). Upserts stage
the merged rows of the touched partitions first, because a table cannot be overwritten
from a plan that still reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.sinks import files

# Upper bound on partition values listed on the driver for pruning; beyond it a semi-join is used.
MAX_LISTED_PARTITIONS = 100_000


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Writes ``df``, replacing only the partitions present in it."""
    (
        gathered(df, partition_cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def gathered(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows of one partition brought together, so that a write makes few files of it.

    Adaptive execution splits large partitions again, so no task gets one day's rows alone.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def append(df: DataFrame, path: str, partition_cols: Sequence[str] = (), gather: bool = True) -> None:
    """Adds ``df`` to the table. Rows that already come sorted need no ``gather``, which shuffles them."""
    writer = (gathered(df, partition_cols) if gather else df).write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path`` with a declared schema, or None when nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if files.exists(spark, path) else None


def touched_values(df: DataFrame, col: str) -> list | None:
    """Distinct values of a partition column, or None when there are too many to list."""
    values = df.select(col).distinct().limit(MAX_LISTED_PARTITIONS + 1).collect()
    if len(values) > MAX_LISTED_PARTITIONS:
        return None
    return [r[0] for r in values]


def rows_in_partitions(table: DataFrame, source: DataFrame, col: str) -> DataFrame:
    """Rows of ``table`` in the partitions that ``source`` touches (pruned at the scan)."""
    values = touched_values(source, col)
    if values is None:
        return table.join(source.select(col).distinct(), col, "left_semi")
    return table.where(F.col(col).isin(values))


def insert_new_keys(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: str,
    keys: Sequence[str],
    partition_col: str,
    tables: Sequence[str] = (),
    below: Sequence[str] = (),
) -> None:
    """Appends the rows whose key is not yet in the table.

    A replay of the same rows appends nothing, so the write is idempotent. Columns in ``tables``
    split the rows into folders above the partitions, each a table of its own; those in ``below``
    split the partitions.
    """
    existing = read_table(spark, path, schema)
    fresh = rows
    if existing is not None:
        seen = rows_in_partitions(existing, rows, partition_col).select(*keys)
        fresh = rows.join(seen, list(keys), "left_anti")
    append(fresh, path, [*tables, partition_col, *below])


def upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    staging_path: str,
    schema: str,
    keys: Sequence[str],
    partition_col: str,
) -> None:
    """Merges ``source`` into the table by key, replacing whole rows.

    Only the partitions that ``source`` touches are rewritten; the merged rows are staged
    under ``staging_path`` before they replace the target. An empty source changes nothing.
    """
    columns = spark.createDataFrame([], schema).columns
    source.select(*columns).write.mode("overwrite").parquet(f"{staging_path}/source")
    source = spark.read.schema(schema).parquet(f"{staging_path}/source")
    existing = read_table(spark, path, schema)
    merged = source.select(*columns)
    if existing is not None:
        current = rows_in_partitions(existing, source, partition_col)
        kept = current.join(source.select(*keys), list(keys), "left_anti")
        merged = merged.unionByName(kept.select(*columns))
    merged.write.mode("overwrite").parquet(f"{staging_path}/merged")
    staged = spark.read.schema(schema).parquet(f"{staging_path}/merged")
    overwrite_partitions(staged.select(*columns), path, [partition_col])

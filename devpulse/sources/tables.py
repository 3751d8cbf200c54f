"""Readers of the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse import schemas


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def raw_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collector landing data: ``req_seq, collector, received_at, body``."""
    return read_parquet(spark, table_path(base_dir, "raw_logs"), schemas.RAW_LOGS)


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker records of all topics: ``topic, partition, offset, timestamp, value``."""
    return read_parquet(spark, table_path(base_dir, "topic_records"), schemas.TOPIC_RECORDS)


def consumer_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset commit history of consumer groups."""
    return read_parquet(spark, table_path(base_dir, "consumer_offsets"), schemas.CONSUMER_OFFSETS)


def dau_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-day index of first launches written by an earlier run."""
    return read_parquet(spark, table_path(base_dir, "dau_docs"), schemas.DAU_DOCS)


def movie_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The searchable movie collection with its nested actor list."""
    return read_parquet(spark, table_path(base_dir, "movie_docs"), schemas.MOVIE_DOCS)


def movie_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered whole-document puts to a small keyed collection."""
    return read_parquet(spark, table_path(base_dir, "movie_changes"), schemas.MOVIE_CHANGES)

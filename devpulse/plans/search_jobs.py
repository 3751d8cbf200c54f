"""Document search over the movie collection, and puts to a keyed document collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import documents, search
from devpulse.session import scratch_path
from devpulse.sinks import versioned
from devpulse.sources import tables


def collection_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole documents read with the declared nested schema."""
    return tables.movie_docs(spark, base_dir)


def match_text(spark: SparkSession, base_dir: str, query: str = "red") -> DataFrame:
    return search.match_text(tables.movie_docs(spark, base_dir), query).select("doc_id", "id", "name")


def match_value(spark: SparkSession, base_dir: str, value: int = 1) -> DataFrame:
    return search.match_value(tables.movie_docs(spark, base_dir), value).select("doc_id", "id", "name")


def term_filter_actor(spark: SparkSession, base_dir: str, actor: str = "lan qiu mo") -> DataFrame:
    return search.term_filter(tables.movie_docs(spark, base_dir), actor).select(
        "doc_id", "id", "name", "hits"
    )


def bool_search_filter(
    spark: SparkSession,
    base_dir: str,
    must: Sequence[str] = ("red",),
    filters: Sequence[str] = ("lan qiu mo",),
) -> DataFrame:
    return search.bool_filter(tables.movie_docs(spark, base_dir), must, filters).select(
        "doc_id", "id", "name", "doubanScore"
    )


def sort_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.rank_all(tables.movie_docs(spark, base_dir)).select(
        "rank", "doc_id", "id", "doubanScore"
    )


def paginate(spark: SparkSession, base_dir: str, offset: int = 0, size: int = 20) -> DataFrame:
    return search.page(tables.movie_docs(spark, base_dir), offset, size).select(
        "rank", "doc_id", "id", "name", "doubanScore"
    )


def movie_search(
    spark: SparkSession,
    base_dir: str,
    query: str = "red",
    actor: str = "lan qiu mo",
    offset: int = 0,
    size: int = 20,
) -> DataFrame:
    return search.movie_search(tables.movie_docs(spark, base_dir), query, actor, offset, size)


SEARCHES = (
    search.Search(1, words=["red"], values=[("id", 1)], actors=["lan qiu mo"]),
    search.Search(2, words=["red"], values=[("doubanScore", 8.0)]),
    search.Search(3, values=[("doubanScore", 9.5)], actors=["lan qiu mo"]),
)


def movie_search_batch(
    spark: SparkSession, base_dir: str, searches: Sequence[search.Search] = SEARCHES
) -> DataFrame:
    """The documents that answer each of many searches, from one reading of the collection."""
    return search.search_many(tables.movie_docs(spark, base_dir), searches)


def format_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default search's hits as printable lines."""
    return movie_search(spark, base_dir).select("rank", "doc_id", "line")


def document_put(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies the put log and writes the collection as a new version."""
    root = scratch_path(spark, "collection")
    current = documents.apply_puts(tables.movie_changes(spark, base_dir))
    path = versioned.write_new_version(spark, current, root)
    return spark.read.schema(documents.COLLECTION_SCHEMA).parquet(path)

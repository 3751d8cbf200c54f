"""Document search: text match, exact filters on nested arrays, rating order and pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.hit_format import hit_line
from devpulse.functions.text_match import element_hits, has_element, matches_text, tokens
from devpulse.operators.ranking import positions_in_order

def rating_order() -> list[Column]:
    """Best rating first, missing ratings last, then id and doc_id as tie-breaks."""
    return [
        F.col("doubanScore").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("doc_id").asc(),
    ]


def match_text(docs: DataFrame, query: str, field: str = "name") -> DataFrame:
    return docs.where(matches_text(F.col(field), query))


def match_value(docs: DataFrame, value: int, field: str = "id") -> DataFrame:
    return docs.where(F.col(field) == F.lit(value))


def term_filter(docs: DataFrame, value: str, array: str = "actorList", field: str = "name") -> DataFrame:
    """Documents with an array element whose ``field`` is exactly ``value``, with the hit count."""
    return docs.where(has_element(F.col(array), field, value)).withColumn(
        "hits", element_hits(F.col(array), field, value)
    )


def bool_filter(
    docs: DataFrame, must: Sequence[str] = (), filters: Sequence[str] = (), ids: Sequence[int] = ()
) -> DataFrame:
    """AND of text-match clauses on ``name``, exact actor clauses and clauses on ``id``.

    Without clauses all documents stay.
    """
    condition: Column = F.lit(True)
    for q in must:
        condition = condition & matches_text(F.col("name"), q)
    for actor in filters:
        condition = condition & has_element(F.col("actorList"), "name", actor)
    for value in ids:
        condition = condition & (F.col("id") == F.lit(value))
    return docs.where(condition)


def rank_all(docs: DataFrame) -> DataFrame:
    """Every document with its 1-based ``rank`` in rating order, computed without one-task sorts."""
    return positions_in_order(docs, rating_order(), name="rank", start=1)


def page(docs: DataFrame, offset: int = 0, size: int = 20) -> DataFrame:
    """Ranks ``offset + 1 .. offset + size`` in rating order (a top-k when ``offset`` is 0).

    Planned as TakeOrderedAndProject: each task keeps its best ``offset + size`` rows.
    """
    top = docs.orderBy(*rating_order()).limit(offset + size)
    w = Window.orderBy(*rating_order())
    ranked = top.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") > offset)


@dataclass(frozen=True)
class Search:
    """Clauses that a document must all satisfy: a word of each text, these values, these actors."""

    number: int
    words: Sequence[str] = ()
    values: Sequence[tuple[str, float]] = field(default=())  # (field, value), fields id and doubanScore
    actors: Sequence[str] = ()

    def clauses(self) -> list[tuple[str, str | None, float | None]]:
        return [("word", w, None) for w in self.words] + [(f, None, float(v)) for f, v in self.values] + [("actor", a, None) for a in self.actors]


def _value(number: Column) -> Column:
    """Text that is equal for equal numbers."""
    return (number.cast("double") + F.lit(0.0)).cast("string")


def search_many(docs: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """``search`` and the document's fields for every search and document that satisfies it.

    Each document is read once, however many searches there are: its words, values and actors
    meet an index of all clauses, and it answers the searches whose clauses it meets in full.
    """
    spark = docs.sparkSession
    fields = F.struct("id", "name", "doubanScore").alias("_doc")
    rows = [(s.number, i, *c, len(s.clauses())) for s in searches for i, c in enumerate(s.clauses())]
    clauses = spark.createDataFrame(rows, "search int, clause int, kind string, text string, number double, clauses int")
    terms = F.when(F.col("kind") == "word", tokens(F.col("text"))).otherwise(F.array(F.coalesce("text", _value(F.col("number")))))
    clauses = clauses.select("search", "clause", "clauses", "kind", F.explode(terms).alias("term")).distinct()

    def listed(kind: str, values: Column) -> Column:
        known = F.coalesce(F.array_compact(values), F.array().cast("array<string>"))
        return F.transform(F.array_distinct(known), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("term")))

    found = F.concat(
        listed("word", tokens(F.col("name"))),
        listed("actor", F.col("actorList.name")),
        *(listed(c, F.array(_value(F.col(c)))) for c in ("id", "doubanScore")),
    )
    met = docs.select("doc_id", fields, F.explode(found).alias("_term")).select("doc_id", "_doc", "_term.*").join(clauses, ["kind", "term"])
    answers = met.groupBy("search", "clauses", "doc_id").agg(F.first("_doc").alias("_doc"), F.count_distinct("clause").alias("met"))
    answers = answers.where(F.col("met") == F.col("clauses")).select("search", "doc_id", "_doc.*")
    everything = [F.lit(s.number) for s in searches if not s.clauses()]
    if not everything:
        return answers
    return answers.unionByName(docs.select(F.explode(F.array(*everything)).alias("search"), "doc_id", "id", "name", "doubanScore"))


def with_hit_line(hits: DataFrame) -> DataFrame:
    return hits.withColumn(
        "line", hit_line(F.col("id"), F.col("name"), F.col("doubanScore"), F.col("actorList"))
    )


def movie_search(
    docs: DataFrame, query: str = "red", actor: str = "lan qiu mo", offset: int = 0, size: int = 20
) -> DataFrame:
    """Documents matching ``query`` whose cast includes ``actor``, best rated first, one page."""
    hits = page(bool_filter(docs, [query], [actor]), offset, size)
    return with_hit_line(hits).select("rank", "doc_id", "id", "name", "doubanScore", "line")

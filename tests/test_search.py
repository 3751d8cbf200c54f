"""Search cases: tokens, exact nested filters, rating order with ties, pages and hit lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from devpulse.functions import text_match
from devpulse.operators import search

SCHEMA = "doc_id STRING, id BIGINT, name STRING, doubanScore DOUBLE, actorList ARRAY<STRUCT<name: STRING>>"

# Movie documents made up for the test.
DOCS = [
    ("d1", 1, "Operation Red Sea", 8.5, [("zhang yi",), ("zhang han yu",)]),
    ("d2", 2, "RED-line", 9.0, [("zhang han yu",)]),
    ("d3", 3, "Hundred Days", 9.5, [("zhang han yu",)]),
    ("d4", 4, "Red Sky", 9.1, [("Zhang Han Yu",)]),
    ("d5", 5, "Red Dust", None, [("zhang han yu",)]),
    ("d6", 6, "Red River", 8.5, [("zhang han yu",), ("zhang han yu",)]),
    ("d7", 7, "Red Hill", 7.0, None),
    ("d8", 8, "red_river 红海行动", 6.0, [(None,)]),
    ("d9", 9, None, 5.0, []),
    ("d10", 10, "Rêd", 4.0, [("zhang han yu ",)]),
]


def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


def test_match_text_tokens(spark):
    got = {r.doc_id for r in search.match_text(docs(spark), "red").collect()}
    assert got == {"d1", "d2", "d4", "d5", "d6", "d7", "d8"}
    assert {r.doc_id for r in search.match_text(docs(spark), "红海行动").collect()} == {"d8"}


def test_term_filter_is_exact_and_counts_hits(spark):
    got = {r.doc_id: r.hits for r in search.term_filter(docs(spark), "zhang han yu").collect()}
    assert got == {"d1": 1, "d2": 1, "d3": 1, "d5": 1, "d6": 2}


def test_search_order_and_ties(spark):
    hits = search.movie_search(docs(spark), "red", "zhang han yu")
    assert [r.id for r in hits.orderBy("rank").collect()] == [2, 1, 6, 5]


def test_pages_do_not_overlap(spark):
    everything = [r.doc_id for r in search.page(docs(spark), 0, 100).orderBy("rank").collect()]
    paged = []
    for start in range(0, 10, 3):
        paged += [r.doc_id for r in search.page(docs(spark), start, 3).orderBy("rank").collect()]
    assert paged == everything
    ranked = [r.doc_id for r in search.rank_all(docs(spark)).orderBy("rank").collect()]
    assert ranked == everything


def test_no_clause_keeps_everything(spark):
    assert search.bool_filter(docs(spark)).count() == len(DOCS)


def test_numeric_clause_joins_the_others(spark):
    hits = search.bool_filter(docs(spark), ["red"], ["zhang han yu"], [2])
    assert [r.doc_id for r in hits.collect()] == ["d2"]


def test_hit_line(spark):
    line = search.with_hit_line(docs(spark).where("doc_id = 'd8'")).first().line
    assert line == '(id,8),(name,red_river 红海行动),(doubanScore,6.0),(actorList,[{"name":null}])'
    line = search.with_hit_line(docs(spark).where("doc_id = 'd9'")).first().line
    assert line == "(id,9),(name,null),(doubanScore,5.0),(actorList,[])"


def test_dotted_capital_stays_in_its_word(spark):
    titles = spark.createDataFrame([("İstanbul nights",)], "name string")
    hits = titles.select(*(text_match.matches_text(F.col("name"), q).alias(q) for q in ("stanbul", "NIGHTS", "İstanbul")))
    assert tuple(hits.first()) == (False, True, True)


def test_many_searches_equal_single_ones(spark):
    table = docs(spark)
    actor, red = "zhang han yu", "deep RED"
    searches = [
        search.Search(1, words=[red], actors=[actor]),
        search.Search(2, words=[red, "red river"], values=[("doubanScore", 8.5)]),
        search.Search(3),
        search.Search(4, values=[("id", 3)]),
        search.Search(5, values=[("id", 3.5)]),
        search.Search(6, words=["!"]),
        search.Search(7, words=["red"], actors=[actor, "zhang yi"]),
    ]
    got = search.search_many(table, searches).collect()
    singles = {
        1: search.bool_filter(table, [red], [actor]),
        2: search.bool_filter(table, [red, "red river"]).where("doubanScore = 8.5"),
        3: table,
        4: search.match_value(table, 3),
        7: search.bool_filter(table, ["red"], [actor, "zhang yi"]),
    }
    want = {(n, r["doc_id"], r["id"], r["name"], r["doubanScore"]) for n, found in singles.items() for r in found.collect()}
    assert {tuple(r) for r in got} == want and len(got) == len(want)

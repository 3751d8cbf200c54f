"""One text line per search hit: '(field,value)' pairs joined by commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _value(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def hit_line(id_col: Column, name: Column, score: Column, actors: Column) -> Column:
    """``(id,..),(name,..),(doubanScore,..),(actorList,..)`` with actors as compact JSON."""
    actors_json = F.to_json(actors, {"ignoreNullFields": "false"})
    pairs = [
        ("id", id_col.cast("string")),
        ("name", name),
        ("doubanScore", score.cast("string")),
        ("actorList", actors_json),
    ]
    return F.concat_ws(
        ",", *[F.concat(F.lit(f"({field},"), _value(v), F.lit(")")) for field, v in pairs]
    )

"""Word matching on titles.

A text's tokens are its maximal runs of Unicode letters and digits, lower-cased; every
other character separates tokens. A run of CJK characters is therefore one token, and a
word hidden inside a longer word ('Hundred' for 'red') does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    # Lower-casing first would split words: the lower case of a dotted capital I has a separate dot.
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower)


def matches_text(field: Column, query: str) -> Column:
    """True when the field shares at least one token with the query; false for null fields."""
    return F.coalesce(F.arrays_overlap(tokens(field), tokens(F.lit(query))), F.lit(False))


def element_hits(items: Column, field: str, value: str) -> Column:
    """Number of array elements whose ``field`` equals ``value`` exactly (0 for null arrays)."""
    hits = F.size(F.filter(items, lambda x: x[field] == F.lit(value)))
    return F.coalesce(hits, F.lit(0))


def has_element(items: Column, field: str, value: str) -> Column:
    """True when some element's ``field`` equals ``value`` exactly, case and blanks included."""
    return F.coalesce(F.exists(items, lambda x: x[field] == F.lit(value)), F.lit(False))

"""Articles cut out of made-up pages."""

from __future__ import annotations

import numpy as np

from devpulse.llm.main_text import EXAMPLES, extract, learn, page_tree

PROSE = "The river rose in the night, and by the morning the lower road was gone. "
PAGE = f"""<!DOCTYPE html><html><head><title>Not shown</title><style>p {{}}</style></head><body class="home">
<header><h2>Made-up Times</h2></header><nav><ul><li><a href="/a">World</a><li><a href="/b">Sport</a></ul></nav>
<div id="cookie-notice"><p>{PROSE * 3}</div><article><h1>Floods &amp; roads</h1><p><b>{PROSE}<br>Then&nbsp;rain.
<p>Short.</p><div class="ad">{PROSE}</div><script>var a = "</p>";</script><p>One <a href="/x">link</a> and 1 &lt; 2<!-- no --></p>
<section class="comments"><p>{PROSE * 4}</p></section></article><form>Search <input></form><footer>&copy; 2020</footer></body></html>"""
PLAIN = f"<div><a href=/>Home</a></div><div><a href=/n>News</a></div><p>{PROSE * 2}</p><p>{PROSE}"


def test_pages_give_their_article(spark):
    rows = [(1, "u", PAGE, 1), (2, "u", PLAIN, 1), (3, None, None, 1), (4, "u", "", 1), (4, "u", "", 1), (5, "u", PAGE[:-200], 1), (6, "u", "<article>cut <b", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    prose = PROSE.strip()
    article = f"Floods & roads\n{prose} Then rain.\nShort.\nOne link and 1 < 2"
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract(pages).collect())
    assert got[:5] == [(1, article, len(article)), (2, f"{prose} {prose}\n{prose}", 3 * len(prose) + 2), (3, "", 0), (4, "", 0), (4, "", 0)]
    assert got[5][1] == article
    assert got[6][1].startswith("cut")
    assert extract(pages.limit(0)).count() == 0


def test_tree_learns_its_table_and_keeps_short_lines_of_articles():
    table = np.array(EXAMPLES, float)
    assert (page_tree().judge(table[:, :-1]) == (table[:, -1] == 1)).all()
    lone = np.array([[0, 1, 1, links, before, 1, after, 1] for links in (0, 1) for before in (0, 1, 90) for after in (0, 1, 90)], float)
    assert page_tree().judge(lone).all()


def test_tree_finds_the_best_split():
    rows = np.array([[0, 5], [1, 6], [0, 7], [1, 8]], float)
    tree = learn(rows, np.array([False, False, True, True]))
    assert (tree.feature, tree.bound) == (1, 6.5)

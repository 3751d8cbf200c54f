"""The main text of web pages: flat blocks, judged by a decision tree.

A page is cut into blocks of text in page order. A small tree decides on each block from its
own word count and link density, those of the blocks beside it, and what the elements around
it say they hold. It is learnt from ``EXAMPLES``, a table of labelled blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.words import slices

#: Elements whose text is never shown as part of a page.
UNSEEN = frozenset("button canvas datalist head iframe math noscript object script select style svg template textarea title".split())
#: Elements that begin and end a block; all others run along with the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next one of these begins in the same place.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
#: Elements, roles and words of class names and ids for what stands around an article.
AROUND = frozenset(["nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"])
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer disqus footer form gdpr header login menu modal nav navbar navigation newsletter notice notices outbrain popup promo promoted "
    "promotion related reply replies search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)
#: Elements and words for the article itself.
ARTICLE = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset(["article", "content", "entry", "main", "post", "story"])


class Block(NamedTuple):
    text: str
    words: int
    links: float  # share of the words that are link text
    around: bool  # inside a menu, advert, form or the like
    article: bool  # inside an element for the article


class Features(NamedTuple):
    """What the tree sees of a block; there are no words beyond the first and last block."""

    around: int
    article: int
    words: int
    links: float
    words_before: int
    links_before: float
    words_after: int
    links_after: float


#: Made-up blocks as they occur on pages, each with 1 for main text: paragraphs, short lines and
#: headings of articles; menus, adverts, notices, bylines of footers, comments and teasers.
EXAMPLES = [
    # around, article, words, links, words_before, links_before, words_after, links_after -> main
    (0, 1, 85, 0.00, 9, 0.0, 60, 0.0, 1),
    (0, 1, 60, 0.05, 85, 0.0, 2, 0.0, 1),
    (0, 1, 9, 0.00, 7, 0.0, 85, 0.0, 1),
    (0, 1, 1, 0.00, 60, 0.0, 12, 0.0, 1),
    (0, 1, 2, 0.00, 0, 0.0, 0, 0.0, 1),
    (0, 1, 4, 1.00, 50, 0.0, 70, 0.0, 1),
    (0, 1, 30, 0.40, 5, 1.0, 8, 0.0, 1),
    (0, 1, 12, 0.00, 1, 1.0, 9, 0.3, 1),
    (0, 1, 26, 0.00, 40, 0.0, 3, 1.0, 1),
    (0, 1, 3, 1.00, 26, 0.0, 2, 1.0, 1),
    (0, 1, 2, 1.00, 3, 1.0, 5, 1.0, 1),
    (0, 1, 6, 0.00, 2, 1.0, 1, 1.0, 1),
    (0, 0, 70, 0.00, 8, 0.0, 55, 0.0, 1),
    (0, 0, 55, 0.10, 70, 0.0, 6, 0.2, 1),
    (0, 0, 24, 0.00, 55, 0.0, 40, 0.0, 1),
    (0, 0, 16, 0.00, 2, 1.0, 30, 0.0, 1),
    (0, 0, 8, 0.00, 1, 1.0, 70, 0.0, 1),
    (0, 0, 5, 0.00, 40, 0.0, 45, 0.0, 1),
    (0, 0, 1, 1.00, 1, 1.0, 1, 1.0, 0),
    (0, 0, 3, 1.00, 2, 1.0, 8, 0.0, 0),
    (0, 0, 2, 1.00, 3, 1.0, 65, 0.0, 0),
    (0, 0, 5, 0.80, 4, 1.0, 40, 0.0, 0),
    (0, 0, 45, 0.90, 2, 0.0, 30, 0.0, 0),
    (0, 0, 19, 0.00, 60, 0.0, 0, 0.0, 1),
    (0, 0, 14, 0.90, 12, 0.9, 15, 1.0, 0),
    (0, 0, 22, 0.70, 3, 1.0, 4, 1.0, 0),
    (0, 0, 4, 0.00, 1, 1.0, 2, 1.0, 0),
    (0, 0, 6, 0.00, 5, 0.5, 0, 0.0, 0),
    (0, 0, 3, 0.50, 60, 0.0, 0, 0.0, 0),
    (1, 0, 1, 1.00, 0, 0.0, 1, 1.0, 0),
    (1, 0, 8, 0.00, 1, 1.0, 9, 0.0, 0),
    (1, 0, 40, 0.00, 35, 0.0, 28, 0.0, 0),
    (1, 0, 95, 0.02, 70, 0.0, 3, 0.0, 0),
    (1, 0, 7, 0.00, 66, 0.0, 0, 0.0, 0),
    (1, 1, 45, 0.00, 80, 0.0, 60, 0.0, 0),
    (1, 1, 12, 0.00, 70, 0.0, 85, 0.0, 0),
    (1, 1, 5, 1.00, 90, 0.0, 4, 1.0, 0),
    (1, 1, 2, 0.00, 9, 0.0, 75, 0.0, 0),
]


class Element(NamedTuple):
    tag: str
    unseen: bool
    around: bool
    article: bool
    ends_block: bool


class Page(HTMLParser):
    """Collects the blocks of a page in ``blocks``; broken or unfinished markup is taken as it comes."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("", False, False, False, True)]
        self._parts: list[str] = []
        self._linked: list[str] = []
        self._in_link = False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        words = "".join(self._parts).split()
        if words:
            links = min(1.0, len("".join(self._linked).split()) / len(words))
            self.blocks.append(Block(" ".join(words), len(words), links, self._open[-1].around, self._open[-1].article))
        self._parts, self._linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close_before(tag)
        if tag in VOID:
            self._parts.append(" " if tag == "br" else "")
            return
        self._in_link |= tag == "a"
        parent = self._open[-1]
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
        around = parent.around or tag in AROUND or (tag not in ("html", "body") and not names.isdisjoint(AROUND_WORDS))
        ends_block = tag in BLOCKS or around != parent.around
        if ends_block and tag not in BLOCKS:
            self._end_block()
        unseen = parent.unseen or tag in UNSEEN or any(k == "hidden" for k, _ in attrs)
        article = parent.article or tag in ARTICLE or not names.isdisjoint(ARTICLE_WORDS)
        self._open.append(Element(tag, unseen, around, article, ends_block))

    def _close_before(self, tag: str) -> None:
        """Ends what can't hold ``tag``: paragraphs and items without an end of their own, an open head."""
        at = len(self._open) - 1
        while at and self._open[at].tag not in BLOCKS:
            at -= 1
        if tag in ENDS.get(self._open[at].tag, ()):
            del self._open[at:]
        if tag == "body":
            del self._open[1:]

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        at = len(self._open) - 1
        while at and self._open[at].tag != tag:
            # The end of an element inside a block never ends the block's own element.
            if tag not in BLOCKS and self._open[at].tag in BLOCKS:
                return
            at -= 1
        if at:
            if any(e.ends_block for e in self._open[at:]):
                self._end_block()
            del self._open[at:]

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._in_link:
                self._linked.append(data)


class Split(NamedTuple):
    """Rows go to ``above`` if their ``feature`` exceeds ``bound``; without one, all are of class ``main``."""

    main: bool
    feature: int = -1
    bound: float = 0.0
    below: Split | None = None
    above: Split | None = None

    def judge(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.main)
        high = rows[:, self.feature] > self.bound
        found = np.empty(len(rows), bool)
        found[high], found[~high] = self.above.judge(rows[high]), self.below.judge(rows[~high])
        return found


def learn(rows: np.ndarray, main: np.ndarray, depth: int = 6) -> Split:
    """A decision tree whose splits leave the least Gini impurity; the first best one counts."""
    share = main.mean()
    best = None
    if depth and 0 < share < 1:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for bound in (values[1:] + values[:-1]) / 2:
                high = rows[:, feature] > bound
                left = sum(part.sum() * main[part].mean() * (1 - main[part].mean()) for part in (high, ~high))
                if best is None or left < best[0] - 1e-12:
                    best = (left, feature, bound, high)
    if best is None:
        return Split(bool(share >= 0.5))
    _, feature, bound, high = best
    return Split(bool(share >= 0.5), feature, float(bound), learn(rows[~high], main[~high], depth - 1), learn(rows[high], main[high], depth - 1))


def page_tree() -> Split:
    table = np.array(EXAMPLES, np.float64)
    return learn(table[:, :-1], table[:, -1] == 1)


def features(blocks: list[Block]) -> np.ndarray:
    """One row of ``Features`` for each block of a page."""
    own = np.array([(b.around, b.article, b.words, b.links) for b in blocks], np.float64)
    size = np.zeros((len(blocks) + 2, 2))
    size[1:-1] = own[:, 2:]
    return np.hstack([own, size[:-2], size[2:]])


def main_text(html: str | None, tree: Split) -> str:
    blocks = Page(html).blocks if html else []
    if not blocks:
        return ""
    return "\n".join(b.text for b, main in zip(blocks, tree.judge(features(blocks))) if main)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each row of ``pages``.

    ``text`` holds the blocks of the article in page order, one on each line, with single spaces
    inside. Null and empty pages, and pages without an article, have an empty text. Repeated rows
    give rows of their own, and other columns of the input are left out.
    """
    tree = page_tree()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html, tree) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(read, "page_id long, url string, text string, n_chars long")

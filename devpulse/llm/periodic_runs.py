"""Periodic runs of words: the same stretch of words several times in a row, as loops write it.

Positions of a text whose suffixes begin alike form classes, and these unite as the length
they share falls (Kruskal's algorithm over the longest common prefixes). When two classes
unite, positions that become neighbours no further apart than their common prefix allows lie
in a run, whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.fm_index import suffix_order
from devpulse.llm.words import grams, hash_words, mixed, powers, slices, text_of_word, whole


@dataclass(frozen=True)
class Runs:
    """A run has ``words`` words or more and repeats its period ``times`` times or more."""

    words: int = 6
    times: int = 4

    def __post_init__(self) -> None:
        if self.times < 3 or self.words < 2:
            raise ValueError("runs need two words and three repeats at least")

    @property
    def shared(self) -> int:
        """Words that the first two repeats of any run have in common at least."""
        return min(max(self.words - q, (self.times - 1) * q) for q in range(1, self.words + 1))


def common_beginnings(words: np.ndarray, first: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and how many words each has in common with the next.

    Only texts in which some ``shared`` words occur twice are sorted. Positions of different texts
    have nothing in common.
    """
    text = text_of_word(first)
    own = mixed(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    inside = np.flatnonzero(whole(first, shared))
    keys = grams(own, shared)[inside]
    by = np.argsort(keys)
    again = np.flatnonzero(keys[by[1:]] == keys[by[:-1]])
    chosen = np.zeros(len(first) - 1, bool)
    chosen[text[inside[by[again]]]] = True
    at = np.flatnonzero(chosen[text])
    if not len(at):
        return at, at
    # One symbol more after each text, unlike all others, ends every comparison.
    place = np.arange(len(at)) + np.cumsum(np.concatenate([[0], text[at[1:]] != text[at[:-1]]]))
    values = mixed(np.arange(place[-1] + 2, dtype=np.uint64))
    symbols, position = np.zeros(len(values), np.int64), np.full(len(values), -1)
    values[place], position[place] = own[at], at
    symbols[place] = np.unique(own[at], return_inverse=True)[1] + 1
    order = suffix_order(symbols)[int(chosen.sum()) :]
    # A block's hash is a difference of running sums, so longest common parts are found by halving.
    up, down = powers(len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up)])
    a, b, common = order[:-1], order[1:], np.zeros(len(order) - 1, np.int64)
    near = np.flatnonzero(np.append(values, values[:shared])[a + shared - 1] == np.append(values, values[:shared])[b + shared - 1])
    x, y = a[near], b[near]
    for step in (1 << k for k in reversed(range(len(values).bit_length()))):
        fits = np.flatnonzero(np.maximum(x, y) + step <= len(values))
        u, v = x[fits], y[fits]
        same = fits[(sums[u + step] - sums[u]) * down[u] == (sums[v + step] - sums[v]) * down[v]]
        x[same] += step
        y[same] += step
    common[near] = x - a[near]
    return position[order], common


def neighbours(positions: list[int], common: list[int], times: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of positions and their common length, from sorted suffixes of one class.

    A pair comes when a union makes it neighbours, if the later position lies close enough for
    ``times`` repeats.
    """
    parent, members = list(range(len(positions))), [[p] for p in positions]

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for at in sorted(range(len(common)), key=common.__getitem__, reverse=True):
        a, b, length = find(at), find(at + 1), common[at]
        if len(members[a]) < len(members[b]):
            a, b = b, a
        large, small, farthest = members[a], members[b], length // (times - 1)
        for k, p in enumerate(small):
            i = bisect_left(large, p)
            if i and p - large[i - 1] <= farthest and (k == 0 or small[k - 1] < large[i - 1]):
                yield large[i - 1], p, length
            if i < len(large) and large[i] - p <= farthest and (k + 1 == len(small) or large[i] < small[k + 1]):
                yield p, large[i], length
        if len(small) * 8 < len(large):
            for p in small:
                insort(large, p)
        else:
            large += small
            large.sort()
        parent[b], members[b] = a, []


def find_runs(words: np.ndarray, first: np.ndarray, options: Runs = Runs()) -> np.ndarray:
    """Rows (first word, words, period) of all runs, sorted; words count through all texts."""
    order, common = common_beginnings(words, first, options.shared)
    if not len(order):
        return np.zeros((0, 3), np.int64)
    # Classes of positions that begin alike. One whose positions are all further apart than its
    # longest common part allows has no run.
    owner = np.cumsum(np.concatenate([[0], common < options.shared]))
    group = np.searchsorted(owner, np.arange(owner[-1] + 2))
    longest = np.maximum.reduceat(np.append(common, 0), group[:-1])
    apart = np.diff(order[np.lexsort((order, owner))])
    apart = np.append(np.where(owner[1:] == owner[:-1], apart, len(words)), len(words))
    near = np.flatnonzero(np.minimum.reduceat(apart, group[:-1]) <= longest // (options.times - 1))
    found = [
        pair
        for a, b in zip(group[near].tolist(), group[near + 1].tolist())
        for pair in neighbours(order[a:b].tolist(), common[a : b - 1].tolist(), options.times)
    ]
    if not found:
        return np.zeros((0, 3), np.int64)
    start, other, length = np.array(found, np.int64).T
    # Of all pairs in a run the leftmost one tells where it begins.
    leftmost = np.isin(start, first) | (words[start - 1] != words[other - 1])
    runs = np.stack([start, other - start + length, other - start], 1)[leftmost]
    runs = runs[runs[:, 1] >= options.words]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(documents: DataFrame, options: Runs = Runs()) -> DataFrame:
    """doc_id, n_words, runs (start, length, period) and collapsed, for each row of ``documents``.

    Words are runs without ASCII white space, counted from 0. A run is a stretch in which words
    one period apart are equal, for the smallest such period, and which can't be extended.
    ``collapsed`` has all words but those that repeat a run's first period, joined by single
    spaces. Null, empty and blank texts have no words and an empty ``collapsed``; repeated rows
    give rows of their own, and other columns of the input are left out. A text is held whole by
    one task, however long it is.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for part in slices(batch, "_bytes"):
                words = hash_words(part.column("_bytes"))
                runs = find_runs(words.hashes, words.first, options)
                depth = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                stays = np.cumsum(depth) == 0
                texts = []
                for text, a, b in zip(part.column("_bytes").to_pylist(), words.first, words.first[1:]):
                    spelled = (text or b"").split()
                    texts.append(b" ".join(spelled if stays[a:b].all() else compress(spelled, stays[a:b])).decode())
                begins = np.searchsorted(runs[:, 0], words.first)
                runs[:, 0] -= words.first[np.searchsorted(words.first, runs[:, 0], "right") - 1]
                listed = pa.ListArray.from_arrays(
                    pa.array(begins.astype(np.int32)), pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], fields=list(kind))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)), listed, pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("_bytes"))
    return rows.mapInArrow(scan, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")

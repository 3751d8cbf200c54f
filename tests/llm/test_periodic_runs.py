"""Periodic runs against a brute-force search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from devpulse.llm.periodic_runs import Runs, collapse, find_runs
from devpulse.llm.words import mixed


def all_runs(words: list, options: Runs) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // options.times + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start : i + q]
            shorter = any(run[r:] == run[:-r] for r in range(1, q))
            if i > start and len(run) >= max(options.words, options.times * q) and not shorter:
                found.append((start, len(run), q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("options", [Runs(), Runs(3, 3), Runs(9, 5)])
def test_runs_equal_brute_force(options):
    chance = random.Random(5)
    for _ in range(300):
        texts = []
        for _ in range(3):
            letters = chance.choice([1, 2, 3, 5])
            words = [chance.randrange(letters) for _ in range(chance.randint(0, 20))]
            for _ in range(chance.randint(0, 3)):
                loop = [chance.randrange(letters) for _ in range(chance.randint(1, 7))]
                words += (loop * 9)[: chance.randint(1, 60)] + [chance.randrange(letters)]
            texts.append(words)
        first = np.cumsum([0] + [len(t) for t in texts])
        hashes = mixed(np.array([w for t in texts for w in t], np.uint64) + np.uint64(9))
        want = [(first[i] + s, n, q) for i, t in enumerate(texts) for s, n, q in all_runs(t, options)]
        assert [tuple(r) for r in find_runs(hashes, first, options).tolist()] == want


def test_collapsed_texts_and_odd_rows(spark):
    rows = [
        (1, "so it goes  on and on and on and on\tand on. End", 0),
        (2, "x " * 300_000, 0),
        (3, None, 0),
        (4, " \n", 0),
        (4, " \n", 0),
        (None, "a b\nc", 0),
        (5, "a b a b a b a", 0),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse(documents).collect()))
    assert got == [
        (0, 3, [], "a b c"),
        # "on." is another word than "on", so the run ends before it.
        (1, 13, [(3, 8, 2)], "so it goes on and on. End"),
        (2, 300_000, [(0, 300_000, 1)], "x"),
        (3, 0, [], ""),
        (4, 0, [], ""),
        (4, 0, [], ""),
        (5, 7, [], "a b a b a b a"),
    ]
    assert collapse(documents.limit(0)).count() == 0

"""Repaired conversations against a plain search over all edits; the turns are made up."""

from __future__ import annotations

import random
from functools import cache

import numpy as np

from devpulse.llm import turn_repair
from devpulse.llm.turn_repair import COMPLETE, LETTERS, NEXT, TRUNCATED, UNUSABLE


def searched(symbols: list[int]) -> tuple[int, str]:
    @cache
    def go(i: int, state: int, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(symbols) and state in COMPLETE else []

        def add(cost: int, name: str, rest: tuple[int, str]) -> None:
            found.append((cost + rest[0], name + rest[1]))

        for role in "ua":
            if (state, role) in NEXT and inserted < 3:
                add(2, "I", go(i, NEXT[state, role], inserted + 1))
        if i < len(symbols):
            letter, fault = LETTERS[symbols[i] // 3], symbols[i] % 3
            add(3, "D", go(i + 1, state, 0))
            for name, role, cost in (("K", letter, 0), ("R", "u", 2), ("R", "a", 2)):
                if fault != UNUSABLE and (state, role) in NEXT:
                    add(cost + (fault == TRUNCATED), name, go(i + 1, NEXT[state, role], 0))
        return min(found, default=(10**9, ""))

    return go(0, 0, 0)


def test_edits_equal_a_search():
    chance = random.Random(4)
    conversations = [[chance.randrange(12) for _ in range(chance.randint(0, 9))] for _ in range(500)]
    conversations += [[3, 6] * 40, [3] * 31, [0, 0, 0]]
    got = turn_repair.cheapest([np.array(c, np.int64) for c in conversations])
    assert got == [searched(c) for c in conversations]


def test_rules_spell_the_sequences():
    chance = np.random.default_rng(1)
    symbols, first = chance.integers(0, 3, 400), np.array([0, 0, 150, 151, 400])
    short, begins, rules = turn_repair.re_pair(symbols.copy(), first, 3, least=2)

    def spell(s: int) -> list[int]:
        return [s] if s < 3 else spell(rules[s - 3][0]) + spell(rules[s - 3][1])

    assert len(short) < 150
    for i in range(4):
        assert [x for s in short[begins[i] : begins[i + 1]] for x in spell(int(s))] == symbols[first[i] : first[i + 1]].tolist()


def test_repaired_turns_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "user", "Hello. ", "x"), (1, 5, "user", "And", "x"),
        (2, 0, "user", "Why?", "x"), (2, 0, "user", "Why?", "x"), (2, 1, None, "So.", "x"),
        (3, None, None, None, "x"), (None, 0, "assistant", "Yes.", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string")
    report, turns = turn_repair.repair(table)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (2, 0, 0, 1, 2, 5, "KKIKR"),
        2: (0, 0, 1, 0, 2, 5, "KDR"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    said = {(r["conv_id"], r["place"]): (r["role"], r["text"]) for r in turns.collect()}
    assert said == {
        (1, 0): ("system", "Be kind."), (1, 1): ("user", "Hi!"), (1, 2): ("assistant", ""),
        (1, 3): ("user", "Hello. "), (1, 4): ("assistant", "And"),
        (2, 0): ("user", "Why?"), (2, 1): ("assistant", "So."), (None, 0): ("user", ""), (None, 1): ("assistant", "Yes."),
    }
    assert [df.count() for df in turn_repair.repair(table.limit(0))] == [0, 0]

"""Repair of damaged conversations with the fewest edits, by dynamic programming on a grammar.

A conversation is a string of symbols, each a role and whether the turn is usable. Pairs of
symbols that are frequent become rules (Re-Pair), so stretches that many conversations share
are one symbol. A rule's transfer matrix tells for each state before and after it what the
cheapest edits cost and which they are; it is the min-plus product of its two parts, made once.
Only symbols meet in one row, one for each turn, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.staging import staged

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COST, TRUNCATED_COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}, 1
#: A right conversation is nothing, or maybe a system turn and then a user's and an assistant's in
#: turn. States: nothing yet, after the system's, after a user's, after an assistant's turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
STATES, COMPLETE = range(4), (0, 3)
LEGAL_PAIRS = ("su", "ua", "au")
FINE, TRUNCATED, UNUSABLE = range(3)
#: One symbol for each first letter of a role, other ones alike, and each state of a turn.
LETTERS = "sua?"


class Rope:
    """Edits in order, as a pair of shorter ropes; spelled out only when they are compared or read."""

    __slots__ = ("_left", "_right", "_text")

    def __init__(self, left: Rope | None = None, right: Rope | None = None, text: str | None = None):
        self._left, self._right, self._text = left, right, text

    def __str__(self) -> str:
        if self._text is None:
            parts, todo = [], [self]
            while todo:
                rope = todo.pop()
                if rope._text is None:
                    todo += (rope._right, rope._left)
                else:
                    parts.append(rope._text)
            self._text, self._left, self._right = "".join(parts), None, None
        return self._text

    def __lt__(self, other: Rope) -> bool:
        return str(self) < str(other)


#: For (state before, state after): least cost and its edits, the first in ASCII order of equal ones.
Matrix = dict[tuple[int, int], tuple[int, Rope]]
NOTHING: Matrix = {(i, i): (0, Rope(text="")) for i in STATES}


def best(*choices: Matrix) -> Matrix:
    found: Matrix = {}
    for matrix in choices:
        for at, option in matrix.items():
            if at not in found or option < found[at]:
                found[at] = option
    return found


def times(a: Matrix, b: Matrix) -> Matrix:
    """The min-plus product: the cheapest edits of two stretches, one after the other.

    Edits of equal cost for the same turns never begin with each other, so the first of them in
    ASCII order stays first whatever follows.
    """
    found: Matrix = {}
    for (i, k), (cost, edits) in a.items():
        for j in STATES:
            if (k, j) in b:
                more, rest = b[k, j]
                option = (cost + more, Rope(edits, rest))
                if (i, j) not in found or option < found[i, j]:
                    found[i, j] = option
    return found


def edit(name: str, letters: str, extra: int = 0) -> Matrix:
    return {(i, j): (EDIT_COST[name] + extra, Rope(text=name)) for (i, letter), j in NEXT.items() if letter in letters}


_ONE_INSERT = best(NOTHING, edit(INSERT, "ua"))
#: Nothing or new turns; more than two in a row never help.
INSERTS = times(_ONE_INSERT, _ONE_INSERT)


def turn_matrix(symbol: int) -> Matrix:
    """New turns before the turn, and the turn kept, given another role, or deleted."""
    letter, state = LETTERS[symbol // 3], symbol % 3
    delete = {(i, i): (EDIT_COST[DELETE], Rope(text=DELETE)) for i in STATES}
    if state == UNUSABLE:
        return times(INSERTS, delete)
    extra = TRUNCATED_COST * (state == TRUNCATED)
    return times(INSERTS, best(delete, edit(KEEP, letter, extra), edit(REROLE, "ua", extra)))


def re_pair(symbols: np.ndarray, first: np.ndarray, size: int, least: int = 8) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Replaces the most frequent pair of neighbours by a new symbol while ``least`` such pairs exist.

    Returns the shorter sequences, where each begins, and the rules: rule r is symbol size + r.
    """
    owner, rules = np.repeat(np.arange(len(first) - 1), np.diff(first)), []
    while len(symbols) > 1:
        pairs = np.where(owner[1:] == owner[:-1], symbols[:-1] * (size + len(rules)) + symbols[1:], -1)
        kinds, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(kinds) or counts.max() < least:
            break
        a, b = divmod(int(kinds[counts.argmax()]), size + len(rules))
        at = np.flatnonzero(pairs == kinds[counts.argmax()])
        if a == b:
            # In a row of equal symbols every second pair counts.
            row = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - row) % 2 == 0]
        symbols[at] = size + len(rules)
        rules.append((a, b))
        symbols, owner = np.delete(symbols, at + 1), np.delete(owner, at + 1)
    return symbols, np.searchsorted(owner, np.arange(len(first))), rules


def cheapest(conversations: list[np.ndarray]) -> list[tuple[int, str]]:
    """Cost and edits that make each sequence of symbols a right conversation."""
    first = np.cumsum([0] + [len(c) for c in conversations])
    size = 3 * len(LETTERS)
    symbols, first, rules = re_pair(np.concatenate([np.zeros(0, np.int64), *conversations]), first, size)
    matrices = [turn_matrix(s) for s in range(size)]
    for a, b in rules:
        matrices.append(times(matrices[a], matrices[b]))
    found = []
    known: dict[bytes, tuple[int, str]] = {}
    for a, b in zip(first, first[1:]):
        key = symbols[a:b].tobytes()
        if key not in known:
            parts = [matrices[s] for s in symbols[a:b]] + [INSERTS]
            while len(parts) > 1:
                parts = [times(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
            cost, edits = min(parts[0][0, end] for end in COMPLETE if (0, end) in parts[0])
            known[key] = cost, str(edits)
        found.append(known[key])
    return found


def assess(turns: DataFrame) -> DataFrame:
    """For each conv_id of ``turns`` (as from ``ordered``): its faults, and the cheapest edits.

    ``kept`` lists the turns left in order: ``row`` is null for new ones, ``role`` for unchanged ones.
    """

    def one_batch(part: pa.RecordBatch) -> pa.RecordBatch:
        listed = part.column("turns")
        counts = listed.value_lengths().to_numpy()
        first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        row, copy, letter, state = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in listed.flatten().flatten())
        owner = np.repeat(np.arange(len(counts)), counts)
        again = np.ones(len(row), bool)
        again[np.unique(np.stack([owner, copy]), axis=1, return_index=True)[1]] = False
        blank = state == UNUSABLE
        state = np.where(again, UNUSABLE, state)
        pairs = [LETTERS[a] + LETTERS[b] in LEGAL_PAIRS for a, b in product(range(4), repeat=2)]
        broken = np.append(~np.array(pairs)[letter[:-1] * 4 + letter[1:]] & (owner[1:] == owner[:-1]), False)
        numbers = [
            np.bincount(owner, flags[: len(owner)], len(counts)).astype(np.int64)
            for flags in (blank, again & ~blank, state == TRUNCATED, broken)
        ]
        symbols = letter * 3 + state
        edits = cheapest([symbols[a:b] for a, b in zip(first, first[1:])])
        kept = []
        for a, (_, audit) in zip(first, edits):
            turn, at, now = [], a, 0
            for name in audit:
                if name != DELETE:
                    role = "assistant" if now == 2 else "user"
                    now = NEXT[now, LETTERS[letter[at]] if name == KEEP else role[0]]
                    turn.append((None if name == INSERT else int(row[at]), None if name == KEEP else role))
                at += name != INSERT
            kept.append([{"row": r, "role": role} for r, role in turn])
        return pa.RecordBatch.from_arrays(
            [
                *part.columns[:2],
                *map(pa.array, numbers),
                pa.array([cost for cost, _ in edits], pa.int64()),
                pa.array([audit for _, audit in edits], pa.string()),
                pa.array(kept, pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())]))),
            ],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "kept"],
        )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (one_batch(batch) for batch in batches if batch.num_rows)

    spaces = F.lit(" \t\n\x0b\f\r")
    last = F.right(F.rtrim("text", spaces), F.lit(1))
    letter = F.coalesce(*(F.when(F.startswith("role", F.lit(c)), i) for i, c in enumerate(LETTERS[:3])), F.lit(3))
    fact = F.struct(
        "row",
        F.xxhash64("role", "text").alias("copy"),
        letter.alias("letter"),
        F.when(last == "", UNUSABLE).when(last.isin(*".!?"), FINE).otherwise(TRUNCATED).alias("state"),
    )
    known = F.count_distinct("turn")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(fact)).alias("turns"), known.alias("known"), F.min("turn").alias("low"), F.max("turn").alias("high"))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("known"), F.lit(0))
    return grouped.select("conv_id", gaps.alias("gaps"), "turns").mapInArrow(
        judge,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
        "kept array<struct<row:long,role:string>>",
    )


def ordered(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``row``, which rises by conv_id, turn (null first), role and text."""
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return staged(turns.orderBy("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()), "turns")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of all repaired ones.

    The report has conv_id, gaps (turn numbers missing in between), the number of turns that are
    blank, repeat an earlier one, or end in the middle of a sentence (a turn counts for the first
    fault it has), ``illegal`` neighbours, and the cost and names of the cheapest edits: K keeps a turn, R gives it another
    role, D deletes it, I puts an empty one in. The turns have conv_id, place, role and text.
    Null roles and texts count as empty, rows with null conv_id as one conversation. Other
    columns are left out. An empty table gives empty ones.
    """
    turns = ordered(conversations)
    judged = staged(assess(turns), "repairs")
    kept = judged.select("conv_id", F.posexplode("kept").alias("place", "turn")).select("conv_id", "place", "turn.*")
    old = kept.where("row is not null").withColumnRenamed("role", "new_role").join(turns.select("row", "role", "text"), "row")
    new = kept.where("row is null").select("conv_id", "place", "role", F.lit("").alias("text"))
    repaired = old.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text").unionByName(new)
    return judged.drop("kept"), repaired

"""Removal of passages that appeared earlier in the corpus, by FM-indexes of repeated text.

Equal windows of words have the same anchor, the smallest hash of the short grams inside, so
text that could repeat is dealt to shards by anchor and equal windows always meet. Text whose
anchor occurs once in the corpus is never moved. Of equal texts only the first can keep anything,
so what repeats in copies alone isn't moved either. Each shard indexes its different segments and
streams them through backward search: a window's row interval holds all its occurrences, and
the earliest one stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse.llm.fm_index import FMIndex, suffix_order
from devpulse.llm.marks import marker
from devpulse.llm.staging import discard, staged
from devpulse.llm.words import SPACED, grams, hash_words, slices, text_of_word, whole
from devpulse.session import small_batches

GRAM = 8
#: An anchor with more occurrences has its windows dealt one by one, each by its own hash.
FREQUENT = 2_000
SHARD_WORDS = 1 << 20
#: Bytes of a word's hash that travel; two different windows look alike with a chance of 2**-48 at most.
WORD_BYTES = 6
PLACES = np.uint64((1 << 27) - 1)
PLACES = np.uint64((1 << 27) - 1)
#: Documents that may have repeats are marked in this many bits (16 MB), by a hash of id and text.
MARKS = 1 << 27


def anchors(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each segment, a run with one anchor."""
    gram = min(GRAM, window)
    inside = np.flatnonzero(whole(first, window))
    if not len(inside):
        return np.zeros(0, np.int64), inside, inside
    keys = grams(hashes, gram)
    # The least of neighbouring grams by doubling. Places in the low bits tell where it is, and the
    # first one counts where a gram is repeated.
    least = (keys & ~PLACES) | (np.arange(len(keys), dtype=np.uint64) & PLACES)
    reach, wide = 1, window - gram + 1
    while reach < wide:
        step = min(reach, wide - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = inside + ((least[inside] - inside.astype(np.uint64)) & PLACES).astype(np.int64)
    text = text_of_word(first)[inside]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    return keys[at[new]].view(np.int64), inside[new], np.diff(np.append(new, len(inside)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``starts``, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def flattened(listed: pa.Array) -> tuple[np.ndarray, ...]:
    """The row number and the fields of each element of a column of lists of structs; null has none."""
    sizes = pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(sizes)), sizes), *(c.to_numpy(zero_copy_only=False) for c in listed.flatten().flatten())


def spelled_words(data: bytes) -> np.ndarray:
    """The shortened hashes of a segment's words."""
    words = np.zeros((len(data) // WORD_BYTES, 8), np.uint8)
    words[:, :WORD_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, WORD_BYTES)
    return words.view(np.uint64).ravel()


def earliest(segments: list[np.ndarray], order: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows, by segment and offset, that no earlier equal one precedes.

    ``order`` has a row (document, text, start) for each segment's first word.
    """
    sizes = np.array([len(s) for s in segments])
    words = np.concatenate(segments)
    vocabulary, ids = np.unique(words, return_inverse=True)
    segment = np.repeat(np.arange(len(sizes)), sizes)
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(len(words) + len(sizes), np.int64)
    symbols[np.arange(len(words)) + segment] = ids + 1
    suffixes = suffix_order(symbols)
    index = FMIndex(symbols, suffixes)
    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = begins[owner] + offset
    age = np.full(len(symbols), len(symbols), np.int64)
    by = np.lexsort((order[owner, 2] + offset, order[owner, 1], order[owner, 0]))
    age[place[by]] = np.arange(len(by))
    low = np.empty(len(owner), np.int64)
    high = np.empty(len(owner), np.int64)
    for a in range(0, len(owner), 1 << 16):
        part = slice(a, a + (1 << 16))
        low[part], high[part] = index.search(symbols[place[part, None] + np.arange(window)])
    # Intervals of equally long patterns are equal or apart, so each is reduced once.
    starts, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(starts), np.int64)
    ends[which] = high
    bounds = np.stack([starts, ends], 1).ravel()
    best = np.minimum.reduceat(np.append(age[suffixes], len(symbols)), bounds)[::2]
    first = age[place] == best[which]
    return owner[first], offset[first]


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """All columns of ``documents`` with ``text`` cleaned, and n_words, n_removed.

    Words are runs without ASCII white space. A word goes when it lies in a window of
    ``window`` words whose sequence also starts earlier: in a smaller doc_id, or before it in
    the same document. Windows are those of the input. A text that loses words has the others
    joined by single spaces; other texts, null and empty ones included, stay as they are.
    Null ids come first. Rows with one id and different texts are ordered by a hash of the
    text; rows with one id and text are one document, and each of them gets its result.
    """
    small_batches(documents.sparkSession)
    columns = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    text_at = columns.index("text")
    rows = documents.select(*columns)
    identity = {
        "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))),
        "_key": F.xxhash64("text"),
    }
    texts = documents.select("doc_id", F.col("text")).withColumns(identity)
    texts = texts.select("_doc", "_key", F.col("text").cast("binary").alias("_bytes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_bytes"):
                words = hash_words(part.column("_bytes"))
                anchor, start, count = anchors(words.hashes, words.first, window)
                text = text_of_word(words.first)[start]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_doc").take(pa.array(text)), part.column("_key").take(pa.array(text)), pa.array(anchor),
                     pa.array((start - words.first[text]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["_doc", "_key", "anchor", "start", "count"],
                )

    owners = texts.select("_doc", "_key")
    copied = owners.groupBy("_key").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last")).where("first < last")
    # Written first: a join that reads its two shuffles directly can split a frequent text.
    copies = owners.join(staged(copied.select("_key", "first"), "copied-texts"), "_key").where("_doc > first")
    copies = staged(copies.select("_doc", "_key").distinct(), "copies")

    segments = staged(texts.mapInArrow(cut, "_doc long, _key long, anchor long, start int, count int"), "segments")
    repeated = segments.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    # Most anchors occur once, and many others at one place of equal texts; their segments need not be moved.
    place = F.xxhash64("_key", "start")
    places = marker(repeated, "anchor")(segments, "anchor").where("_marked").groupBy("anchor")
    repeated = places.agg(F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")
    # Written first: a join that reads its two shuffles directly can split a frequent anchor.
    repeated = staged(repeated.select("anchor", (F.col("n") > FREQUENT).alias("frequent")), "repeated-anchors")
    may_meet = marker(repeated, "anchor")(segments, "anchor").where("_marked").drop("_marked")
    candidates = may_meet.join(repeated, "anchor").groupBy("_doc", "_key")
    candidates = staged(
        candidates.agg(F.collect_set(F.struct("start", "count", "anchor", "frequent")).alias("segments")),
        "repeated-segments",
    )
    discard(segments)
    discard(repeated)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_bytes"):
                words = hash_words(part.column("_bytes"))
                row, start, count, anchor, frequent = flattened(part.column("segments"))
                # Of a frequent anchor every window is a segment of its own.
                parts = np.where(frequent, count, 1)
                row, anchor, frequent = (np.repeat(c, parts) for c in (row, anchor, frequent))
                start = ranges(start.astype(np.int64), parts)
                size = np.where(frequent, window, np.repeat(count, parts) + window - 1).astype(np.int64)
                begin = words.first[row] + start
                if frequent.any():
                    anchor = np.where(frequent, grams(words.hashes, window)[np.where(frequent, begin, 0)].view(np.int64), anchor)
                ends = np.concatenate([[0], np.cumsum(size * WORD_BYTES)]).astype(np.int64)
                spelled = words.hashes[ranges(begin, size)].view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].copy()
                texts = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(spelled)])
                doc, key = (part.column(c).take(pa.array(row)) for c in ("_doc", "_key"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), texts.cast(pa.binary()), doc, key, pa.array(start.astype(np.int32))],
                    ["anchor", "words", "_doc", "_key", "start"],
                )

    # Most texts have no repeats; they stay out of both joins.
    may_repeat = marker(candidates, "_key")
    spelled = may_repeat(texts, "_key").where("_marked").drop("_marked").join(candidates, ["_doc", "_key"]).mapInArrow(
        spell, "anchor long, words binary, _doc long, _key long, start int"
    )
    # All copies of a segment become one row before they reach a shard.
    different = spelled.groupBy("anchor", F.xxhash64("words").alias("_hash")).agg(
        F.min(F.struct("_doc", "_key", "start", "words")).alias("s")
    )

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def firsts() -> pa.RecordBatch:
            order = np.array([h[1:4] for h in held], np.int64)
            sizes = np.array([len(h[4]) // WORD_BYTES for h in held]) - window + 1
            # Equal windows have one anchor, so a segment that is alone with its own has none.
            _, which, many = np.unique([h[0] for h in held], return_inverse=True, return_counts=True)
            lone, others = np.flatnonzero(many[which] == 1), np.flatnonzero(many[which] > 1)
            owner, offset = np.repeat(lone, sizes[lone]), ranges(0 * lone, sizes[lone])
            if len(others):
                found, place = earliest([spelled_words(held[i][4]) for i in others], order[others], window)
                owner, offset = np.append(owner, others[found]), np.append(offset, place)
            # Neighbouring windows that stay make one row.
            new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)])
            new = np.flatnonzero(new)
            run = np.diff(np.append(new, len(owner))).astype(np.int32)
            owner, offset = owner[new], offset[new]
            start = (order[owner, 2] + offset).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(order[owner, 0]), pa.array(order[owner, 1]), pa.array(start), pa.array(run)], ["_doc", "_key", "start", "count"]
            )

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if size > SHARD_WORDS and row[0] != last:
                    yield firsts()
                    held, size = [], 0
                last = row[0]
                held.append(row)
                size += len(row[4]) // WORD_BYTES
        if held:
            yield firsts()

    stay = (
        different.select("anchor", "s.*")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(shard, "_doc long, _key long, start int, count int")
        .groupBy("_doc", "_key")
        .agg(F.collect_list(F.struct("start", "count")).alias("stay"))
    )
    judged = candidates.select("_doc", "_key", F.transform("segments", lambda s: F.struct(s["start"].alias("start"), s["count"].alias("count"))).alias("repeat"))
    judged = judged.join(stay, ["_doc", "_key"], "left").join(copies.withColumn("copy", F.lit(True)), ["_doc", "_key"], "full")
    judged = staged(judged, "judged-windows")
    discard(candidates)
    may_change = marker(judged, "_key")
    schema = StructType([*rows.schema.fields, *StructType.fromDDL("n_words long, n_removed long").fields])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_bytes"):
                words = hash_words(part.column("_bytes"))
                texts = part.column(text_at).to_pylist()
                # Windows to remove: those that repeat, without those that are the first of their kind.
                change = np.zeros(len(words.hashes) + window + 1, np.int64)
                for column, sign in (("repeat", 1), ("stay", -1)):
                    row, start, count = flattened(part.column(column))
                    np.add.at(change, words.first[row] + start, sign)
                    np.add.at(change, words.first[row] + start + count, -sign)
                gone = np.cumsum(change)
                # All windows of a copy start in an earlier text too.
                copy = pc.fill_null(part.column("copy"), False).to_numpy(zero_copy_only=False)
                inside = np.flatnonzero(whole(words.first, window))
                gone[inside[copy[text_of_word(words.first)[inside]]]] = 1
                covered = np.cumsum(gone)
                covered[window:] -= np.cumsum(gone)[:-window]
                stays = covered[: len(words.hashes)] == 0
                left = np.concatenate([[0], np.cumsum(stays)])[words.first]
                removed = np.diff(words.first) - np.diff(left)
                for i in np.flatnonzero(removed):
                    spelled = part.column("_bytes")[i].as_py().split()
                    texts[i] = b" ".join(compress(spelled, stays[words.first[i] : words.first[i + 1]])).decode()
                kept = part.columns[:text_at] + [pa.array(texts, part.column(text_at).type)] + part.columns[text_at + 1 : len(columns)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(np.diff(words.first)), pa.array(removed)], schema.names
                )

    # Numbered names can't clash with those of the join, whatever the input's columns are called.
    numbered = rows.select(
        *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(columns)), *(c.alias(name) for name, c in identity.items())
    )
    numbered = may_change(numbered, "_key")
    judged_rows = numbered.where("_marked").join(judged, ["_doc", "_key"], "left")
    joined = judged_rows.unionByName(numbered.where("not _marked"), allowMissingColumns=True)
    return joined.withColumn("_bytes", F.col(f"_{text_at}").cast("binary")).select(*(f"_{i}" for i in range(len(columns))), "_bytes", "repeat", "stay", "copy").mapInArrow(clean, schema)

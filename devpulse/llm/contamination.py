"""Benchmark passages in training documents, found by an FM-index of each shard of the text.

Benchmark texts are cut into windows of consecutive words, and each shard's index is searched
backward for all of them. Documents' words that the benchmark lacks end a run of text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse.llm.fm_index import FMIndex
from devpulse.llm.staging import staged
from devpulse.llm.words import byte_classes, hash_words, slices, text_of_word, unused
from devpulse.session import small_batches

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
SHARD_BYTES = 8 << 20
ADDED = "n_words long, n_hit long, hit_items array<string>, hit_spans array<struct<start:int,end:int>>"


def phrases(items: list[Row], window: int) -> tuple[np.ndarray, dict[int, np.ndarray], dict[int, list[list[str]]]]:
    """Sorted word hashes, and for each length the distinct windows and the items that have them."""
    words = hash_words(pa.array([r["text"] for r in items], pa.binary()), ALPHANUMERIC, lower=True)
    vocabulary, ids = np.unique(words.hashes, return_inverse=True)
    owners: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for row, a, b in zip(items, words.first, words.first[1:]):
        length = min(window, b - a)
        for i in range(a, b - length + 1 if length else a):
            owners[length][(ids[i : i + length] + 1).astype(np.int64).tobytes()].add(str(row["item_id"]))
    windows = {n: np.frombuffer(b"".join(found), np.int64).reshape(-1, n) for n, found in owners.items()}
    return vocabulary, windows, {n: [sorted(x) for x in found.values()] for n, found in owners.items()}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find(texts: pa.Array, vocabulary: np.ndarray, windows: dict, owners: dict) -> tuple[np.ndarray, dict, dict]:
    """Number of words of each text; spans of hit words and items by the text's number."""
    words = hash_words(texts, ALPHANUMERIC, lower=True)
    counts, spans, items = np.diff(words.first), defaultdict(list), defaultdict(set)
    if not len(vocabulary) or not len(words.hashes):
        return counts, spans, items
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    symbols = np.zeros(len(at) + len(texts), np.int64)
    symbols[np.arange(len(at)) + text_of_word(words.first)] = np.where(vocabulary[at] == words.hashes, at + 1, 0)
    begins = words.first[:-1] + np.arange(len(texts))
    index = FMIndex(symbols)
    for length, patterns in windows.items():
        low, high = index.search(patterns)
        sizes = high - low
        pattern = np.repeat(np.arange(len(patterns)), sizes)
        rows = np.arange(len(pattern)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[pattern]
        places = index.locate(rows)
        text = np.searchsorted(begins, places, "right") - 1
        for t, start, p in zip(text.tolist(), (places - begins[text]).tolist(), pattern.tolist()):
            spans[t].append((start, start + length))
            items[t].update(owners[length][p])
    return counts, spans, items


def mark(documents: DataFrame, benchmark: DataFrame, window: int = 13, block_items: int = 20_000) -> DataFrame:
    """All columns of ``documents`` and n_words, n_hit, hit_items (sorted ids), hit_spans.

    A word is hit when it lies in an occurrence of ``window`` consecutive words of an item, or
    of a whole item that is shorter. Texts that are null or without words have no hits, and
    such items are never found. Columns with the added names are replaced. Items are searched
    in blocks of ``block_items``, each with one pass over the documents, so that the phrases
    that every task holds stay bounded however large the benchmark is.
    """
    small_batches(documents.sparkSession)
    added = StructType.fromDDL(ADDED)
    rows = documents.drop(*added.names)
    kept, raw = rows.columns, unused("_bytes", rows.columns)
    rows = rows.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in added))
    schema, context = rows.schema, documents.sparkSession.sparkContext

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, raw, SHARD_BYTES):
                    counts, spans, items = find(part.column(raw), *shared.value)
                    before = zip(part.column("hit_items").to_pylist(), part.column("hit_spans").to_pylist())
                    all_items, all_spans = [], []
                    for t, (old_items, old_spans) in enumerate(before):
                        all_items.append(sorted(items.get(t, set()) | set(old_items or [])))
                        all_spans.append(merged(spans.get(t, []) + [(s["start"], s["end"]) for s in old_spans or []]))
                    hit = [sum(b - a for a, b in s) for s in all_spans]
                    pairs = [[{"start": a, "end": b} for a, b in s] for s in all_spans]
                    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                    new = [pa.array(counts, pa.int64()), pa.array(hit, pa.int64()), pa.array(all_items, pa.list_(pa.string())), pa.array(pairs, span)]
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], schema.names)

        return run

    block: list[Row] = []
    searched = False
    for row in [*benchmark.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator(), None]:
        if row is not None:
            block.append(row)
        if len(block) == block_items or (row is None and (block or not searched)):
            rows = staged(rows, "searched-documents") if searched else rows
            shared = context.broadcast(phrases(block, window))
            rows = rows.withColumn(raw, F.col("text").cast("binary")).mapInArrow(search(shared), schema)
            block, searched = [], True
    return rows


def is_contaminated():
    """At least one word in twenty is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))

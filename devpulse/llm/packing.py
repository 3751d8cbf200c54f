"""Sequences for training by power-of-two decomposition.

Each document's ids are cut into full sequences and then into pieces whose lengths are the
binary digits of what is left. Every piece is a sequence of its own, batches take sequences
of one length, so no sequence crosses documents and none is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.tokens import encoder
from devpulse.llm.words import slices
from devpulse.session import small_batches


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences first, then falling powers of two: 2563 gives 1024, 1024, 512, 2, 1."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 0, longest: int = 1024) -> DataFrame:
    """One row for each sequence: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    ``ids`` holds little-endian uint32 values. ``end_id`` follows each document, so null and
    empty texts give one sequence of one id. Repeated rows give sequences of their own, an empty
    table gives none, and other columns are left out. A text is encoded whole, however long.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    small_batches(documents.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for part in slices(batch, "text"):
                rows: list[tuple] = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids, at = encode(text) + end, 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append((doc, at, length, len(ids) // 4, ids[4 * at : 4 * (at + length)]))
                        at += length
                kinds = [pa.int64()] * 4 + [pa.binary()]
                names = ["doc_id", "start", "length", "doc_tokens", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    pieces = documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Writes sequences to one folder for each length, from which batches come without padding."""
    sequences.hint("rebalance", "length").write.partitionBy("length").parquet(path)

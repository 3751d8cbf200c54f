"""Words of many texts at once: positions and 64-bit hashes, computed on Arrow buffers.

A word is a maximal run of bytes of one class; class 0 separates. The hash of a word is a
polynomial over random values of its bytes, read off a running sum, so there is no Python
work per word. Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A task holds some 30 times as much for the texts it works on, besides its input.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one for each word
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry for the end
    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # where each text starts in ``data``


def byte_classes(separators: bytes, other: bytes = b"") -> np.ndarray:
    """Class of each byte value: 0 for ``separators``, 2 for ``other``, 1 for the rest."""
    classes = np.ones(256, np.uint8)
    classes[list(other)] = 2
    classes[list(separators)] = 0
    return classes


WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPACED = byte_classes(WHITE_SPACE)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have about ``most`` bytes together; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def unused(name: str, columns: Iterable[str]) -> str:
    """``name``, or a longer one if a column is already called so."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name


def hash_words(texts: pa.Array, classes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """The words of binary ``texts``; ``lower`` ignores the case of A-Z. Null has no words."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, np.int64), data, offsets)
    kinds = classes[data]
    changes = np.empty(n + 1, bool)
    changes[1:-1] = kinds[1:] != kinds[:-1]
    changes[offsets] = True
    changes[0] = changes[n] = True
    edges = np.flatnonzero(changes)
    word = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][word], edges[1:][word]
    values = _BYTE_VALUES
    if lower:
        values = values.copy()
        values[65:91] = values[97:123]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * _power("up", n), out=sums[1:])
    return Words(mixed((sums[ends] - sums[starts]) * _power("down", n)[starts]), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, for hashes of other sequences."""
    return _power("up", n), _power("down", n)


def _power(which: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse, modulo 2**64."""
    if len(_powers.get(which, ())) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 2**64)
        factors = np.full(max(n, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        if n > 2 * SLICE_BYTES:
            return np.cumprod(factors)
        _powers[which] = np.cumprod(factors)
    return _powers[which][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values whose bits all depend on all bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on; the last ``n - 1`` words start none."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x5851F42D4C957F2D) + hashes[i : i + count]
    return mixed(out)


def text_of_word(first: np.ndarray) -> np.ndarray:
    """For each word, the number of the text that holds it."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def whole(first: np.ndarray, n: int) -> np.ndarray:
    """Which runs of ``n`` words, by the run's first word, lie in one text."""
    text = text_of_word(first)
    count = max(0, len(text) - n + 1)
    return text[:count] == text[n - 1 :]

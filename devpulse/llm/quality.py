"""Quality scores from a logistic regression on hashed word n-grams.

Training follows the regularised leader (FTRL-proximal): each weight is a closed form of the
sums of its gradients, and the L1 term keeps weights of rare features at zero. The model is
learnt from a bounded sample of labelled texts; every whole text is scored, in the tasks that
read it, as a sparse dot product with one array of weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from devpulse.llm.words import WHITE_SPACE, byte_classes, grams, hash_words, slices, text_of_word, unused, whole
from devpulse.session import small_batches

#: Letters and digits form words, and so do runs of punctuation, which mark much junk.
CLASSES = byte_classes(WHITE_SPACE, bytes(b for b in range(33, 127) if not chr(b).isalnum()))


@dataclass(frozen=True)
class Training:
    """``sample``: labelled texts learnt from, at most; ``bits``: the model has 2**bits weights."""

    sample: int = 12_000
    bits: int = 18
    words: int = 2
    epochs: int = 2
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.0


def features(texts: pa.Array, options: Training) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text: slots, values, and where each text's begin.

    A text's values have length 1, however long it is. A text without words has no slots.
    """
    words = hash_words(texts, CLASSES, lower=True)
    text, size = text_of_word(words.first), 1 << options.bits
    found = []
    for n in range(1, options.words + 1):
        inside = whole(words.first, n)
        slots = (grams(words.hashes, n)[inside] >> np.uint64(64 - options.bits)).astype(np.int64)
        found.append(text[: len(inside)][inside] * size + slots)
    keys = np.unique(np.concatenate(found))
    first = np.searchsorted(keys, np.arange(len(texts) + 1) * size)
    values = np.repeat(1 / np.sqrt(np.maximum(np.diff(first), 1)), np.diff(first))
    return keys % size, values, first


def fit(examples: list[tuple[np.ndarray, int]], options: Training) -> np.ndarray:
    """Weights for each slot, and the intercept last. Without examples all are zero."""
    z, n = np.zeros((1 << options.bits) + 1), np.zeros((1 << options.bits) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * options.l1 - z[at]
        return np.where(np.abs(z[at]) > options.l1, pull / ((options.beta + np.sqrt(n[at])) / options.alpha + options.l2), 0)

    order = np.random.default_rng(0)
    for _ in range(options.epochs):
        for i in order.permutation(len(examples)):
            slots, label = examples[i]
            at = np.append(slots, len(z) - 1)
            x = np.full(len(at), 1 / np.sqrt(max(len(slots), 1)))
            x[-1] = 1
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip((w * x).sum(), -35, 35))) - label) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / options.alpha * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def train(documents: DataFrame, labels: DataFrame, options: Training = Training()) -> np.ndarray:
    """Learns from ``labels`` (doc_id, label 0 or 1); other labels and missing texts don't count.

    When there are more labels than ``options.sample``, those with the smallest hashes of
    their ids are taken.
    """
    small_batches(documents.sparkSession)
    labelled = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(options.sample)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                slots, _, first = features(part.column("text"), options)
                rows = [slots[a:b].astype("<i4").tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "slots"]
                )

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "label"])
        examples = [(np.frombuffer(s, "<i4"), y) for s, y in zip(rows["slots"], rows["label"])]
        return pd.DataFrame({"weights": [fit(examples, options).tobytes()]})

    prepared = texts.mapInArrow(prepare, "doc_id long, label int, slots binary")
    model = prepared.groupBy(F.lit("model").alias("model")).applyInPandas(learn, "weights binary").collect()
    return np.frombuffer(model[0]["weights"], np.float32) if model else fit([], options)


def score(documents: DataFrame, weights: np.ndarray, options: Training = Training()) -> DataFrame:
    """All columns of ``documents`` and ``quality_score``, the chance of label 1.

    Null and empty texts get the chance that the intercept gives. A column that is already
    called ``quality_score`` is replaced.
    """
    small_batches(documents.sparkSession)
    documents = documents.drop("quality_score")
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    kept, raw = documents.columns, unused("_bytes", documents.columns)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            for part in slices(batch, raw):
                slots, values, first = features(part.column(raw), options)
                sums = np.concatenate([[0], np.cumsum(w[slots] * values)])
                chance = 1 / (1 + np.exp(-np.clip(sums[first[1:]] - sums[first[:-1]] + w[-1], -35, 35)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(chance)], [*kept, "quality_score"])

    schema = StructType([*documents.schema.fields, StructField("quality_score", DoubleType())])
    return documents.withColumn(raw, F.col("text").cast("binary")).mapInArrow(scores, schema)

"""Token ids equal those of the tokenizer file itself, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from devpulse.llm import packing
from devpulse.llm.tokens import encoder


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizer(vocabulary):
    exact, ours = Tokenizer.from_file(vocabulary), encoder(vocabulary)
    chance = random.Random(2)
    parts = ["a", " ", "  ", "\n", "\t", "don't", "Straße", "42", "...", "<|endoftext|>", " ", "　", "日本", "🙂", " " * 12_000, "\n" * 11_000]
    texts = ["".join(chance.choices(parts, k=12)) for _ in range(200)] + [" " * 1_000_000, "a" + " " * 1_000_000 + "b", "\n" * 1_000_000 + "b"]
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_the_ids_back(spark, vocabulary, tmp_path):
    rows = [(1, "so it goes " * 900, 1), (2, " " * 1_000_000, 1), (3, None, 1), (3, "", 1), (4, "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int")
    packing.write_by_length(packing.pack(documents.where("doc_id <> 3"), vocabulary), str(tmp_path / "packed"))
    exact = Tokenizer.from_file(vocabulary)
    pieces = sorted(spark.read.parquet(str(tmp_path / "packed")).collect(), key=lambda r: (r["doc_id"], r["start"]))
    for doc, text, _ in rows[:2] + rows[4:]:
        mine = [r for r in pieces if r["doc_id"] == doc]
        ids = [i for r in mine for i in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == exact.encode(text, add_special_tokens=False).ids + [0]
        assert all(r["length"] == len(r["ids"]) // 4 and r["length"] & (r["length"] - 1) == 0 for r in mine)
    assert packing.pack(documents.where("doc_id = 3"), vocabulary).count() == 2
    assert packing.pack(documents.limit(0), vocabulary).count() == 0

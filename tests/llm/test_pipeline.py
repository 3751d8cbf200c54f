"""The chain from raw documents to packed sequences, on a small corpus made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

chance = random.Random(11)
WORDS = [f"word{i}" for i in range(3000)]


def prose(n: int) -> str:
    return " ".join(chance.choice(WORDS) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    clean = {i: prose(120) for i in range(100, 160)}
    junk = {i: "$$$ win !!! " * 30 + prose(5) for i in range(200, 260)}
    passage, item = prose(60), prose(20)
    special = {
        1: prose(200), 3: passage + " " + prose(80), 4: prose(70) + " " + passage, 5: prose(30) + " " + item,
    }
    special[2] = special[1].replace(" ", "  ", 3) + " end"
    rows = [(i, t, "mine", 7.0, 1, 2, len(t)) for i, t in (clean | junk | special).items()]
    schema = "doc_id long, text string, n_words string, quality_score double, _bytes int, `odd.name` int, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in clean)) for i in [*clean, *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        rows = {r["doc_id"]: r for r in docs.collect()}
        assert all((r["n_words"], r["quality_score"], r["_bytes"], r["odd.name"]) == ("mine", 7.0, 1, 2) for r in rows.values()), name
    assert {i for i in texts if i < 200} - set(rows) == {2, 5}
    assert not any(i >= 200 for i in rows)
    assert rows[4]["text"] == " ".join(texts[4].split()[:70]) and rows[4]["n_chars"] == len(rows[4]["text"])
    assert all(rows[i]["text"] == texts[i] for i in rows if i != 4)


def test_sequences_hold_the_kept_texts(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = corpus_pipeline.run(spark, folder).where("doc_id = 1").orderBy("start").collect()
    text = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id = 1").first()["text"]
    ids = [i for r in pieces for i in np.frombuffer(r["ids"], "<u4").tolist()]
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids == exact.encode(text, add_special_tokens=False).ids + [0]

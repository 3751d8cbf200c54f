"""Corpus operators against brute-force versions and exact round trips, on rows built here."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from devpulse.llm import chat, contamination, fixity, near_duplicates, neighbours, packing, quality, repeats, sharding, staging, token_totals
from devpulse.llm.fm_index import FMIndex
from devpulse.llm.words import hash_words, slices

# Made-up words; the texts below are odd on purpose.
_random = random.Random(3)
WORDS = [f"w{i}" for i in range(400)] + ["Éa", "x.y", "B"]


def prose(n: int) -> str:
    return " ".join(_random.choice(WORDS) for _ in range(n))


PASSAGE, LONG = prose(45), prose(6000)
TEXTS = [
    (1, prose(80)), (2, prose(30) + " " + PASSAGE), (3, PASSAGE + "\n" + prose(50)), (4, None), (5, ""), (6, " \t\n"),
    (7, LONG), (8, LONG), (9, LONG.replace(" w1 ", " changed ", 3)), (10, "one two"), (10, "one two"), (11, PASSAGE + " " + PASSAGE),
    (12, "a " * 70), (None, prose(40)),
]
SCHEMA = "doc_id long, text string, n_words string, _key int"


@pytest.fixture(scope="module")
def documents(spark):
    """Two columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "mine", 1) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_of_many_texts_take_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array([b"made up words " * 100] * 8000)], ["text"])
    tracemalloc.start()
    try:
        found = sum(len(hash_words(part.column("text")).hashes) for part in slices(batch, "text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 3 * 100 * 8000
    assert peak < 50e6


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: near_duplicates.classes(docs),
        lambda docs: quality.train(docs, docs.selectExpr("doc_id", "1 AS label")),
        lambda docs: quality.score(docs, quality.fit([], quality.Training())),
        lambda docs: repeats.remove_repeats(docs),
        lambda docs: contamination.mark(docs, docs.selectExpr("doc_id AS item_id", "text")),
        lambda docs: packing.pack(docs, "not read"),
    ],
    ids=["classes", "train", "score", "remove_repeats", "mark", "pack"],
)
def test_long_texts_reach_python_in_small_batches(spark, operator):
    session = spark.newSession()
    operator(session.createDataFrame([(1, "a few made up words")], "doc_id long, text string"))
    texts = session.range(0, 300, 1, 1).selectExpr("repeat('made up ', 10000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    found = [row["n"] for row in texts.mapInArrow(sizes, "n long").collect()]
    assert sum(found) >= 300 * 80_000
    assert max(found) < 5e6


def test_index_finds_every_occurrence():
    random = np.random.default_rng(1)
    for _ in range(50):
        symbols = np.append(random.integers(0, 4, random.integers(1, 80)), 0)
        index = FMIndex(symbols, sample=4)
        patterns = random.integers(1, 5, (10, 3))
        for pattern, low, high in zip(patterns, *index.search(patterns)):
            want = [i for i in range(len(symbols) - 2) if (symbols[i : i + 3] == pattern).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def test_repeats_equal_brute_force(documents, nothing):
    want, seen = [], set()
    for i, text in sorted({(i if i is not None else -1, t) for i, t in TEXTS}, key=lambda x: x[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                gone |= set(range(a, a + 20))
            seen.add(window)
        want.append((i, len(gone), " ".join(w for k, w in enumerate(words) if k not in gone) if gone else text))
    got = repeats.remove_repeats(documents).select("doc_id", "n_removed", "text").distinct().collect()
    assert sorted(((r[0] if r[0] is not None else -1), r[1], r[2]) for r in got) == want
    assert repeats.remove_repeats(nothing).count() == 0


def written(monkeypatch, module) -> dict[str, list[int]]:
    """From now on, the number of rows of each intermediate table of ``module``, by name."""
    sizes, staged = {}, module.staged

    def counted(df, name):
        table = staged(df, name)
        sizes.setdefault(name, []).append(table.count())
        return table

    monkeypatch.setattr(module, "staged", counted)
    return sizes


def test_copies_of_a_text_are_removed_without_moving_their_words(spark, monkeypatch):
    sizes = written(monkeypatch, repeats)
    text, short = prose(300), prose(19)
    table = spark.createDataFrame([(1, text), (2, text), (3, text), (3, text), (4, short), (5, short)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_removed"], r["text"]) for r in repeats.remove_repeats(table).collect())
    assert got == [(1, 0, text), (2, 300, ""), (3, 300, ""), (3, 300, ""), (4, 0, short), (5, 0, short)]
    assert sizes["repeated-segments"] == [0]


def test_contamination_marks_all_windows(spark, documents, nothing):
    words = PASSAGE.split()
    items = [(1, " ".join(words[5:25])), (2, "ONE two"), (3, None), (4, ""), (2, "ONE two"), (5, prose(15))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000, 2):
        marked = contamination.mark(documents, benchmark, block_items=block).collect()
        hits = {r["doc_id"]: (r["hit_items"], r["n_hit"]) for r in marked if r["n_hit"]}
        spelled = len(re.findall(r"[^\W_]+", items[0][1]))
        assert hits == {2: (["1"], spelled), 3: (["1"], spelled), 11: (["1"], 2 * spelled), 10: (["2"], 2)}
        assert len(marked) == len(TEXTS)
    assert contamination.mark(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.mark(nothing, benchmark).count() == 0


def test_near_duplicates_form_classes(documents, nothing):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(documents.where("doc_id is not null")).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 7, 10: 10, 11: 11, 12: 12}
    kept = near_duplicates.keep_first(documents)
    assert sorted(r[0] or 0 for r in kept.select("doc_id").collect()) == [0, 1, 2, 3, 4, 6, 7, 10, 11, 12]
    assert kept.columns == documents.columns
    assert near_duplicates.classes(nothing).count() == 0


def test_near_copies_of_a_large_family_are_linked(spark):
    """Each made-up copy has its own edits, so what the family shares is frequent and weighs little."""
    base = [f"b{i}" for i in range(500)]
    copies = [" ".join(f"edit{c}" if i % 125 == c else w for i, w in enumerate(base)) for c in range(100)]
    table = spark.createDataFrame(list(enumerate(copies + [prose(60) for _ in range(200)])), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(table).collect()}
    assert got == {i: 0 if i < 100 else i for i in range(300)}


def test_similar_texts_without_equal_samples_are_linked(spark):
    """With so few samples, many of these made-up pairs share none."""
    texts = [prose(200).split() for _ in range(40)]
    copies = [[f"edit{i}" if i in (30, 90, 150) else w for i, w in enumerate(words)] for words in texts]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts + copies)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(table, near_duplicates.Matching(bands=1)).collect()}
    assert got == {i: i % 40 for i in range(80)}


def test_long_texts_that_share_a_passage_are_not_compared_whole(spark, monkeypatch):
    sizes = written(monkeypatch, near_duplicates)
    passage = prose(400)
    texts = [prose(4000) + " " + passage for _ in range(12)]
    table = spark.createDataFrame(list(enumerate([*texts, texts[3] + " end"])), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(table).collect()}
    assert got == {i: i for i in range(12)} | {12: 3}
    assert sum(sizes["likely-pairs"]) == 1


def test_only_the_classes_stay_on_disk(spark, monkeypatch):
    made = []
    monkeypatch.setattr(staging, "scratch_path", lambda _, name, path=staging.scratch_path: made.append(path(spark, name)) or made[-1])
    near_duplicates.classes(spark.createDataFrame([(1, prose(60)), (2, prose(60))], "doc_id long, text string"))
    left = [path for path in made if os.path.exists(path.removeprefix("file:"))]
    assert len(made) > 1 and len(left) == 1 and "/nodes-" in left[0]


def test_no_two_nodes_of_a_band_stay_uncompared(spark):
    """Nodes are alike only when they are neighbours, so pivots alone would miss most links."""
    signed = spark.createDataFrame([(i, i // 20) for i in range(40)] + [(i, 9) for i in range(200, 230, 2)], "node long, band long")
    _, reached = near_duplicates.linked_pairs(signed, lambda pairs: pairs.where("node - other = 1").toDF("a", "b"))
    assert {(r["id"], r["component"]) for r in reached.collect()} == {(i, i // 20 * 20) for i in range(40)}


def test_shards_are_near_equal_and_slots_gapless(documents, nothing):
    rows = sharding.shard_by_bytes(documents, 3).collect()
    assert len(rows) == len(TEXTS)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(nothing, 3).count() == 0


def test_pieces_are_binary_digits():
    assert packing.piece_lengths(2563, 1024) == [1024, 1024, 512, 2, 1]
    assert all(sum(packing.piece_lengths(n, 64)) == n for n in range(1, 300))


def test_quality_learns_made_up_labels(spark, nothing):
    rows = [(i, prose(30) + (" good fine" if i % 2 else " bad junk") * 4, i % 2) for i in range(300)] + [(999, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality.train(table.drop("label"), table.where("doc_id % 5 <> 0").select("doc_id", "label"))
    scored = quality.score(table, weights).where("doc_id % 5 = 0").collect()
    assert np.mean([(r["quality_score"] >= 0.5) == (r["label"] == 1) for r in scored]) > 0.9
    assert quality.score(nothing, quality.train(nothing, table.select("doc_id", "label"))).count() == 0


def test_chat_round_trip_and_history(spark):
    text = "<|im_end|><|im_start|>assistant ok <\\|"
    rows = [(1, 1, "assistant", text, 0), (1, 0, "user", text, 0), (2, 0, None, None, 0), (1, 2, "assistant", "", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r["conv_id"]: r for r in chat.render(table).collect()}
    assert chat.read_back(got[1]["formatted"]) == [("user", text), ("assistant", text), ("assistant", "")]
    assert [chat.unescape(got[1]["formatted"][a:b]) for a, b in got[1]["loss_spans"]] == [text, ""]
    assert chat.read_back(got[2]["formatted"]) == [("", "")]
    latest = chat.render(table, lambda turns: f"{len(turns)}:" + "".join(t for _, t in turns)).collect()
    assert all(r["rewrites_history"] for r in latest)
    assert chat.render(table.limit(0)).count() == 0


def test_token_totals_count_a_batch_once(spark, tmp_path):
    rows = [("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, "en", "v1", None)]
    counts = spark.createDataFrame(rows, "source string, lang string, tokenizer_version string, tokens long")
    path = str(tmp_path / "totals")
    token_totals.commit(token_totals.changes(inserted=counts), path, "b1")
    for _ in range(2):
        token_totals.commit(token_totals.changes(deleted=counts.where("tokens = 5")), path, "b2")
    got = {tuple(r) for r in token_totals.totals(spark, path).collect()}
    assert got == {("a", "en", "v1", 1, 7), (None, "en", "v1", 1, 0)}


def test_neighbours_with_all_leaves_are_exact(spark):
    random = np.random.default_rng(2)
    v = random.standard_normal((300, 8))
    v[7] = v[8]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (5, v[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    options = neighbours.Forest(depth=3, leaves=16, sample=64, block=50)
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 5, options).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 20):
        scores = v @ v[q]
        scores[q] = -np.inf
        want += [(q, k + 1, int(i)) for k, i in enumerate(np.lexsort((np.arange(300), -scores))[:5])]
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == want
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_audit_finds_damaged_missing_and_added_records(spark):
    rows = [(i, f"http://made.up/{i}", "x" * (i * 37 % 5000)) for i in range(200)] + [(None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = fixity.archived(pages, 50)
    # Deliberate damage: one digest is altered, one record is lost.
    broken = records.where("not page_id <=> 60").selectExpr("archive", "offset", "length", "if(page_id = 7, 'bad', digest) as digest", "page_id")
    got = {(r["archive"], r["kind"]) for r in fixity.differences(records, broken).collect()}
    assert got == {(0, "changed"), (1, "missing")}
    assert fixity.differences(records, records).count() == 0

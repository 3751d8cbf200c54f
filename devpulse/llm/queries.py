"""The operators over a folder of tables: documents, benchmark, labels and embeddings.

Each function takes the session and the folder, works on its whole tables with production
parameters and returns one row for each document, piece or neighbour.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import contamination, main_text, near_duplicates, neighbours, packing, periodic_runs, quality, repeats, sharding, turn_repair

SHARDS = 40
ACCEPTED_QUALITY = 0.3
DIGESTS = pa.schema([("conv_id", pa.int64()), ("sha", pa.string())])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_bytes(table(spark, folder, "documents"), SHARDS)


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, on which the classifier is measured and never trained."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.train(documents, labels.where(~is_held_out()))
    return quality.score(documents, weights).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, one row for each piece of a document."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark, and of which items."""
    marked = contamination.mark(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that appeared earlier."""
    cleaned = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    blanks = r"[\x20\x09-\x0D]+"
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), blanks, " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of each document among texts that share most of their five-word shingles."""
    return near_duplicates.classes(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def periodic_passages(documents: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: how many, the strongest one, and what collapsing leaves."""
    found = periodic_runs.collapse(documents)
    # Equal fractions of whole numbers give equal doubles.
    strongest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("less"), r["start"], r["period"], r["length"]))
    )
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("top", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without what stands around it."""
    return main_text.extract(table(spark, folder, "pages"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for each conversation."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Turns come in order, so a conversation of any length is hashed as it passes.
        last, seen = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if seen is None or conv != last:
                    if seen is not None:
                        done.append((last, seen.hexdigest()))
                    last, seen = conv, hashlib.sha256()
                else:
                    seen.update(b"\n")
                seen.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "sha": s} for c, s in done], DIGESTS)
        if seen is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": last, "sha": seen.hexdigest()}], DIGESTS)

    report, turns = turn_repair.repair(conversations)
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    digests = in_order.mapInArrow(digest, "conv_id long, sha string").withColumnRenamed("conv_id", "_id")
    joined = report.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    return joined.select(*report.columns, F.coalesce("sha", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))

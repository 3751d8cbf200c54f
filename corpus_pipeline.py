"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, with the
same columns; the last one returns sequences. Columns other than doc_id, text and n_chars may
have any names and pass unchanged. Null, empty and very long texts pass like others, repeated
rows are near copies, and an empty table stays one. ``run`` writes each result before the next
stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import contamination, near_duplicates, packing, quality, repeats
from devpulse.llm.queries import ACCEPTED_QUALITY, table, tokenizer_file
from devpulse.llm.staging import intermediates
from devpulse.session import scratch_path


def shielded(docs: DataFrame) -> DataFrame:
    """``docs`` with names that no operator uses for columns of its own; doc_id and text stay."""
    return docs.select(*(F.col(f"`{c}`").alias(name) for name, c in zip(_shields(docs), docs.columns)))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``rows``, which come from ``shielded`` ones."""
    return rows.select(*(F.col(name).alias(c) for name, c in zip(_shields(docs), docs.columns)))


def _shields(docs: DataFrame) -> list[str]:
    return [c if c in ("doc_id", "text") else f"_column_{i}" for i, c in enumerate(docs.columns)]


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose quality score, learnt from all labels, is too low."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.train(table(spark, folder, "documents"), labels)
    return restored(quality.score(shielded(docs), weights).where(F.col("quality_score") >= ACCEPTED_QUALITY), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near copies, the one with the smallest id."""
    return restored(near_duplicates.keep_first(shielded(docs)), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of 20 words and more that an earlier document has; ``n_chars`` follows."""
    cleaned = repeats.remove_repeats(shielded(docs))
    if "n_chars" in docs.columns:
        size = f"_column_{docs.columns.index('n_chars')}"
        chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col(size))
        cleaned = cleaned.withColumn(size, chars)
    return restored(cleaned, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more is text of the benchmark."""
    marked = contamination.mark(shielded(docs), table(spark, folder, "benchmark"))
    return restored(marked.where(contamination.is_contaminated() == F.lit(False)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences without padding, with their token ids."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``folder``; sequences lie in one folder for each length."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with intermediates(spark):
            kept = stage(spark, docs, folder)
            if name == "packing":
                packing.write_by_length(kept, path)
            else:
                kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs

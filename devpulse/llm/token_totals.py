"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Each batch of changes is summed and written to a folder of its own, which a retry replaces,
so a batch counts once however often it is committed. The totals are the sum of all batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.tokens import encoder
from devpulse.llm.words import slices

KEYS = ["source", "lang", "tokenizer_version"]
SCHEMA = "source string, lang string, tokenizer_version string, documents long, tokens long, batch_id string"


def counted(documents: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer_version and tokens of each whole text; null has none.

    Repeated rows count each time, an empty table gives no rows, and other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = pa.array([len(encode(t)) // 4 for t in part.column("text").to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], tokens], ["doc_id", "source", "lang", "tokens"])

    rows = documents.select("doc_id", "source", "lang", "text")
    rows = rows.mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return rows.withColumn("tokenizer_version", F.lit(version))


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Signed changes from counted rows. A revised count is its old row deleted and its new one inserted."""
    signed = [
        rows.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.coalesce("tokens", F.lit(0))).alias("tokens"))
        for rows, sign in ((inserted, 1), (deleted, -1))
        if rows is not None
    ]
    if not signed:
        raise ValueError("a batch needs inserted or deleted rows")
    return signed[0].unionByName(signed[-1]) if len(signed) > 1 else signed[0]


def commit(delta: DataFrame, path: str, batch_id: str) -> None:
    """Adds a batch to the table at ``path``; the same ``batch_id`` again replaces it."""
    sums = delta.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums = sums.withColumn("batch_id", F.lit(batch_id)).coalesce(1)
    # A batch without changes has to replace an earlier attempt too, hence its own folder.
    sums.drop("batch_id").write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens for each key that still has any; null keys are keys of their own."""
    sums = spark.read.schema(SCHEMA).parquet(path).groupBy(*KEYS)
    sums = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")

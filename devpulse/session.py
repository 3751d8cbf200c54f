"""Session settings that jobs rely on, and where they put data when the caller names no location."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_log = logging.getLogger(__name__)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Lets JSON objects repeat a key, as the standard does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def small_batches(spark: SparkSession) -> None:
    """Hands rows to Python functions in batches of about 4 MB, unless the session sets a size.

    Each task holds several copies of a batch outside the JVM's heap. By default a batch has
    10,000 rows, which for whole texts takes hundreds of MB.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system. When the session has none (a local
    run or a test), a private temporary folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="devpulse-")
        _log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/devpulse/{name}-{uuid.uuid4().hex[:12]}"

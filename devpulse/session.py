"""Session settings the library relies on, and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# JSON text may repeat an object key; the last occurrence wins, as in most JSON readers.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job of the library assumes (UTC clock, last-wins JSON keys)."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers 4 MB at a time in the jobs run inside.

    A worker holds two batches at once, which at Spark's own limit is more than all else it needs to
    inflate archive files.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "4m")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting is required, since every executor must see the folder; only a
    single-process (``local``) session without one gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        # A single-process session: every task runs here, so a fresh local folder is shared.
        root = tempfile.mkdtemp(prefix="devpulse-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run's written tables."""
    return f"{checkpoint_root(spark)}/devpulse-{name}-{uuid.uuid4().hex[:12]}"

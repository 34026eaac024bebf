"""Session helpers: recommended settings and the shared work folder.

Lineage is cut with reliable checkpoints, and load jobs write their tables under
the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# About 150 MB of order lines while they are sorted, which fits a task's share of memory.
ROWS_PER_PARTITION = 250_000

# Settings the jobs are written for; applied by callers that build a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or fetch) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session, or the checkpoint folder
    already set on the SparkContext. Where neither is set, a session that runs in
    this one process gets a new temporary folder; on a cluster this raises, because
    its machines would not share such a folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured and not re.fullmatch(r"local(\[[^-]*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: set it to a folder shared by all executors")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="starloom-"))
    return (configured or sc.getCheckpointDir()).rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return the work folder."""
    return work_dir(spark)


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffle in as many partitions as ``rows`` need, so that sorting them does not spill to disk.

    The session's own number is raised for the time being, never lowered. Adaptive
    execution merges partitions that turn out small.
    """
    name = "spark.sql.shuffle.partitions"
    own = spark.conf.get(name)
    spark.conf.set(name, str(max(int(own), -(-rows // ROWS_PER_PARTITION))))
    try:
        yield
    finally:
        spark.conf.set(name, own)

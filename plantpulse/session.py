"""Session helpers: UTC clock, working folders and size-checked broadcasts."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Rows above which a dimension table is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 100_000

SMALL_FILES = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    "spark.sql.files.openCostInBytes": "65536",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    All windows, hours and days in this library are UTC.  Window bounds are
    computed from epoch microseconds and do not depend on the session zone, but
    calendar functions and text timestamps do, so every job pins it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Plan reads of very many small files: few tasks list them, and each task reads hundreds.

    Spark's defaults suit large files: up to 10,000 tasks list the files of a
    stream's batch, and each one is counted as 4 MB when they are dealt to tasks.
    """
    before = {name: spark.conf.get(name) for name in SMALL_FILES}
    try:
        for name, value in SMALL_FILES.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, topics and checkpoints written by jobs.

    The cluster names it in ``spark.checkpoint.dir``.  A local session without
    that setting gets a private folder, which later calls share; on a cluster
    every worker would see another disk there, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="plantpulse-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Name of a fresh folder for one run of ``job`` under the shared work root; writers create it."""
    return f"{work_root(spark)}/plantpulse/{job}/run-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it is small.

    Used for dimension tables (band limits, schema descriptors).  Beyond the
    limit the frame is returned unchanged and the join shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

"""Session settings every job relies on, and the shared work folder.

Jobs run on a session the caller owns, so each public entry point calls
:func:`configure` first. Only SQL settings that can change at runtime are set.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# SQL settings the jobs depend on.
SQL_SETTINGS = {
    # Zone-less timestamps and date text are read and shown in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Parquet outputs store timestamps as INT64 microseconds, not legacy INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Nanosecond timestamps are read as whole numbers, which scans of landed tables convert.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.adaptive.enabled": "true",
    # File count follows data size instead of the number of cores.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}

# Columns of ids shrink to a twentieth when they are shuffled, so tasks sized by Spark's default of 64 MB hold
# gigabytes. Smaller ones are set while rows are computed; files are written in the size the session came with.
TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
TASK_BYTES = 8 << 20
FILE_SIZE = "wiplake.fileSize"

_LOCAL_FALLBACK: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SQL_SETTINGS` and make sure a checkpoint folder is known."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    size = spark.conf.get(TASK_SIZE, None) or "64m"
    if _bytes(size) > TASK_BYTES:
        spark.conf.set(FILE_SIZE, size)
        spark.conf.set(TASK_SIZE, str(TASK_BYTES))
    checkpoint_root(spark)
    return spark


def _bytes(size: str) -> int:
    """A size as Spark's settings give it, such as ``64m`` or ``67108864b``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def large_files(spark: SparkSession) -> Iterator[None]:
    """Write the tables of this block in files of the size that the session came with."""
    size = spark.conf.get(TASK_SIZE, None)
    if size == str(TASK_BYTES):
        spark.conf.set(TASK_SIZE, spark.conf.get(FILE_SIZE, size))
    try:
        yield
    finally:
        if size is not None:
            spark.conf.set(TASK_SIZE, size)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The cluster names it; the folder must be visible to every executor. Only a
    local-mode session without the setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        root = _LOCAL_FALLBACK.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="wiplake-")
            _LOCAL_FALLBACK[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique id for one run of a job."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/wiplake/{name}-{run_id()}"

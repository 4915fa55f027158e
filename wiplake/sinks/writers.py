"""Write outputs as zstd Parquet with the project's row-group setting.

Three ways to write a table:

* :func:`write_partitioned` -- one folder per ``year=/month=`` key. A rerun
  replaces only the months it writes (dynamic partition overwrite); a failed
  run leaves the old files, because Spark swaps partitions only at job commit.
* :func:`write_compacted` -- an unpartitioned table in as few files as its size
  needs, or exactly one on request.
* :func:`write_published` -- a complete new table is written beside the old one
  and takes its place only once it is whole. The old one moves to a hidden
  folder beside it. Nothing is deleted, so a failed run leaves the old table in
  place; expiring replaced tables is a separate decision of their owner.

Rows are rebalanced before writing so that each task writes few files and
adaptive execution can split an oversized month into several files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wiplake.session import large_files, run_id
from wiplake.sources import files

# Row-group size of every output, in bytes (256 MiB).
ROW_GROUP_BYTES = 268435456
COMPRESSION = "zstd"
# Hidden folders beside a published table, for tables being written and tables it replaced.
STAGED, REPLACED = "_staged", "_replaced"
RUN_ID = r"-\d{20}-[0-9a-f]{8}"


def output_options(row_group_bytes: int = ROW_GROUP_BYTES) -> dict[str, str]:
    """Parquet options that every output is written with."""
    return {"compression": COMPRESSION, "parquet.block.size": str(row_group_bytes)}


def _writer(df: DataFrame, row_group_bytes: int, row_group_rows: int | None):
    w = df.write.format("parquet").options(**output_options(row_group_bytes))
    if row_group_rows:
        w = w.option("parquet.block.row.count.limit", str(row_group_rows))
    return w


def write_partitioned(
    df: DataFrame,
    dest: str,
    keys: tuple[str, ...] = ("year", "month"),
    row_group_bytes: int = ROW_GROUP_BYTES,
    row_group_rows: int | None = None,
) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it holds.

    Rows with a NULL key land in Spark's default partition and read back as NULL.
    """
    with large_files(df.sparkSession):
        (
            _writer(df.hint("rebalance", *keys), row_group_bytes, row_group_rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .save(dest)
        )


def write_compacted(
    df: DataFrame,
    dest: str,
    single_file: bool = False,
    row_group_bytes: int = ROW_GROUP_BYTES,
    row_group_rows: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` unpartitioned into few large files (exactly one if ``single_file``).

    ``single_file`` sends every row through one task; keep it for small tables.
    """
    shaped = df.repartition(1) if single_file else df.hint("rebalance")
    with large_files(df.sparkSession):
        _writer(shaped, row_group_bytes, row_group_rows).mode(mode).save(dest)


def _beside(dest: str, kind: str) -> tuple[str, str]:
    """The hidden folder of one kind beside ``dest``, and the table's name in it."""
    parent, _, name = dest.rstrip("/").rpartition("/")
    return f"{parent}/{kind}", name


def recover(spark: SparkSession, dest: str) -> None:
    """Put the last replaced table back if a run stopped between moving it out and the new one in."""
    folder, name = _beside(dest, REPLACED)
    if not files.exists(spark, dest):
        old = [n for n in files.list_names(spark, folder) if re.fullmatch(re.escape(name) + RUN_ID, n)]
        if old:
            files.move(spark, f"{folder}/{max(old)}", dest)


def write_published(
    df: DataFrame,
    dest: str,
    keys: tuple[str, ...] = (),
    single_file: bool = False,
    row_group_bytes: int = ROW_GROUP_BYTES,
    row_group_rows: int | None = None,
) -> None:
    """Write a complete new table and put it in the place of ``dest`` once it is whole.

    ``dest`` is a plain Parquet table at all times but for the moment between two renames. One writer
    at a time may publish to it.
    """
    spark = df.sparkSession
    recover(spark, dest)
    run = run_id()
    (staged, name), (replaced, _) = _beside(dest, STAGED), _beside(dest, REPLACED)
    target = f"{staged}/{name}-{run}"
    if keys:
        with large_files(spark):
            _writer(df.hint("rebalance", *keys), row_group_bytes, row_group_rows).partitionBy(*keys).save(target)
    else:
        write_compacted(df, target, single_file, row_group_bytes, row_group_rows)
    if files.exists(spark, dest):
        files.mkdirs(spark, replaced)
        files.move(spark, dest, f"{replaced}/{name}-{run}")
    files.move(spark, target, dest)


def read_output(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one of our outputs; an explicit schema keeps all-NULL partition keys typed."""
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


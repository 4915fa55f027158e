"""Upsert into a Parquet table keyed by id, rewriting only the buckets a batch touches.

The target is partitioned by ``_bucket = pmod(xxhash64(key), buckets)``. A merge
reads the target's rows in the buckets the batch touches, keeps the newest
version of each key among them and the batch, and writes those buckets back
with dynamic partition overwrite; every other bucket is left alone. Keeping
the newest version makes a merge idempotent: merging the same batch again
changes nothing, and an older row arriving later never replaces a newer one.
The number of buckets is stored with the rows, so that every merge uses the first one's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.operators.current import latest_per_key
from wiplake.session import large_files
from wiplake.sinks.writers import COMPRESSION, ROW_GROUP_BYTES
from wiplake.sources import files

BUCKET = "_bucket"
BUCKETS = "_buckets"


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_latest(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    key: str,
    order: str,
    buckets: int = 64,
) -> None:
    """Merge ``batch`` into ``target``: per ``key`` keep the row with the greatest ``order``.

    ``buckets`` counts for a new target only; an existing one keeps its own number.
    """
    known = files.exists(spark, target)
    stored = spark.read.schema(f"{BUCKETS} int").parquet(target).first() if known else None
    buckets = stored[BUCKETS] if stored and stored[BUCKETS] else buckets
    incoming = batch.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket_of(key, buckets))
    touched = [r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return
    if known:
        current = spark.read.schema(incoming.schema).parquet(target).where(F.col(BUCKET).isin(touched))
        combined = current.unionByName(incoming)
    else:
        combined = incoming
    # The merged rows are materialised first: the write replaces the folders they were read from.
    merged = latest_per_key(combined, [key], order).checkpoint()
    with large_files(spark):
        (
            merged.hint("rebalance", BUCKET)
            .write.format("parquet")
            .option("compression", COMPRESSION)
            .option("parquet.block.size", str(ROW_GROUP_BYTES))
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy(BUCKET)
            .save(target)
        )


def read_table(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """Read a merge target without its bucket columns."""
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(target)
    return df.drop(BUCKET, BUCKETS)

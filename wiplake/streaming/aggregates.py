"""Streaming aggregations over the move and job tables read as appended files.

Every query keeps its progress in a checkpoint folder, so it can be stopped
and restarted between landings without double counting: the state store holds
the running aggregates and the file log holds the files already read. Each
run processes what has landed (``availableNow``) and stops.

* :func:`hourly_moves` -- moves and pieces per hour and operation; no row is
  dropped as late, so the full aggregate is re-emitted and published per batch.
* :func:`late_aware_hourly_moves` -- the same count with an event-time
  watermark; an hour is final once the watermark passes it, and moves arriving
  after that are dropped. :func:`late_aware_hours` reads the counts and marks
  the hours that are still open.
* :func:`move_versions` -- first and last landing and the number of distinct
  versions of every move.
* :func:`upsert_current_jobs` -- a current-job table kept up to date by merging
  each batch's newest snapshots into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiplake.functions.dates import parse_timestamp
from wiplake.operators.current import latest_per_key
from wiplake.session import configure, work_path
from wiplake.sinks.merge import read_table, upsert_latest
from wiplake.sinks.writers import output_options, read_output, write_published
from wiplake.sources.landing import landed_path
from wiplake.streaming.incremental import landed_schema, read_landed_stream


# Counts per hour are few however many moves there are, and every partition of a state costs time in each batch.
HOUR_PARTITIONS = "1"


def _run(writer, checkpoint: str, dest: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(dest) if dest else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def hourly_counts(moves: DataFrame) -> DataFrame:
    """Moves and pieces per hour of move time and operation (rows whose time parses)."""
    t = parse_timestamp(F.col("move_trx_date"), moves.schema["move_trx_date"].dataType)
    timed = moves.select(t.alias("move_ts"), "from_operation_id", "uom_qty").where(F.col("move_ts").isNotNull())
    return timed.groupBy(
        F.date_trunc("hour", "move_ts").cast("timestamp_ntz").alias("window_start"), "from_operation_id"
    ).agg(F.count(F.lit(1)).alias("moves"), F.sum("uom_qty").alias("qty"))


def hourly_moves(
    spark: SparkSession, source: str, dest: str, checkpoint: str,
    schema: T.StructType | None = None, max_files_per_trigger: int | None = None,
) -> None:
    """Stream ``source`` into the hourly counts published at ``dest``.

    Each batch publishes the complete aggregate in place of the one before, so a
    batch replayed after a failure leaves the same counts.
    """
    configure(spark)
    schema = schema or landed_schema(spark, source)
    counts = hourly_counts(read_landed_stream(spark, source, schema, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_published(batch, dest)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def late_aware_hourly_moves(
    spark: SparkSession, source: str, dest: str, checkpoint: str,
    delay: str = "2 hours", schema: T.StructType | None = None, max_files_per_trigger: int | None = None,
) -> None:
    """Hourly move counts that drop moves arriving after the watermark passed their hour.

    The watermark trails the latest move time seen by ``delay``. Each batch appends the new counts of the
    hours it changed to ``dest``, so hours that are still open are there too, and a batch that is repeated
    after a failure changes nothing; read them with :func:`late_aware_hours`.
    A move dated after it landed is a typing error and neither counts nor moves the watermark.
    """
    configure(spark)
    schema = schema or landed_schema(spark, source)
    moves = read_landed_stream(spark, source, schema, max_files_per_trigger)
    t = parse_timestamp(F.col("move_trx_date"), schema["move_trx_date"].dataType)
    # Watermarks need a zoned timestamp; the session runs in UTC, so the cast keeps wall-clock time.
    timed = moves.where(t <= F.col("last_update_date").cast("timestamp_ntz")).select(
        t.cast("timestamp").alias("move_ts"), "uom_qty"
    )
    counts = (
        timed.withWatermark("move_ts", delay)
        .groupBy(F.window("move_ts", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.sum("uom_qty").alias("qty"),
            F.max(F.col("move_ts").cast("timestamp_ntz")).alias("latest_move"),
        )
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            "moves",
            "qty",
            "latest_move",
        )
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.options(**output_options()).mode("append").parquet(dest)

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", HOUR_PARTITIONS)
    try:
        _run(counts.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def late_aware_hours(spark: SparkSession, dest: str, delay: str = "2 hours") -> DataFrame:
    """The counts of :func:`late_aware_hourly_moves`, with ``is_open`` for hours that later moves can still change.

    ``delay`` is the one that the counts were made with. The latest move of all sets the watermark, and
    its own hour is never closed before it, so the table itself tells how far the watermark has come.
    """
    # An hour's count only grows, so its greatest one is the newest.
    hours = latest_per_key(read_output(spark, dest), ["window_start"], "moves")
    latest = hours.agg(F.max("latest_move")).first()[0]
    watermark = F.lit(latest).cast("timestamp_ntz") - F.expr(f"interval {delay}")
    return hours.drop("latest_move").withColumn("is_open", F.col("window_end") > watermark)


def move_versions(
    spark: SparkSession, source: str, dest: str, checkpoint: str,
    schema: T.StructType | None = None, max_files_per_trigger: int | None = None,
) -> None:
    """Stream ``source`` into first/last landing and distinct version counts per move.

    The state holds one row per move with the set of its landing times, which
    stays small because a move has only a few versions.
    """
    configure(spark)
    schema = schema or landed_schema(spark, source)
    moves = read_landed_stream(spark, source, schema, max_files_per_trigger)
    per_move = moves.groupBy("move_trx_id").agg(
        F.min("last_update_date").alias("first_landed"),
        F.max("last_update_date").alias("last_landed"),
        F.collect_set("last_update_date").alias("_times"),
    ).select("move_trx_id", "first_landed", "last_landed", F.size("_times").cast("bigint").alias("versions"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, dest, "move_trx_id", "versions_order")

    ordered = per_move.withColumn(
        "versions_order", F.struct("last_landed", "versions")
    )
    _run(ordered.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def upsert_current_jobs(
    spark: SparkSession, source: str, dest: str, checkpoint: str,
    schema: T.StructType | None = None, max_files_per_trigger: int | None = None,
) -> None:
    """Stream job snapshots from ``source`` and upsert each job's newest one into ``dest``."""
    configure(spark)
    schema = schema or landed_schema(spark, source)
    jobs = read_landed_stream(spark, source, schema, max_files_per_trigger)
    snapshots = jobs.select(
        "job_id", "job_status_code", "release_qty", "scrap_qty", F.col("last_update_date").alias("updated_at")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, ["job_id"], "updated_at")
        upsert_latest(batch.sparkSession, newest, dest, "job_id", "updated_at")

    _run(snapshots.writeStream.outputMode("append").foreachBatch(merge), checkpoint)


def _stream_query(spark: SparkSession, tables_dir: str, table: str, name: str):
    configure(spark)
    source = landed_path(spark, tables_dir, table)
    base = work_path(spark, name)
    return source, f"{base}/out", f"{base}/checkpoint"


def hourly_moves_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves and pieces per hour and operation over the move table read as a stream."""
    source, dest, ckpt = _stream_query(spark, tables_dir, "wip_move_transactions", "hourly_moves")
    hourly_moves(spark, source, dest, ckpt)
    return read_output(spark, dest)


def move_version_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last landing and version count per move, from the move table as a stream."""
    source, dest, ckpt = _stream_query(spark, tables_dir, "wip_move_transactions", "move_versions")
    move_versions(spark, source, dest, ckpt)
    return read_table(spark, dest).select("move_trx_id", "first_landed", "last_landed", "versions")


def job_status_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A current-job table upserted from the job snapshots read as a stream."""
    source, dest, ckpt = _stream_query(spark, tables_dir, "wip_job_entities", "current_jobs")
    upsert_current_jobs(spark, source, dest, ckpt)
    return read_table(spark, dest).select("job_id", "job_status_code", "release_qty", "scrap_qty", "updated_at")


def read_appended(spark: SparkSession, dest: str) -> DataFrame:
    """Rows committed by a streaming file sink."""
    return read_output(spark, dest)

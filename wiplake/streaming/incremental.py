"""Incremental refresh: process only newly landed files, exactly once, across restarts.

The landed folder is read as a file stream; Spark's checkpoint records which
files were processed, and the Parquet file sink commits output files through
its own log (``_spark_metadata``), so a restart neither loses nor repeats a
file. Each call runs one ``availableNow`` trigger: it processes whatever has
landed since the last call and stops, which suits a scheduler that starts the
job after each landing. Files rewritten in place are not seen again; use the
full refresh for such folders. The stream writes to its own destination,
which batch refreshes never touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wiplake.plans.tables import TableSpec, project
from wiplake.session import configure
from wiplake.sinks.writers import COMPRESSION, ROW_GROUP_BYTES
from wiplake.sources import files
from wiplake.sources.landing import scan_landed


def landed_schema(spark: SparkSession, source: str) -> T.StructType:
    """The schema of the files landed so far; a stream needs it fixed up front."""
    return scan_landed(spark, source, lineage=None).schema


def read_landed_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed folder as a stream of appended Parquet files."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if files.is_dir(spark, source):
        return reader.option("pathGlobFilter", "*.parquet").load(source)
    # A table landed as one file: stream its folder, restricted to that file name.
    folder, _, name = source.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(folder)


def refresh_incremental(
    spark: SparkSession,
    spec: TableSpec,
    source: str,
    dest: str,
    checkpoint: str,
    schema: T.StructType | None = None,
) -> int:
    """Process the files landed since the last call into ``dest``; returns the rows written."""
    configure(spark)
    schema = schema or landed_schema(spark, source)
    stream = project(read_landed_stream(spark, source, schema), spec)
    writer = (
        stream.writeStream.format("parquet")
        .option("compression", COMPRESSION)
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if spec.partition_keys:
        writer = writer.partitionBy(*spec.partition_keys)
    query = writer.start(dest)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def output_schema(spark: SparkSession, spec: TableSpec, landed: T.StructType) -> T.StructType:
    """The schema the job writes for files of schema ``landed``."""
    return project(spark.createDataFrame([], landed), spec).schema

"""Footer report of written Parquet files: rows, row groups, codecs, sizes.

File footers are read by executors (pyarrow inside ``mapInPandas``); the
driver only builds the list of file paths, which it already holds to plan
any scan of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wiplake.sources import files, footers


def output_files(spark: SparkSession, dest: str) -> list[str]:
    """Data files of an output folder and its partition folders, however deep."""
    return files.data_files(spark, dest)


def footer_report(spark: SparkSession, dest: str) -> DataFrame:
    """One row per Parquet file under ``dest`` with what its footer records."""
    paths = output_files(spark, dest)
    frame = spark.createDataFrame([(p,) for p in paths], "path string")
    n = max(1, min(len(paths), spark.sparkContext.defaultParallelism * 2))
    store = footers.store_settings(spark)
    return frame.repartition(n).mapInPandas(lambda batches: footers.footer_rows(batches, store), footers.FOOTER_SCHEMA)

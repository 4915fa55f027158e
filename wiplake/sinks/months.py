"""A monthly table that is changed month by month and always read as a whole.

Every refresh writes new folders ``year=/month=/version=`` for the months it changes and leaves all others
alone. Readers see a refresh only once its list of current folders is complete, so they find the whole
old table or the whole new one, and a refresh that fails changes nothing. The lists lie in ``_current``
inside the table and hold one row per month. Replaced folders stay until their owner removes them. One
writer at a time may change a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiplake.session import large_files, run_id
from wiplake.sinks.writers import output_options
from wiplake.sources import files

KEYS = ("year", "month")
VERSION = "version"
NO_MONTH = "none"


def _month_text():
    return F.coalesce(F.col("month").cast("string"), F.lit(NO_MONTH))


def current_versions(spark: SparkSession, dest: str) -> dict[str, str]:
    """The current version of each month, as of the last complete refresh."""
    lists = f"{dest}/_current"
    for name in reversed(files.list_names(spark, lists)):
        if files.exists(spark, f"{lists}/{name}/_SUCCESS"):
            rows = spark.read.schema("month string, version string").parquet(f"{lists}/{name}").collect()
            return {row.month: row.version for row in rows}  # one row per calendar month
    return {}


def read_months(spark: SparkSession, dest: str, schema: T.StructType, months: set[str] | None = None) -> DataFrame:
    """The current rows, or those of some months; folders of other months and versions are not read."""
    versions = current_versions(spark, dest)
    wanted = [f"{m}/{v}" for m, v in versions.items() if months is None or m in months]
    if not wanted:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(T.StructType([*schema.fields, T.StructField(VERSION, T.StringType())]))
        .parquet(dest)
        .where(F.concat_ws("/", _month_text(), VERSION).isin(wanted))
        .select(schema.names)
    )


def replace_months(rows: DataFrame, dest: str, months: set[str]) -> None:
    """Make ``rows`` the only ones of ``months``; a month without rows becomes empty."""
    spark, run = rows.sparkSession, run_id()
    versions = current_versions(spark, dest) | dict.fromkeys(months, run)
    with large_files(spark):
        (
            rows.hint("rebalance", *KEYS)
            .withColumn(VERSION, F.lit(run))
            .write.options(**output_options())
            .mode("append")
            .partitionBy(*KEYS, VERSION)
            .parquet(dest)
        )
    current = spark.createDataFrame(sorted(versions.items()), "month string, version string")
    current.coalesce(1).write.parquet(f"{dest}/_current/{run}")


def merge_newest(rows: DataFrame, dest: str, key: str, order: str) -> set[str]:
    """Bring the newest version of each ``key`` into the table and take its older version out.

    ``rows`` has at most one row per key, with ``year`` and ``month``. Rows that are not newer than the
    table's own by ``order`` change nothing, so landings may come in any order and repeatedly. Only the
    months that gain or lose a row are written again; returns them, NULL being ``none``.

    The table's key, order and month columns serve as the index from a row to its month. Only files whose
    range of keys meets the incoming one's are read for it.
    """
    spark = rows.sparkSession
    rows = rows.checkpoint()
    low, high = rows.agg(F.min(key), F.max(key)).first()
    known = (
        read_months(spark, dest, rows.schema)
        .where(F.col(key).between(low, high))
        .select(key, F.col(order).alias("_known"), _month_text().alias("_old"))
        .join(rows.select(key), key, "left_semi")
    )
    changed = (
        rows.join(known, key, "left")
        .where(F.col("_known").isNull() | (F.col(order) > F.col("_known")))
        .checkpoint()
    )
    months = changed.select(F.explode(F.array(_month_text(), "_old"))).distinct().where("col is not null")
    months = {row[0] for row in months.collect()}  # calendar months
    if months:
        staying = read_months(spark, dest, rows.schema, months).join(changed.select(key), key, "left_anti")
        replace_months(staying.unionByName(changed.select(rows.columns)), dest, months)
    return months

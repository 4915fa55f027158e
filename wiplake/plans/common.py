"""Helpers shared by the reporting queries: loading tables and typed date columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.functions.dates import parse_date, parse_timestamp
from wiplake.session import configure
from wiplake.sources.landing import scan_table

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All landed rows of table ``name`` under ``tables_dir`` (no lineage column)."""
    configure(spark)
    return scan_table(spark, tables_dir, name)


def ts(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a zone-less timestamp (NULL when it does not parse)."""
    return parse_timestamp(F.col(name), df.schema[name].dataType)


def day(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a date (NULL when it does not parse)."""
    return parse_date(F.col(name), df.schema[name].dataType)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds, for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def unique_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys`` carrying ``cols``, so joins to it never double rows.

    Master tables hold one row per key; if a key repeats anyway, the smallest
    combination of ``cols`` is kept, deterministically.
    """
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def lookup_meanings(
    lookup: DataFrame, lookup_type: str, language: str | None = None
) -> DataFrame:
    """Meanings of one lookup type: one row per code (and language when not fixed)."""
    rows = lookup.where(F.col("lookup_type") == lookup_type)
    if language is not None:
        rows = rows.where(F.col("language") == language)
        keys = ["lookup_code"]
    else:
        keys = ["lookup_code", "language"]
    return (
        rows.groupBy(*keys)
        .agg(F.min_by("meaning", "lookup_entry_id").alias("meaning"))
    )

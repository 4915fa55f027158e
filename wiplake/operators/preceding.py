"""The latest event before a moment, for keys that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_before(df: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the time of the latest of ``events`` of its ``keys``, not after its own time.

    NULL where no event came before. Both tables have ``keys`` and ``time``, never NULL. Each day of a
    key is ordered by itself and takes the latest event of the days before it from one row per day, so
    no task sees the whole history of a key.
    """
    known = events.select(*keys, time).distinct().withColumn("_event", F.col(time))
    rows = (
        df.withColumn("_asked", F.lit(True))
        .unionByName(known, allowMissingColumns=True)
        .withColumn("_day", F.to_date(time))
    )
    days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        known.groupBy(*keys, F.to_date(time).alias("_day"))
        .agg(F.max("_event").alias("_last"))
        .unionByName(df.select(*keys, F.to_date(time).alias("_day")).distinct(), allowMissingColumns=True)
        .groupBy(*keys, "_day")
        .agg(F.max("_last").alias("_last"))
        .select(*keys, "_day", F.max("_last").over(days).alias("_earlier"))
    )
    # Rows of equal time stand in one frame, so an event at the very moment counts.
    same_day = F.max("_event").over(Window.partitionBy(*keys, "_day").orderBy(time))
    return (
        rows.withColumn("_same_day", same_day)
        .where("_asked")
        .join(earlier, [*keys, "_day"])
        .select(*df.columns, F.coalesce("_same_day", "_earlier").alias(name))
    )

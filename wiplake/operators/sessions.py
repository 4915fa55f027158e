"""Gap-based sessions per key, without sending a key's whole history to one task.

Events of a key are split into day buckets. Gaps are found with windows inside
each (key, day) bucket; the previous event across a bucket boundary and the
session still open at a bucket's start come from one summary row per
(key, day), carried forward with a window over days. So a machine that holds a
large share of all events is processed day by day, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_times(df: DataFrame, key: str, t: str) -> DataFrame:
    """Each distinct ``(key, t)`` with its event count and the key's previous distinct time.

    Returns ``key, t, _n, _bucket, _prev``: ``_bucket`` is the day of ``t`` and
    ``_prev`` the latest earlier time of the same key (NULL for its first).
    """
    events = (
        df.where(F.col(t).isNotNull())
        .groupBy(key, t)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_bucket", F.col(t).cast("date"))
    )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(t)
    over_buckets = Window.partitionBy(key).orderBy("_bucket")
    summary = events.groupBy(key, "_bucket").agg(F.max(t).alias("_last"))
    summary = summary.withColumn("_prev_last", F.lag("_last").over(over_buckets)).drop("_last")
    return (
        events.withColumn("_prev_in", F.lag(t).over(in_bucket))
        .join(summary, [key, "_bucket"])
        .withColumn("_prev", F.coalesce(F.col("_prev_in"), F.col("_prev_last")))
        .drop("_prev_in", "_prev_last")
    )


def gap_sessions(df: DataFrame, key: str, t: str, gap_micros: int) -> DataFrame:
    """Sessions of ``df`` per ``key`` over timestamp ``t``.

    An event starts a new session when it comes more than ``gap_micros`` after
    the previous event of its key; equal times share a session. Returns
    ``key, session_start, session_end, events``.
    """
    with_prev = previous_times(df, key, t)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(t)
    over_buckets = Window.partitionBy(key).orderBy("_bucket")
    prev = F.col("_prev")
    starts_here = prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col(t)) > F.lit(gap_micros))
    flagged = with_prev.withColumn("_start", F.when(starts_here, F.col(t))).withColumn(
        "_open_in", F.max("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )

    carried = (
        flagged.groupBy(key, "_bucket")
        .agg(F.max("_start").alias("_bucket_last_start"))
        .withColumn(
            "_open_before",
            F.max("_bucket_last_start").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .drop("_bucket_last_start")
    )
    sessioned = flagged.join(carried, [key, "_bucket"]).withColumn(
        "session_start", F.coalesce(F.col("_open_in"), F.col("_open_before"))
    )
    return sessioned.groupBy(key, "session_start").agg(
        F.max(t).alias("session_end"), F.sum("_n").alias("events")
    )

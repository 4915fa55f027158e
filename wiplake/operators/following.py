"""The next row within a key, for keys that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_following(df: DataFrame, key: str, time: str, tie: str, carried: Sequence[str] = ()) -> DataFrame:
    """``df`` with a struct ``following``: ``time``, ``tie`` and ``carried`` of the next row of its ``key``.

    Rows follow each other by ``time``, equal times by ``tie``; the last row of a key has NULL. Each day
    of a key is ordered by itself, and its last row takes the first row of the key's next day, so no task
    sees the whole history of a key. ``key`` and ``time`` must not be NULL.
    """
    own = F.struct(time, tie, *carried)
    rows = df.withColumn("_day", F.to_date(time))
    days = rows.groupBy(key, "_day").agg(F.min(own).alias("_first"))
    next_day = F.lead("_first").over(Window.partitionBy(key).orderBy("_day"))
    return (
        rows.withColumn("_same_day", F.lead(own).over(Window.partitionBy(key, "_day").orderBy(time, tie)))
        .join(days.select(key, "_day", next_day.alias("_next_day")), [key, "_day"])
        .withColumn("following", F.coalesce("_same_day", "_next_day"))
        .drop("_day", "_same_day", "_next_day")
    )

"""Cheap estimates over all landed moves, with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiplake.plans.common import load, ts


def distinct_jobs_per_month_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct jobs per month of move time (HyperLogLog++, relative error ``rsd``)."""
    moves = load(spark, tables_dir, "wip_move_transactions")
    t = ts(moves, "move_trx_date")
    return (
        moves.where(t.isNotNull())
        .groupBy(F.trunc(t.cast("date"), "month").alias("month"))
        .agg(F.approx_count_distinct("job_id", rsd).cast("double").alias("approx_jobs"))
    )


def heavy_hitter_resources(moves: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Resources with at least ``min_share`` of the moves that name a resource.

    Counting per resource is a partial aggregation: each task keeps one counter
    per resource it sees, so the shuffle carries at most (tasks x resources)
    rows, and the counts are exact.
    """
    named = moves.where(F.col("from_resource_id").isNotNull())
    counts = named.groupBy("from_resource_id").agg(F.count(F.lit(1)).alias("_n"))
    # The total is summed over the per-resource counts, one row per resource.
    total = counts.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    return (
        total.where(F.col("_n") >= F.lit(min_share) * F.col("_total"))
        .select(
            "from_resource_id",
            F.col("_n").cast("double").alias("approx_moves"),
            (F.col("_n") / F.col("_total")).alias("share"),
        )
    )


def heavy_hitter_resources_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources that account for at least 2% of all landed moves naming a resource."""
    return heavy_hitter_resources(load(spark, tables_dir, "wip_move_transactions"))

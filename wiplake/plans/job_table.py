"""The table with one row per job that analysts start from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.functions.codes import move_type
from wiplake.functions.dates import month_key, year_key
from wiplake.operators.current import current_jobs, current_moves, current_steps
from wiplake.plans.common import load, ts
from wiplake.plans.sql_text import CURRENT_JOBS, CURRENT_MOVES, CURRENT_STEPS, MOVE_TYPE, month_sql, ts_sql, year_sql
from wiplake.session import work_path
from wiplake.sinks import read_output, write_partitioned
from wiplake.sinks.writers import output_options

FROM_JOB = ["org_id", "inventory_item_id", "job_status_code", "release_qty"]
COUNTS = ["steps", "finished_steps", "moves", "completed_qty", "scrapped_qty", "runs", "machines"]


def job_rows(jobs: DataFrame, steps: DataFrame, moves: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per job found in any of the four landed tables, with its state and its totals.

    Each table is first reduced to one row per job, so nothing is counted twice and only those rows meet.
    A job that never landed itself has no state; counts and sums are 0 when there is nothing.
    """
    steps, moves = current_steps(steps), current_moves(moves)
    released = ts(jobs, "job_release_date")
    qty = lambda kind: F.sum(F.when(move_type() == kind, F.col("uom_qty")))
    # One row per machine first, so that distinct machines are a plain count.
    by_machine = (
        runs.select("trx_eqp_id", "job_id", "equipment_id", "cancel_run_end_move_trx_id")
        .dropDuplicates(["trx_eqp_id"])
        .groupBy("job_id", "equipment_id")
        .agg(F.count_if(F.col("cancel_run_end_move_trx_id").isNull()).alias("runs"))
    )
    parts = [
        current_jobs(jobs).select("job_id", *FROM_JOB, year_key(released).alias("year"), month_key(released).alias("month")),
        steps.groupBy("job_id").agg(
            F.count("*").alias("steps"), F.count_if(ts(steps, "tomove_date").isNotNull()).alias("finished_steps")
        ),
        moves.groupBy("job_id").agg(
            F.count("*").alias("moves"), qty("C").alias("completed_qty"), qty("S").alias("scrapped_qty")
        ),
        by_machine.groupBy("job_id").agg(
            F.sum("runs").alias("runs"),
            F.count_if(F.col("equipment_id").isNotNull() & (F.col("runs") > 0)).alias("machines"),
        ),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Every column comes from one table, so its only value is its greatest.
    joined = rows.groupBy("job_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "job_id"])
    return joined.fillna(0, COUNTS).select("job_id", *FROM_JOB, *COUNTS, "year", "month")


def job_reporting_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all jobs, partitioned by release year and month, and read it back."""
    names = ("wip_job_entities", "wip_operations", "wip_move_transactions", "wip_move_trx_eqp")
    rows = job_rows(*[load(spark, tables_dir, name) for name in names])
    dest, staged = work_path(spark, "job-reporting-table"), work_path(spark, "job-rows")
    # The rows are made in small tasks first; only they need the large ones that write large files.
    rows.write.options(**output_options()).parquet(staged)
    write_partitioned(spark.read.schema(rows.schema).parquet(staged), dest)
    return read_output(spark, dest, rows.schema)


# Reference SQL (DuckDB, tables as views under their names) stating what the query returns.

JOB_REPORTING_TABLE_SQL = f"""
WITH k AS (SELECT job_id FROM wip_job_entities UNION SELECT job_id FROM wip_operations
           UNION SELECT job_id FROM wip_move_transactions UNION SELECT job_id FROM wip_move_trx_eqp),
s AS (SELECT job_id, count(*) AS steps, count({ts_sql('tomove_date')}) AS finished_steps FROM {CURRENT_STEPS} GROUP BY 1),
m AS (SELECT job_id, count(*) AS moves, sum(uom_qty) FILTER (WHERE {MOVE_TYPE} = 'C') AS completed_qty,
             sum(uom_qty) FILTER (WHERE {MOVE_TYPE} = 'S') AS scrapped_qty FROM {CURRENT_MOVES} GROUP BY 1),
r AS (SELECT job_id, count(DISTINCT trx_eqp_id) AS runs, count(DISTINCT equipment_id) AS machines
      FROM wip_move_trx_eqp WHERE cancel_run_end_move_trx_id IS NULL GROUP BY 1)
SELECT k.job_id, j.org_id, j.inventory_item_id, j.job_status_code, j.release_qty,
       coalesce(steps, 0) AS steps, coalesce(finished_steps, 0) AS finished_steps, coalesce(moves, 0) AS moves,
       coalesce(completed_qty, 0.0) AS completed_qty, coalesce(scrapped_qty, 0.0) AS scrapped_qty,
       coalesce(runs, 0) AS runs, coalesce(machines, 0) AS machines,
       {year_sql(ts_sql('j.job_release_date'))} AS year, {month_sql(ts_sql('j.job_release_date'))} AS month
FROM k LEFT JOIN {CURRENT_JOBS} AS j ON j.job_id = k.job_id
LEFT JOIN s ON s.job_id = k.job_id LEFT JOIN m ON m.job_id = k.job_id LEFT JOIN r ON r.job_id = k.job_id
"""

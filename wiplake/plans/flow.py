"""Reports on how work flows and queues: transitions between operations, daily levels, backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiplake.functions.codes import COMPLETE_STATUSES, OPEN_STATUSES
from wiplake.operators.current import current_jobs, current_moves, current_steps
from wiplake.operators.following import with_following
from wiplake.plans.common import day, hours_between, load, ts, unique_by
from wiplake.plans.sql_text import CURRENT_JOBS, CURRENT_MOVES, CURRENT_STEPS, day_sql, ts_sql

# Job status codes of jobs that were released and are not finished: released, on hold.
IN_PROCESS_STATUSES = ("3", "6")


def operation_flow_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which operation follows which within a job, how often, in how many jobs and after how many hours.

    The next move of a job may repeat the same operation, which shows rework. Moves without a readable
    time take no part; moves at the same time follow each other by their id.
    """
    moves = current_moves(load(spark, tables_dir, "wip_move_transactions"))
    timed = moves.select(
        "job_id", "move_trx_id", F.col("from_operation_id").alias("operation_id"), ts(moves, "move_trx_date").alias("at")
    ).where("at is not null")
    steps = with_following(timed, "job_id", "at", "move_trx_id", ["operation_id"]).where("following is not null")
    # One row per job first, so that distinct jobs are a plain count.
    by_job = steps.groupBy("operation_id", F.col("following.operation_id").alias("next_operation_id"), "job_id").agg(
        F.count("*").alias("transitions"), F.sum(hours_between(F.col("at"), F.col("following.at"))).alias("hours")
    )
    return by_job.groupBy("operation_id", "next_operation_id").agg(
        F.sum("transitions").alias("transitions"),
        F.count("*").alias("jobs"),
        (F.sum("hours") / F.sum("transitions")).alias("avg_hours"),
    )


def daily_wip_level(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2022, 1, 1),
    last: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Jobs and pieces in process per organisation on every day from ``first`` to ``last``.

    A job is in process from its release day up to the day before its completion day. Each job adds one
    change when it starts and one when it ends. A running sum over an organisation's changes is its
    level, which holds until the next change, so work grows with the jobs and not with their duration.
    """
    jobs = current_jobs(load(spark, tables_dir, "wip_job_entities"))
    status = F.col("job_status_code")
    used = jobs.select(
        "org_id",
        "release_qty",
        day(jobs, "job_release_date").alias("start"),
        F.when(status.isin(*IN_PROCESS_STATUSES), F.date_add(F.lit(last), 1))
        .when(status.isin(*COMPLETE_STATUSES), day(jobs, "wip_complete_extend_date_06"))
        .alias("end"),
    ).where("start is not null and end is not null")

    def change(at, sign: int):
        counts = F.col("start") < F.col("end")
        return F.struct(
            F.greatest(at, F.lit(first)).alias("day"),
            F.when(counts, F.lit(sign)).otherwise(0).alias("jobs"),
            F.when(counts, F.col("release_qty") * sign).otherwise(0).alias("pieces"),
        )

    # Every organisation has a change on the first day, if only of nothing.
    none = F.struct(F.lit(first).alias("day"), F.lit(0).alias("jobs"), F.lit(0).cast("long").alias("pieces"))
    changes = (
        used.select("org_id", F.inline(F.array(none, change(F.col("start"), 1), change(F.col("end"), -1))))
        .where(F.col("day") <= F.lit(last))
        .groupBy("org_id", "day")
        .agg(F.sum("jobs").alias("jobs"), F.sum("pieces").alias("pieces"))
    )
    by_day = Window.partitionBy("org_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last))
    return changes.select(
        "org_id", "day", until.alias("until"), F.sum("jobs").over(by_day).alias("jobs"), F.sum("pieces").over(by_day).alias("pieces")
    ).select("org_id", F.explode(F.sequence("day", "until")).alias("day"), "jobs", "pieces")


def workcenter_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of work waiting per work center in the remaining steps of open jobs, against its daily hours.

    A step remains if neither it nor a later step of its job has been moved on from. Steps whose
    operation has no standard time add no hours and are counted apart.
    """
    steps = current_steps(load(spark, tables_dir, "wip_operations"))
    done = F.when(ts(steps, "tomove_date").isNotNull(), F.col("operation_seq_no"))
    # A job has a few dozen steps at most.
    remaining = steps.select(
        "job_id", "workcenter_id", "operation_id", "operation_seq_no", F.max(done).over(Window.partitionBy("job_id")).alias("reached")
    ).where("reached is null or operation_seq_no > reached")
    jobs = current_jobs(load(spark, tables_dir, "wip_job_entities")).where(F.col("job_status_code").isin(*OPEN_STATUSES))
    standards = unique_by(load(spark, tables_dir, "sdm_standard_operation"), ["operation_id"], ["std_run_minutes"])
    hours = load(spark, tables_dir, "sdm_standard_resource").groupBy("workcenter_id").agg(F.sum("available_hours").alias("available_hours"))
    by_job = (
        remaining.join(jobs.select("job_id", "release_qty"), "job_id")
        .join(standards, "operation_id", "left")
        .groupBy("workcenter_id", "job_id")
        .agg(
            F.count("*").alias("steps"),
            # Standards are minutes per 100 pieces.
            F.sum(F.coalesce("std_run_minutes", F.lit(0.0)) * F.col("release_qty") / 6000).alias("load_hours"),
            F.count_if(F.col("std_run_minutes").isNull()).alias("without"),
        )
    )
    load_hours = by_job.groupBy("workcenter_id").agg(
        F.count("*").alias("jobs"),
        F.sum("steps").alias("steps"),
        F.sum("load_hours").alias("load_hours"),
        F.sum("without").alias("steps_without_standard"),
    )
    days = F.when(F.col("available_hours") != 0, F.col("load_hours") / F.col("available_hours"))
    return load_hours.join(hours, "workcenter_id", "left").select(*load_hours.columns, "available_hours", days.alias("backlog_days"))


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

OPERATION_FLOW_MAP_SQL = f"""
WITH m AS (SELECT job_id, move_trx_id, from_operation_id AS op, {ts_sql('move_trx_date')} AS t FROM {CURRENT_MOVES}),
n AS (SELECT job_id, op, t, lead(op) OVER w AS next_op, lead(t) OVER w AS next_t FROM m WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY job_id ORDER BY t, move_trx_id))
SELECT op AS operation_id, next_op AS next_operation_id, count(*) AS transitions, count(DISTINCT job_id) AS jobs,
       avg((epoch_us(next_t) - epoch_us(t)) / 3600000000.0) AS avg_hours
FROM n WHERE next_t IS NOT NULL GROUP BY 1, 2
"""

DAILY_WIP_LEVEL_SQL = f"""
WITH j AS (SELECT org_id, release_qty, job_status_code IN ('3', '6') AS open, {day_sql('job_release_date')} AS s,
                  {day_sql('wip_complete_extend_date_06')} AS e
           FROM {CURRENT_JOBS} WHERE job_status_code IN ('3', '4', '5', '6', '12')),
u AS (SELECT * FROM j WHERE s IS NOT NULL AND (open OR e IS NOT NULL)),
d AS (SELECT org_id, CAST(x AS DATE) AS day FROM (SELECT DISTINCT org_id FROM u),
      generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS g(x))
SELECT d.org_id, d.day, count(u.s) AS jobs, CAST(coalesce(sum(u.release_qty), 0) AS BIGINT) AS pieces
FROM d LEFT JOIN u ON u.org_id = d.org_id AND u.s <= d.day AND (u.open OR d.day < u.e) GROUP BY 1, 2
"""

WORKCENTER_BACKLOG_SQL = f"""
WITH s AS (SELECT *, {ts_sql('tomove_date')} AS t FROM {CURRENT_STEPS}),
r AS (SELECT * FROM s WHERE t IS NULL AND NOT EXISTS (
      SELECT 1 FROM s AS later WHERE later.job_id = s.job_id AND later.operation_seq_no > s.operation_seq_no AND later.t IS NOT NULL)),
b AS (SELECT r.workcenter_id, count(DISTINCT r.job_id) AS jobs, count(*) AS steps,
             sum(coalesce(o.std_run_minutes, 0) * j.release_qty / 6000) AS load_hours,
             count(*) FILTER (WHERE o.std_run_minutes IS NULL) AS steps_without_standard
      FROM r JOIN {CURRENT_JOBS} AS j ON j.job_id = r.job_id AND j.job_status_code IN ('1', '3', '6')
      LEFT JOIN sdm_standard_operation AS o ON o.operation_id = r.operation_id GROUP BY 1),
h AS (SELECT workcenter_id, sum(available_hours) AS available_hours FROM sdm_standard_resource GROUP BY 1)
SELECT b.*, h.available_hours, CASE WHEN h.available_hours <> 0 THEN b.load_hours / h.available_hours END AS backlog_days
FROM b LEFT JOIN h USING (workcenter_id)
"""

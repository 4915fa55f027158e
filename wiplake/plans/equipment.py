"""Reports over equipment runs: monthly run counts, work sessions, idle gaps, and machines and jobs behind scrap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.functions.codes import COMPLETE_STATUSES, move_type
from wiplake.operators.current import current_jobs, current_moves
from wiplake.operators.preceding import with_latest_before
from wiplake.operators.sessions import gap_sessions, previous_times
from wiplake.plans.common import MICROS_PER_HOUR, hours_between, load, ts, unique_by
from wiplake.plans.sql_text import CURRENT_JOBS, CURRENT_MOVES, MOVE_TYPE, month_sql, ts_sql

RUNS = "wip_move_trx_eqp"


def timed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct equipment runs with a machine and a parseable run end (``run_end``)."""
    runs = load(spark, tables_dir, RUNS).dropDuplicates(["trx_eqp_id"])
    return runs.select(
        "trx_eqp_id", "equipment_id", "cancel_run_end_move_trx_id", ts(runs, "run_end_date").alias("run_end")
    ).where(F.col("equipment_id").isNotNull() & F.col("run_end").isNotNull())


def equipment_monthly_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and later-cancelled runs per machine and month, with the equipment code."""
    runs = timed_runs(spark, tables_dir)
    monthly = runs.groupBy("equipment_id", F.trunc(F.col("run_end").cast("date"), "month").alias("month")).agg(
        F.count_if(F.col("cancel_run_end_move_trx_id").isNull()).alias("runs"),
        F.count_if(F.col("cancel_run_end_move_trx_id").isNotNull()).alias("cancelled"),
    )
    codes = unique_by(load(spark, tables_dir, "sdm_standard_equipment"), ["equipment_id"], ["equipment_code"])
    return monthly.join(codes, "equipment_id", "left").select(
        "equipment_id", "month", "equipment_code", "runs", "cancelled"
    )


def equipment_sessions(spark: SparkSession, tables_dir: str, gap_hours: float = 2.0) -> DataFrame:
    """Each machine's runs grouped into sessions split by idle gaps over ``gap_hours``."""
    runs = timed_runs(spark, tables_dir)
    return gap_sessions(runs, "equipment_id", "run_end", int(gap_hours * 3_600_000_000)).select(
        "equipment_id",
        F.col("session_start"),
        F.col("session_end"),
        F.col("events").alias("runs"),
    )


def equipment_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine and day, the idle time between consecutive run ends.

    A gap runs from one run end of a machine to its next, later run end, and
    counts on the day the gap ends; runs ending at the same instant add no gap.
    The first run a machine ever logged has no gap. Sizing these gaps shows
    how much time changeovers and waiting cost each machine. Gaps are found day
    by day, with the previous day's last run end carried over, so a machine
    with a large share of all runs is not sent to one task.
    """
    runs = timed_runs(spark, tables_dir)
    times = previous_times(runs, "equipment_id", "run_end")
    gap_hours = F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("run_end")) / F.lit(float(MICROS_PER_HOUR))
    return times.groupBy("equipment_id", F.col("_bucket").alias("run_day")).agg(
        F.sum("_n").alias("runs"),
        F.count("_prev").alias("gaps"),
        F.sum(gap_hours).alias("idle_hours"),
        F.max(gap_hours).alias("max_idle_hours"),
    )


def equipment_scrap_commonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrap rate of the finished jobs each machine ran an operation for, and of those that ran it elsewhere.

    A job counts once for a machine and operation, however many runs it has there; cancelled runs do not
    count. The jobs that never were on the machine are the operation's total less the machine's own, so
    machines are not paired with each other.
    """
    jobs = current_jobs(load(spark, tables_dir, "wip_job_entities")).where(
        F.col("job_status_code").isin(*COMPLETE_STATUSES) & F.col("scrap_qty").isNotNull()
    )
    runs = load(spark, tables_dir, RUNS).where("equipment_id is not null and cancel_run_end_move_trx_id is null")
    ran = runs.select("operation_id", "equipment_id", "job_id").distinct().join(
        jobs.select("job_id", "scrap_qty", "release_qty"), "job_id"
    )
    machines = ran.groupBy("operation_id", "equipment_id").agg(
        F.count("*").alias("jobs"), F.sum("scrap_qty").alias("scrap"), F.sum("release_qty").alias("released")
    )
    totals = (
        ran.groupBy("operation_id", "job_id")
        .agg(F.first("scrap_qty").alias("scrap_qty"), F.first("release_qty").alias("release_qty"))
        .groupBy("operation_id")
        .agg(F.count("*").alias("all_jobs"), F.sum("scrap_qty").alias("all_scrap"), F.sum("release_qty").alias("all_released"))
    )
    rate = lambda scrap, released: F.when(released != 0, scrap / released)
    return machines.join(totals, "operation_id").select(
        "operation_id",
        "equipment_id",
        "jobs",
        rate(F.col("scrap"), F.col("released")).alias("scrap_rate"),
        (F.col("all_jobs") - F.col("jobs")).alias("other_jobs"),
        rate(F.col("all_scrap") - F.col("scrap"), F.col("all_released") - F.col("released")).alias("other_scrap_rate"),
    )


def scrap_exposed_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs that ran on a machine within 24 hours of another job's run that led to scrap.

    The suspect run of a scrap move is the last one of its job and step that ended before it; runs that
    ended together are all suspect. Runs meet suspects of their machine by calendar day, so work grows
    with what a machine does within two days.
    """
    moves = current_moves(load(spark, tables_dir, "wip_move_transactions"))
    scrap = (
        moves.where(move_type() == "S")
        .select("job_id", F.col("from_op_seq_no").cast("long").alias("step"), ts(moves, "move_trx_date").alias("at"))
        .where("step is not null and at is not null")
        .distinct()
    )
    landed = load(spark, tables_dir, RUNS)
    runs = (
        landed.where("equipment_id is not null and cancel_run_end_move_trx_id is null")
        .select(
            "trx_eqp_id", "equipment_id", "job_id", F.col("operation_seq_no").alias("step"), ts(landed, "run_end_date").alias("at")
        )
        .where("at is not null")
        .dropDuplicates(["trx_eqp_id"])
    )
    traced = with_latest_before(scrap, runs, ["job_id", "step"], "at", "ended")
    suspects = (
        runs.join(traced.select("job_id", "step", F.col("ended").alias("at")), ["job_id", "step", "at"], "left_semi")
        .select("equipment_id", F.col("job_id").alias("scrap_job"), F.col("at").alias("ended"))
        .distinct()
        .withColumn("day", F.explode(F.array(*[F.date_add(F.to_date("ended"), d) for d in (-1, 0, 1)])))
    )
    exposed = (
        runs.withColumn("day", F.to_date("at"))
        .join(suspects, ["equipment_id", "day"])
        .where((F.col("job_id") != F.col("scrap_job")) & (F.abs(hours_between(F.col("ended"), F.col("at"))) <= 24))
    )
    return exposed.groupBy("equipment_id", "job_id").agg(
        F.count_distinct("trx_eqp_id").alias("exposed_runs"), F.count_distinct("scrap_job").alias("scrap_jobs")
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

_RUNS_SQL = f"""
SELECT DISTINCT trx_eqp_id, equipment_id, cancel_run_end_move_trx_id, {ts_sql('run_end_date')} AS t
FROM wip_move_trx_eqp WHERE equipment_id IS NOT NULL AND {ts_sql('run_end_date')} IS NOT NULL
"""

EQUIPMENT_MONTHLY_RUNS_SQL = f"""
WITH r AS ({_RUNS_SQL})
SELECT r.equipment_id, {month_sql('r.t')} AS month, e.equipment_code,
       count(DISTINCT r.trx_eqp_id) FILTER (WHERE r.cancel_run_end_move_trx_id IS NULL) AS runs,
       count(DISTINCT r.trx_eqp_id) FILTER (WHERE r.cancel_run_end_move_trx_id IS NOT NULL) AS cancelled
FROM r LEFT JOIN sdm_standard_equipment e USING (equipment_id)
GROUP BY 1, 2, 3
"""

EQUIPMENT_SESSIONS_SQL = f"""
WITH r AS ({_RUNS_SQL}),
g AS (SELECT equipment_id, t,
             CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 7200000000 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY equipment_id ORDER BY t)),
n AS (SELECT *, sum(s) OVER (PARTITION BY equipment_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT equipment_id, min(t) AS session_start, max(t) AS session_end, count(*) AS runs
FROM n GROUP BY equipment_id, sid
"""

EQUIPMENT_IDLE_GAPS_SQL = f"""
WITH r AS ({_RUNS_SQL}),
d AS (SELECT equipment_id, t, count(*) AS n FROM r GROUP BY 1, 2),
g AS (SELECT equipment_id, t, n,
             (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY equipment_id ORDER BY t))) / 3600000000.0 AS h
      FROM d)
SELECT equipment_id, CAST(t AS DATE) AS run_day, sum(n) AS runs, count(h) AS gaps,
       sum(h) AS idle_hours, max(h) AS max_idle_hours
FROM g GROUP BY 1, 2
"""

EQUIPMENT_SCRAP_COMMONALITY_SQL = f"""
WITH x AS (SELECT DISTINCT r.operation_id, r.equipment_id, r.job_id, j.scrap_qty, j.release_qty
           FROM wip_move_trx_eqp r JOIN {CURRENT_JOBS} AS j USING (job_id)
           WHERE r.equipment_id IS NOT NULL AND r.cancel_run_end_move_trx_id IS NULL
             AND j.job_status_code IN ('4', '5', '12') AND j.scrap_qty IS NOT NULL),
p AS (SELECT DISTINCT operation_id, equipment_id FROM x),
o AS (SELECT DISTINCT operation_id, job_id, scrap_qty, release_qty FROM x),
f AS (SELECT p.operation_id, p.equipment_id, o.scrap_qty AS s, o.release_qty AS q, x.job_id IS NOT NULL AS here
      FROM p JOIN o USING (operation_id)
      LEFT JOIN x ON x.operation_id = p.operation_id AND x.equipment_id = p.equipment_id AND x.job_id = o.job_id)
SELECT operation_id, equipment_id, count(*) FILTER (WHERE here) AS jobs,
       sum(s) FILTER (WHERE here) / nullif(sum(q) FILTER (WHERE here), 0) AS scrap_rate,
       count(*) FILTER (WHERE NOT here) AS other_jobs,
       sum(s) FILTER (WHERE NOT here) / nullif(sum(q) FILTER (WHERE NOT here), 0) AS other_scrap_rate
FROM f GROUP BY 1, 2
"""

SCRAP_EXPOSED_JOBS_SQL = f"""
WITH s AS (SELECT move_trx_id, job_id, from_op_seq_no AS step, {ts_sql('move_trx_date')} AS t FROM {CURRENT_MOVES} WHERE {MOVE_TYPE} = 'S'),
r AS (SELECT DISTINCT trx_eqp_id, equipment_id, job_id, operation_seq_no AS step, {ts_sql('run_end_date')} AS t FROM wip_move_trx_eqp
      WHERE equipment_id IS NOT NULL AND cancel_run_end_move_trx_id IS NULL AND {ts_sql('run_end_date')} IS NOT NULL),
x AS (SELECT r.equipment_id, r.job_id, r.t FROM s JOIN r ON r.job_id = s.job_id AND r.step = s.step AND r.t <= s.t
      QUALIFY rank() OVER (PARTITION BY s.move_trx_id ORDER BY r.t DESC) = 1)
SELECT r.equipment_id, r.job_id, count(DISTINCT r.trx_eqp_id) AS exposed_runs, count(DISTINCT x.job_id) AS scrap_jobs
FROM r JOIN x ON x.equipment_id = r.equipment_id AND x.job_id <> r.job_id
             AND r.t BETWEEN x.t - INTERVAL 24 HOUR AND x.t + INTERVAL 24 HOUR GROUP BY 1, 2
"""

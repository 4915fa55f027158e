"""Reports over production jobs: current status, lead times, releases, aging, scrap, yield.

A job lands as one to three snapshots as its status moves on; its current
state is the snapshot with the greatest ``last_update_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiplake.functions.dates import moment
from wiplake.functions.codes import COMPLETE_STATUSES, OPEN_STATUSES, move_type
from wiplake.operators.current import current_jobs, current_moves, latest_per_key
from wiplake.plans.common import MICROS_PER_DAY, hours_between, load, lookup_meanings, micros_between, ts
from wiplake.plans.sql_text import CURRENT_JOBS, CURRENT_MOVES, MOVE_TYPE, ts_sql

JOBS = "wip_job_entities"


def _current_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_jobs(load(spark, tables_dir, JOBS))


def job_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every job, with its status meaning in US English."""
    jobs = _current_jobs(spark, tables_dir)
    meanings = lookup_meanings(load(spark, tables_dir, "eapp_lookup_entry"), "WIP_JOB_STATUS", "US")
    joined = jobs.join(
        meanings.withColumnRenamed("lookup_code", "job_status_code").withColumnRenamed("meaning", "status_meaning"),
        "job_status_code",
        "left",
    )
    return joined.select(
        "job_id",
        F.trim("job_no").alias("job_no"),
        "job_status_code",
        "status_meaning",
        "inventory_item_id",
        "org_id",
        "release_qty",
        "scrap_qty",
        ts(joined, "job_release_date").alias("release_ts"),
        F.col("last_update_date").alias("updated_at"),
    )


def job_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current jobs per organisation and status, with the status meaning per language."""
    counts = (
        _current_jobs(spark, tables_dir)
        .groupBy("org_id", "job_status_code")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    meanings = lookup_meanings(load(spark, tables_dir, "eapp_lookup_entry"), "WIP_JOB_STATUS")
    joined = counts.join(
        meanings, counts["job_status_code"] == meanings["lookup_code"], "left"
    )
    return joined.select("org_id", "job_status_code", "language", "meaning", "jobs")


def job_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead time in hours from release to completion of every completed job."""
    jobs = _current_jobs(spark, tables_dir)
    out = jobs.select(
        "job_id",
        "org_id",
        "inventory_item_id",
        "job_status_code",
        ts(jobs, "job_release_date").alias("release_ts"),
        ts(jobs, "wip_complete_extend_date_06").alias("complete_ts"),
    ).where(
        F.col("job_status_code").isin(*COMPLETE_STATUSES)
        & F.col("release_ts").isNotNull()
        & F.col("complete_ts").isNotNull()
    )
    return out.select(
        "job_id", "org_id", "inventory_item_id", "release_ts", "complete_ts",
        hours_between(F.col("release_ts"), F.col("complete_ts")).alias("lead_hours"),
    )


def weekly_release_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs and pieces released per ISO week (weeks start on Monday) and organisation."""
    jobs = _current_jobs(spark, tables_dir)
    released = jobs.select(ts(jobs, "job_release_date").cast("date").alias("d"), "org_id", "release_qty").where(
        F.col("d").isNotNull()
    )
    # The ISO year is the calendar year of the Thursday of the date's week.
    thursday = F.date_add(F.col("d"), F.lit(3) - F.weekday("d"))
    return released.groupBy(
        F.year(thursday).cast("int").alias("iso_year"),
        F.weekofyear("d").cast("int").alias("iso_week"),
        "org_id",
    ).agg(F.count(F.lit(1)).alias("jobs"), F.sum("release_qty").cast("bigint").alias("release_qty"))


def open_job_aging(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Open jobs per organisation in age buckets of whole days since release at ``as_of``."""
    jobs = _current_jobs(spark, tables_dir).where(F.col("job_status_code").isin(*OPEN_STATUSES))
    release = ts(jobs, "job_release_date")
    age = F.floor(micros_between(release, moment(as_of)) / F.lit(MICROS_PER_DAY))
    bucket = (
        F.when(release.isNull(), "unknown")
        .when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise(">90")
    )
    return jobs.groupBy("org_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("release_qty").cast("bigint").alias("release_qty")
    )


def scrap_rate_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Released and scrapped pieces and the scrap rate per item, over completed jobs."""
    jobs = _current_jobs(spark, tables_dir).where(
        F.col("job_status_code").isin(*COMPLETE_STATUSES) & F.col("scrap_qty").isNotNull()
    )
    agg = jobs.groupBy("inventory_item_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("release_qty").cast("bigint").alias("release_qty"),
        F.sum("scrap_qty").cast("bigint").alias("scrap_qty"),
    )
    return agg.withColumn(
        "scrap_rate",
        F.when(F.col("release_qty") != 0, F.col("scrap_qty") / F.col("release_qty")),
    )


def first_pass_yield_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, the share of completed jobs with no current return or scrap move."""
    jobs = _current_jobs(spark, tables_dir).where(F.col("job_status_code").isin(*COMPLETE_STATUSES))
    moves = load(spark, tables_dir, "wip_move_transactions").select(
        "move_trx_id", "last_update_date", "job_id", "move_trx_type"
    )
    rework = (
        current_moves(moves)
        .where(move_type().isin("R", "S"))
        .select("job_id")
        .distinct()
        .withColumn("reworked", F.lit(True))
    )
    flagged = jobs.select("job_id", "inventory_item_id").join(rework, "job_id", "left")
    agg = flagged.groupBy("inventory_item_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("reworked").isNull()).alias("clean_jobs"),
    )
    return agg.withColumn("fpy", F.col("clean_jobs") / F.col("jobs"))


def job_routing_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each open job stands: its latest current move and the step it moved to.

    The latest move per job is a max over (move time, move id) structs, which
    Spark aggregates partially on the map side; a job with a huge share of all
    moves is therefore reduced before the shuffle.
    """
    moves = load(spark, tables_dir, "wip_move_transactions").select(
        "move_trx_id", "last_update_date", "job_id", "move_trx_date", "from_op_seq_no", "to_op_seq_no"
    )
    cur = current_moves(moves)
    t = ts(cur, "move_trx_date")
    latest = (
        cur.where(t.isNotNull())
        .groupBy("job_id")
        .agg(
            F.max(
                F.struct(
                    t.alias("ts"),
                    F.col("move_trx_id").alias("id"),
                    F.coalesce("to_op_seq_no", "from_op_seq_no").alias("seq"),
                )
            ).alias("last")
        )
    )
    open_jobs = _current_jobs(spark, tables_dir).where(F.col("job_status_code").isin(*OPEN_STATUSES)).select("job_id")
    return latest.join(open_jobs, "job_id", "left_semi").select(
        "job_id",
        F.col("last.id").alias("last_move_id"),
        F.col("last.ts").alias("last_move_ts"),
        F.col("last.seq").alias("current_seq"),
    )


def job_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status validity intervals per job: one per run of unchanged status.

    A job holds at most a handful of snapshots, so the per-job window is small.
    """
    snaps = (
        load(spark, tables_dir, JOBS)
        .select("job_id", "last_update_date", "job_status_code")
        .distinct()
    )
    by_time = Window.partitionBy("job_id").orderBy("last_update_date")
    starts = snaps.withColumn("_prev", F.lag("job_status_code").over(by_time)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("job_status_code"))
    )
    intervals = starts.select(
        "job_id",
        "job_status_code",
        F.col("last_update_date").alias("valid_from"),
        F.lead("last_update_date").over(by_time).alias("valid_to"),
    )
    return intervals.withColumn("is_current", F.col("valid_to").isNull())


def job_status_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2024, 6, 30, 23, 59, 59, 999999)
) -> DataFrame:
    """The status each job had at ``as_of``: its latest snapshot landed by then."""
    snaps = load(spark, tables_dir, JOBS).select("job_id", "last_update_date", "job_status_code")
    past = snaps.where(F.col("last_update_date") <= moment(as_of))
    return latest_per_key(past, ["job_id"]).select(
        "job_id", "job_status_code", F.col("last_update_date").alias("snapshot_at")
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

JOB_CURRENT_STATUS_SQL = f"""
SELECT j.job_id, trim(j.job_no) AS job_no, j.job_status_code, l.meaning AS status_meaning,
       j.inventory_item_id, j.org_id, j.release_qty, j.scrap_qty,
       {ts_sql('j.job_release_date')} AS release_ts, j.last_update_date AS updated_at
FROM {CURRENT_JOBS} j
LEFT JOIN eapp_lookup_entry l ON l.lookup_type = 'WIP_JOB_STATUS' AND l.language = 'US'
  AND l.lookup_code = j.job_status_code
"""

JOB_STATUS_COUNTS_SQL = f"""
WITH c AS (SELECT org_id, job_status_code, count(*) AS jobs FROM {CURRENT_JOBS} GROUP BY 1, 2)
SELECT c.org_id, c.job_status_code, l.language, l.meaning, c.jobs
FROM c LEFT JOIN eapp_lookup_entry l ON l.lookup_type = 'WIP_JOB_STATUS' AND l.lookup_code = c.job_status_code
"""

JOB_LEAD_TIME_SQL = f"""
WITH j AS (SELECT job_id, org_id, inventory_item_id, job_status_code,
                  {ts_sql('job_release_date')} AS release_ts,
                  {ts_sql('wip_complete_extend_date_06')} AS complete_ts FROM {CURRENT_JOBS})
SELECT job_id, org_id, inventory_item_id, release_ts, complete_ts,
       (epoch_us(complete_ts) - epoch_us(release_ts)) / 3600000000.0 AS lead_hours
FROM j WHERE job_status_code IN ('4', '5', '12') AND release_ts IS NOT NULL AND complete_ts IS NOT NULL
"""

WEEKLY_RELEASE_PLAN_SQL = f"""
WITH j AS (SELECT {ts_sql('job_release_date')} AS t, org_id, release_qty FROM {CURRENT_JOBS})
SELECT CAST(isoyear(t) AS INTEGER) AS iso_year, CAST(weekofyear(t) AS INTEGER) AS iso_week, org_id,
       count(*) AS jobs, CAST(sum(release_qty) AS BIGINT) AS release_qty
FROM j WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""

OPEN_JOB_AGING_SQL = f"""
WITH j AS (SELECT org_id, release_qty, {ts_sql('job_release_date')} AS r FROM {CURRENT_JOBS}
           WHERE job_status_code IN ('1', '3', '6')),
a AS (SELECT *, floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(r)) / 86400000000.0) AS age FROM j)
SELECT org_id,
       CASE WHEN r IS NULL THEN 'unknown' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 90 THEN '31-90' ELSE '>90' END AS bucket,
       count(*) AS jobs, CAST(sum(release_qty) AS BIGINT) AS release_qty
FROM a GROUP BY 1, 2
"""

SCRAP_RATE_BY_ITEM_SQL = f"""
SELECT inventory_item_id, count(*) AS jobs, CAST(sum(release_qty) AS BIGINT) AS release_qty,
       CAST(sum(scrap_qty) AS BIGINT) AS scrap_qty,
       CASE WHEN sum(release_qty) <> 0 THEN sum(scrap_qty) / sum(release_qty) END AS scrap_rate
FROM {CURRENT_JOBS} WHERE job_status_code IN ('4', '5', '12') AND scrap_qty IS NOT NULL
GROUP BY 1
"""

FIRST_PASS_YIELD_BY_ITEM_SQL = f"""
WITH bad AS (SELECT DISTINCT job_id FROM {CURRENT_MOVES} WHERE {MOVE_TYPE} IN ('R', 'S')),
j AS (SELECT job_id, inventory_item_id FROM {CURRENT_JOBS} WHERE job_status_code IN ('4', '5', '12'))
SELECT inventory_item_id, count(*) AS jobs,
       count(*) FILTER (WHERE job_id NOT IN (SELECT job_id FROM bad)) AS clean_jobs,
       count(*) FILTER (WHERE job_id NOT IN (SELECT job_id FROM bad)) / count(*) AS fpy
FROM j GROUP BY 1
"""

JOB_ROUTING_PROGRESS_SQL = f"""
WITH m AS (SELECT job_id, move_trx_id, {ts_sql('move_trx_date')} AS t, coalesce(to_op_seq_no, from_op_seq_no) AS seq
           FROM {CURRENT_MOVES}),
l AS (SELECT * FROM m WHERE t IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY t DESC, move_trx_id DESC) = 1)
SELECT l.job_id, l.move_trx_id AS last_move_id, l.t AS last_move_ts, l.seq AS current_seq
FROM l JOIN {CURRENT_JOBS} j ON j.job_id = l.job_id WHERE j.job_status_code IN ('1', '3', '6')
"""

JOB_STATUS_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT job_id, last_update_date, job_status_code FROM wip_job_entities),
f AS (SELECT *, lag(job_status_code) OVER (PARTITION BY job_id ORDER BY last_update_date) AS prev FROM s),
st AS (SELECT job_id, job_status_code, last_update_date AS valid_from FROM f
       WHERE prev IS NULL OR prev <> job_status_code)
SELECT job_id, job_status_code, valid_from,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY valid_from) IS NULL AS is_current
FROM st
"""

JOB_STATUS_AS_OF_SQL = """
SELECT job_id, job_status_code, last_update_date AS snapshot_at
FROM wip_job_entities WHERE last_update_date <= TIMESTAMP '2024-06-30 23:59:59.999999'
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY last_update_date DESC) = 1
"""

"""Reports on what changed: jobs between two refreshes, and monthly figures after their month closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiplake.functions.codes import move_type
from wiplake.functions.dates import month_key
from wiplake.operators.changes import changed_rows
from wiplake.operators.current import current_jobs
from wiplake.plans import tables
from wiplake.plans.common import load, ts
from wiplake.plans.sql_text import MOVE_TYPE, month_sql, ts_sql

# The job table's columns, without the repeated unit factor and the partition keys.
JOB_COLUMNS = [c.name for c in tables.WIP_JOB_ENTITIES.columns if c.source is None]


def job_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Jobs that differ between two refreshes, given the job snapshots that each of them saw.

    Values are compared after dates were converted. A newer snapshot with equal values is no change.
    """
    states = [tables.project(current_jobs(seen), tables.WIP_JOB_ENTITIES).select(JOB_COLUMNS) for seen in (before, after)]
    return changed_rows(*states, "job_id")


def monthly_completion_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completions and completed pieces of each month as they stood at the end of every month that changed them.

    A version of a move counts from its landing until the move's next version lands, in the month of its
    own date. It adds one change when it lands and takes it back when it is replaced, so the figures are
    running sums over a month's changes. Repeated versions replace each other at once.
    """
    moves = load(spark, tables_dir, "wip_move_transactions")
    replaced = F.lead("last_update_date").over(Window.partitionBy("move_trx_id").orderBy("last_update_date"))
    versions = moves.select(
        F.when(move_type() == "C", month_key(ts(moves, "move_trx_date"))).alias("production_month"),
        "uom_qty",
        "last_update_date",
        replaced.alias("replaced"),
    ).where("production_month is not null")

    def change(at: str, sign: int):
        return F.struct(month_key(at).alias("landed_month"), F.lit(sign).alias("sign"))

    changes = (
        versions.select(
            "production_month",
            F.coalesce("uom_qty", F.lit(0.0)).alias("qty"),
            F.inline(F.array(change("last_update_date", 1), change("replaced", -1))),
        )
        .where("landed_month is not null")
        .groupBy("production_month", "landed_month")
        .agg(F.sum("sign").alias("completions"), F.sum(F.col("sign") * F.col("qty")).alias("qty"))
    )
    so_far = Window.partitionBy("production_month").orderBy("landed_month")
    return changes.select(
        "production_month",
        "landed_month",
        F.sum("completions").over(so_far).alias("completions"),
        F.sum("qty").over(so_far).alias("qty"),
    ).select(
        "production_month",
        "landed_month",
        "completions",
        # Without completions nothing is left but rounding.
        F.when(F.col("completions") == 0, 0.0).otherwise(F.col("qty")).alias("completed_qty"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

MONTHLY_COMPLETION_RESTATEMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM wip_move_transactions),
v AS (SELECT CASE WHEN {MOVE_TYPE} = 'C' THEN {month_sql(ts_sql('move_trx_date'))} END AS p, uom_qty, last_update_date AS s,
             lead(last_update_date) OVER (PARTITION BY move_trx_id ORDER BY last_update_date) AS e FROM d),
m AS (SELECT p, {month_sql('s')} AS l FROM v WHERE p IS NOT NULL
      UNION SELECT p, {month_sql('e')} FROM v WHERE p IS NOT NULL AND e IS NOT NULL)
SELECT m.p AS production_month, m.l AS landed_month, count(v.s) AS completions, coalesce(sum(v.uom_qty), 0.0) AS completed_qty
FROM m LEFT JOIN v ON v.p = m.p AND v.s < m.l + INTERVAL 1 MONTH AND (v.e IS NULL OR v.e >= m.l + INTERVAL 1 MONTH)
GROUP BY 1, 2
"""


def job_changes_sql(before: str, after: str) -> str:
    """DuckDB SQL of :func:`job_changes`, given one current row per job of either refresh as table expressions."""
    dates = {c.name for c in tables.WIP_JOB_ENTITIES.columns if c.cast}
    converted = ", ".join(f"{ts_sql(c)} AS {c}" if c in dates else c for c in JOB_COLUMNS)
    values = [c for c in JOB_COLUMNS if c != "job_id"]
    names = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(values))
    kept = ", ".join(f"CASE WHEN b.job_id IS NULL THEN a.{c} ELSE b.{c} END AS {c}" for c in values)
    return f"""
WITH a AS (SELECT {converted} FROM {before}), b AS (SELECT {converted} FROM {after}),
r AS (SELECT coalesce(b.job_id, a.job_id) AS job_id,
             CASE WHEN a.job_id IS NULL THEN 'added' WHEN b.job_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
             list_filter([{names}], lambda x: x IS NOT NULL) AS differing, {kept}
      FROM a FULL JOIN b ON a.job_id = b.job_id)
SELECT *, CASE WHEN change = 'changed' THEN differing END AS changed_columns FROM r WHERE len(differing) > 0
"""

"""Reports over move transactions: daily output, completions, WIP balance, rankings.

Most reports start from the current moves (one row per ``move_trx_id``, its
latest landed version). Columns a report needs are selected before the
de-duplication, so the shuffle carries only those columns. Aggregations use
Spark's partial aggregation, so the rework job that holds a large share of all
moves is pre-aggregated on the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiplake.functions.codes import move_type
from wiplake.operators.current import current_moves
from wiplake.plans.common import hours_between, load, ts, unique_by
from wiplake.plans.sql_text import CURRENT_MOVES, MOVE_TYPE, day_sql, month_sql, ts_sql

MOVES = "wip_move_transactions"
MOVE_COLUMNS = (
    "move_trx_id job_id job_no from_op_seq_no to_op_seq_no from_operation_id from_resource_id "
    "bom_item_id item_uom_code uom_qty mtx_uom_code factor_value1 mtx_uom_qty1 factor_value2 "
    "mtx_uom_qty2 move_trx_type move_trx_date extend_date extend_date_06 last_updated_by sob_id "
    "org_id last_update_date"
).split()


def _current(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    moves = load(spark, tables_dir, MOVES)
    wanted = ["move_trx_id", "last_update_date", *[c for c in cols if c not in ("move_trx_id", "last_update_date")]]
    return current_moves(moves.select(*wanted))


def move_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per move: its latest landed version, values unchanged."""
    return _current(spark, tables_dir, *MOVE_COLUMNS).select(*MOVE_COLUMNS)


def daily_moves(moves: DataFrame) -> DataFrame:
    """Pieces moved out of each operation per production day, from current moves.

    Counts current moves of type M or C whose production day (``extend_date_06``
    as a date) parses.
    """
    typed = moves.select(
        move_type().alias("move_type"),
        ts(moves, "extend_date_06").cast("date").alias("production_day"),
        "from_operation_id",
        "uom_qty",
    )
    return (
        typed.where(F.col("move_type").isin("M", "C") & F.col("production_day").isNotNull())
        .groupBy("production_day", "from_operation_id")
        .agg(F.count(F.lit(1)).alias("moves"), F.sum("uom_qty").alias("qty"))
    )


def daily_move_quantity_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves and pieces out of each operation per production day (day starts 06:00)."""
    cur = _current(spark, tables_dir, "move_trx_type", "extend_date_06", "from_operation_id", "uom_qty")
    return daily_moves(cur)


def operation_rolling_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operation's moves and pieces over the trailing seven production days.

    One row per day the operation moved pieces; days without moves count as zero.
    The window runs over daily aggregates, at most one row per calendar day.
    """
    daily = daily_move_quantity_by_operation(spark, tables_dir)
    w = (
        Window.partitionBy("from_operation_id")
        .orderBy(F.unix_date("production_day"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "production_day",
        "from_operation_id",
        F.coalesce(F.sum("qty").over(w), F.lit(0.0)).alias("qty_7d"),
        F.sum("moves").over(w).cast("bigint").alias("moves_7d"),
    )


def monthly_completions_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion moves and pieces per organisation and calendar month of the move."""
    cur = _current(spark, tables_dir, "move_trx_type", "move_trx_date", "org_id", "uom_qty")
    typed = cur.select(move_type().alias("t"), ts(cur, "move_trx_date").alias("move_ts"), "org_id", "uom_qty")
    return (
        typed.where((F.col("t") == "C") & F.col("move_ts").isNotNull())
        .groupBy(F.trunc(F.col("move_ts").cast("date"), "month").alias("month"), "org_id")
        .agg(F.count(F.lit(1)).alias("completions"), F.sum("uom_qty").alias("completed_qty"))
    )


def wip_balance_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces sitting at each job step: moved in minus moved out, over M and R moves.

    Each move is read once and exploded into its outgoing and incoming leg.
    """
    cur = _current(spark, tables_dir, "move_trx_type", "job_id", "from_op_seq_no", "to_op_seq_no", "uom_qty")
    legs = cur.where(move_type().isin("M", "R") & F.col("uom_qty").isNotNull()).select(
        "job_id",
        F.explode(
            F.array(
                F.struct(F.col("from_op_seq_no").alias("op_seq_no"), F.lit(0.0).alias("q_in"), F.col("uom_qty").alias("q_out")),
                F.struct(F.col("to_op_seq_no").alias("op_seq_no"), F.col("uom_qty").alias("q_in"), F.lit(0.0).alias("q_out")),
            )
        ).alias("leg"),
    )
    return (
        legs.where(F.col("leg.op_seq_no").isNotNull())
        .groupBy("job_id", F.col("leg.op_seq_no").alias("op_seq_no"))
        .agg(F.sum("leg.q_in").alias("qty_in"), F.sum("leg.q_out").alias("qty_out"))
        .withColumn("balance", F.col("qty_in") - F.col("qty_out"))
    )


def shift_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completions per production day, shift and organisation (day starts at 06:00).

    Shift A covers hours 06-13, B 14-21 and C 22-05 of the move time.
    """
    cur = _current(spark, tables_dir, "move_trx_type", "move_trx_date", "org_id", "uom_qty")
    t = ts(cur, "move_trx_date")
    typed = cur.select(move_type().alias("mt"), t.alias("t"), "org_id", "uom_qty").where(
        (F.col("mt") == "C") & F.col("t").isNotNull()
    )
    hour = F.hour("t")
    shift = F.when((hour >= 6) & (hour <= 13), "A").when((hour >= 14) & (hour <= 21), "B").otherwise("C")
    return typed.groupBy(
        (F.col("t") - F.expr("INTERVAL 6 HOURS")).cast("date").alias("production_day"),
        shift.alias("shift"),
        "org_id",
    ).agg(F.count(F.lit(1)).alias("completions"), F.sum("uom_qty").alias("completed_qty"))


def top_resources_by_month(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The resources that moved the most pieces in each month, ties sharing a rank.

    The ranking window runs over (month, resource) aggregates only.
    """
    cur = _current(spark, tables_dir, "move_trx_type", "move_trx_date", "from_resource_id", "uom_qty")
    t = ts(cur, "move_trx_date")
    monthly = (
        cur.where(
            move_type().isin("M", "C")
            & F.col("from_resource_id").isNotNull()
            & F.col("uom_qty").isNotNull()
            & t.isNotNull()
        )
        .groupBy(F.trunc(t.cast("date"), "month").alias("month"), "from_resource_id")
        .agg(F.sum("uom_qty").alias("moved_qty"))
    )
    ranked = monthly.withColumn(
        "rnk", F.rank().over(Window.partitionBy("month").orderBy(F.col("moved_qty").desc()))
    ).where(F.col("rnk") <= top)
    resources = unique_by(load(spark, tables_dir, "sdm_standard_resource"), ["resource_id"], ["resource_code"])
    return ranked.join(
        resources.withColumnRenamed("resource_id", "from_resource_id"), "from_resource_id", "left"
    ).select("month", "from_resource_id", "resource_code", "moved_qty", F.col("rnk").cast("int"))


def user_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves posted by each user per month, flagging users marked inactive."""
    cur = _current(spark, tables_dir, "move_trx_date", "last_updated_by")
    t = ts(cur, "move_trx_date")
    monthly = (
        cur.where(t.isNotNull())
        .groupBy("last_updated_by", F.trunc(t.cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    users = unique_by(load(spark, tables_dir, "eapp_user"), ["user_id"], ["user_name", "active_flag"])
    joined = monthly.join(users, monthly["last_updated_by"] == users["user_id"], "left")
    return joined.select(
        "last_updated_by",
        "month",
        "user_name",
        "moves",
        F.coalesce(F.col("active_flag") == "N", F.lit(False)).alias("inactive_user"),
    )


def scrap_pareto_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations ranked by scrapped pieces, with the cumulative share of all scrap.

    The ordering window runs over one row per operation, after aggregation.
    """
    cur = _current(spark, tables_dir, "move_trx_type", "from_operation_id", "uom_qty")
    per_op = (
        cur.where((move_type() == "S") & F.col("uom_qty").isNotNull())
        .groupBy("from_operation_id")
        .agg(F.sum("uom_qty").alias("scrap_qty"))
    )
    order = Window.orderBy(F.col("scrap_qty").desc(), F.col("from_operation_id").asc())
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    return per_op.select(
        "from_operation_id",
        "scrap_qty",
        F.row_number().over(order).cast("int").alias("position"),
        (F.sum("scrap_qty").over(running) / F.sum("scrap_qty").over(Window.partitionBy())).alias("cum_share"),
    )


def moves_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current move with its job status, operation, resource, work center, user and type.

    Each dimension is reduced to one row per key before the left join, so no
    move is dropped or doubled. The masters are small and fixed in size, so
    Spark broadcasts them; the job side is joined by a shuffle, with adaptive
    skew handling for the large rework job.
    """
    from wiplake.operators.current import current_jobs
    from wiplake.plans.common import lookup_meanings

    cur = _current(
        spark, tables_dir, "job_id", "from_operation_id", "from_resource_id", "last_updated_by",
        "move_trx_type", "uom_qty", "move_trx_date",
    )
    jobs = current_jobs(load(spark, tables_dir, "wip_job_entities").select("job_id", "last_update_date", "job_status_code"))
    ops = unique_by(load(spark, tables_dir, "sdm_standard_operation"), ["operation_id"], ["operation_code"])
    res = unique_by(load(spark, tables_dir, "sdm_standard_resource"), ["resource_id"], ["resource_code", "workcenter_id"])
    wcs = unique_by(load(spark, tables_dir, "sdm_standard_workcenter"), ["workcenter_id"], ["workcenter_code"])
    users = unique_by(load(spark, tables_dir, "eapp_user"), ["user_id"], ["user_name"])
    types = lookup_meanings(load(spark, tables_dir, "eapp_lookup_entry"), "WIP_MOVE_TRX_TYPE", "US")

    res_wc = res.join(wcs, "workcenter_id", "left").select("resource_id", "resource_code", "workcenter_code")
    m = cur.select(
        "move_trx_id", "job_id", "from_operation_id", "from_resource_id", "last_updated_by",
        move_type().alias("move_type"), "uom_qty", ts(cur, "move_trx_date").alias("move_ts"),
    )
    out = (
        m.join(jobs.select("job_id", "job_status_code"), "job_id", "left")
        .join(ops.withColumnRenamed("operation_id", "from_operation_id"), "from_operation_id", "left")
        .join(res_wc.withColumnRenamed("resource_id", "from_resource_id"), "from_resource_id", "left")
        .join(users.withColumnRenamed("user_id", "last_updated_by"), "last_updated_by", "left")
        .join(
            types.withColumnRenamed("lookup_code", "move_type").withColumnRenamed("meaning", "type_meaning"),
            "move_type",
            "left",
        )
    )
    return out.select(
        "move_trx_id", "job_id", "job_status_code", "operation_code", "resource_code",
        "workcenter_code", "user_name", "move_type", "type_meaning", "uom_qty", "move_ts",
    )


def sampled_move_audit(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """An audit sample of current moves: each kept independently with probability ``fraction``.

    The draw is a hash of the move id and the seed, so the same seed gives the
    same sample however the data are partitioned or re-read.
    """
    cur = move_latest_version(spark, tables_dir)
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("move_trx_id"), F.lit(seed)), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))
    return cur.where(keep)


def scrap_rate_by_operation_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and scrapped pieces out of each operation per calendar month, with the scrap rate.

    Good pieces are current M and C moves out of the operation; scrapped pieces
    are current S moves. The rate is scrap over good plus scrap, NULL when the
    operation moved no pieces that month. Watching it month by month shows
    whether a process step is drifting.
    """
    cur = _current(spark, tables_dir, "move_trx_type", "move_trx_date", "from_operation_id", "uom_qty")
    typed = cur.select(
        move_type().alias("t"),
        F.trunc(ts(cur, "move_trx_date").cast("date"), "month").alias("month"),
        "from_operation_id",
        "uom_qty",
    ).where(F.col("month").isNotNull() & F.col("uom_qty").isNotNull() & F.col("t").isin("M", "C", "S"))
    per_month = typed.groupBy("from_operation_id", "month").agg(
        F.sum(F.when(F.col("t") != "S", F.col("uom_qty")).otherwise(0.0)).alias("good_qty"),
        F.sum(F.when(F.col("t") == "S", F.col("uom_qty")).otherwise(0.0)).alias("scrap_qty"),
    )
    total = F.col("good_qty") + F.col("scrap_qty")
    return per_month.withColumn("scrap_rate", F.when(total != 0, F.col("scrap_qty") / total))


def job_step_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each job step held pieces, from the move table alone.

    A step is entered by the earliest current move naming it as destination
    (an M move forward or an R return) and left by the latest current M or C
    move out of it. Only steps with both an entry and an exit are reported.
    Each move is read once and split into its incoming and outgoing leg, so
    one aggregation on (job, step) finds both ends without a join; partial
    aggregation reduces the rework job's many moves on the map side.
    """
    cur = _current(
        spark, tables_dir, "move_trx_type", "move_trx_date", "job_id", "from_op_seq_no", "to_op_seq_no"
    )
    t = move_type()
    move_ts = ts(cur, "move_trx_date")
    legs = cur.where(move_ts.isNotNull() & t.isin("M", "R", "C")).select(
        "job_id",
        F.explode(
            F.array(
                F.struct(
                    F.col("to_op_seq_no").alias("op_seq_no"),
                    F.when(t.isin("M", "R"), move_ts).alias("in_ts"),
                    F.lit(None).cast("timestamp_ntz").alias("out_ts"),
                ),
                F.struct(
                    F.col("from_op_seq_no").alias("op_seq_no"),
                    F.lit(None).cast("timestamp_ntz").alias("in_ts"),
                    F.when(t.isin("M", "C"), move_ts).alias("out_ts"),
                ),
            )
        ).alias("leg"),
    )
    per_step = (
        legs.where(F.col("leg.op_seq_no").isNotNull())
        .groupBy("job_id", F.col("leg.op_seq_no").alias("op_seq_no"))
        .agg(
            F.min("leg.in_ts").alias("entered_ts"),
            F.max("leg.out_ts").alias("left_ts"),
            F.count("leg.in_ts").alias("moves_in"),
            F.count("leg.out_ts").alias("moves_out"),
        )
    )
    return per_step.where((F.col("moves_in") > 0) & (F.col("moves_out") > 0)).select(
        "job_id",
        "op_seq_no",
        "entered_ts",
        "left_ts",
        "moves_in",
        "moves_out",
        hours_between(F.col("entered_ts"), F.col("left_ts")).alias("dwell_hours"),
    )

def distinct_move_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, MOVES).select("move_trx_id").distinct()


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

MOVE_LATEST_VERSION_SQL = f"SELECT * FROM {CURRENT_MOVES}"

DAILY_MOVE_QUANTITY_BY_OPERATION_SQL = f"""
SELECT {day_sql('extend_date_06')} AS production_day, from_operation_id,
       count(*) AS moves, sum(uom_qty) AS qty
FROM {CURRENT_MOVES}
WHERE {MOVE_TYPE} IN ('M', 'C') AND {day_sql('extend_date_06')} IS NOT NULL
GROUP BY 1, 2
"""

OPERATION_ROLLING_THROUGHPUT_SQL = f"""
WITH d AS ({DAILY_MOVE_QUANTITY_BY_OPERATION_SQL})
SELECT a.production_day, a.from_operation_id,
       coalesce(sum(b.qty), 0.0) AS qty_7d, CAST(sum(b.moves) AS BIGINT) AS moves_7d
FROM d a JOIN d b ON a.from_operation_id = b.from_operation_id
  AND b.production_day BETWEEN a.production_day - INTERVAL 6 DAY AND a.production_day
GROUP BY 1, 2
"""

MONTHLY_COMPLETIONS_BY_ORG_SQL = f"""
SELECT {month_sql(ts_sql('move_trx_date'))} AS month, org_id,
       count(*) AS completions, sum(uom_qty) AS completed_qty
FROM {CURRENT_MOVES}
WHERE {MOVE_TYPE} = 'C' AND {ts_sql('move_trx_date')} IS NOT NULL
GROUP BY 1, 2
"""

WIP_BALANCE_BY_STEP_SQL = f"""
WITH m AS (SELECT * FROM {CURRENT_MOVES} WHERE {MOVE_TYPE} IN ('M', 'R') AND uom_qty IS NOT NULL),
legs AS (
  SELECT job_id, from_op_seq_no AS op_seq_no, 0.0 AS q_in, uom_qty AS q_out FROM m
  UNION ALL
  SELECT job_id, to_op_seq_no, uom_qty, 0.0 FROM m WHERE to_op_seq_no IS NOT NULL)
SELECT job_id, op_seq_no, sum(q_in) AS qty_in, sum(q_out) AS qty_out, sum(q_in) - sum(q_out) AS balance
FROM legs GROUP BY 1, 2
"""

SHIFT_OUTPUT_SQL = f"""
WITH m AS (SELECT {ts_sql('move_trx_date')} AS t, org_id, uom_qty FROM {CURRENT_MOVES}
           WHERE {MOVE_TYPE} = 'C')
SELECT CAST(t - INTERVAL 6 HOUR AS DATE) AS production_day,
       CASE WHEN hour(t) BETWEEN 6 AND 13 THEN 'A' WHEN hour(t) BETWEEN 14 AND 21 THEN 'B' ELSE 'C' END AS shift,
       org_id, count(*) AS completions, sum(uom_qty) AS completed_qty
FROM m WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_RESOURCES_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT {month_sql(ts_sql('move_trx_date'))} AS month, from_resource_id, sum(uom_qty) AS moved_qty
  FROM {CURRENT_MOVES}
  WHERE {MOVE_TYPE} IN ('M', 'C') AND from_resource_id IS NOT NULL AND uom_qty IS NOT NULL
    AND {ts_sql('move_trx_date')} IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY moved_qty DESC) AS INTEGER) AS rnk FROM m)
SELECT r.month, r.from_resource_id, s.resource_code, r.moved_qty, r.rnk
FROM r LEFT JOIN sdm_standard_resource s ON s.resource_id = r.from_resource_id
WHERE r.rnk <= 5
"""

USER_MONTHLY_ACTIVITY_SQL = f"""
WITH m AS (
  SELECT last_updated_by, {month_sql(ts_sql('move_trx_date'))} AS month, count(*) AS moves
  FROM {CURRENT_MOVES} WHERE {ts_sql('move_trx_date')} IS NOT NULL GROUP BY 1, 2)
SELECT m.last_updated_by, m.month, u.user_name, m.moves, coalesce(u.active_flag = 'N', false) AS inactive_user
FROM m LEFT JOIN eapp_user u ON u.user_id = m.last_updated_by
"""

SCRAP_PARETO_BY_OPERATION_SQL = f"""
WITH s AS (
  SELECT from_operation_id, sum(uom_qty) AS scrap_qty FROM {CURRENT_MOVES}
  WHERE {MOVE_TYPE} = 'S' AND uom_qty IS NOT NULL GROUP BY 1)
SELECT from_operation_id, scrap_qty,
       CAST(row_number() OVER (ORDER BY scrap_qty DESC, from_operation_id) AS INTEGER) AS position,
       sum(scrap_qty) OVER (ORDER BY scrap_qty DESC, from_operation_id ROWS UNBOUNDED PRECEDING)
         / sum(scrap_qty) OVER () AS cum_share
FROM s
"""

MOVES_ENRICHED_SQL = f"""
SELECT m.move_trx_id, m.job_id, j.job_status_code, o.operation_code, r.resource_code, w.workcenter_code,
       u.user_name, upper(trim(m.move_trx_type)) AS move_type, l.meaning AS type_meaning, m.uom_qty,
       {ts_sql('m.move_trx_date')} AS move_ts
FROM {CURRENT_MOVES} m
LEFT JOIN (SELECT job_id, job_status_code FROM (SELECT * FROM wip_job_entities QUALIFY row_number()
           OVER (PARTITION BY job_id ORDER BY last_update_date DESC) = 1)) j ON j.job_id = m.job_id
LEFT JOIN sdm_standard_operation o ON o.operation_id = m.from_operation_id
LEFT JOIN sdm_standard_resource r ON r.resource_id = m.from_resource_id
LEFT JOIN sdm_standard_workcenter w ON w.workcenter_id = r.workcenter_id
LEFT JOIN eapp_user u ON u.user_id = m.last_updated_by
LEFT JOIN eapp_lookup_entry l ON l.lookup_type = 'WIP_MOVE_TRX_TYPE' AND l.language = 'US'
  AND l.lookup_code = upper(trim(m.move_trx_type))
"""

SCRAP_RATE_BY_OPERATION_MONTH_SQL = f"""
WITH t AS (
  SELECT from_operation_id, {month_sql(ts_sql('move_trx_date'))} AS month, {MOVE_TYPE} AS t, uom_qty
  FROM {CURRENT_MOVES})
SELECT from_operation_id, month,
       coalesce(sum(uom_qty) FILTER (WHERE t IN ('M', 'C')), 0.0) AS good_qty,
       coalesce(sum(uom_qty) FILTER (WHERE t = 'S'), 0.0) AS scrap_qty,
       CASE WHEN coalesce(sum(uom_qty), 0.0) <> 0
            THEN coalesce(sum(uom_qty) FILTER (WHERE t = 'S'), 0.0) / sum(uom_qty) END AS scrap_rate
FROM t WHERE month IS NOT NULL AND uom_qty IS NOT NULL AND t IN ('M', 'C', 'S')
GROUP BY 1, 2
"""

JOB_STEP_DWELL_SQL = f"""
WITH t AS (
  SELECT {MOVE_TYPE} AS t, {ts_sql('move_trx_date')} AS move_ts, job_id, from_op_seq_no, to_op_seq_no
  FROM {CURRENT_MOVES}),
i AS (SELECT job_id, to_op_seq_no AS op_seq_no, min(move_ts) AS entered_ts, count(*) AS moves_in FROM t
      WHERE move_ts IS NOT NULL AND t IN ('M', 'R') AND to_op_seq_no IS NOT NULL GROUP BY 1, 2),
o AS (SELECT job_id, from_op_seq_no AS op_seq_no, max(move_ts) AS left_ts, count(*) AS moves_out FROM t
      WHERE move_ts IS NOT NULL AND t IN ('M', 'C') AND from_op_seq_no IS NOT NULL GROUP BY 1, 2)
SELECT job_id, op_seq_no, entered_ts, left_ts, moves_in, moves_out,
       (epoch_us(left_ts) - epoch_us(entered_ts)) / 3600000000.0 AS dwell_hours
FROM i JOIN o USING (job_id, op_seq_no)
"""

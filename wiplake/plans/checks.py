"""Data checks over moves and equipment runs, and quarantine of failing moves.

Checks are anti and outer joins against distinct keys of the referenced
table. Quarantine jobs compute every move's verdict once and write clean and
failing rows in one pass, as two tables under one destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.functions.codes import MOVE_TYPES, move_type
from wiplake.plans.common import load, ts
from wiplake.plans.moves import MOVES, move_latest_version, _current
from wiplake.session import configure, large_files, work_path
from wiplake.sinks.writers import output_options, read_output
from wiplake.plans.sql_text import CURRENT_MOVES, MOVE_TYPE, ts_sql

OUTCOME = "outcome"


def move_step_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current moves out of a step that the job's routing does not have."""
    cur = _current(spark, tables_dir, "job_id", "from_op_seq_no")
    ops = load(spark, tables_dir, "wip_operations")
    steps = ops.select("job_id", F.col("operation_seq_no").alias("from_op_seq_no")).distinct()
    known_jobs = ops.select("job_id").distinct().withColumn("job_known", F.lit(True))
    unmatched = cur.join(steps, ["job_id", "from_op_seq_no"], "left_anti")
    return unmatched.join(known_jobs, "job_id", "left").select(
        "move_trx_id", "job_id", "from_op_seq_no", F.coalesce("job_known", F.lit(False)).alias("job_known")
    )


def equipment_run_move_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment runs whose move is missing, whose cancelling move is missing, or whose job differs.

    ``job_mismatch`` needs the run's move to have landed: it flags runs whose job
    matches the job of none of the move's landed rows.
    """
    runs = load(spark, tables_dir, "wip_move_trx_eqp").dropDuplicates(["trx_eqp_id"]).select(
        "trx_eqp_id", "run_end_move_trx_id", "cancel_run_end_move_trx_id", "job_id"
    )
    moves = load(spark, tables_dir, MOVES)
    move_jobs = moves.select(F.col("move_trx_id").alias("run_end_move_trx_id"), F.col("job_id").alias("move_job_id")).distinct()
    matched = runs.join(move_jobs, "run_end_move_trx_id", "left").groupBy("trx_eqp_id").agg(
        F.count("move_job_id").alias("_rows"),
        F.max(F.col("move_job_id") == F.col("job_id")).alias("_same_job"),
    )
    run_problems = matched.select(
        "trx_eqp_id",
        F.when(F.col("_rows") == 0, "missing_move")
        .when(~F.coalesce(F.col("_same_job"), F.lit(False)), "job_mismatch")
        .alias("problem"),
    ).where(F.col("problem").isNotNull())
    move_ids = moves.select(F.col("move_trx_id").alias("cancel_run_end_move_trx_id")).distinct()
    cancel_problems = (
        runs.where(F.col("cancel_run_end_move_trx_id").isNotNull())
        .join(move_ids, "cancel_run_end_move_trx_id", "left_anti")
        .select("trx_eqp_id", F.lit("missing_cancel_move").alias("problem"))
    )
    return run_problems.unionByName(cancel_problems)


def write_outcomes(df: DataFrame, dest: str) -> None:
    """Write rows split by their ``outcome`` column, one folder per outcome, in one pass."""
    with large_files(df.sparkSession):
        (
            df.hint("rebalance", OUTCOME)
            .write.format("parquet")
            .options(**output_options())
            .partitionBy(OUTCOME)
            .mode("errorifexists")
            .save(dest)
        )


def read_outcome(spark: SparkSession, dest: str, outcome: str, schema) -> DataFrame:
    """Read one outcome table written by :func:`write_outcomes`."""
    return read_output(spark, f"{dest}/{OUTCOME}={outcome}", schema)


def _known_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "wip_job_entities").select("job_id").distinct().withColumn("_known_job", F.lit(True))


def quarantine_orphan_moves(spark: SparkSession, tables_dir: str, dest: str) -> DataFrame:
    """Write current moves of known jobs as ``outcome=clean`` and the others as ``outcome=quarantine``.

    Returns the quarantined rows: ``move_trx_id, job_id, reason``.
    """
    configure(spark)
    cur = move_latest_version(spark, tables_dir)
    verdict = cur.join(_known_jobs(spark, tables_dir), "job_id", "left").select(
        *cur.columns,
        F.when(F.col("_known_job").isNull(), F.lit("unknown_job")).alias("reason"),
        F.when(F.col("_known_job").isNull(), "quarantine").otherwise("clean").alias(OUTCOME),
    )
    schema = verdict.drop(OUTCOME).schema
    write_outcomes(verdict, dest)
    return read_outcome(spark, dest, "quarantine", schema).select("move_trx_id", "job_id", "reason")


def orphan_moves_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current moves whose job never landed, kept apart from the clean moves."""
    return quarantine_orphan_moves(spark, tables_dir, work_path(spark, "orphan_moves"))


def move_rule_failures(moves: DataFrame, known_jobs: DataFrame) -> DataFrame:
    """Current moves with the array ``reasons`` of the rules each one fails."""
    t = ts(moves, "move_trx_date")
    joined = moves.join(known_jobs, "job_id", "left")
    reasons = F.array(
        F.when(t.isNull(), F.lit("bad_move_date")),
        F.when(F.col("uom_qty").isNull(), F.lit("missing_qty")),
        F.when(F.col("uom_qty") < 0, F.lit("negative_qty")),
        F.when(~F.coalesce(move_type().isin(*MOVE_TYPES), F.lit(False)), F.lit("unknown_type")),
        F.when(F.col("_known_job").isNull(), F.lit("unknown_job")),
    )
    return joined.select(*moves.columns, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def quarantine_invalid_moves(spark: SparkSession, tables_dir: str, dest: str) -> DataFrame:
    """Write moves failing no rule as ``outcome=clean`` and the rest as ``outcome=quarantine``.

    Returns one row per (move, failed rule).
    """
    configure(spark)
    checked = move_rule_failures(move_latest_version(spark, tables_dir), _known_jobs(spark, tables_dir))
    verdict = checked.withColumn(
        OUTCOME, F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    )
    schema = verdict.drop(OUTCOME).schema
    write_outcomes(verdict, dest)
    failed = read_outcome(spark, dest, "quarantine", schema)
    return failed.select("move_trx_id", F.explode("reasons").alias("reason"))


def move_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule failure of the current moves, one row per move and reason."""
    return quarantine_invalid_moves(spark, tables_dir, work_path(spark, "move_validation"))


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

MOVE_STEP_RECONCILIATION_SQL = f"""
SELECT m.move_trx_id, m.job_id, m.from_op_seq_no,
       EXISTS (SELECT 1 FROM wip_operations o WHERE o.job_id = m.job_id) AS job_known
FROM {CURRENT_MOVES} m
WHERE NOT EXISTS (SELECT 1 FROM wip_operations o WHERE o.job_id = m.job_id AND o.operation_seq_no = m.from_op_seq_no)
"""

EQUIPMENT_RUN_MOVE_CHECK_SQL = """
WITH r AS (SELECT DISTINCT trx_eqp_id, run_end_move_trx_id, cancel_run_end_move_trx_id, job_id FROM wip_move_trx_eqp)
SELECT trx_eqp_id, 'missing_move' AS problem FROM r
WHERE NOT EXISTS (SELECT 1 FROM wip_move_transactions m WHERE m.move_trx_id = r.run_end_move_trx_id)
UNION ALL
SELECT trx_eqp_id, 'missing_cancel_move' FROM r WHERE cancel_run_end_move_trx_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wip_move_transactions m WHERE m.move_trx_id = r.cancel_run_end_move_trx_id)
UNION ALL
SELECT trx_eqp_id, 'job_mismatch' FROM r
WHERE EXISTS (SELECT 1 FROM wip_move_transactions m WHERE m.move_trx_id = r.run_end_move_trx_id)
  AND NOT EXISTS (SELECT 1 FROM wip_move_transactions m WHERE m.move_trx_id = r.run_end_move_trx_id AND m.job_id = r.job_id)
"""

ORPHAN_MOVES_QUARANTINE_SQL = f"""
SELECT move_trx_id, job_id, 'unknown_job' AS reason FROM {CURRENT_MOVES} m
WHERE NOT EXISTS (SELECT 1 FROM wip_job_entities j WHERE j.job_id = m.job_id)
"""

MOVE_VALIDATION_QUARANTINE_SQL = f"""
WITH m AS (SELECT * FROM {CURRENT_MOVES})
SELECT move_trx_id, 'bad_move_date' AS reason FROM m WHERE {ts_sql('move_trx_date')} IS NULL
UNION ALL SELECT move_trx_id, 'missing_qty' FROM m WHERE uom_qty IS NULL
UNION ALL SELECT move_trx_id, 'negative_qty' FROM m WHERE uom_qty < 0
UNION ALL SELECT move_trx_id, 'unknown_type' FROM m WHERE {MOVE_TYPE} IS NULL OR {MOVE_TYPE} NOT IN ('M', 'C', 'R', 'S')
UNION ALL SELECT move_trx_id, 'unknown_job' FROM m
  WHERE NOT EXISTS (SELECT 1 FROM wip_job_entities j WHERE j.job_id = m.job_id)
"""

"""Pieces finished per machine and day, from equipment runs and moves that land separately.

A run names the move that ended it, and either may land first, by any time. Both tables are read as one
stream grouped by move: the state holds a move's newest quantity and its runs, so nothing is dropped as
late and a corrected quantity takes the place of the earlier one. Every batch appends what is now true of
the moves it touched; a move's last entry counts. A batch that is repeated after a failure writes its own
folder again. The state grows with the number of moves and is therefore kept on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiplake.functions.dates import parse_timestamp
from wiplake.operators.current import latest_per_key
from wiplake.plans.sql_text import CURRENT_MOVES, ts_sql
from wiplake.session import configure, work_path
from wiplake.sinks.writers import output_options
from wiplake.sources.landing import landed_path
from wiplake.streaming.incremental import landed_schema, read_landed_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATES = "move_id bigint, pieces double, runs array<struct<trx_eqp_id: bigint, equipment_id: bigint, production_day: date>>, batch bigint"


def _runs_by_move(runs: DataFrame, moves: DataFrame) -> DataFrame:
    """``move_id, pieces, runs`` of every move that a run or a move row names."""
    ended = parse_timestamp(F.col("run_end_date"), runs.schema["run_end_date"].dataType)
    run = F.struct(
        "trx_eqp_id", "equipment_id", (ended - F.expr("interval 6 hours")).cast("date").alias("production_day")
    )
    both = (
        runs.where(F.col("equipment_id").isNotNull() & F.col("cancel_run_end_move_trx_id").isNull() & ended.isNotNull())
        .select(F.col("run_end_move_trx_id").alias("move_id"), run.alias("run"))
        .unionByName(
            moves.select(F.col("move_trx_id").alias("move_id"), "uom_qty", "last_update_date"), allowMissingColumns=True
        )
    )
    return both.groupBy("move_id").agg(
        F.max_by("uom_qty", "last_update_date").alias("pieces"),
        F.collect_set("run").alias("runs"),  # the few runs that end in one move; copies are equal
    )


def refresh_machine_output(
    spark: SparkSession,
    runs: str,
    moves: str,
    dest: str,
    checkpoint: str,
    schemas: tuple[T.StructType, T.StructType] | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process what landed at ``runs`` and ``moves`` since the last call; ``dest`` belongs to ``checkpoint``."""
    configure(spark)
    schemas = schemas or (landed_schema(spark, runs), landed_schema(spark, moves))
    states = _runs_by_move(
        *(read_landed_stream(spark, p, s, max_files_per_trigger) for p, s in zip((runs, moves), schemas, strict=True))
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        (
            batch.where(F.size("runs") > 0)
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .write.options(**output_options(), partitionOverwriteMode="dynamic")
            .mode("overwrite")
            .partitionBy("batch")
            .parquet(dest)
        )

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = (
            states.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(append)
            .start()
        )
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def machine_output(spark: SparkSession, dest: str) -> DataFrame:
    """Runs and pieces per machine and production day, which begins at 06:00, over all that was processed.

    A run counts with or without its move; several runs that end in one move count its whole quantity each.
    """
    newest = latest_per_key(spark.read.schema(STATES).parquet(dest), ["move_id"], "batch")
    return (
        newest.select("pieces", F.inline("runs"))
        .groupBy("equipment_id", "production_day")
        .agg(F.count("*").alias("runs"), F.coalesce(F.sum("pieces"), F.lit(0.0)).alias("pieces"))
    )


def machine_output_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine output from both tables read as streams to their end."""
    configure(spark)
    base = work_path(spark, "machine-output")
    runs, moves = (landed_path(spark, tables_dir, name) for name in ("wip_move_trx_eqp", "wip_move_transactions"))
    refresh_machine_output(spark, runs, moves, f"{base}/out", f"{base}/checkpoint")
    return machine_output(spark, f"{base}/out")


# Reference SQL (DuckDB, tables as views under their names) stating what the report returns.

MACHINE_OUTPUT_SQL = f"""
SELECT r.equipment_id, CAST({ts_sql('r.run_end_date')} - INTERVAL 6 HOUR AS DATE) AS production_day,
       count(*) AS runs, coalesce(sum(m.uom_qty), 0.0) AS pieces
FROM (SELECT DISTINCT * FROM wip_move_trx_eqp) r LEFT JOIN {CURRENT_MOVES} m ON m.move_trx_id = r.run_end_move_trx_id
WHERE r.equipment_id IS NOT NULL AND r.cancel_run_end_move_trx_id IS NULL AND {ts_sql('r.run_end_date')} IS NOT NULL
GROUP BY 1, 2
"""

"""Run table jobs: scan the landed folder, project, write, and read the output back.

Each job reads a fresh listing of its landed folder, so rerunning it is a full
refresh of whatever has landed so far. Row counts and unparseable partition
dates are measured with ``DataFrame.observe`` during the write itself, so the
report costs no second pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiplake.plans import tables
from wiplake.plans.tables import TableSpec, project
from wiplake.session import configure, work_path
from wiplake.sinks import read_output, write_partitioned, write_published
from wiplake.sources.landing import landed_path, scan_landed
from wiplake.plans.sql_text import year_sql, month_sql, ts_sql


@dataclass(frozen=True)
class JobResult:
    """What one job wrote."""

    name: str
    destination: str
    rows_written: int
    null_key_rows: int | None
    schema: T.StructType


def prepare(spark: SparkSession, spec: TableSpec, source: str) -> DataFrame:
    """The job's output rows over the files landed at ``source``."""
    return project(scan_landed(spark, source, lineage=None if spec.is_fact else spec.lineage), spec)


def write_job(
    df: DataFrame,
    spec: TableSpec,
    dest: str,
    replace: str = "partitions",
    row_group_rows: int | None = None,
) -> JobResult:
    """Write a job's rows to ``dest`` and report what was written.

    ``replace="partitions"`` (facts only) replaces just the months present in
    ``df``; ``replace="all"`` publishes a complete new version of ``dest``.
    Unpartitioned jobs always publish a new version.
    """
    metrics = [F.count(F.lit(1)).alias("rows")]
    if spec.partition_key:
        metrics.append(F.count_if(F.col("month").isNull()).alias("null_keys"))
    observation = Observation(f"{spec.name}")
    observed = df.observe(observation, *metrics)
    if spec.partition_key and replace == "partitions":
        write_partitioned(observed, dest, spec.partition_keys, row_group_rows=row_group_rows)
    elif replace in ("all", "partitions"):
        write_published(observed, dest, keys=spec.partition_keys, row_group_rows=row_group_rows)
    else:
        raise ValueError(f"unknown replace mode {replace!r}")
    got = observation.get
    return JobResult(
        name=spec.name,
        destination=dest,
        rows_written=int(got.get("rows", 0)),
        null_key_rows=int(got["null_keys"]) if "null_keys" in got else None,
        schema=df.schema,
    )


def run_job(
    spark: SparkSession,
    spec: TableSpec,
    source: str,
    dest: str,
    replace: str = "partitions",
    row_group_rows: int | None = None,
) -> JobResult:
    """Scan ``source``, project per ``spec`` and write ``dest``."""
    configure(spark)
    return write_job(prepare(spark, spec, source), spec, dest, replace, row_group_rows)


def read_result(spark: SparkSession, result: JobResult) -> DataFrame:
    """Read a job's output back with the schema it was written with."""
    return read_output(spark, result.destination, result.schema)


def run_and_read(spark: SparkSession, spec: TableSpec, source: str) -> DataFrame:
    """Run one job into a fresh folder of the shared work area and read it back."""
    dest = work_path(spark, spec.name)
    result = run_job(spark, spec, source, dest)
    return read_result(spark, result)


def _job_query(spec: TableSpec):
    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        configure(spark)
        return run_and_read(spark, spec, landed_path(spark, tables_dir, spec.source))

    query.__name__ = f"{spec.name}_{'monthly' if spec.is_fact else 'copy'}"
    query.__doc__ = (
        f"Run the {spec.name} table job over the table landed under ``tables_dir`` "
        "and return its output as read back from the written files."
    )
    return query


wip_move_transactions_monthly = _job_query(tables.WIP_MOVE_TRANSACTIONS)
wip_move_trx_eqp_monthly = _job_query(tables.WIP_MOVE_TRX_EQP)
wip_operations_monthly = _job_query(tables.WIP_OPERATIONS)
wip_job_entities_monthly = _job_query(tables.WIP_JOB_ENTITIES)
sdm_standard_equipment_copy = _job_query(tables.SDM_STANDARD_EQUIPMENT)
sdm_item_structure_copy = _job_query(tables.SDM_ITEM_STRUCTURE)
sdm_standard_operation_copy = _job_query(tables.SDM_STANDARD_OPERATION)
inv_item_master_copy = _job_query(tables.INV_ITEM_MASTER)
sdm_standard_workcenter_copy = _job_query(tables.SDM_STANDARD_WORKCENTER)
sdm_standard_resource_copy = _job_query(tables.SDM_STANDARD_RESOURCE)
eapp_user_copy = _job_query(tables.EAPP_USER)
eapp_lookup_entry_copy = _job_query(tables.EAPP_LOOKUP_ENTRY)


def copy_job_query(spec: TableSpec, source_table: str):
    """A copy job that reads the landed table ``source_table`` instead of its own name."""

    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        configure(spark)
        return run_and_read(spark, spec, landed_path(spark, tables_dir, source_table))

    return query


def monthly_job_release_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job snapshot rows and released quantity per release year and month.

    Runs the job-entities table job, then aggregates the partitioned output as
    read back, so the figures describe exactly what was written. NULL keys (no
    parseable release date) form their own group.
    """
    out = wip_job_entities_monthly(spark, tables_dir)
    return out.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.sum("release_qty").cast("bigint").alias("release_qty"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

MONTHLY_JOB_RELEASE_SUMMARY_SQL = f"""
SELECT {year_sql(ts_sql('job_release_date'))} AS year, {month_sql(ts_sql('job_release_date'))} AS month,
       count(*) AS n_jobs, CAST(sum(release_qty) AS BIGINT) AS release_qty
FROM wip_job_entities GROUP BY 1, 2
"""


def fact_job_sql(spec: TableSpec, source: str | None = None) -> str:
    """DuckDB SQL giving a fact job's output rows over ``source`` (a table or subquery)."""
    source = source or spec.source
    cols = []
    for c in spec.columns:
        if c.cast == "date":
            cols.append(f"CAST({ts_sql(c.source_name)} AS DATE) AS {c.name}")
        elif c.cast == "timestamp":
            cols.append(f"{ts_sql(c.source_name)} AS {c.name}")
        else:
            cols.append(f"{c.source_name} AS {c.name}")
    key = next(c for c in spec.columns if c.name == spec.partition_key)
    key_expr = ts_sql(key.source_name)
    cols += [f"{year_sql(key_expr)} AS year", f"{month_sql(key_expr)} AS month"]
    return f"SELECT {', '.join(cols)} FROM {source}"


WIP_MOVE_TRANSACTIONS_MONTHLY_SQL = fact_job_sql(tables.WIP_MOVE_TRANSACTIONS)
WIP_MOVE_TRX_EQP_MONTHLY_SQL = fact_job_sql(tables.WIP_MOVE_TRX_EQP)
WIP_OPERATIONS_MONTHLY_SQL = fact_job_sql(tables.WIP_OPERATIONS)
WIP_JOB_ENTITIES_MONTHLY_SQL = fact_job_sql(tables.WIP_JOB_ENTITIES)
MONTH_PARTITION_EXTRACT_SQL = (
    f"SELECT * FROM ({WIP_MOVE_TRANSACTIONS_MONTHLY_SQL}) WHERE month = DATE '2024-03-01'"
)


def compact(spark: SparkSession, source: str, dest: str, single_file: bool = False) -> DataFrame:
    """Merge a table landed as many small files into few large zstd files; returns the rows read back.

    Rows, columns and values are unchanged and no lineage column is added; the
    new version becomes current only once complete.
    """
    configure(spark)
    landed = scan_landed(spark, source, lineage=None)
    write_published(landed, dest, single_file=single_file)
    return read_output(spark, dest, landed.schema)


def file_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows each landed file contributed, by the base name of the recorded source file."""
    configure(spark)
    landed = scan_landed(spark, source, lineage="filename")
    # Names are cut once for each file, not for each row.
    counts = landed.groupBy("filename").agg(F.count(F.lit(1)).alias("rows"))
    return counts.groupBy(F.regexp_extract("filename", r"[^/]+$", 0).alias("file_name")).agg(F.sum("rows").alias("rows"))


def write_layout_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly move job and report each output file's footer: rows, row groups, codecs.

    Every output is written as zstd Parquet with the 256 MiB row-group setting;
    the report shows what the files actually hold.
    """
    from wiplake.sinks.layout import footer_report

    configure(spark)
    dest = work_path(spark, tables.WIP_MOVE_TRANSACTIONS.name)
    run_job(spark, tables.WIP_MOVE_TRANSACTIONS, landed_path(spark, tables_dir, "wip_move_transactions"), dest)
    return footer_report(spark, dest)

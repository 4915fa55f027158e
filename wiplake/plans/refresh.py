"""Refresh a manifest of table jobs: validate it, run every job, report each outcome.

A refresh rescans every landed file of each table, so it is safe to repeat
and picks up late or rewritten files. Jobs are independent: they run
concurrently on the caller's session (Spark schedules concurrent jobs from
several threads), a failed job does not stop the others, and every failure
is reported at the end.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiplake.operators.current import current_moves
from wiplake.plans import tables
from wiplake.plans.jobs import JobResult, prepare, read_result, run_job
from wiplake.plans.tables import TableSpec, project
from wiplake.session import configure, work_path
from wiplake.sinks.months import merge_newest, read_months
from wiplake.sinks.writers import read_output
from wiplake.sources import files
from wiplake.sources.landing import landed_path

REPORT_SCHEMA = "job_name string, rows_written bigint, null_key_rows bigint, status string, error string"


class ManifestError(ValueError):
    """The manifest is unsafe to run; nothing was written."""


@dataclass(frozen=True)
class Manifest:
    """Table jobs bound to where their tables land and where their outputs go.

    ``sources`` maps a job name to the landed table it reads when that differs
    from the job's own ``source``.
    """

    source_root: str
    output_root: str
    specs: tuple[TableSpec, ...] = tables.ALL_JOBS
    sources: dict[str, str] = field(default_factory=dict)

    def source_of(self, spark: SparkSession, spec: TableSpec) -> str:
        return landed_path(spark, self.source_root, self.sources.get(spec.name, spec.source))

    def destination_of(self, spec: TableSpec) -> str:
        return f"{self.output_root.rstrip('/')}/{spec.destination}"


def _inside(a: str, b: str) -> bool:
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def validate(spark: SparkSession, manifest: Manifest) -> dict[str, tuple[str | None, str]]:
    """Check the manifest before any write and return each job's (source, destination).

    Rejects repeated job names, equal or nested destinations, and destinations
    that overlap any job's source. A table that has not landed has no source yet.
    """
    names = [s.name for s in manifest.specs]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ManifestError(f"job names repeat: {repeated}")
    paths = {}
    for spec in manifest.specs:
        try:
            src = files.qualify(spark, manifest.source_of(spark, spec))
        except FileNotFoundError:
            src = None  # The job itself reports what is missing.
        dst = files.qualify(spark, manifest.destination_of(spec))
        paths[spec.name] = (src, dst)
    items = sorted(paths.items())
    for i, (a, (_, da)) in enumerate(items):
        for b, (_, db) in items[i + 1:]:
            if _inside(da, db):
                raise ManifestError(f"jobs {a} and {b} write to the same or nested destinations: {da}, {db}")
    for a, (_, da) in items:
        for b, (sb, _) in items:
            if sb and _inside(da, sb):
                raise ManifestError(f"job {a} writes to {da}, which overlaps the source of job {b}: {sb}")
    return paths


def refresh(
    spark: SparkSession, manifest: Manifest, parallelism: int = 4
) -> tuple[DataFrame, dict[str, JobResult]]:
    """Run every job of ``manifest`` once; return the report and the results of jobs that succeeded."""
    configure(spark)
    paths = validate(spark, manifest)

    def run(spec: TableSpec):
        src, dst = paths[spec.name]
        try:
            return spec.name, run_job(spark, spec, src or manifest.source_of(spark, spec), dst), None
        except Exception as err:
            return spec.name, None, f"{type(err).__name__}: {err}"

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes = list(pool.map(run, manifest.specs))
    rows, results = [], {}
    for name, result, error in outcomes:
        if result is None:
            rows.append((name, None, None, "failed", error))
        else:
            results[name] = result
            rows.append((name, result.rows_written, result.null_key_rows, "ok", None))
    return spark.createDataFrame(rows, REPORT_SCHEMA), results


def refresh_report(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """The per-job report of one refresh: rows written, NULL partition keys, status."""
    report, _ = refresh(spark, manifest)
    return report.select("job_name", "rows_written", "null_key_rows", "status")


def month_partition_extract(spark: SparkSession, tables_dir: str, month: str = "2024-03-01") -> DataFrame:
    """Rows of one month of the monthly move output, reading only that month's folder.

    The filter is on the partition column, so Spark prunes the listing to
    ``month=<month>`` before reading any file.
    """
    configure(spark)
    dest = work_path(spark, "wip_move_transactions")
    result = run_job(
        spark, tables.WIP_MOVE_TRANSACTIONS,
        landed_path(spark, tables_dir, tables.WIP_MOVE_TRANSACTIONS.source), dest,
    )
    return read_month(spark, dest, month, result.schema)


def read_month(spark: SparkSession, dest: str, month: str, schema) -> DataFrame:
    """One month of a monthly-partitioned output."""
    return read_output(spark, dest, schema).where(F.col("month") == F.lit(month).cast("date"))


def refresh_current_moves(spark: SparkSession, source: str, dest: str) -> set[str]:
    """Bring the moves landed at ``source`` into the monthly table of current moves at ``dest``.

    A move stands in the month of its newest version only, and months without a change keep their files.
    Returns the months written.
    """
    configure(spark)
    moves = current_moves(prepare(spark, tables.CURRENT_MOVES, source))
    return merge_newest(moves, dest, "move_trx_id", "last_update_date")


def read_current_moves(spark: SparkSession, dest: str, landed: T.StructType) -> DataFrame:
    """The monthly table of current moves; ``landed`` is the schema of the landed moves."""
    return read_months(spark, dest, project(spark.createDataFrame([], landed), tables.CURRENT_MOVES).schema)


__all__ = [
    "Manifest",
    "ManifestError",
    "month_partition_extract",
    "read_current_moves",
    "read_month",
    "read_result",
    "refresh",
    "refresh_current_moves",
    "refresh_report",
    "validate",
]

"""Writers, publish and overwrite modes, manifest validation and the refresh report."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wiplake.plans import jobs, tables
from wiplake.plans.refresh import Manifest, ManifestError, refresh, validate
from wiplake.plans.tables import Col, TableSpec
from wiplake.session import configure
from wiplake.sinks.layout import footer_report
from wiplake.sinks.writers import read_output, recover, write_compacted, write_published

SPEC = TableSpec(
    name="moves_t",
    source="moves_t",
    destination="MOVES_T.parquet",
    columns=(Col("id"), Col("d", cast="date")),
    partition_key="d",
    lineage=None,
)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, "id bigint, d string").coalesce(1).write.mode("overwrite").parquet(folder)


def test_zstd_and_row_group_limit(spark, scratch):
    configure(spark)
    df = spark.range(10_000).coalesce(1)
    dest = os.path.join(scratch, "out")
    write_compacted(df, dest, single_file=True, row_group_rows=3000)
    report = footer_report(spark, dest).collect()
    assert len(report) == 1
    part = [f for f in os.listdir(dest) if f.endswith(".parquet")][0]
    meta = pq.ParquetFile(os.path.join(dest, part)).metadata
    assert [meta.row_group(i).num_rows for i in range(meta.num_row_groups)] == [3000, 3000, 3000, 1000]
    assert report[0]["codecs"] == "ZSTD"


def test_moved_row_partition_and_full_replace(spark, scratch):
    configure(spark)
    run1, run2 = os.path.join(scratch, "r1"), os.path.join(scratch, "r2")
    _land(spark, run1, [(1, "2024-01-15"), (2, "2024-02-15")])
    _land(spark, run2, [(1, "2024-02-01"), (2, "2024-02-15")])
    dyn = os.path.join(scratch, "dynamic")
    jobs.run_job(spark, SPEC, run1, dyn)
    res = jobs.run_job(spark, SPEC, run2, dyn)
    assert read_output(spark, dyn, res.schema).count() == 3
    full = os.path.join(scratch, "full")
    jobs.run_job(spark, SPEC, run1, full, replace="all")
    res = jobs.run_job(spark, SPEC, run2, full, replace="all")
    out = read_output(spark, full, res.schema)
    assert sorted((r["id"], r["month"]) for r in out.collect()) == [(1, dt.date(2024, 2, 1)), (2, dt.date(2024, 2, 1))]


def test_null_keys_stay_in_null_partition(spark, scratch):
    configure(spark)
    land = os.path.join(scratch, "l")
    _land(spark, land, [(1, "junk"), (2, None), (3, "2024-03-01")])
    dest = os.path.join(scratch, "o")
    res = jobs.run_job(spark, SPEC, land, dest)
    assert res.rows_written == 3 and res.null_key_rows == 2
    out = read_output(spark, dest, res.schema)
    assert out.where(F.col("month").isNull()).count() == 2
    assert dict(out.dtypes)["year"] == "date"


def test_failed_run_leaves_previous_version(spark, scratch):
    configure(spark)
    dest = os.path.join(scratch, "pub")
    write_published(spark.range(3), dest)
    # The division by zero is made up for the test: it fails the second write in its tasks.
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        write_published(spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")), dest)
    assert read_output(spark, dest).count() == 3


def test_published_table_is_plain_and_recovers_from_a_stopped_swap(spark, scratch):
    configure(spark)
    dest = os.path.join(scratch, "table.parquet")
    for n in (5, 3, 10):
        write_published(spark.range(n), dest)
    landed = spark.read.parquet(dest)
    assert landed.columns == ["id"] and landed.count() == 10
    # As if a run had stopped between its two renames.
    os.rename(dest, os.path.join(scratch, "_replaced", "table.parquet-99999999999999999999-00000000"))
    recover(spark, dest)
    assert spark.read.parquet(dest).count() == 10


def test_refresh_reports_tables_that_have_not_landed(spark, tables_dir, scratch):
    configure(spark)
    absent = TableSpec(name="absent", source="no_such_table", destination="ABSENT")
    report, _ = refresh(spark, Manifest(tables_dir, scratch, (absent, tables.EAPP_USER)))
    assert {r["job_name"]: r["status"] for r in report.collect()} == {"absent": "failed", "eapp_user": "ok"}


def test_missing_input_fails_before_touching_output(spark, scratch):
    configure(spark)
    land, dest = os.path.join(scratch, "none"), os.path.join(scratch, "o")
    os.makedirs(land)
    with pytest.raises(FileNotFoundError):
        jobs.run_job(spark, SPEC, land, dest)
    assert not os.path.exists(dest)


def test_manifest_rejects_clashing_destinations(spark, tables_dir, scratch):
    configure(spark)
    clash = TableSpec(name="other", source="sdm_standard_resource", destination="SDM_ITEM_STRUCTURE.parquet")
    specs = (tables.SDM_ITEM_STRUCTURE, clash)
    with pytest.raises(ManifestError, match="same or nested"):
        validate(spark, Manifest(tables_dir, scratch, specs))
    nested = TableSpec(name="n", source="eapp_user", destination="SDM_ITEM_STRUCTURE.parquet/inner")
    with pytest.raises(ManifestError):
        validate(spark, Manifest(tables_dir, scratch, (tables.SDM_ITEM_STRUCTURE, nested)))
    landing = os.path.join(scratch, "landing")
    _land(spark, os.path.join(landing, "EAPP_USER"), [(1, "2024-01-01")])
    inside = os.path.join(landing, "EAPP_USER", "outputs")
    with pytest.raises(ManifestError, match="overlaps the source"):
        validate(spark, Manifest(landing, inside, (tables.EAPP_USER,)))
    assert not os.path.exists(inside)


def test_refresh_reports_failures_and_keeps_going(spark, tables_dir, scratch):
    configure(spark)
    broken = TableSpec(name="broken", source="eapp_user", destination="BROKEN", columns=(Col("no_such_column"),))
    report, results = refresh(spark, Manifest(tables_dir, scratch, (tables.EAPP_USER, broken)))
    rows = {r["job_name"]: r for r in report.collect()}
    assert rows["eapp_user"]["status"] == "ok" and rows["broken"]["status"] == "failed"
    assert "no_such_column" in rows["broken"]["error"]
    assert rows["eapp_user"]["rows_written"] == spark.read.parquet(f"{tables_dir}/eapp_user.parquet").count()


def test_standard_manifest_has_distinct_destinations():
    dests = [s.destination for s in tables.ALL_JOBS]
    assert len(dests) == len(set(dests)) == 15
    assert tables.SDM_STANDARD_RESOURCE.destination != tables.SDM_ITEM_STRUCTURE.destination
    cols = [c.name for c in tables.WIP_JOB_ENTITIES.columns]
    assert cols.index("mm_uom_factor_1") == cols.index("pnl_uom_factor") + 1

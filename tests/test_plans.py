"""Plan shape: pruned scans, pushed filters, one shuffle per table write, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from wiplake.plans import jobs, moves, tables
from wiplake.plans.common import load
from wiplake.session import configure
from wiplake.sources.landing import landed_path


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _read_schema(plan: str) -> str:
    return plan.split("ReadSchema: ")[1].split("\n")[0]


def test_fact_job_reads_only_its_columns_and_stays_in_the_jvm(spark, tables_dir):
    configure(spark)
    spec = tables.WIP_MOVE_TRX_EQP
    df = jobs.prepare(spark, spec, landed_path(spark, tables_dir, spec.source))
    plan = _plan(df)
    assert "last_update_date" not in _read_schema(plan)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_report_prunes_columns_before_the_shuffle(spark, tables_dir):
    configure(spark)
    df = moves.daily_move_quantity_by_operation(spark, tables_dir)
    plan = _plan(df)
    read = _read_schema(plan)
    assert "job_no" not in read and "extend_date_06" in read
    assert "Python" not in plan


def test_filters_reach_the_scan(spark, tables_dir):
    configure(spark)
    df = load(spark, tables_dir, "wip_job_entities").where("org_id = 101")
    assert "PushedFilters: [IsNotNull(org_id), EqualTo(org_id,101)]" in _plan(df)


def test_step_dwell_reads_moves_once_without_a_join(spark, tables_dir):
    configure(spark)
    plan = _plan(moves.job_step_dwell(spark, tables_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "Join" not in plan
    # One shuffle picks the current moves, one aggregates per (job, step).
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 2
    assert "Python" not in plan

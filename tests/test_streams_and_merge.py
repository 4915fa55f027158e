"""Incremental refresh, streaming aggregates with restarts, and idempotent upserts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from wiplake.plans import jobs, tables
from wiplake.session import configure
from wiplake.sinks.merge import read_table, upsert_latest
from wiplake.sinks.writers import read_output
from wiplake.streaming.aggregates import (
    hourly_counts,
    hourly_moves,
    late_aware_hourly_moves,
    late_aware_hours,
    move_versions,
    upsert_current_jobs,
)
from wiplake.streaming.incremental import refresh_incremental

MOVE_SCHEMA = (
    "move_trx_id bigint, job_id bigint, job_no string, from_op_seq_no int, to_op_seq_no int, "
    "from_operation_id bigint, from_resource_id bigint, bom_item_id bigint, item_uom_code string, "
    "uom_qty double, mtx_uom_code string, factor_value1 double, mtx_uom_qty1 double, factor_value2 double, "
    "mtx_uom_qty2 double, move_trx_type string, move_trx_date string, extend_date string, "
    "extend_date_06 string, last_updated_by bigint, sob_id int, org_id bigint, last_update_date timestamp_ntz"
)


def _move(i, when, landed, qty=1.0, op=7):
    return (
        i, 100, "J100", 10, 20, op, 5, 9, "PCS", qty, "PNL", 1.0, qty, 1.0, qty, "M",
        when, when[:10] if when else None, when[:10] if when else None, 1000, 1, 101, landed,
    )


def _batches():
    t0 = dt.datetime(2024, 1, 1)
    first = [_move(1, "2024-01-01 08:10:00", t0), _move(2, "2024-01-01 08:50:00", t0), _move(3, "junk", t0)]
    # Move 1 lands again corrected, and move 4 lands twice as an exact repeat.
    second = [_move(1, "2024-01-01 08:10:00", t0 + dt.timedelta(days=1), qty=2.0),
              _move(4, "2024-02-01T09:00:00.5", t0 + dt.timedelta(days=2)),
              _move(4, "2024-02-01T09:00:00.5", t0 + dt.timedelta(days=2))]
    third = [_move(5, None, t0 + dt.timedelta(days=3)), _move(6, "2024-01-01 08:59:59", t0 + dt.timedelta(days=3))]
    return [first, second, third]


def _land(spark, folder, i, rows):
    spark.createDataFrame(rows, MOVE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"_tmp{i}"))
    part = [f for f in os.listdir(os.path.join(folder, f"_tmp{i}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, f"_tmp{i}", part), os.path.join(folder, f"batch_{i}.parquet"))


def test_incremental_equals_full_refresh_across_restarts(spark, scratch):
    configure(spark)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    dest, ckpt = os.path.join(scratch, "inc"), os.path.join(scratch, "ckpt")
    spec = tables.WIP_MOVE_TRANSACTIONS
    schema = spark.createDataFrame([], MOVE_SCHEMA).schema
    for i, rows in enumerate(_batches()):
        _land(spark, landing, i, rows)
        refresh_incremental(spark, spec, landing, dest, ckpt, schema=schema)
    refresh_incremental(spark, spec, landing, dest, ckpt, schema=schema)
    full = jobs.prepare(spark, spec, landing)
    got = read_output(spark, dest, full.schema)
    assert_same_rows(rows_of_spark(got), rows_of_spark(full))
    assert got.count() == 8


def test_hourly_stream_restart_does_not_double_count(spark, scratch):
    configure(spark)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    dest, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    schema = spark.createDataFrame([], MOVE_SCHEMA).schema
    for i, rows in enumerate(_batches()):
        _land(spark, landing, i, rows)
        hourly_moves(spark, landing, dest, ckpt, schema=schema)
    hourly_moves(spark, landing, dest, ckpt, schema=schema)
    batch = hourly_counts(spark.read.schema(schema).parquet(landing))
    assert_same_rows(rows_of_spark(read_output(spark, dest).select(*batch.columns)), rows_of_spark(batch))
    got = {r["window_start"]: r["moves"] for r in read_output(spark, dest).collect()}
    assert got[dt.datetime(2024, 1, 1, 8)] == 4 and got[dt.datetime(2024, 2, 1, 9)] == 2


def test_late_moves_are_dropped_and_open_hours_marked(spark, scratch):
    configure(spark)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    dest, ckpt = os.path.join(scratch, "hours"), os.path.join(scratch, "ckpt")
    schema = spark.createDataFrame([], MOVE_SCHEMA).schema
    landed = dt.datetime(2024, 1, 1, 20)
    batches = [
        # The second move is dated long after it landed.
        [_move(1, "2024-01-01 08:10:00", landed), _move(2, "2031-01-01 08:00:00", landed), _move(3, "junk", landed)],
        [_move(4, "2024-01-01 08:50:00", landed, qty=3.0), _move(5, "2024-01-01 12:30:00", landed)],
        # Moves before 10:30 now come too late, unless their hour ends after it.
        [_move(6, "2024-01-01 08:20:00", landed), _move(7, "2024-01-01 10:15:00", landed), _move(8, "2024-01-01 09:59:59", landed)],
    ]
    for i, rows in enumerate(batches):
        _land(spark, landing, i, rows)
        late_aware_hourly_moves(spark, landing, dest, ckpt, schema=schema)
    got = {r["window_start"].hour: (r["moves"], r["qty"], r["is_open"]) for r in late_aware_hours(spark, dest).collect()}
    assert got == {8: (2, 4.0, False), 10: (1, 1.0, True), 12: (1, 1.0, True)}
    # Every partition of the state costs time in each batch, and hours are few.
    assert [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()] == ["0"]


def test_move_versions_stream(spark, scratch):
    configure(spark)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    dest, ckpt = os.path.join(scratch, "versions"), os.path.join(scratch, "ckpt")
    schema = spark.createDataFrame([], MOVE_SCHEMA).schema
    for i, rows in enumerate(reversed(_batches())):
        _land(spark, landing, i, rows)
        move_versions(spark, landing, dest, ckpt, schema=schema, max_files_per_trigger=1)
    got = {r["move_trx_id"]: r["versions"] for r in read_table(spark, dest).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}


def test_upsert_is_idempotent_and_keeps_newer(spark, scratch):
    configure(spark)
    target = os.path.join(scratch, "target")
    t = dt.datetime(2024, 1, 1)
    schema = "job_id bigint, job_status_code string, release_qty bigint, scrap_qty bigint, updated_at timestamp_ntz"
    newer = spark.createDataFrame([(1, "4", 10, 1, t + dt.timedelta(days=2)), (2, "3", 5, None, t)], schema)
    older = spark.createDataFrame([(1, "3", 10, None, t)], schema)
    upsert_latest(spark, newer, target, "job_id", "updated_at", buckets=4)
    upsert_latest(spark, older, target, "job_id", "updated_at", buckets=4)
    upsert_latest(spark, newer, target, "job_id", "updated_at", buckets=4)
    got = {r["job_id"]: r["job_status_code"] for r in read_table(spark, target).collect()}
    assert got == {1: "4", 2: "3"}


def test_upsert_keeps_the_number_of_buckets(spark, scratch):
    configure(spark)
    target = os.path.join(scratch, "target")
    rows = spark.range(50).withColumn("version", F.lit(1))
    upsert_latest(spark, rows, target, "id", "version", buckets=8)
    upsert_latest(spark, rows.withColumn("version", F.lit(2)), target, "id", "version", buckets=16)
    got = read_table(spark, target)
    assert got.columns == ["id", "version"]
    assert sorted(tuple(r) for r in got.collect()) == [(i, 2) for i in range(50)]


def test_job_upsert_stream_ignores_older_snapshots_arriving_late(spark, scratch):
    configure(spark)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    dest, ckpt = os.path.join(scratch, "jobs"), os.path.join(scratch, "ckpt")
    schema = "job_id bigint, job_status_code string, release_qty bigint, scrap_qty bigint, last_update_date timestamp_ntz"
    t = dt.datetime(2024, 5, 1)
    for i, rows in enumerate([[(1, "12", 100, 3, t)], [(1, "3", 100, None, t - dt.timedelta(days=9)), (2, "1", 7, None, t)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
        for f in os.listdir(os.path.join(landing, f"b{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(landing, f"b{i}", f), os.path.join(landing, f"b{i}.parquet"))
        upsert_current_jobs(spark, landing, dest, ckpt, schema=spark.createDataFrame([], schema).schema)
    got = {r["job_id"]: (r["job_status_code"], r["scrap_qty"]) for r in read_table(spark, dest).collect()}
    assert got == {1: ("12", 3), 2: ("1", None)}

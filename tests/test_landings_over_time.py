"""Tables kept current over several landings; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wiplake.sinks.months import merge_newest, read_months
from wiplake.sources import files
from wiplake.sources.landing import scan_landed
from wiplake.streaming.machine_output import machine_output, refresh_machine_output

VERSIONS = "id long, at int, month date"
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def versions(spark, rows):
    df = spark.createDataFrame(rows, VERSIONS)
    return df.withColumn("year", F.trunc("month", "year")).select("id", "at", "year", "month")


def month_files(path, month):
    return {f for f in files_below(path) if f"month={month}" in f}


def files_below(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet") and "_current" not in d}


def test_landings_in_any_order_give_the_same_table(spark, scratch):
    landings = [[(1, 1, JAN), (2, 1, FEB), (3, 1, None)], [(1, 3, FEB), (3, 2, MAR)], [(1, 2, MAR), (2, 1, FEB), (4, 1, None)]]
    want = {(1, 3, FEB), (2, 1, FEB), (3, 2, MAR), (4, 1, None)}
    for k, order in enumerate(itertools.permutations(landings)):
        for landing in (*order, order[0]):
            merge_newest(versions(spark, landing), f"{scratch}/{k}", "id", "at")
        rows = read_months(spark, f"{scratch}/{k}", versions(spark, []).schema).collect()
        assert sorted((r.id, r["at"], r.month) for r in rows) == sorted(want)


def test_only_changed_months_are_written(spark, scratch, monkeypatch):
    merge_newest(versions(spark, [(1, 1, JAN), (2, 1, FEB), (3, 1, MAR)]), scratch, "id", "at")
    before = files_below(scratch)
    # The move leaves January, which stays behind empty.
    assert merge_newest(versions(spark, [(1, 2, FEB)]), scratch, "id", "at") == {"2024-01-01", "2024-02-01"}
    new = files_below(scratch) - before
    assert new and all("month=2024-02-01" in f for f in new)
    read = lambda: sorted((r.id, r["at"]) for r in read_months(spark, scratch, versions(spark, []).schema).collect())
    assert read() == [(1, 2), (2, 1), (3, 1)]
    after = files_below(scratch)
    assert merge_newest(versions(spark, [(1, 2, FEB), (2, 0, JAN)]), scratch, "id", "at") == set()
    assert merge_newest(versions(spark, []), scratch, "id", "at") == set()
    assert files_below(scratch) == after
    # A refresh that dies after its rows are written leaves the table as it was.
    monkeypatch.setattr(files, "list_names", lambda *_: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        merge_newest(versions(spark, [(2, 5, MAR)]), scratch, "id", "at")
    monkeypatch.undo()
    versions(spark, [(2, 5, MAR)]).withColumn("version", F.lit("zz")).write.mode("append").partitionBy(
        "year", "month", "version"
    ).parquet(scratch)
    assert read() == [(1, 2), (2, 1), (3, 1)]


RUNS = "trx_eqp_id long, run_end_move_trx_id long, cancel_run_end_move_trx_id long, run_end_date string, equipment_id long"
MOVES = "move_trx_id long, uom_qty double, last_update_date timestamp_ntz"


def test_machine_output_follows_late_rows_and_corrections(spark, scratch):
    at = lambda day: dt.datetime(2024, 5, day)
    runs = [(1, 10, None, "2024-05-02 05:59:59", 7), (2, 10, None, "2024-05-02", 7), (3, 11, None, "2024-05-02T06:00:00", 7),
            (4, 12, 99, "2024-05-02", 7), (5, 12, None, "N/A", 7), (6, 12, None, "2024-05-02", None), (7, 13, None, "2024-05-03", 8)]
    moves = [(10, 5.0, at(1)), (10, 8.0, at(3)), (11, None, at(2)), (11, 4.0, at(1)), (14, 9.0, at(1))]
    want = [(7, dt.date(2024, 5, 1), 2, 16.0), (7, dt.date(2024, 5, 2), 1, 0.0), (8, dt.date(2024, 5, 2), 1, 0.0)]
    steps = [("runs", runs[:3]), ("moves", moves[:1]), ("moves", moves[1:]), ("runs", runs)]
    schemas = {"runs": RUNS, "moves": MOVES}
    for k, order in enumerate((steps, steps[::-1])):
        base = f"{scratch}/{k}"
        for kind in schemas:
            os.makedirs(f"{base}/{kind}")
        for kind, rows in order:
            spark.createDataFrame(rows, schemas[kind]).coalesce(1).write.mode("append").parquet(f"{base}/{kind}")
            # Every call is a restart from the checkpoint.
            refresh_machine_output(
                spark, f"{base}/runs", f"{base}/moves", f"{base}/out", f"{base}/checkpoint",
                tuple(spark.createDataFrame([], s).schema for s in schemas.values()),
            )
        assert sorted(map(tuple, machine_output(spark, f"{base}/out").collect())) == want


@pytest.mark.parametrize("mixed", [True, False])
def test_nanosecond_times_lose_only_their_last_digits(spark, scratch, mixed):
    ns = pa.array([-1, 1_700_000_000_123_456_999, None], pa.int64())
    pq.write_table(pa.table({"id": [1, 2, 3], "when `it`, was": ns.cast(pa.timestamp("ns"))}), f"{scratch}/a.parquet", version="2.6")
    want = {1: dt.datetime(1969, 12, 31, 23, 59, 59, 999999), 2: dt.datetime(2023, 11, 14, 22, 13, 20, 123456), 3: None}
    if mixed:
        want[4] = dt.datetime(1500, 1, 2, 3, 4, 5, 6)
        pq.write_table(pa.table({"id": [4], "when `it`, was": pa.array([want[4]], pa.timestamp("us"))}), f"{scratch}/b.parquet")
    df = scan_landed(spark, scratch)
    assert df.dtypes[1] == ("when `it`, was", "timestamp_ntz") and df.columns[2] == "filename"
    assert {r[0]: r[1] for r in df.collect()} == want
    assert {os.path.basename(r[2]) for r in df.collect()} == ({"a.parquet", "b.parquet"} if mixed else {"a.parquet"})

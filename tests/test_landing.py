"""Scanning landed folders: globs, drift, lineage, partition paths, opaque types."""

from __future__ import annotations

import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from wiplake.sources.landing import scan_landed
from wiplake.sources.schemas import SchemaConflict, merge_schemas, widen


def _write(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_glob_reads_only_parquet_files_directly_inside(spark, scratch):
    land = os.path.join(scratch, "t")
    _write(land, "a.parquet", pa.table({"id": [1, 2, 2]}))
    _write(land, "b.parquet", pa.table({"id": [3]}))
    _write(os.path.join(land, "sub"), "c.parquet", pa.table({"id": [99]}))
    with open(os.path.join(land, "notes.txt"), "w") as fh:
        fh.write("not a table\n")
    df = scan_landed(spark, land)
    assert sorted(r["id"] for r in df.collect()) == [1, 2, 2, 3]
    assert {os.path.basename(r["filename"]) for r in df.collect()} == {"a.parquet", "b.parquet"}


def test_empty_folder_fails(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(FileNotFoundError):
        scan_landed(spark, os.path.join(scratch, "empty"))


def test_column_drift_aligns_by_name(spark, scratch):
    land = os.path.join(scratch, "t")
    _write(land, "a.parquet", pa.table({"id": pa.array([1], pa.int64()), "x": ["p"]}))
    _write(land, "b.parquet", pa.table({"y": [2.5], "ID": pa.array([2], pa.int64())}))
    df = scan_landed(spark, land, lineage=None)
    assert [c.lower() for c in df.columns] == ["id", "x", "y"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "p", None), (2, None, 2.5)]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        (pa.array([1], pa.int32()), pa.array([2], pa.int64()), "bigint"),
        (pa.array([1], pa.int64()), pa.array([2.5], pa.float64()), "double"),
        (pa.array([1], pa.int64()), pa.array(["x"], pa.string()), "string"),
    ],
)
def test_type_drift_widens(spark, scratch, a, b, expected):
    land = os.path.join(scratch, "t")
    _write(land, "a.parquet", pa.table({"v": a}))
    _write(land, "b.parquet", pa.table({"v": b}))
    df = scan_landed(spark, land, lineage=None)
    assert dict(df.dtypes)["v"] == expected
    assert df.count() == 2


def test_type_drift_without_common_type_names_the_column(spark, scratch):
    land = os.path.join(scratch, "t")
    _write(land, "a.parquet", pa.table({"v": pa.array([[1]], pa.list_(pa.int64()))}))
    _write(land, "b.parquet", pa.table({"v": pa.array([1], pa.int64())}))
    with pytest.raises(SchemaConflict, match="'v'"):
        scan_landed(spark, land, lineage=None)


def test_widen_rules():
    assert widen("c", T.IntegerType(), T.LongType()) == T.LongType()
    assert widen("c", T.DecimalType(10, 2), T.DecimalType(5, 4)) == T.DecimalType(12, 4)
    assert widen("c", T.DateType(), T.TimestampNTZType()) == T.TimestampNTZType()
    assert widen("c", T.BooleanType(), T.StringType()) == T.StringType()
    with pytest.raises(SchemaConflict):
        widen("c", T.BooleanType(), T.LongType())
    merged = merge_schemas(
        [T.StructType([T.StructField("A", T.IntegerType())]), T.StructType([T.StructField("a", T.LongType())])]
    )
    assert merged.fieldNames() == ["A"] and merged["A"].dataType == T.LongType()


def test_lineage_names_each_file(spark, scratch):
    land = os.path.join(scratch, "t")
    for k in range(3):
        _write(land, f"batch_{k}.parquet", pa.table({"o": pa.array([k, k + 3], pa.int64())}))
    rows = scan_landed(spark, land).collect()
    assert all(os.path.basename(r["filename"]) == f"batch_{r['o'] % 3}.parquet" for r in rows)


def test_existing_filename_column_is_rejected(spark, scratch):
    land = os.path.join(scratch, "t")
    _write(land, "a.parquet", pa.table({"filename": ["x"]}))
    with pytest.raises(ValueError, match="filename"):
        scan_landed(spark, land)
    assert scan_landed(spark, land, lineage="source_file").columns == ["filename", "source_file"]


def test_partition_like_path_is_not_a_column(spark, scratch):
    land = os.path.join(scratch, "k=9")
    _write(land, "a.parquet", pa.table({"id": [1]}))
    assert scan_landed(spark, land, lineage=None).columns == ["id"]


def test_opaque_types_unchanged(spark, scratch):
    land = os.path.join(scratch, "t")
    table = pa.table(
        {
            "d": pa.array([decimal.Decimal("12.345")], pa.decimal128(9, 3)),
            "m": pa.array([[("k", 1)]], pa.map_(pa.string(), pa.int64())),
            "s": pa.array([{"a": 1, "b": "x"}]),
            "b": pa.array([b"\x00\x01"], pa.binary()),
            "e": pa.array([[0.5, 1.5]], pa.list_(pa.float32())),
        }
    )
    _write(land, "a.parquet", table)
    df = scan_landed(spark, land, lineage=None)
    types = dict(df.dtypes)
    assert types["d"] == "decimal(9,3)" and types["m"] == "map<string,bigint>"
    assert types["e"] == "array<float>" and types["b"] == "binary"
    row = df.first()
    assert row["d"] == decimal.Decimal("12.345") and row["m"] == {"k": 1} and row["b"] == bytearray(b"\x00\x01")

"""Changed rows, the latest event before a moment, and columns that share values, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from wiplake.operators.changes import changed_rows
from wiplake.operators.preceding import with_latest_before
from wiplake.plans.profile import join_column_discovery, shared_values


def test_changed_rows_names_the_columns_that_differ(spark):
    schema = "a string, id long, b double"
    before = spark.createDataFrame([("x", 1, 1.0), (None, 2, None), ("x", 3, 1.0), ("x", 4, None), (None, 6, None)], schema)
    after = spark.createDataFrame([("x", 1, 1.0), (None, 2, None), ("X", 3, 2.0), ("x", 4, 0.0), (None, 5, None)], schema)
    got = {r[0]: tuple(r[1:]) for r in changed_rows(before, after, "id").collect()}
    assert got == {
        3: ("changed", ["a", "b"], "X", 2.0),
        4: ("changed", ["b"], "x", 0.0),
        5: ("added", None, None, None),
        6: ("removed", None, None, None),
    }


def test_latest_before_looks_back_over_days(spark):
    pick = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    at = lambda: start + dt.timedelta(hours=6 * pick.randrange(60))
    events = [(pick.randrange(4), at()) for _ in range(40)]
    asked = [(i, pick.randrange(5), at()) for i in range(80)]
    got = with_latest_before(
        spark.createDataFrame(asked, "n int, k int, t timestamp_ntz"),
        spark.createDataFrame(events, "k int, t timestamp_ntz"),
        ["k"],
        "t",
        "latest",
    )
    want = {n: max((e for key, e in events if key == k and e <= t), default=None) for n, k, t in asked}
    rows = got.collect()
    assert len(rows) == len(asked) and {r["n"]: r["latest"] for r in rows} == want


def test_shared_values_over_more_columns_than_one_mask_holds(spark):
    wide = spark.range(3).selectExpr(*[f"id + {i} as c{i}" for i in range(70)], "'' as blank")
    got = {tuple(r) for r in shared_values({"wide": wide, "other": spark.sql("select '' as B, cast(null as string) as c")}).collect()}
    want = {
        ("wide", f"c{i}", "wide", f"c{j}", 3, 3 - abs(i - j)) for i in range(70) for j in range(70) if 0 < abs(i - j) < 3
    }
    assert got == want | {("wide", "blank", "other", "b", 1, 1), ("other", "b", "wide", "blank", 1, 1)}

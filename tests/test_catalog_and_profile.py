"""Publishing under catalog names, column profiles and the next row within a key."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from wiplake.operators.following import with_following
from wiplake.plans.profile import column_profile, landed_table_profile
from wiplake.session import configure
from wiplake.sinks.catalog import publish_to_catalog, replaced_versions


def table(spark, rows):
    return spark.createDataFrame(rows, "id bigint, `odd ``name` string, month date")


def test_a_name_switches_only_to_whole_versions(spark, scratch):
    configure(spark)
    day = dt.date(2024, 1, 1)
    first = publish_to_catalog(table(spark, [(1, "a", day), (2, "b", None)]), "switched", scratch, ("month",))
    files = {name: os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(first) for name in names}
    reader = spark.table("switched")
    with pytest.raises(Exception, match="no such value"):
        broken = table(spark, [(3, "c", day)]).withColumn("id", F.raise_error(F.lit("no such value")).cast("bigint"))
        publish_to_catalog(broken, "switched", scratch, ("month",))
    assert {x.id for x in spark.table("switched").collect()} == {1, 2}
    publish_to_catalog(table(spark, [(4, "d", None)]), "switched", scratch, ("month",))
    now = spark.table("switched")
    assert now.collect() == [(4, "d", None)] and now.schema["month"].dataType.simpleString() == "date"
    # A reader that began on the old version still finds its files, none of them touched.
    assert {x.id for x in reader.collect()} == {1, 2}
    assert files == {name: os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(first) for name in names}
    assert replaced_versions(spark, "switched", scratch) == [first]
    publish_to_catalog(table(spark, []), "switched", scratch, ("month",))
    assert spark.table("switched").collect() == [] and spark.table("switched").columns == now.columns


def test_profile_counts_by_hand(spark):
    rows = [("a", 1, None), (" ", 1, None), ("", None, None), (None, 2, None), ("한국어", 3, None), ("a", 1, None)]
    got = {x.column_name: x[2:] for x in column_profile(spark.createDataFrame(rows, "Word string, n int, nothing string"), "t").collect()}
    assert got == {"word": (6, 1, 2, 3, 4), "n": (6, 1, None, None, 3), "nothing": (6, 6, 0, None, 0)}


def test_distinct_estimates_stay_within_five_percent(spark, tables_dir):
    profile = landed_table_profile(spark, tables_dir).collect()
    assert len({x.table_name for x in profile}) == 12
    for name in ("wip_move_transactions", "wip_job_entities", "sdm_standard_resource"):
        df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
        exact = df.agg(*[F.countDistinct(c).alias(c) for c in df.columns]).first().asDict()
        for x in profile:
            if x.table_name == name:
                assert abs(x.distinct_count - exact[x.column_name]) <= max(1, 0.05 * exact[x.column_name])


def test_following_rows_cross_days_and_break_ties(spark):
    r = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    rows = [(r.randrange(3), i, start + dt.timedelta(hours=r.randrange(24 * 9))) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, i int, t timestamp_ntz")
    ordered = sorted(rows, key=lambda x: (x[0], x[2], x[1]))
    want = {a[1]: b[1] if a[0] == b[0] else None for a, b in zip(ordered, [*ordered[1:], (None, None, None)], strict=True)}
    assert {x.i: x.following and x.following.i for x in with_following(df, "k", "t", "i").collect()} == want

"""Safe conversion of date text and the year/month keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wiplake.functions.dates import month_key, parse_date, parse_timestamp, year_key
from wiplake.session import configure

CASES = [
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("2024-03-05 06:07:08", dt.datetime(2024, 3, 5, 6, 7, 8)),
    ("2024-03-05T06:07:08.123456", dt.datetime(2024, 3, 5, 6, 7, 8, 123456)),
    ("9999-12-31", dt.datetime(9999, 12, 31)),
    ("20240305", None),
    ("0000-00-00", None),
    ("", None),
    ("junk", None),
    ("N/A", None),
    ("TBD", None),
    ("31/12/2023", None),
    ("2024/03/05", None),
    ("2024", None),
    ("2024-03", None),
    ("2024-3-5", None),
    ("2024-03-31 23:30:00-05:00", None),
    ("2024-03-05T06:07:08.1234567", None),
    (" 2024-03-05", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parse_timestamp(spark, text, expected):
    configure(spark)
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_timestamp("t").alias("v")).first()["v"]
    assert got == expected


def test_parse_date_drops_time_and_keys_are_dates(spark):
    configure(spark)
    df = spark.createDataFrame([("2024-02-10 23:59:59",), ("bad",)], "t string")
    out = df.select(
        parse_date("t").alias("d"), year_key(parse_date("t")).alias("y"), month_key(parse_timestamp("t")).alias("m")
    ).collect()
    assert out[0]["d"] == dt.date(2024, 2, 10)
    assert out[0]["y"] == dt.date(2024, 1, 1)
    assert out[0]["m"] == dt.date(2024, 2, 1)
    assert out[1]["d"] is None and out[1]["y"] is None and out[1]["m"] is None
    assert dict(df.select(month_key(parse_timestamp("t")).alias("m")).dtypes)["m"] == "date"


def test_typed_sources(spark):
    from pyspark.sql import types as T

    configure(spark)
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 5)], "d date, n int")
    out = df.select(
        parse_timestamp(F.col("d"), T.DateType()).alias("a"), parse_timestamp(F.col("n"), T.IntegerType()).alias("b")
    ).first()
    assert out["a"] == dt.datetime(2024, 1, 2)
    assert out["b"] is None

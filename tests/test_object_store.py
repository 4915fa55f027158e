"""Connector settings of object stores; no store is contacted, and the keys are made up for the test."""

from __future__ import annotations

import pytest

from wiplake.sources.object_store import ObjectStore, bucket_uri


def test_settings_name_endpoint_and_keys():
    store = ObjectStore("store.example:9000", "made-up-key", "made-up-secret", use_ssl=False, region="eu")
    got = store.hadoop_settings()
    assert got["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
    assert got["spark.hadoop.fs.s3a.access.key"] == "made-up-key"
    assert got["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert got["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert got["spark.hadoop.fs.s3a.endpoint.region"] == "eu"
    assert "made-up" not in repr(store)


def test_settings_reach_the_session(spark):
    ObjectStore("https://store.example", "made-up-key", "made-up-secret").apply(spark)
    conf = spark._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.endpoint") == "https://store.example"
    assert conf.get("fs.s3a.secret.key") == "made-up-secret"


def test_empty_settings_and_bad_buckets_fail():
    with pytest.raises(ValueError):
        ObjectStore("", "a", "b")
    with pytest.raises(ValueError):
        bucket_uri("a/b")
    assert bucket_uri("landing", "/moves/") == "s3a://landing/moves"

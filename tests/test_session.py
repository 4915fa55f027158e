"""Sizes of tasks and files that a session is set to."""

from __future__ import annotations

from wiplake.session import TASK_SIZE, configure, large_files


def test_tasks_are_small_and_files_keep_the_session_size(spark):
    before = spark.conf.get(TASK_SIZE, None)
    try:
        for given, computed, written in (("64MB", "8388608", "64MB"), ("1m", "1m", "1m")):
            spark.conf.set(TASK_SIZE, given)
            configure(spark)
            assert spark.conf.get(TASK_SIZE) == computed
            with large_files(spark):
                assert spark.conf.get(TASK_SIZE) == written
            assert spark.conf.get(TASK_SIZE) == computed
    finally:
        spark.conf.unset(TASK_SIZE)
        if before is not None:
            spark.conf.set(TASK_SIZE, before)


def test_columns_of_ids_are_shared_out_among_tasks(spark):
    configure(spark)
    # Ids in sequence shrink so far that one task would take all of these rows at 64 MB.
    counted = spark.range(6_000_000).repartition("id").groupBy("id").count()
    assert counted.rdd.getNumPartitions() > 1

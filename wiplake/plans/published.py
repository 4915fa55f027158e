"""Table jobs whose outputs readers find under catalog names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.plans.jobs import prepare
from wiplake.plans.tables import TableSpec
from wiplake.session import configure
from wiplake.sinks.catalog import publish_to_catalog


def publish_job(spark: SparkSession, spec: TableSpec, source: str, name: str, root: str) -> str:
    """Run a table job over the files landed at ``source`` and publish its whole output as ``name``.

    Returns the folder of the new version under ``root``. If the job fails, ``name`` keeps the old one.
    """
    configure(spark)
    return publish_to_catalog(prepare(spark, spec, source), name, root, spec.partition_keys)


def published_months(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Rows and distinct jobs per month of published tables; ``tables`` maps shown names to catalog names."""
    counts = [
        spark.table(name).groupBy(F.lit(shown).alias("table_name"), "month").agg(
            F.count("*").alias("row_count"), F.countDistinct("job_id").alias("jobs")
        )
        for shown, name in tables.items()
    ]
    return reduce(DataFrame.union, counts)

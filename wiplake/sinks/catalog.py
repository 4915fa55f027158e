"""Publish tables under catalog names, with no file renamed, copied or deleted.

Every version of a table is written once, to a folder of its own. The published name is a view over one
such folder, and only when a new version is complete is the view pointed to it. That is one change in the
catalog, so a reader finds the whole old table or the whole new one, and a reader that has begun on the old
one can finish. A refresh that fails leaves the name as it was. This suits object stores, where renaming a
folder copies it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from wiplake.session import large_files, run_id
from wiplake.sinks.writers import RUN_ID, output_options
from wiplake.sources import files


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _table(name: str) -> str:
    return ".".join(_quoted(part) for part in name.split("."))


def publish_to_catalog(df: DataFrame, name: str, root: str, keys: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version under ``root`` and point the catalog name ``name`` to it.

    ``name`` may lead with a catalog's database; it must be free or a name published before. Columns keep
    the types of ``df``, also those of partition ``keys`` that are NULL throughout. An empty ``df`` gives an
    empty table. Returns the folder of the new version.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}-{run_id()}"
    writer = df.hint("rebalance", *keys).write.options(**output_options())
    with large_files(spark):
        (writer.partitionBy(*keys) if keys else writer).parquet(path)
    if not any(not entry.startswith("_") for entry in files.list_names(spark, path)):
        # Without rows no partition was written, and nothing would tell the columns.
        df.limit(0).write.options(**output_options()).mode("append").parquet(path)
    columns = ", ".join(f"CAST({_quoted(f.name)} AS {f.dataType.simpleString()}) AS {_quoted(f.name)}" for f in df.schema)
    spark.sql(f"CREATE OR REPLACE VIEW {_table(name)} AS SELECT {columns} FROM parquet.{_quoted(path)}")
    return path


def replaced_versions(spark: SparkSession, name: str, root: str) -> list[str]:
    """Folders under ``root`` with versions of ``name`` that the catalog no longer points to.

    Nothing here deletes them; their owner can, once no reader is on them any more.
    """
    root = root.rstrip("/")
    versions = sorted(entry for entry in files.list_names(spark, root) if re.fullmatch(re.escape(name) + RUN_ID, entry))
    text = spark.sql(f"SHOW CREATE TABLE {_table(name)}").first()[0]
    return [f"{root}/{entry}" for entry in versions if entry not in text]

"""Scan a landed table: every Parquet file of one folder, aligned by column name.

A landed table is the unordered bag of rows of all ``*.parquet`` files directly
inside one folder. Duplicate rows are kept, ``key=value`` path segments never
become columns, files whose schemas drifted are aligned by column name (case
ignored, absent columns NULL, differing types widened), and each row can carry
the URI of the file it came from. Timestamps in nanoseconds lose their digits
beyond the microsecond, which Spark does not hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiplake.session import configure
from wiplake.sources import files, footers
from wiplake.sources.schemas import SchemaConflict, merge_schemas

LINEAGE_COLUMN = "filename"


def landed_path(spark: SparkSession, root: str, name: str) -> str:
    """Where table ``name`` has landed under ``root``.

    Accepts ``<root>/<name>.parquet`` (one file or a folder of files) and the
    landing folders ``<root>/<NAME>/`` or ``<root>/<name>/``.
    """
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name.upper()}", f"{root}/{name}"):
        if files.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"no landed files for table {name!r} under {root}")


def landing_glob(spark: SparkSession, path: str) -> str:
    """The glob of a landed table: ``*.parquet`` directly inside a folder, or the path itself."""
    if files.is_dir(spark, path):
        return path.rstrip("/") + "/*.parquet"
    return path


def scan_landed(
    spark: SparkSession,
    path: str,
    lineage: str | None = LINEAGE_COLUMN,
) -> DataFrame:
    """Read every landed file of one table as one DataFrame.

    ``lineage`` names the column that records each row's source file URI (None
    leaves it out). Fails with ``FileNotFoundError`` when no file matches, before
    any output is touched.
    """
    pattern = landing_glob(spark, path)
    matched = files.glob_files(spark, pattern)
    if not matched:
        raise FileNotFoundError(f"no landed Parquet files match {pattern}")
    try:
        schema = _merged_schema(spark, pattern)
        _check_unique_names(schema)
    except Exception as err:
        if not _is_merge_failure(err):
            raise
        return _scan_drifted(spark, matched, lineage)
    return _with_lineage(spark.read.schema(schema).parquet(pattern), lineage)


def _merged_schema(spark: SparkSession, pattern: str) -> T.StructType:
    """The schema of all files, read in a session of its own that refuses nanosecond timestamps."""
    strict = spark.newSession()
    strict.conf.set("spark.sql.legacy.parquet.nanosAsLong", "false")
    return strict.read.option("mergeSchema", "true").parquet(pattern).schema


def scan_table(
    spark: SparkSession, root: str, name: str, lineage: str | None = None
) -> DataFrame:
    """Scan table ``name`` landed under ``root`` (see :func:`landed_path`)."""
    return scan_landed(spark, landed_path(spark, root, name), lineage=lineage)


def _with_lineage(df: DataFrame, lineage: str | None) -> DataFrame:
    if lineage is None:
        return df
    if lineage.lower() in (c.lower() for c in df.columns):
        raise ValueError(
            f"the landed table already has a column {lineage!r}; name the lineage column differently"
        )
    return df.select("*", F.col("_metadata.file_path").alias(lineage))


def _check_unique_names(schema: T.StructType) -> None:
    seen = set()
    for f in schema.fields:
        key = f.name.lower()
        if key in seen:
            raise SchemaConflict(f"column {f.name!r} appears twice with different cases")
        seen.add(key)


def _is_merge_failure(err: Exception) -> bool:
    if isinstance(err, SchemaConflict):
        return True
    text = str(err)
    return any(
        marker in text
        for marker in (
            "CANNOT_MERGE",
            "Failed to merge",
            "AMBIGUOUS",
            "PARQUET_COLUMN_DATA_TYPE_MISMATCH",
            "PARQUET_TYPE_ILLEGAL",
            "CANNOT_MERGE_INCOMPATIBLE_DATA_TYPE",
        )
    )


def _scan_drifted(spark: SparkSession, matched: list[str], lineage: str | None) -> DataFrame:
    """One scan per distinct file schema, cast to the widened schema, then unioned.

    File footers are read by executors; the driver only sees the few distinct
    schemas and the file list it needs to plan the scans.
    """
    configure(spark)
    group_frames = []
    for paths, nanoseconds in _files_by_schema(spark, matched):
        group = _with_lineage(spark.read.parquet(*paths), lineage)
        group_frames.append(group.withColumns({c: _from_nanoseconds(c) for c in nanoseconds}))
    tables = [g.drop(lineage) if lineage else g for g in group_frames]
    merged = merge_schemas([t.schema for t in tables])
    aligned = []
    for g in group_frames:
        by_name = {f.name.lower(): f.name for f in g.schema.fields}
        cols = []
        for field in merged.fields:
            src = by_name.get(field.name.lower())
            if src is None:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.col(_quoted(src)).cast(field.dataType).alias(field.name))
        if lineage is not None:
            cols.append(F.col(lineage))
        aligned.append(g.select(*cols))
    return reduce(DataFrame.unionByName, aligned)


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _from_nanoseconds(column: str) -> Column:
    """Nanoseconds since 1970 as a zone-less timestamp, rounded down to the microsecond."""
    column = _quoted(column)
    micros = f"{column} div 1000 - if({column} % 1000 < 0, 1, 0)"
    return F.expr(f"timestampadd(MICROSECOND, {micros}, timestamp_ntz'1970-01-01 00:00:00')")


def _files_by_schema(spark: SparkSession, matched: list[str]) -> list[tuple[list[str], list[str]]]:
    """Files of each footer schema and their nanosecond columns, ordered by the first file."""
    paths = spark.createDataFrame([(p,) for p in matched], "path string")
    n = max(1, min(len(matched) // 64 + 1, spark.sparkContext.defaultParallelism * 4))
    store = footers.store_settings(spark)
    rows = paths.repartition(n).mapInPandas(
        lambda batches: footers.schema_rows(batches, store), "path string, schema string, nanoseconds array<string>"
    )
    groups: dict[str, tuple[list[str], list[str]]] = {}
    # One row per file of a list that the driver holds already.
    for row in sorted(rows.collect(), key=lambda r: r.path):
        groups.setdefault(row.schema, ([], row.nanoseconds))[0].append(row.path)
    return list(groups.values())

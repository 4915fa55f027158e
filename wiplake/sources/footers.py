"""Parquet footer reading inside Spark tasks.

These functions run on executors under ``mapInPandas``. They import only
pandas and pyarrow and are shipped to the executors by value, so the tasks
need no copy of this package.
"""

from __future__ import annotations

import sys
from urllib.parse import unquote, urlparse

from pyspark import cloudpickle

FOOTER_SCHEMA = (
    "file_name string, partition string, rows bigint, row_groups int, "
    "max_row_group_rows bigint, codecs string, bytes bigint"
)


S3A_SETTINGS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.endpoint.region": "region",
}


def store_settings(spark) -> dict[str, str]:
    """The session's object-store settings as arguments of pyarrow's S3 file system."""
    conf = spark._jsc.hadoopConfiguration()
    return {name: conf.get(key) for key, name in S3A_SETTINGS.items() if conf.get(key)}


def arrow_filesystem(uri: str, store: dict[str, str] | None = None):
    """A pyarrow file system and path for a file URI.

    Local ``file:`` and ``hdfs:`` URIs work everywhere; ``s3a://`` URIs use ``store``, and what it lacks
    comes from the executor's ``AWS_*`` variables.
    """
    from pyarrow import fs as pafs

    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parsed.path)
    if parsed.scheme in ("s3a", "s3"):
        return pafs.S3FileSystem(**(store or {})), f"{parsed.netloc}{unquote(parsed.path)}"
    if parsed.scheme == "hdfs":
        return pafs.HadoopFileSystem(parsed.hostname or "default", parsed.port or 0), unquote(parsed.path)
    raise ValueError(f"cannot read footers of {parsed.scheme}:// files in tasks")


def schema_rows(batches, store: dict[str, str] | None = None):
    """Path, schema text and names of the nanosecond columns for each file path of the input batches."""
    import pandas as pd
    import pyarrow.parquet as pq

    for batch in batches:
        schemas, nanoseconds = [], []
        for uri in batch["path"]:
            fs, local = arrow_filesystem(uri, store)
            with fs.open_input_file(local) as handle:
                schema = pq.read_schema(handle)
            schemas.append(";".join(f"{f.name}:{f.type}" for f in schema))
            nanoseconds.append([f.name for f in schema if str(f.type).startswith("timestamp[ns")])
        yield pd.DataFrame({"path": batch["path"], "schema": schemas, "nanoseconds": nanoseconds})


def footer_rows(batches, store: dict[str, str] | None = None):
    """Rows, row groups, codecs and size of each file path of the input batches."""
    import pandas as pd
    import pyarrow.parquet as pq

    names = [c.split()[0] for c in FOOTER_SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for uri in batch["path"]:
            fs, local = arrow_filesystem(uri, store)
            with fs.open_input_file(local) as handle:
                meta = pq.ParquetFile(handle).metadata
                size = handle.size()
            groups = [meta.row_group(i) for i in range(meta.num_row_groups)]
            codecs = sorted({g.column(j).compression for g in groups for j in range(g.num_columns)})
            parts = [seg for seg in local.split("/") if "=" in seg]
            rows.append(
                {
                    "file_name": local.rsplit("/", 1)[-1],
                    "partition": "/".join(parts),
                    "rows": meta.num_rows,
                    "row_groups": meta.num_row_groups,
                    "max_row_group_rows": max((g.num_rows for g in groups), default=0),
                    "codecs": ",".join(codecs),
                    "bytes": size,
                }
            )
        yield pd.DataFrame(rows, columns=names)


cloudpickle.register_pickle_by_value(sys.modules[__name__])

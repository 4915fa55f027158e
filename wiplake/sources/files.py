"""Small file-system helpers over Hadoop's FileSystem API.

Paths are URIs, so local folders, HDFS and S3-compatible stores go through the
same code. These helpers list, test, create and move; they never delete.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Data files matching a glob, leaving out hidden names (``_x``, ``.x``)."""
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    out = []
    for st in statuses:
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text``; fails if the file already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, source: str, dest: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, p = _fs(spark, source)
    if exists(spark, dest) or not fs.rename(p, _fs(spark, dest)[1]):
        raise OSError(f"could not move {source} to {dest}")


def data_files(spark: SparkSession, path: str) -> list[str]:
    """All Parquet files below a folder, leaving out hidden files and folders."""
    fs, p = _fs(spark, path)
    found, pages = [], fs.listFiles(p, True)
    base = str(fs.makeQualified(p).toString()).rstrip("/") + "/"
    while pages.hasNext():
        name = pages.next().getPath().toString()
        inner = name.removeprefix(base).split("/")
        if name.endswith(".parquet") and not any(part.startswith((".", "_")) for part in inner):
            found.append(name)
    return sorted(found)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path (``/x`` becomes ``file:/x`` locally)."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())

"""Web pages as WARC archives with an index, and reads of selected records by byte range.

Writing gives an index row for each record: archive, offset, length, URL and payload digest. Readers
start from the index: they sort the records they want by place, read neighbours in one go and leave
the rest of the archives untouched. Records are compressed one by one, as web archives are, so each
can be read alone. A page whose payload another page has already is written as a short revisit.

Executors write and read the archives themselves, through the file system that the folder's URI
names. An archive's name is unique to the attempt that wrote it, and the index lists only archives of
attempts that succeeded, so lost executors and repeated tasks leave nothing wrong behind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.llm.links import stored
from wiplake.llm.text import short_batches
from wiplake.session import configure, work_path

ARCHIVE_BYTES = 1 << 30
# Two records are read in one go if at most this much lies between them, up to the longest read.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
BLOCK_BYTES = 1 << 26
REVISIT_FROM_BYTES = 0
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = (
    "page_id long, url string, archive string, offset long, length long, payload_digest string, record_type string"
)
RECORD = "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(row: dict, digest: str, date: str) -> bytes:
    payload = (row["html"] or "").encode()
    revisit = row["response_id"] is not None
    uri = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", row["url"] or _record_uri(row["page_id"])[1:-1])
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_uri(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        # A revisit has no payload of its own to measure.
        "X-Payload-Length": len(payload),
    }
    if revisit:
        head |= {"WARC-Refers-To": _record_uri(row["response_id"]), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, revisit_from: int = REVISIT_FROM_BYTES) -> DataFrame:
    """Write a record for each row ``page_id, url, html`` below ``folder`` and return their index.

    Null html is an empty payload. Of pages with equal payloads of at least ``revisit_from`` bytes,
    the one with the largest id is a response and the others revisit it; rows that repeat this id are
    responses as well. A null url is replaced by the page's id. Other columns are ignored; no rows
    give an empty index and no archive.
    """
    configure(pages.sparkSession)
    short_batches(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or at >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        store.create_dir(base)
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{base}/{name}", compression=None)
                    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                    record = _record(row, digest, date)
                    out.write(record)
                    kind = "response" if row["response_id"] is None else "revisit"
                    index.append((row["page_id"], row["url"], name, at, len(record), digest, kind))
                    at += len(record)
                columns = list(zip(*index, strict=True)) or [[]] * 7
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, _INDEX_TYPES, strict=True)], names=_INDEX_NAMES
                )
        finally:
            if out:
                out.close()

    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"))
    last = (
        pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= revisit_from)
        .groupBy(F.col("sha1").alias("same"))
        .agg(F.max("page_id").alias("last_id"))
    )
    rows = pages.join(last, F.col("sha1") == F.col("same"), "left").select(
        "page_id", "url", "html", "sha1", F.when(~F.col("page_id").eqNullSafe(F.col("last_id")), F.col("last_id")).alias("response_id")
    )
    return stored(rows.mapInArrow(write, INDEX), "archive-index")


_INDEX_NAMES = [part.split()[0] for part in INDEX.split(", ")]
_INDEX_TYPES = [pa.int64() if part.endswith("long") else pa.string() for part in INDEX.split(", ")]


def _runs(rows: list[dict]) -> Iterator[list[dict]]:
    """Index rows sorted by place, in runs that one read covers."""
    run: list[dict] = []
    for row in rows:
        if run and (
            row["archive"] != run[-1]["archive"]
            or row["offset"] > run[-1]["offset"] + run[-1]["length"] + GAP_BYTES
            or row["offset"] + row["length"] > run[0]["offset"] + READ_BYTES
        ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def parsed(record: bytes) -> dict:
    """The fields of one compressed record."""
    head, _, rest = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(n) if name in fields and (n := fields[name][len("<urn:page:") : -1]) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "payload": None if revisit else payload,
        "payload_bytes": int(fields["X-Payload-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
    }


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of the given index rows; a revisit has no payload of its own.

    Every payload is checked against its digest. ``payloads=False`` leaves the payload column null.
    """
    schema = pa.schema(
        [
            (name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind])
            for name, kind in (part.split() for part in RECORD.split(", "))
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for run in _runs(batch.to_pylist()):
                start = run[0]["offset"]
                with store.open_input_file(f"{base}/{run[0]['archive']}") as file:
                    data = file.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                found = [parsed(data[r["offset"] - start :][: r["length"]]) for r in run]
                if not payloads:
                    found = [row | {"payload": None} for row in found]
                yield pa.RecordBatch.from_pylist(found, schema)

    short_batches(index.sparkSession)
    # The index is small, so the number of tasks must come from what it points to.
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // BLOCK_BYTES)
    block = F.floor(F.col("offset") / BLOCK_BYTES)
    return (
        index.select("archive", "offset", "length")
        .repartition(tasks, "archive", block)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read, RECORD)
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared work folder and read every record back."""
    folder = work_path(spark, "archives")
    index = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_records(index, folder, payloads=False).drop("payload")

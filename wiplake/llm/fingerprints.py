"""MinHash fingerprints of documents, how alike two of them are, and the groups of near copies.

A fingerprint keeps, for each of 128 random permutations, 16 bits of the lowest value among the
text's five-word shingles. The share of equal positions in two fingerprints estimates the Jaccard
similarity of the two shingle sets, with a standard error of at most 0.045.

Documents whose fingerprints agree in any band of four positions and in 60 % of all positions are
compared by their shingle sets. Those with a Jaccard similarity of 0.8 miss the first test once in 20
million pairs and the second once in 13 million.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.llm.links import grouped, stored
from wiplake.llm.text import lowest_hashes, mixed, short_batches, text_shingles
from wiplake.session import configure

PERMUTATIONS = 128
BAND_BYTES = 8  # four positions
PLAUSIBLE = 0.6  # share of equal positions from which texts are compared
SEED = 20_011
COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of 16-bit values per text; texts without words share one signature."""
    lowest = lowest_hashes(*text_shingles(texts), PERMUTATIONS, SEED)
    return mixed(lowest.astype(np.uint64)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal positions of the signatures in two equally long lists."""
    return (a == b).mean(axis=1)


def encoded(rows: np.ndarray) -> list[str]:
    """Signatures as base64 text."""
    return [base64.b64encode(row.tobytes()).decode("ascii") for row in rows]


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_following(docs: DataFrame) -> DataFrame:
    """Deal the documents into runs of descending ids, each ending with the next run's first row.

    Ids are cut at quantiles, which are ids that occur, so the first document of every run is known
    beforehand and can be sent to the run before it as well. The last run ends with the document of
    the highest id. Texts move in one shuffle, and no task holds more than its own runs.
    """
    spark = docs.sparkSession
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        (-F.coalesce("doc_id", F.lit(-(2**62))).cast("double")).alias("place"),
    )
    cuts = sorted(set(docs.approxQuantile("place", [i / runs for i in range(runs)], 0.1 / runs)))
    first = docs.agg(F.min("place")).first()[0]
    if first is None:
        return docs.select(F.lit(0).alias("run"), F.lit(False).alias("after"), "place", "doc_id", "text")
    cuts = sorted({first, *cuts})
    run = F.col("run").cast("int")
    before = F.when(run > 0, run - 1).otherwise(len(cuts) - 1)
    is_first = F.col("place").isin(cuts)
    return (
        Bucketizer(splits=[*cuts, float("inf")], inputCol="place", outputCol="run")
        .transform(docs)
        .withColumn(
            "copy",
            F.explode(
                F.when(
                    is_first,
                    F.array(
                        F.struct(run.alias("run"), F.lit(False).alias("after")),
                        F.struct(before.alias("run"), F.lit(True).alias("after")),
                    ),
                ).otherwise(F.array(F.struct(run.alias("run"), F.lit(False).alias("after"))))
            ),
        )
        .select("copy.run", "copy.after", "place", "doc_id", "text")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "run")
        .sortWithinPartitions("run", "after", "place", F.desc("doc_id"), "text")
    )


def _fingerprint_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.RecordBatch | None = None  # the last row so far, whose following row comes later
    for batch in batches:
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
        batch = rows.to_batches()[0]
        held = batch.slice(len(batch) - 1)
        run, after = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        done = np.flatnonzero(~after[:-1] & (run[:-1] == run[1:]))
        if not len(done):
            continue
        texts = batch.column("text")
        own = signatures(texts)
        plain = texts.to_pylist()
        edited = [edited_text(plain[i], plain[i + 1]) for i in done]
        changed = signatures(pa.array(edited, pa.large_string()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(done)),
                pa.array([len(plain[i]) for i in done], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                pa.array(encoded(own[done])),
                pa.array(encoded(changed)),
                pa.array(likeness(own[done], changed)),
                pa.array(likeness(own[done], own[done + 1])),
                pa.array([hashlib.md5(plain[i].encode()).digest() for i in done], pa.binary()),
            ],
            names=[*COLUMNS, "same"],
        )


def _bands(fingerprint: Column) -> Column:
    """One 64-bit key for each band of an encoded fingerprint."""
    values = F.unbase64(fingerprint)
    return F.array(
        *[
            F.xxhash64(F.lit(k), F.substring(values, k * BAND_BYTES + 1, BAND_BYTES))
            for k in range(2 * PERMUTATIONS // BAND_BYTES)
        ]
    )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (
            np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, PERMUTATIONS)
            for k in ("values_a", "values_b")
        )
        yield batch.select(["a", "b"]).filter(pa.array(likeness(a, b) >= PLAUSIBLE))


def plausible_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose fingerprints are alike, given one row ``id, fingerprint`` for each id."""
    values = F.unbase64("fingerprint")
    a, b = (nodes.select(F.col("id").alias(x), values.alias(f"values_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(_alike, "a long, b long")


def _groups(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``same_text, component_id`` of every text that has words, by its digest.

    Equal texts are one node, named after the row with the smallest id that holds them, so copies
    cost no comparisons and different texts of one id stay apart.
    """
    without_words = encoded(signatures(pa.array([""])))[0]
    nodes = stored(
        rows.where(F.col("doc_id").isNotNull() & (F.col("fingerprint") != without_words))
        .groupBy(F.col("same").alias("same_text"))
        .agg(F.min("doc_id").alias("first_id"), F.first("fingerprint").alias("fingerprint"))
        .withColumn("id", F.xxhash64("first_id", "same_text")),
        "distinct-texts",
    )
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    found = grouped(
        nodes.select("id", F.explode(_bands(F.col("fingerprint"))).alias("key")),
        docs.select(F.xxhash64("doc_id", digest).alias("id"), "text"),
        lambda pairs: plausible_pairs(pairs, nodes),
        1,
    )
    of = nodes.join(found, F.col("id") == F.col("node"), "left").select(
        "same_text", "first_id", F.coalesce("component", "id").alias("component")
    )
    lowest = of.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return of.join(lowest, "component").select("same_text", "component_id")


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a half-replaced version of it, compare them, and group near copies.

    The replaced half comes from the next document by descending id; after the last comes the
    first. Null texts count as empty. Texts without words share one fingerprint and are like each
    other only. Rows that repeat an id follow each other in the order of their texts. Other columns
    are ignored; no rows give no rows.

    Two texts link when the Jaccard similarity of their shingle sets is 0.8 or more; ``component_id``
    is the smallest ``doc_id`` reachable over links, the document's own included. Texts without words
    link with nothing, and neither do rows without an id.
    """
    configure(docs.sparkSession)
    # Hashing takes many times the memory of the texts.
    short_batches(docs.sparkSession, megabytes=8)
    rows = stored(
        with_following(docs).mapInArrow(
            _fingerprint_runs,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, same binary",
        ),
        "fingerprints",
    )
    linked = F.col("doc_id").isNotNull() & (F.col("same") == F.col("same_text"))
    return rows.join(_groups(rows, docs), linked, "left").select(
        *COLUMNS, F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, their stability under replacing half of the text, and near-copy groups."""
    return fingerprint_stability(spark.read.parquet(f"{tables_dir}/documents.parquet"))

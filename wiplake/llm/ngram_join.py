"""Similarity join of documents on five-word shingles by prefix filters under several token orders.

Sort the shingles of two documents by any one order that holds for all documents: similar documents
then tend to start alike. One order alone lets many unlike pairs through, so candidates must agree
on the first shingle under three orders at once. Forty such triples of orders are tried, and pairs
must agree in at least six of them before their texts are compared exactly. One more order, rarest
shingle first, finds the links between the groups that this leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.llm.links import grouped, stored
from wiplake.llm.text import lowest_hashes, mixed, short_batches, text_shingles
from wiplake.session import configure

ORDERS_AT_ONCE = 3
TRIES = 40
# Two documents of similarity 0.8 agree in 20 of 40 tries on average, and in under six of them once
# in three million pairs.
MIN_AGREEING = 6
SEED = 60_013


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, offsets = text_shingles(batch.column("text"))
        first = lowest_hashes(shingles, offsets, TRIES * ORDERS_AT_ONCE, SEED).astype(np.uint64)
        keys = np.arange(1, TRIES + 1, dtype=np.uint64) * np.ones((len(first), 1), np.uint64)
        for k in range(ORDERS_AT_ONCE):
            keys = mixed(keys ^ first[:, k::ORDERS_AT_ONCE])
        n = np.zeros(len(batch), np.int64)
        sums = np.zeros((len(batch), 2), np.uint64)
        for i, (s, e) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            own = np.unique(shingles[s:e])
            n[i] = len(own)
            sums[i] = own.sum(dtype=np.uint64), mixed(own).sum(dtype=np.uint64)
        keys = keys.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(n),
                pa.array([row.tobytes() for row in sums], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * TRIES, pa.array(keys.ravel())),
            ],
            names=["doc_id", "n_shingles", "same", "keys"],
        )


def similar_documents(docs: DataFrame) -> DataFrame:
    """Number of distinct shingles and group of every document.

    Two documents link when the Jaccard similarity of their shingle sets is 0.8 or more;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included.
    Words compare with A-Z in lower case. A text of fewer than five words is one shingle. Null texts
    and texts without words link with nothing, and neither do rows without an id. Repeated rows stay.
    Documents with equal sets are one node of the join, so copies cost no comparisons. Columns other
    than ``doc_id`` and ``text`` are ignored; no rows give no rows.
    """
    configure(docs.sparkSession)
    short_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    prefixes = stored(
        docs.mapInArrow(_prefixes, "doc_id long, n_shingles long, same binary, keys array<long>"), "prefixes"
    )
    filled = prefixes.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("same").agg(F.min("doc_id").alias("id"))
    nodes = stored(
        filled.join(classes.withColumnRenamed("same", "same_set"), F.expr("same = same_set and doc_id = id"))
        .select("id", "keys")
        .dropDuplicates(["id"]),
        "nodes",
    )
    a, b = (nodes.select(F.col("id").alias(x), F.col("keys").alias(f"keys_{x}")) for x in "ab")

    def agreeing(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("keys_a", "keys_b"))
        return pairs.join(a, "a").join(b, "b").where(common >= MIN_AGREEING).select("a", "b")

    texts = docs.withColumnRenamed("doc_id", "id")
    groups = grouped(nodes.select("id", F.explode("keys").alias("key")), texts, agreeing, MIN_AGREEING)
    return (
        prefixes.select("doc_id", "n_shingles", "same")
        .join(classes, F.expr("n_shingles > 0") & (prefixes["same"] == classes["same"]), "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle counts and near-copy groups of all documents."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies of a document with a smaller id.

    Rows without an id stay, and rows that repeat an id stay or go together.
    """
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)

"""Groups of near-copy documents from shared keys: candidate pairs, exact checks and components.

A key is any 64-bit value that similar documents are likely to share. A key's members are first
compared with its best-connected member, which stands near the centre of its group, and not with each
other, so work stays linear however many documents hold a key. Documents whose keys still occur in
several groups are then joined on their rarest shingles, which finds every link that is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiplake.llm.text import text_shingles
from wiplake.session import work_path

MIN_PERCENT = 80
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that lost executors cost little.

    Nothing reads the shuffle files behind it again, so Spark removes them once the table is written.
    """
    return _written(df, work_path(df.sparkSession, name))


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, but the table is deleted at the end of the block."""
    spark = df.sparkSession
    path = work_path(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of the undirected edges ``(a, b)``.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller
    ones, are linked to the smallest node next to it. Components become stars around their smallest
    node in about log(n) rounds. A node's neighbours are reduced to their minimum before they are
    shuffled and are joined, never gathered, so a node may have any number of them.

    Returns ``node, component`` for every node that occurs in an edge.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = (
            joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
            .distinct()
        )
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) % 1000003"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def shared_postings(keys: DataFrame) -> DataFrame:
    """Rows ``key, id`` of keys that several documents hold, with the document's ``weight``.

    The weight sums how many documents hold each of its shared keys. The centre of a group of near
    copies has the highest weight in it, since every copy keeps most of the centre's keys.
    """
    held = keys.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = stored(keys.join(held, "key"), "shared-keys")
    weights = shared.groupBy("id").agg(F.sum("holders").alias("weight"))
    return shared.select("key", "id").join(weights, "id")


def with_hubs(postings: DataFrame) -> DataFrame:
    """Rows ``key, id, hub``: every member of a key but the heaviest one, which is the ``hub``."""
    heaviest = postings.groupBy("key").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("hub"))
    return (
        postings.select("key", "id")
        .join(heaviest.select("key", (-F.col("hub.id")).alias("hub")), "key")
        .where("id <> hub")
    )


def hub_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` of the members of a key with its hub."""
    return members.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, offsets = text_shingles(batch.column("text"))
        sets = [np.unique(shingles[s:e]).view(np.int64) for s, e in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in ("id", "component", "version")), pa.array(sets, pa.list_(pa.int64()))],
            names=["id", "component", "version", "shingles"],
        )


def open_texts(members: DataFrame, found: DataFrame, texts: DataFrame, common: int) -> DataFrame:
    """``id, component, text`` of documents that may have links to other components that are not found yet.

    Two documents were compared if either is the hub of any key that both hold. Others hold all their
    common keys, ``common`` or more, as plain members, so only keys with plain members in several
    components count, and a key that only two documents hold never does.
    """
    of = found.select(F.col("node").alias("id"), "component")
    held = members.join(of, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    several = held.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    still_open = stored(
        held.join(several.where("low < high"), "key")
        .groupBy("id", "component")
        .agg(F.count("*").alias("keys"))
        .where(F.col("keys") >= common)
        .select("id", "component"),
        "open-ids",
    )
    return texts.join(still_open, "id").select("id", "component", "text")


def rare_prefix_pairs(texts: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of different components that can be similar by their rarest shingles.

    Put the n shingles of each set in one order, rarest first. Sets that share 80 % of their union
    share one of the first n - 0.8 n + 1, whatever the order. Passages that many documents quote come
    last in it, so they make no pairs. Shingles of one document only take up places and are not sorted.
    Rows that repeat an id and its text count once; other texts of the same id have sets of their own.
    """
    versions = texts.distinct().select("id", "component", F.xxhash64("text").alias("version"), "text")
    sets = stored(
        versions.mapInArrow(_shingle_sets, "id long, component long, version long, shingles array<long>"), "shingle-sets"
    )
    tokens = sets.select("id", "version", F.explode("shingles").alias("shingle"))
    holders = tokens.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = tokens.join(holders, "shingle").groupBy("id", "version").agg(
        F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared")
    )
    places = F.expr(f"size(shared) + 1 - cast(ceil({MIN_PERCENT} * n / 100) as int)")
    prefixes = stored(
        sets.select("id", "version", "component", F.size("shingles").alias("n"))
        .join(shared, ["id", "version"])
        .where(places > 0)
        .select(
            "id",
            "component",
            "n",
            F.size("shared").alias("size"),
            F.posexplode(F.slice("shared", F.lit(1), places)["shingle"]).alias("at", "shingle"),
        )
        .select("id", "component", "n", F.expr("size - at").alias("left"), "shingle"),
        "rare-shingles",
    )
    a, b = (
        prefixes.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "n", "left")]) for x in "ab"
    )
    return (
        a.join(b, "shingle")
        .where("id_a < id_b and component_a <> component_b")
        # Sets can only have in common what stands from their first common shingle on.
        .where(f"{100 + MIN_PERCENT} * least(left_a, left_b) >= {MIN_PERCENT} * (n_a + n_b)")
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(k).to_numpy() for k in ("a", "b"))
        ids, first = np.unique(np.concatenate([a, b]), return_index=True)
        texts = pa.chunked_array([batch.column("text_a"), batch.column("text_b")]).take(pa.array(first))
        shingles, offsets = text_shingles(texts.combine_chunks())
        sets = [np.unique(shingles[s:e]) for s, e in zip(offsets[:-1], offsets[1:], strict=True)]
        keep = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(np.searchsorted(ids, a), np.searchsorted(ids, b), strict=True)):
            common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            keep[i] = common and 100 * common >= MIN_PERCENT * (len(sets[x]) + len(sets[y]) - common)
        yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Pairs and ids are written first. Spark then knows their size, and if they are few it moves no other texts.
    """
    pairs = stored(pairs, "pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    texts = stored(texts.join(ids, "id", "left_semi"), "compared-texts")
    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_similar, "a long, b long")
    )


def grouped(keys: DataFrame, texts: DataFrame, plausible: Callable[[DataFrame], DataFrame], common: int) -> DataFrame:
    """The component of every document that is similar to another one, as ``node, component``.

    ``keys`` has rows ``key, id``; ``texts`` has one row ``id, text`` for each id. Similar documents
    share ``common`` or more keys, and ``plausible`` drops pairs that do not before their texts are
    read. The first pass compares each member of a key with the key's heaviest member and settles most
    of every group. The second looks for every link that is left between different components.
    """
    members = stored(with_hubs(stored(shared_postings(keys), "postings")), "members")
    links = stored(verified(plausible(hub_pairs(members)), texts), "first-links")
    apart = rare_prefix_pairs(open_texts(members, components(links), texts, common))
    return components(links.union(verified(apart, texts)))

"""Hard negatives for training embedding models: close vectors of other labels, by exact integer scores.

Every anchor is scored against all vectors, block by block. Vectors are made of whole numbers, so scores
are exact and ties mean the same everywhere. Fast matrix products work in single precision, which holds
whole numbers only up to 24 bits; the vectors are therefore multiplied modulo several small primes, whose
products fit, and the signed scores are put together from the remainders.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiplake.llm.links import stored
from wiplake.session import configure

STEPS = 256  # whole numbers per 1.0 of a component
POSITIVES = 5
NEGATIVES = 10
PERCENT = (30, 90)  # of the positive's score
BLOCK = 4096  # vectors, and anchors, that one task compares at once
SCORES_AT_ONCE = 1 << 20
DIMENSIONS_AT_ONCE = 1024
SCORE_BITS = 62


def _moduli(dimensions: int, largest: int) -> list[int]:
    """Primes whose products of remainders stay exact in single precision and tell scores up to ``largest`` apart."""
    top = 2 * isqrt((1 << 24) // max(dimensions, 1)) - 1
    chosen: list[int] = []
    while prod(chosen) <= 2 * largest:
        while any(top % k == 0 for k in range(3, isqrt(top) + 1, 2)):
            top -= 2
        chosen.append(top)
        top -= 2
    return chosen


def _remainder(x: np.ndarray, modulus: int) -> np.ndarray:
    """Remainders from minus to plus half of an odd modulus."""
    half = modulus // 2
    return (x + half) % modulus - half


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``, two matrices of 64-bit whole numbers.

    No row may have a squared length of 2**62 or more.
    """
    length = lambda x: float(np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0)))
    out = np.zeros((len(a), len(b)), np.int64)
    below = 1
    for p in _moduli(min(a.shape[1], DIMENSIONS_AT_ONCE), int(length(a) * length(b) * 1.001) + 1):
        rest = np.zeros(out.shape, np.int64)
        for k in range(0, a.shape[1], DIMENSIONS_AT_ONCE):
            left, right = (_remainder(x[:, k : k + DIMENSIONS_AT_ONCE], p).astype(np.float32) for x in (a, b))
            rest += (left @ right.T).astype(np.int64)
        # The next digit of the score in a number system whose places are the products of the primes so far.
        out += _remainder((rest - out % p) % p * pow(below, -1, p), p) * below
        below *= p
    return out


def _matrix(rows: pa.Table) -> np.ndarray:
    """Components in whole steps, rounded down."""
    flat = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * flat.astype(float)).astype(np.int64).reshape(len(rows), -1)


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores in each row; of equal ones the first columns."""
    if scores.shape[1] > count:
        held = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(held, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Some anchors at a time, their scores with all rows and whether their labels are equal."""
    if not len(anchors) or not len(rows):
        return
    label = lambda table: np.asarray(table.column("label").to_pylist(), object)
    x, labels = _matrix(rows), label(rows)
    step = max(1, SCORES_AT_ONCE // max(len(rows), 1))
    for k in range(0, len(anchors), step):
        some = anchors.slice(k, step)
        yield some, inner_products(_matrix(some), x), label(some)[:, None] == labels


POSITIVE_COLUMNS = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")])
NEGATIVE_COLUMNS = pa.schema(
    [(c, pa.int64()) for c in ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")]
)


def _positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    ids, found = rows.column("vec_id").to_numpy(), [POSITIVE_COLUMNS.empty_table()]
    for some, scores, same in _scored(anchors, rows):
        own = some.column("vec_id").to_numpy()
        i, j = _best(scores, same & (own[:, None] != ids), POSITIVES)
        found.append(pa.table({"anchor_id": own[i], "positive_id": ids[j], "positive_score": scores[i, j]}))
    return pa.concat_tables(found)


def _negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    ids, found = rows.column("vec_id").to_numpy(), [NEGATIVE_COLUMNS.empty_table()]
    for some, scores, same in _scored(anchors, rows):
        own = some.column("vec_id").to_numpy()
        positives = some.column("positives").to_pylist()
        for k in range(max(map(len, positives))):
            have = np.array([n for n, own_positives in enumerate(positives) if len(own_positives) > k])
            positive = np.array([positives[n][k]["positive_id"] for n in have])
            score = [positives[n][k]["positive_score"] for n in have]
            lowest = np.array([-(-PERCENT[0] * s // 100) for s in score])[:, None]
            highest = np.array([PERCENT[1] * s // 100 for s in score])[:, None]
            part = scores[have]
            i, j = _best(part, ~same[have] & (part >= lowest) & (part <= highest), NEGATIVES)
            found.append(
                pa.table(
                    {
                        "anchor_id": own[have][i],
                        "positive_id": positive[i],
                        "negative_id": ids[j],
                        "positive_score": np.array(score)[i],
                        "negative_score": part[i, j],
                    }
                )
            )
    return pa.concat_tables(found)


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int]):
    """Every block of anchors beside every block of vectors, so that no task holds more than one of each."""
    deal = lambda df, own, n, other, m: df.withColumn(own, F.expr(f"cast(pmod(xxhash64(vec_id), {n}) as int)")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    )
    keys = ["size", "anchor_block", "block"]
    return (
        deal(anchors, "anchor_block", blocks[0], "block", blocks[1])
        .groupBy(*keys)
        .cogroup(deal(rows, "block", blocks[1], "anchor_block", blocks[0]).groupBy(*keys))
    )


def _first(rows: DataFrame, of: list[str], score: str, vector: str, count: int) -> DataFrame:
    """The first rows of each group by falling score, then vector, with their ``rank``."""
    order = Window.partitionBy(*of).orderBy(F.desc(score), vector)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all anchors.

    ``vectors`` has rows ``vec_id, embedding, label``. Components are rounded down to whole 1/256 and a
    score is the inner product of two vectors in these units. An anchor's positives are the 5 other
    vectors of its label with the highest scores. For each of them come the 10 vectors of other labels
    with the highest scores among those of 30 to 90 % of the positive's score. Equal scores are ordered by
    ``vec_id``; where there are fewer vectors, all are given. A positive score of zero has only negatives of
    zero, a score below it none.

    Rows take no part if their id, label or vector is null, if a component is null or not finite, or if
    their own inner product needs more than 62 bits. Vectors are compared only with those of equal
    length. Of rows that repeat an id, the one with the lowest label and vector counts. Other columns are
    ignored; no rows give no rows.
    """
    spark = configure(vectors.sparkSession)
    good = F.expr(
        "vec_id is not null and label is not null and forall(embedding, x -> x is not null and not isnan(x))"
        f" and aggregate(embedding, 0D, (sum, x) -> sum + pow(floor({STEPS}D * x), 2)) < pow(2D, {SCORE_BITS})"
    )
    rows = stored(
        vectors.where(good)
        .groupBy("vec_id")
        .agg(F.min(F.struct(F.col("label").cast("string").alias("label"), "embedding")).alias("row"))
        .select("vec_id", "row.*", F.size("row.embedding").alias("size"), is_anchor.alias("anchor")),
        "scored-vectors",
    )
    n = rows.agg(F.count_if("anchor"), F.count("*")).first()
    blocks = tuple(max(1, -(-k // BLOCK)) for k in n)
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    positives = _first(
        _in_blocks(anchors, rows, blocks).applyInArrow(
            _positives, "anchor_id long, positive_id long, positive_score long"
        ),
        ["anchor_id"],
        "positive_score",
        "positive_id",
        POSITIVES,
    )
    positives = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")  # at most POSITIVES
    )
    negatives = _in_blocks(stored(anchors.join(positives, "vec_id"), "anchors"), rows, blocks).applyInArrow(
        _negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    return _first(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

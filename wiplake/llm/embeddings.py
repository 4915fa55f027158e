"""Near-duplicate embeddings by an inverted multi-index.

Vectors of length one are cut in half, and each half has its own codebook. The pairs of codewords form
a grid of cells, far finer than one codebook of the same cost. Each vector lies in one cell and is
compared with the vectors in the cells nearest to it, visited in the order of their distance. How
many cells to visit is measured beforehand, so that pairs of just the least similarity are found at
the target rate. Pairs are then checked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.llm.links import components, stored
from wiplake.session import configure

MIN_COSINE = 0.98
TARGET_RECALL = 0.99
SAMPLE = 10_000  # vectors that codebooks are fitted on
CELL_VECTORS = 64
MOST_CODEWORDS = 256
BLOCK = 1024  # vectors of a cell that one task compares at once
FITTED_AT_ONCE = 500  # sampled vectors whose lists of cells are held at the same time
SEED = 80_021


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Cluster centres of the rows of ``x``."""
    centres = x[rng.choice(len(x), size, replace=False)]
    for _ in range(10):
        nearest = _distances(x, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class MultiIndex:
    """Two codebooks and the number of cells to visit, fitted on vectors of one length."""

    def __init__(self, sample: np.ndarray, codewords: int, min_cosine: float = MIN_COSINE):
        rng = np.random.default_rng(SEED)
        x = unit(sample)
        codewords = min(codewords, len(x))
        self.half = x.shape[1] // 2
        self.codebooks = [_codebook(part, codewords, rng) for part in self._halves(x)]
        self.visits = codewords**2
        self.listed = 4 * codewords
        # Partners at exactly the least similarity, in random directions, are the hardest to find.
        aside = rng.normal(size=x.shape)
        aside -= (aside * x).sum(axis=1, keepdims=True) * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partner = min_cosine * x + np.sqrt(1 - min_cosine**2) * aside
        found = self._found(x, partner)
        while found[-1] < TARGET_RECALL:  # ends at the latest when all cells are listed
            self.listed *= 4
            found = self._found(x, partner)
        self.visits = int(np.argmax(found >= TARGET_RECALL)) + 1

    def _found(self, x: np.ndarray, partner: np.ndarray) -> np.ndarray:
        """Share of pairs that meet when each vector visits one cell, two cells and so on."""
        met = 0
        for rows in np.array_split(np.arange(len(x)), -(-len(x) // FITTED_AT_ONCE)):
            a, b = self.nearest(x[rows]), self.nearest(partner[rows])
            met = met + np.logical_or.accumulate((a == b[:, :1]) | (b == a[:, :1]), axis=1).sum(axis=0)
        return met / len(x)

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.half], x[:, self.half :]

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ranks that can be among the first cells: all pairs of lower ranks come before them."""
        size = len(self.codebooks[0])
        i, j = np.divmod(np.arange(size**2), size)
        near = (i + 1) * (j + 1) <= min(self.visits, self.listed)
        return i[near], j[near]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """The cells to visit for each vector of length one, nearest first; the first one is its own."""
        self.__dict__.pop("_steps", None)
        i, j = self._steps
        ranks, sorted_distances = [], []
        for part, codebook in zip(self._halves(x), self.codebooks, strict=True):
            d = _distances(part, codebook)
            order = np.argsort(d, axis=1, kind="stable")
            ranks.append(order)
            sorted_distances.append(np.take_along_axis(d, order, axis=1))
        total = sorted_distances[0][:, i] + sorted_distances[1][:, j]
        order = np.argsort(total, axis=1, kind="stable")[:, : self.visits]
        rows = np.arange(len(x))[:, None]
        return ranks[0][rows, i[order]] * len(self.codebooks[1]) + ranks[1][rows, j[order]]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _compare(cell: pa.Table) -> pa.Table:
    """Links between the vectors of a cell and those that visit it, as counts and as a forest.

    A link that both vectors find counts for the one that visits; a link found from one side counts
    for both.
    """
    visiting = cell.column("visiting").to_numpy()
    ids, copies = (cell.column(k).to_numpy() for k in ("id", "copies"))
    x = unit(_matrix(cell.column("embedding"))) if len(cell) else np.zeros((0, 1))
    a, b = np.flatnonzero(visiting), np.flatnonzero(~visiting)
    i, j = np.nonzero((x[a] @ x[b].T >= MIN_COSINE) & (ids[a][:, None] != ids[b]))
    i, j = a[i], b[j]
    homes = _matrix(cell.column("cells"))[:, 0] if len(cell) else np.zeros(0)
    cells = _matrix(cell.column("cells")) if len(cell) else np.zeros((0, 1))
    one_way = np.array([homes[p] not in cells[q] for p, q in zip(i, j, strict=True)], bool)
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j[one_way], copies[i[one_way]], len(ids))
    parent = {}

    def root(v: int) -> int:
        while parent.get(v, v) != v:
            parent[v] = v = parent.get(parent[v], parent[v])
        return v

    edges = []
    for p, q in zip(ids[i].tolist(), ids[j].tolist(), strict=True):
        if (r := root(p)) != (s := root(q)):
            parent[r] = s
            edges.append((p, q))
    some = np.flatnonzero(links)
    return pa.table(
        {
            "a": pa.array([*ids[some].tolist(), *(p for p, _ in edges)], pa.int64()),
            "b": pa.array([*[None] * len(some), *(q for _, q in edges)], pa.int64()),
            "links": pa.array([*links[some].astype(int).tolist(), *[0] * len(edges)], pa.int64()),
        }
    )


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row ``vec_id, embedding, label``.

    Two vectors of equal label and length link when their cosine is 0.98 or more. ``n_links`` counts a
    vector's links, ``component_id`` is the smallest id reachable over links and ``kept`` marks the
    vector with this id. Vectors that are null, empty or all zero, or that hold nulls or numbers that
    are not finite, link with nothing, and neither do rows without a label or id. Equal vectors count
    as links but are compared once. Other columns are ignored; no rows give no rows.
    """
    spark = configure(vectors.sparkSession)
    good = F.expr(
        "vec_id is not null and label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    vectors = stored(
        vectors.select(
            "vec_id",
            "embedding",
            F.when(F.coalesce(good, F.lit(False)), F.concat_ws(":", F.size("embedding"), "label")).alias("space"),
            F.struct(F.xxhash64("embedding", "label"), F.xxhash64("label", "embedding")).alias("same"),
        ),
        "vectors",
    )
    nodes = stored(
        vectors.where("space is not null")
        .groupBy("space", "same")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    whole = (
        vectors.select("vec_id", "embedding", F.col("same").alias("s"))
        .dropDuplicates(["vec_id", "s"])
        .join(nodes, (F.col("vec_id") == F.col("id")) & (F.col("s") == F.col("same")))
    )
    indexes = spark.sparkContext.broadcast(_fitted(whole))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells: list[list[int]] = [[0]] * len(batch)
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                if size in indexes.value:
                    rows = np.flatnonzero(sizes == size)
                    found = indexes.value[size].nearest(unit(_matrix(batch.column("embedding").take(pa.array(rows)))))
                    for row, own in zip(rows, found.tolist(), strict=True):
                        cells[row] = own
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    placed_nodes = stored(
        whole.select("id", "space", "copies", F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
            placed, "id long, space string, copies long, embedding array<double>, cells array<int>"
        ),
        "cells",
    )
    found = stored(_visited(placed_nodes).groupBy("space", "cell", "block", "visiting_block").applyInArrow(_compare, "a long, b long, links long"), "vector-links")
    groups = components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "id", "vec_id")
    return (
        vectors.select("vec_id", "space", F.col("same").alias("s"))
        .join(nodes.drop("space"), (F.col("s") == F.col("same")) & F.col("space").isNotNull(), "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .join(links, F.col("id") == F.col("linked"), "left")
        .select(
            "vec_id",
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )


def _fitted(nodes: DataFrame) -> dict[int, MultiIndex]:
    """An index for each vector length in a sample of about ``SAMPLE`` vectors, chosen by a hash of their ids."""
    sizes = nodes.groupBy("space").agg(F.count("*").alias("n")).agg(F.sum("n"), F.max("n")).first()
    if not sizes[0]:
        return {}
    codewords = int(np.clip(np.ceil(np.sqrt(sizes[1] / CELL_VECTORS)), 1, MOST_CODEWORDS))
    rows = (
        nodes.where(F.expr(f"pmod(xxhash64(id, 'codebooks'), 1000000) * {sizes[0]}D < {SAMPLE} * 1000000D"))
        .select("id", F.col("embedding").cast("array<double>").alias("embedding"))
        .toArrow()
        .sort_by("id")
    )
    vectors = rows.column("embedding").combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    return {int(n): MultiIndex(_matrix(vectors.filter(pa.array(lengths == n))), codewords) for n in np.unique(lengths)}


def _visited(nodes: DataFrame) -> DataFrame:
    """Each cell's vectors and its visitors, dealt into blocks so that no group grows with a cell."""
    home = F.col("cells")[0]
    own = nodes.withColumn("cell", home).withColumn("visiting", F.lit(False))
    visits = nodes.withColumn("cell", F.explode("cells")).withColumn("visiting", F.lit(True))
    blocks = lambda rows, name: rows.groupBy("space", "cell").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    both = blocks(own, "blocks").join(blocks(visits, "visiting_blocks"), ["space", "cell"])
    lot = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    all_of = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    columns = ["space", "cell", "block", "visiting_block", "visiting", "id", "copies", "embedding", "cells"]
    return (
        own.join(both, ["space", "cell"])
        .withColumn("block", lot("blocks"))
        .withColumn("visiting_block", F.explode(all_of("visiting_blocks")))
        .select(columns)
        .union(
            visits.join(both, ["space", "cell"])
            .withColumn("visiting_block", lot("visiting_blocks"))
            .withColumn("block", F.explode(all_of("blocks")))
            .select(columns)
        )
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

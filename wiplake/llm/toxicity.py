"""Toxicity of documents by a linear classifier on character n-grams.

Every n-gram inside a word is weighed by its naive Bayes log-count ratio: how much more often it
occurs in toxic than in other labelled texts. A logistic regression on the weighed counts then gives
the n-grams' final weights. N-grams whose ratio could be chance are left out, so long clean texts do
not gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.llm.text import DistinctWords, mixed, short_batches
from wiplake.session import configure

NGRAM_BYTES = (3, 4, 5, 6)
SLOTS = 1 << 20
TRAINING_TEXTS = 2_000  # of each label
FEATURES = 2_000
MIN_DEVIATIONS = 3.5
SMOOTHING = 1.0
PENALTY = 1e-5
STEPS = 1_000
TOXIC_FROM = 0.3


class Classifier(NamedTuple):
    """Weights of n-gram slots and the bias; without training rows all texts score the bias alone."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        table = np.zeros(SLOTS)
        table[self.slots] = self.weights
        words = DistinctWords(texts)
        slots, counts = word_ngrams(words)
        sums = np.concatenate([[0], np.cumsum(table[slots])])
        ends = np.cumsum(counts)
        return 1 / (1 + np.exp(-np.clip(words.sums(sums[ends] - sums[ends - counts]) + self.bias, -30, 30)))


def word_ngrams(words: DistinctWords) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams of each distinct word, its outer blanks included, and their number."""
    sizes = np.diff(words.offsets)
    longest = max(NGRAM_BYTES)
    data = np.concatenate([words.data, np.zeros(longest, np.uint8)]).astype(np.uint64)
    left = np.repeat(words.offsets[1:], sizes) - np.arange(words.offsets[-1])
    code = np.zeros(len(left), np.uint64)
    slots = np.zeros((len(left), len(NGRAM_BYTES)), np.int32)
    held = np.zeros(slots.shape, bool)
    for k in range(longest):
        code = (code << np.uint64(8)) | data[k : k + len(left)]
        if k + 1 in NGRAM_BYTES:
            column = NGRAM_BYTES.index(k + 1)
            slots[:, column] = mixed(code + (np.uint64(k) << np.uint64(56))) % np.uint64(SLOTS)
            held[:, column] = left > k
    per_word = np.add.reduceat(held.sum(axis=1), words.offsets[:-1]) if len(words) else np.zeros(0, int)
    return slots[held], per_word


def _slot_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of one text's n-grams and how often each occurs."""
    words = DistinctWords(pa.array([text]))
    slots, per_word = word_ngrams(words)
    found, place = np.unique(slots, return_inverse=True)
    return found, np.bincount(place, np.repeat(words.repeats, per_word), len(found))


def fit(texts: list[str], toxic: np.ndarray, shares: tuple[float, float]) -> Classifier:
    """Learn from a bounded list of texts; ``shares`` are the labels' shares among all labelled texts."""
    rows = [_slot_counts(text) for text in texts]
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    if not n.all():
        # With one label only, every text is as likely toxic as the labelled ones.
        return Classifier(np.zeros(0, int), np.zeros(0), 30.0 if n[1] else -30.0)
    holding = np.zeros((2, SLOTS)) + SMOOTHING
    for label, (slots, _) in zip(toxic, rows, strict=True):
        holding[label, slots] += 1
    ratio = np.log(holding[1] / (n[1] + 2 * SMOOTHING)) - np.log(holding[0] / (n[0] + 2 * SMOOTHING))
    deviations = np.abs(ratio) / np.sqrt((1 / holding).sum(axis=0))
    chosen = np.sort(np.argsort(-deviations, kind="stable")[:FEATURES])
    chosen = chosen[deviations[chosen] >= MIN_DEVIATIONS]
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(rows), len(chosen) + 1))
    x[:, -1] = 1
    for i, (slots, counts) in enumerate(rows):
        known = place[slots] >= 0
        x[i, place[slots[known]]] = counts[known] * ratio[slots[known]]
    # Plain gradient steps, with each text weighed so that the labels have their true shares.
    size = np.maximum(np.abs(x).max(axis=0), 1)
    x /= size
    weight = np.take(np.array(shares) / n, toxic)
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 1 / (0.25 * np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + PENALTY)
    penalty = np.append(np.full(len(chosen), PENALTY), 0)
    for _ in range(STEPS):
        ahead = w + 0.9 * speed
        miss = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - toxic
        speed = 0.9 * speed - rate * (x.T @ (weight * miss) + penalty * ahead)
        w = w + speed
    w /= size
    return Classifier(chosen, w[:-1] * ratio[chosen], float(w[-1]))


def learn(docs: DataFrame, labels: DataFrame, texts_each: int = TRAINING_TEXTS) -> Classifier:
    """Learn from at most ``texts_each`` toxic and as many other labelled documents.

    They are the ones with the lowest hashes of their ids. Rows without an id or label are left out.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row.toxic: row.n for row in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    order = F.expr("xxhash64(doc_id, 'toxicity')")
    ids = [
        row
        for label in sizes
        for row in labels.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(texts_each).collect()
    ]
    if not ids:
        return Classifier(np.zeros(0, int), np.zeros(0), 0.0)
    # At most 2 * texts_each ids.
    chosen = F.broadcast(docs.sparkSession.createDataFrame(ids, "doc_id long, toxic int"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    total = sum(sizes.values())
    return fit(
        rows.column("text").to_pylist(),
        rows.column("toxic").to_numpy().astype(int),
        (sizes.get(0, 0) / total, sizes.get(1, 0) / total),
    )


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, score`` for each row; null texts count as empty, which score as texts without signs.

    Rows are kept as they are; columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    configure(docs.sparkSession)
    short_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; a quarter of them, by a hash of the id, is never learned from."""
    configure(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    classifier = learn(docs, labels.where(~held_out))
    return score(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )

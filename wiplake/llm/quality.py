"""Quality of documents by how well they compress with dictionaries of good and of bad texts.

One zstandard dictionary is built from pieces of texts labelled good, one from texts labelled bad. A text
of either kind takes fewer bytes with its own dictionary. The difference, in bytes per byte of text,
becomes a probability by a rising curve, which is fitted on labelled texts that no dictionary holds.
Texts are compressed in short pieces, so that a long one is measured against the dictionaries throughout
and not against its own beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.llm.text import short_batches, utf8
from wiplake.session import configure

TRAINING_TEXTS = 4_000  # of each label, a quarter of them to fit the curve
TRAINING_PIECES = 8_000  # of each label, taken from whole texts
PIECE_BYTES = 1024
DICTIONARY_BYTES = 110 * 1024
LEVEL = 3
RISING = 0.01
GOOD_FROM = 0.3


def pieces(texts: pa.Array) -> Iterator[tuple[int, bytes]]:
    """Every text cut into pieces, each with the number of its text; null and empty texts have none."""
    data, offsets = utf8(texts)
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(start, end, PIECE_BYTES):
            yield k, data[at : min(at + PIECE_BYTES, end)].tobytes()


def dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of what the samples share; a few samples are the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


class Classifier(NamedTuple):
    """Dictionaries of bad and good texts, and the points of the curve from saved bytes to a probability."""

    dictionaries: tuple[bytes, bytes]
    saved_at: tuple[float, ...] = (0.0,)
    good_at: tuple[float, ...] = (0.5,)

    def saved(self, texts: pa.Array) -> np.ndarray:
        """Bytes that the good dictionary saves over the bad one, per byte of each text."""
        packers = [
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                write_content_size=False,
                write_checksum=False,
                write_dict_id=False,
            )
            for d in self.dictionaries
        ]
        out = np.zeros((len(texts), 2))
        for k, piece in pieces(texts):
            out[k] += [len(packer.compress(piece)) for packer in packers]
        return (out[:, 0] - out[:, 1]) / np.maximum(np.diff(utf8(texts)[1]), 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability, in which a small part always rises with the saved bytes and sets equal ones apart."""
        saved = self.saved(texts)
        return (1 - RISING) * np.interp(saved, self.saved_at, self.good_at) + RISING * (np.tanh(saved) + 1) / 2


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(pieces(batch.column("text")))
        rows = pa.array([k for k, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").take(rows), pa.array([p for _, p in found], pa.binary())], names=["label", "piece"]
        )


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from labelled documents; ``labels`` has rows ``doc_id, quality``.

    At most ``TRAINING_TEXTS`` documents of each label count, those with the lowest hashes of their ids,
    and of their text at most ``TRAINING_PIECES`` pieces of each label. Rows without an id or label are left
    out. If one label has no rows, all texts get the share of good ones.
    """
    spark = configure(docs.sparkSession)
    short_batches(spark)
    labels = labels.where("quality in (0, 1) and doc_id is not null").select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    order = F.expr("xxhash64(doc_id, 'quality')")
    ids = [
        (row.doc_id, row.label, k % 4 == 0)
        for label in (0, 1)
        for k, row in enumerate(labels.where(F.col("label") == label).orderBy(order, "doc_id").limit(TRAINING_TEXTS).collect())
    ]
    # At most 2 * TRAINING_TEXTS ids.
    chosen = F.broadcast(spark.createDataFrame(ids, "doc_id long, label int, fits_curve boolean"))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    cut = texts.where("not fits_curve").select("label", "text").mapInArrow(_cut, "label int, piece binary")
    samples = [
        [row.piece for row in cut.where(F.col("label") == label).orderBy(F.xxhash64("piece"), "piece").limit(TRAINING_PIECES).collect()]
        for label in (0, 1)
    ]
    classifier = Classifier((dictionary(samples[0]), dictionary(samples[1])))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            saved = pa.array(classifier.saved(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("label"), saved], names=["label", "saved"])

    found = {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    known = texts.where("fits_curve").select("label", "text").mapInArrow(measured, "label int, saved double")
    if len(found) < 2 or known.isEmpty():
        return classifier._replace(good_at=(found.get(1, 0) / sum(found.values()) if found else 0.5,))
    curve = IsotonicRegression(labelCol="label", featuresCol="saved").fit(known)
    return classifier._replace(saved_at=tuple(curve.boundaries), good_at=tuple(curve.predictions))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, score`` for each row: the probability that the text is good.

    Null texts count as empty, which say nothing for or against. Equal texts have equal scores. Rows are kept
    as they are; columns other than ``doc_id`` and ``text`` are ignored, and no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    configure(docs.sparkSession)
    short_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; a fifth of them, by a hash of the id, is never learned from."""
    configure(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    classifier = learn(docs, labels.where(~held_out))
    return score(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )

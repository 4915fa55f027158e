"""Language of documents from the likelihood of their words, summed over all ways to cut them.

For each language every piece of a public subword vocabulary has a probability, learned from labelled
documents. A word's probability is the sum over all ways to cut it into pieces, which the forward
algorithm adds up from the left in one pass for all languages. A text takes the language under which
its words are likeliest. Single bytes count as pieces too, so every text can be cut.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wiplake.llm.text import DistinctWords, short_batches
from wiplake.session import configure

UNKNOWN = "und"
TRAINING_TEXTS = 1_000
SMOOTHING = 0.1
LETTER = regex.compile(r"\p{L}")
_WORD_START = "▁"


@cache
def _processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


class PieceModel:
    """Piece probabilities by language, and a trie that finds the pieces at a place in a word."""

    def __init__(self, languages: list[str], counts: dict[bytes, np.ndarray]):
        self.languages = languages
        pieces = {bytes([b]): np.zeros(len(languages)) for b in range(256)} | counts
        table = np.array(list(pieces.values())).reshape(len(pieces), -1) + SMOOTHING
        # Row 0 is no piece.
        self.probability = np.concatenate([np.zeros((1, len(languages))), table / table.sum(axis=0)])
        children: list[dict[int, int]] = [{}, {}]
        ends = [0, 0]
        for number, piece in enumerate(pieces, 1):
            node = 1
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(0)
                node = children[node][byte]
            ends[node] = number
        self.step = np.zeros((len(children), 256), np.int32)
        for node, own in enumerate(children):
            self.step[node, list(own)] = list(own.values())
        self.piece = np.array(ends, np.int32)

    def word_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log probability of each word under each language."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        sizes = np.diff(offsets)
        order = np.argsort(sizes, kind="stable")
        # Words of similar length go together, few enough to stay in the processor's cache.
        for words in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) >> 16)) + 1):
            out[words] = self._forward(data, offsets[words], sizes[words])
        return out

    def _forward(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        n, slots = len(self.languages), self._depth + 1
        # reach[k % slots]: probability of the words' first k bytes, times exp(-scale).
        reach = np.zeros((slots, len(starts), n))
        reach[0] = 1
        scale = np.zeros((len(starts), n))
        out = np.zeros((len(starts), n))
        for at in range(int(sizes.max(initial=0))):
            here = reach[at % slots]
            rows = np.flatnonzero(sizes > at)
            node = np.ones(len(rows), np.int32)
            for end in range(at + 1, at + slots):
                node = self.step[node, data[starts[rows] + end - 1]]
                ending = self.piece[node]
                some = np.flatnonzero(ending)
                found = rows[some]
                reach[end % slots, found] += here[found] * self.probability[ending[some]]
                going = np.flatnonzero((node > 0) & (sizes[rows] > end))
                if not len(going):
                    break
                rows, node = rows[going], node[going]
            here[:] = 0
            done = np.flatnonzero(sizes == at + 1)
            out[done] = np.log(reach[(at + 1) % slots, done]) + scale[done]
            if at % 32 == 31:
                top = reach[(at + 1) % slots].copy()
                top[top == 0] = 1
                reach /= top
                scale += np.log(top)
        return out

    @property
    def _depth(self) -> int:
        if not hasattr(self, "_deepest"):
            level, nodes = 0, np.array([1])
            while len(nodes := np.unique(self.step[nodes][self.step[nodes] > 0])):
                level += 1
            self._deepest = level
        return self._deepest

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log probability of each text under each language."""
        words = DistinctWords(texts, before=b" ", after=b"", lower=False)
        return words.sums(self.word_scores(words.data, words.offsets))


def learn(labelled: DataFrame, vocabulary: str, texts_each: int = TRAINING_TEXTS) -> PieceModel:
    """Piece probabilities from labelled rows ``doc_id, text, lang``.

    Of each language, about ``texts_each`` whole texts are used, chosen by a hash of their ids. Each
    is cut by the tokenizer that the vocabulary belongs to, and its pieces are counted.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    # One row per language, so that no text moves before it is chosen.
    chosen = labelled.join(F.broadcast(sizes), "lang").where(
        F.expr(f"pmod(xxhash64(doc_id, 'language'), 1000000) * texts < {texts_each} * 1000000L")
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _processor(vocabulary).encode
        found: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                found.setdefault(lang, Counter()).update(encode(text))
        rows = [(lang, piece, n) for lang, own in found.items() for piece, n in own.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("lang", "piece", "n"), row, strict=True)) for row in rows],
            pa.schema([("lang", pa.string()), ("piece", pa.int32()), ("n", pa.int64())]),
        )

    counts = (
        chosen.select("text", "lang")
        .mapInArrow(pieces, "lang string, piece int, n long")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
        .collect()  # at most the vocabulary's size for each language
    )
    languages = sorted({row.lang for row in counts})
    processor = _processor(vocabulary)
    table: dict[bytes, np.ndarray] = {}
    for row in counts:
        if processor.is_byte(row.piece):
            piece = bytes([int(processor.id_to_piece(row.piece)[3:5], 16)])
        elif processor.is_control(row.piece) or processor.is_unknown(row.piece):
            continue
        else:
            piece = processor.id_to_piece(row.piece).replace(_WORD_START, " ").encode()
        table.setdefault(piece, np.zeros(len(languages)))[languages.index(row.lang)] += row.n
    return PieceModel(languages, table)


def predict(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row; the score is the language's share of the likelihood.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if the model
    has learned no language. Rows are kept as they are; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column("text")
            known = np.array([bool(text and LETTER.search(text)) for text in texts.to_pylist()], bool)
            best, share = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            if model.languages and known.any():
                likelihood = model.scores(texts)
                best = np.where(known, likelihood.argmax(axis=1), best)
                gap = likelihood - likelihood.max(axis=1, keepdims=True)
                share = np.where(known, 1 / np.exp(gap).sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share)],
                names=["doc_id", "lang_pred", "score"],
            )

    configure(docs.sparkSession)
    short_batches(docs.sparkSession, 1_000)
    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def vocabulary_path() -> str:
    """The public subword vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents; a fifth of them, by a hash of the id, is never learned from."""
    configure(spark)
    short_batches(spark, 1_000)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    model = learn(docs.where(~held_out), vocabulary_path())
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def known_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents whose language is known, with ``lang`` set to the predicted language.

    The model learns from the rows' own labels. Texts without any letter go, and so do null texts.
    """
    configure(docs.sparkSession)
    short_batches(docs.sparkSession, 1_000)
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, vocabulary))
    schema = docs.schema

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("text")
            known = np.array([bool(text and LETTER.search(text)) for text in texts.to_pylist()], bool)
            if model.languages and len(batch):
                names = np.array(model.languages, object)[model.scores(texts).argmax(axis=1)]
                i = batch.schema.get_field_index("lang")
                batch = batch.set_column(i, batch.schema.field(i), pa.array(names, batch.schema.field(i).type))
            yield batch.filter(pa.array(known))

    return docs.mapInArrow(kept, schema)

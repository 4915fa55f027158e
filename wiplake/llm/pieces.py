"""SentencePiece encoding and decoding of documents, with giant documents scanned in parallel.

No piece continues past the start of a word, so words are encoded once and kept. A giant document is
split into chunks of equal length that different tasks scan, though a chunk can start inside a word
or a piece. The possible states at a boundary are the pieces that reach it from the left. A chunk
yields a max-plus matrix: the weight of the best way through it from each state at its start to each
state at its end. The matrices are combined along the document, which fixes the states at all
boundaries, and each chunk is then traced back on its own.

A step from one piece to the next weighs 0 if byte-pair encoding would leave the two side by side and
minus infinity if not, which leaves one way through the whole text: the tokenizer's own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wiplake.llm.language import vocabulary_path
from wiplake.llm.links import stored
from wiplake.llm.merges import NEVER, Merges
from wiplake.llm.text import short_batches
from wiplake.session import configure

CHUNK_CHARS = 1 << 15
KEPT_WORDS = 150_000
KEPT_LENGTH = 64
BLANK = "▁"
WORDS = re.compile("▁*[^▁]+|▁+")

# A piece that reaches a boundary from the left, and by how many characters it passes it.
State = tuple[str, int]
Matrix = dict[State, dict[State, float]]
START: State = ("", 0)


def product(a: Matrix, b: Matrix) -> Matrix:
    """Best weights through two neighbouring chunks."""
    out: Matrix = {}
    for start, row in a.items():
        best: dict[State, float] = {}
        for middle, first in row.items():
            for end, second in b.get(middle, {}).items():
                best[end] = max(best.get(end, -NEVER), first + second)
        out[start] = best
    return out


class _Words(dict):
    """Ids by word, filled on demand."""

    def __init__(self, encode: Callable[[str], list[int]], alone: dict[str, list[int]]):
        super().__init__()
        self._encode, self._alone = encode, alone

    def __missing__(self, word: str) -> tuple[int, ...]:
        # The tokenizer puts the first blank back, though not for an empty text.
        # Python's garbage collector skips tuples of numbers.
        found = tuple(self._alone.get(word) or self._encode(word[1:]))
        if len(word) <= KEPT_LENGTH:
            self[word] = found
        return found


class Codec:
    """Encodes and decodes texts as the tokenizer of one byte-pair ``.model`` file does."""

    def __init__(self, path: str):
        self._processor = own = SentencePieceProcessor(model_file=path)
        size = own.get_piece_size()
        plain = [i for i in range(size) if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        self._ids = {own.id_to_piece(i): i for i in plain}
        ranks = {own.id_to_piece(i): -own.get_score(i) for i in plain}
        self._merges = Merges(set(ranks), lambda a, b: ranks.get(a + b, NEVER))
        self.longest = max(map(len, ranks), default=1)
        # Control pieces stand for no text, and byte pieces for their byte.
        self._bytes = [f"<0x{b:02X}>" for b in range(256)]
        self._texts = [own.id_to_piece(i).replace(BLANK, " ").encode() for i in range(size)]
        for i in set(range(size)) - set(plain):
            self._texts[i] = b""
        for b, name in enumerate(self._bytes):
            if own.is_byte(number := own.piece_to_id(name)):
                self._texts[number] = bytes([b])
        self._words = _Words(own.encode, {BLANK: self._piece_ids(BLANK)})

    def _encode_words(self, text: str) -> list[int]:
        """Ids of a text that starts with a blank, all blanks being written as ``BLANK``."""
        if len(self._words) > KEPT_WORDS:
            self._words.clear()
        return list(chain.from_iterable(map(self._words.__getitem__, WORDS.findall(text))))

    def encode(self, text: str) -> list[int]:
        return self._encode_words(BLANK + text.replace(" ", BLANK)) if text else []

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the blank that encoding puts in front."""
        return b"".join(map(self._texts.__getitem__, ids)).decode(errors="replace")[1:]

    def states(self, text: str, at: int) -> list[State]:
        """The pieces around a boundary that start before it and reach it."""
        return [
            (text[start:end], end - at)
            for start in range(max(0, at - self.longest), at)
            for end in range(at, min(len(text), start + self.longest) + 1)
            if end - start == 1 or text[start:end] in self._ids
        ]

    def _through(self, text: str, low: int, high: int, entry: State) -> dict[State, tuple[float, list]]:
        """Weight and pieces of the best way from one state to each state at ``high``.

        Where a word starts, every way meets. From there to the last word's start no boundary matters
        and words can be encoded whole, so that stretch is one step.
        """
        piece, passed = entry
        reached: dict[int, dict[str, tuple[float, tuple]]] = {low + passed: {piece: (0.0, ())}}
        at, jumped = low, False
        while at < high:
            here = reached.pop(at, None)
            if here and not jumped and text[at] == BLANK and (at == 0 or text[at - 1] != BLANK):
                jumped = True
                last = high
                while last > at and not (text[last - 1] == BLANK and (last < 2 or text[last - 2] != BLANK)):
                    last -= 1
                last -= 1
                if last > at:
                    weight, way = max(here.values(), key=lambda found: found[0])
                    reached = {last: {"": (weight, (way, slice(at, last)))}}
                    at = last
                    continue
            for end in range(at + 1, min(len(text), at + self.longest) + 1) if here else ():
                token = text[at:end]
                if end - at > 1 and token not in self._ids:
                    continue
                for before, (weight, way) in here.items():
                    if not before or self._merges.follows(before, token):
                        known = reached.setdefault(end, {}).get(token)
                        if known is None or weight > known[0]:
                            reached[end][token] = (weight, (way, token))
            at += 1
        return {(token, end - high): found for end, nodes in reached.items() for token, found in nodes.items()}

    def matrix(self, text: str, low: int, high: int) -> Matrix:
        """Best weights through the chunk ``text[low:high]``; around it the text holds some context."""
        entries = self.states(text, low) if low else [START]
        return {s: {end: weight for end, (weight, _) in self._through(text, low, high, s).items()} for s in entries}

    def trace(self, text: str, low: int, high: int, entry: State, end: State) -> list[int]:
        """Ids of the pieces that start in the chunk, between two known states."""
        way, parts = self._through(text, low, high, entry)[end][1], []
        while way:
            way, part = way
            parts.append(self._encode_words(text[part]) if isinstance(part, slice) else self._piece_ids(part))
        return [i for part in reversed(parts) for i in part]

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        return [self._processor.piece_to_id(self._bytes[b]) for b in piece.encode()]


@cache
def codec(path: str) -> Codec:
    return Codec(path)


def boundary_states(matrices: list[Matrix]) -> list[State]:
    """The states at all chunk boundaries of one text, from its chunks' matrices in order."""
    up_to = [{START: {START: 0.0}}, *accumulate(matrices, product)]
    best = up_to[-1][START]
    states = [max(best, key=lambda s: best[s])]
    for before, matrix in zip(reversed(up_to[:-1]), reversed(matrices), strict=True):
        reach = before[START]
        states.append(max(reach, key=lambda s: reach[s] + matrix.get(s, {}).get(states[-1], -NEVER)))
    return states[::-1]


def _id_lists(ids: list[list[int]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)])
    flat = np.fromiter(chain.from_iterable(ids), np.int32, int(offsets[-1]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def _giant(texts: DataFrame, model: str, chunk: int) -> DataFrame:
    """``same, token_ids`` of texts longer than a chunk; ``texts`` has distinct rows ``same, text``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = codec(model).longest
        for batch in batches:
            for same, text in zip(batch.column("same").to_pylist(), batch.column("text").to_pylist(), strict=True):
                text = BLANK + text.replace(" ", BLANK)
                for number, low in enumerate(range(0, len(text), chunk)):
                    left = max(0, low - around)
                    row = {"same": same, "chunk": number, "around": text[left : low + chunk + around], "low": low - left, "high": min(len(text), low + chunk) - left}
                    yield pa.RecordBatch.from_pylist([row])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [
                (same, number, a, a_past, b, b_past, weight)
                for same, number, text, low, high in rows.itertuples(index=False)
                for (a, a_past), ends in codec(model).matrix(text, low, high).items()
                for (b, b_past), weight in ends.items()
            ]
            yield pd.DataFrame(found, columns=["same", "chunk", "a", "a_past", "b", "b_past", "weight"])

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        chunks: list[Matrix] = [{} for _ in range(rows["chunk"].max() + 1)]
        for number, a, a_past, b, b_past, weight in rows.drop(columns="same").itertuples(index=False):
            chunks[number].setdefault((a, a_past), {})[(b, b_past)] = weight
        states = boundary_states(chunks)
        return pd.DataFrame(
            [(rows["same"].iloc[0], k, *states[k], *states[k + 1]) for k in range(len(chunks))],
            columns=["same", "chunk", "a", "a_past", "b", "b_past"],
        )

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [
                codec(model).trace(r["around"], r["low"], r["high"], (r["a"], r["a_past"]), (r["b"], r["b_past"]))
                for r in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("same"), batch.column("chunk"), _id_lists(ids)], names=["same", "chunk", "ids"]
            )

    chunks = stored(
        texts.mapInArrow(split, "same string, chunk long, around string, low long, high long").repartition("same", "chunk"),
        "text-chunks",
    )
    states = "same string, chunk long, a string, a_past long, b string, b_past long"
    found = chunks.mapInPandas(matrices, f"{states}, weight double").groupBy("same").applyInPandas(settled, states)
    return (
        chunks.join(found, ["same", "chunk"])
        .mapInArrow(traced, "same string, chunk long, ids array<int>")
        .groupBy("same")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("token_ids"))
    )


def encoded(docs: DataFrame, model: str, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, text_md5, token_ids`` of every whole text, without begin, end or other added tokens.

    ``model`` is the path of a byte-pair ``.model`` file that every executor can open. Null texts count
    as empty and have no tokens. Rows are kept as they are, repeated ones and null ids included;
    other columns are ignored. Texts longer than ``chunk`` characters are scanned in chunks, with the
    same result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _id_lists([codec(model).encode(text) for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_md5"), ids], names=["doc_id", "text_md5", "token_ids"]
            )

    configure(docs.sparkSession)
    short_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.md5(text.cast("binary")).alias("text_md5"))
    short = docs.where(F.length("text") <= chunk).mapInArrow(encode, "doc_id long, text_md5 string, token_ids array<int>")
    giant = docs.where(F.length("text") > chunk)
    ids = _giant(giant.select(F.col("text_md5").alias("same"), "text").dropDuplicates(["same"]), model, chunk)
    return short.union(
        giant.join(ids, F.col("text_md5") == F.col("same")).select("doc_id", "text_md5", "token_ids")
    )


def decoded(tokens: DataFrame, model: str) -> DataFrame:
    """The rows with the ``text`` of their ``token_ids`` added; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            flat, sizes = ids.flatten().to_numpy().tolist(), ids.value_lengths().fill_null(0).to_pylist()
            ends = accumulate(sizes)
            texts = [codec(model).decode(flat[end - size : end]) for size, end in zip(sizes, ends, strict=True)]
            yield batch.append_column("text", pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    short_batches(tokens.sparkSession)
    return tokens.mapInArrow(decode, f"{fields}, text string")


def token_table(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` and whether decoding the tokens gives back the text."""
    back = decoded(encoded(docs, model), model)
    return back.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.md5(F.col("text").cast("binary")) == F.col("text_md5")).alias("round_trip"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents under the tokenizer in ``TOKENIZER_DIR``."""
    return token_table(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary_path())

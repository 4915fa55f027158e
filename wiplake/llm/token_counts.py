"""Exact token counts of documents, and texts cut to a token budget, without encoding texts again.

A byte-level byte-pair tokenizer first cuts a text into short words and encodes each on its own. For
each word a table holds the token count of every prefix. Sums over these tables answer how many
tokens a text has and where it reaches a budget. Words repeat, so tables are kept between texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wiplake.llm.merges import NEVER, Merges
from wiplake.llm.text import short_batches
from wiplake.session import configure

TOKEN_LIMIT = 1024
KEPT_WORDS = 1_000_000
KEPT_BYTES = 192  # of a word; its counts then fit one byte each

# How byte-level tokenizers split text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Latin, Greek and Cyrillic letters and common punctuation, whose Unicode classes are long settled.
# The tokenizer's own splitter handles other texts, since it may know an older Unicode version.
SETTLED = re.compile("[\u0000-ԯ‐-‧]*")


def _byte_names() -> str:
    """The character that stands for each byte: itself if it shows in print, else 256 and up."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


class _Tables(dict):
    """The token counts of all prefixes of each word, filled on demand."""

    def __init__(self, count: Callable[[str], list[int]]):
        super().__init__()
        self._count = count

    def __missing__(self, word: str) -> bytes | list[int]:
        counts = self._count(word)
        if len(counts) > KEPT_BYTES:
            return counts
        self[word] = kept = bytes(counts)
        return kept


class PrefixCounter:
    """Token counts for the prefixes of texts under one ``tokenizer.json`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ranks = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self._merges = Merges(set(spec["model"]["vocab"]), lambda a, b: ranks.get((a, b), NEVER))
        self._splitter = Tokenizer.from_file(path).pre_tokenizer
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._names = dict(enumerate(_byte_names()))
        self._tables = _Tables(self.word_counts)

    def word_counts(self, word: str) -> list[int]:
        """Token counts of all byte prefixes of one word."""
        return self._merges.prefix_counts(word.encode().decode("latin-1").translate(self._names))

    def words(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)] if text else []

    def _parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text between special tokens, and these tokens."""
        at = 0
        for found in self._special.finditer(text) if self._special else ():
            yield text[at : found.start()], False
            yield found[0], True
            at = found.end()
        yield text[at:], False

    def _make_room(self) -> None:
        if len(self._tables) > KEPT_WORDS:
            self._tables.clear()

    def count(self, text: str) -> int:
        self._make_room()
        return sum(
            1 if special else sum(map(itemgetter(-1), map(self._tables.__getitem__, self.words(part))))
            for part, special in self._parts(text)
        )

    def cut(self, text: str, budget: int) -> str:
        """The longest start of the text whose tokens fit the budget, words being cut as in the text."""
        self._make_room()
        used = at = 0
        for part, special in self._parts(text):
            for word in [part] if special else self.words(part):
                counts = (0, 1) if special else self._tables[word]
                if used + counts[-1] > budget:
                    if special:
                        return text[:at]
                    fits = [k for k in range(len(word) + 1) if used + counts[len(word[:k].encode())] <= budget]
                    return text[: at + max(fits, default=0)]
                used += counts[-1]
                at += len(word)
        return text


@cache
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes, tokens and whether the tokens exceed ``limit`` for every document.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json`` that every executor can open. Null
    texts count as empty, with no bytes and no tokens. Rows are kept as they are, repeated ones and
    null ids included; other columns are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer).count
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            n = [count(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(text.encode()) for text in texts], pa.int64()),
                    pa.array(n, pa.int64()),
                    pa.array([x > limit for x in n], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    configure(docs.sparkSession)
    short_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def cut_to_budget(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """The documents with each text cut to at most ``budget`` tokens; null texts stay null."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            i = batch.schema.get_field_index("text")
            texts = [None if text is None else counter.cut(text, budget) for text in batch.column(i).to_pylist()]
            yield batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))

    short_batches(docs.sparkSession)
    return docs.mapInArrow(cut, docs.schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the byte-level tokenizer in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

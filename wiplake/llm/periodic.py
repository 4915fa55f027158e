"""Find passages that repeat themselves over and over, and cut each of them to its first period.

A run is a stretch of words with a period: words that far apart are identical. Short periods are found by
comparing all words with the ones a few places on. For each longer scale, every block of as many words
gets a name, and the blocks with the lowest name in some window are marked. Inside a run the same blocks
are marked one period later again, so neighbouring marks with equal names give the period and a place
to start from; the run's ends are then found by comparing words. A scale marks few blocks, so the work
stays in proportion to the text, whatever the periods.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiplake.llm.text import mixed, short_batches, span_hashes, utf8, word_spans
from wiplake.session import configure

MIN_PERIODS = 4
MIN_WORDS = 6
SCANNED_PERIODS = 8  # a power of two; longer periods are found by marked blocks
WORDS_AT_ONCE = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


def _scanned(words: np.ndarray, period: int) -> np.ndarray:
    """Rows ``start, end, period`` of all stretches whose words are equal at one distance."""
    edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
    return np.column_stack([edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period)])


def _lowest_of_window(names: np.ndarray, width: int) -> np.ndarray:
    """Places of the names that are the lowest of any ``width`` neighbours, a power of two; ties all count."""
    low, step = names, 1
    while step < width:
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    high, step = np.pad(low, width - 1), 1
    while step < width:
        high, step = np.maximum(high[:-step], high[step:]), 2 * step
    return np.flatnonzero(high == names)


def _extended(words: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows ``start, end, period`` of whole stretches from parts in which words equal those a period on."""
    ahead = np.arange(64)
    last = len(words) - 1
    for ends, way in ((start, -1), (end, 1)):
        going = np.arange(len(ends))
        while len(going):
            place = ends[going, None] + way * ahead - (way < 0)
            other = words[np.clip(place + period[going, None], 0, last)]
            differs = np.column_stack([words[np.clip(place, 0, last)] != other, np.ones(len(going), bool)])
            steps = differs.argmax(axis=1)
            ends[going] += way * steps
            going = going[steps == len(ahead)]
    return np.column_stack([start, end + period, period])


def _seeded(words: np.ndarray, texts: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches of longer periods; ``texts`` are the texts' sizes, each with the mark behind it."""
    names, at, size = words[1:], np.arange(1, len(words)), 1
    while True:
        size *= 2
        # A run of a period above half the block's size is this long at least.
        long = texts > MIN_PERIODS * (max(size // 2, SCANNED_PERIODS) + 1)
        kept = np.repeat(long, texts)
        names, at, texts = names[kept], at[kept], texts[long]
        if not len(texts):
            return
        names = mixed(names * np.uint64(0x9E3779B97F4A7C15) + np.roll(names, -size // 2))
        if size <= SCANNED_PERIODS:
            continue
        marked = _lowest_of_window(names, size // 2)
        marked = marked[np.argsort(names[marked], kind="stable")]
        period = np.diff(marked)
        found = np.flatnonzero((np.diff(names[marked]) == 0) & (period > size // 2) & (period <= size))
        start, period = at[marked[found]], period[found]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        # Blocks that touch belong to one stretch.
        new = np.ones(len(start), bool)
        new[1:] = (np.diff(period) != 0) | (np.diff(start) > size)
        first = np.flatnonzero(new)
        end = start[np.append(first[1:], len(start))[: len(first)] - 1] + size
        yield _extended(words, start[first], end, period[first])


def word_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of a list of texts, as rows ``start, length, period``, and the n + 1 offsets of the texts' runs.

    ``words`` are hashes of the texts' words and ``offsets`` the texts' n + 1 offsets in them. Starts count
    from the text's first word. Runs are ordered by start, then period.
    """
    sizes = np.diff(offsets)
    # A mark of its own before, between and after the texts keeps stretches within them.
    marks = offsets + np.arange(len(offsets))
    joined = np.empty(len(words) + len(marks), np.uint64)
    inner = np.ones(len(joined), bool)
    inner[marks] = False
    joined[inner] = words
    joined[marks] = mixed(np.arange(len(marks), dtype=np.uint64) + np.uint64(1 << 63))
    found = [_scanned(joined, p) for p in range(1, min(SCANNED_PERIODS, len(joined) - 1) + 1)]
    start, end, period = np.concatenate([*found, *_seeded(joined, sizes + 1), np.zeros((0, 3), int)]).T
    enough = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[enough], end[enough], period[enough]
    # A multiple of the smallest period gives the same stretch again.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    start, length, period = start[order], (end - start)[order], period[order]
    text = np.searchsorted(marks, start) - 1
    return np.column_stack([start - marks[text] - 1, length, period]), np.searchsorted(text, np.arange(len(offsets)))


def _texts_at_once(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``WORDS_AT_ONCE`` words together, or one longer text."""
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + WORDS_AT_ONCE, "right")) - 1)
        yield i, j
        i = j


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = utf8(batch.column("text"))
        starts, ends, offsets = word_spans(data, at)
        words = span_hashes(data, starts, ends)
        for i, j in _texts_at_once(offsets):
            runs, run_offsets = word_runs(words[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            texts = []
            for k in range(i, j):
                # Splits at the same bytes as word_spans.
                own = data[at[k] : at[k + 1]].tobytes().split()
                kept = np.ones(len(own), bool)
                for start, length, period in runs[run_offsets[k - i] : run_offsets[k - i + 1]].tolist():
                    kept[start + period : start + length] = False
                texts.append(b" ".join(own if kept.all() else compress(own, kept)).decode())
            rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(i, j - i),
                    pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), rows),
                    pa.array(texts, pa.string()),
                ],
                names=["doc_id", "runs", "text"],
            )


def without_repetition(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` for each row: all periodic runs, and the text with each cut to its first period.

    A word is a run of characters other than space and the control characters 9 to 13. A run is a stretch
    of words whose smallest period fits into it four times or more and that no neighbouring word extends;
    it has six words or more. ``runs`` has each run's first word, numbered from 0, its length and its
    period in words, by start and then period. Runs can overlap; a word goes if any run holds it after its
    first period. The other words are joined by single spaces.

    Null, empty and blank texts have no runs and give an empty text. Rows that repeat an id or a text are
    treated alike and all stay. Other columns are ignored; no rows give no rows.
    """
    configure(docs.sparkSession)
    short_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_shortened, f"doc_id long, runs {RUNS}, text string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself, its most repetitive run, and digests to compare results by.

    The run reported has the most periods; among equals the one that starts first, then the one with the
    shortest period. Documents without a run have nulls there. ``runs_sha256`` covers a line
    ``start,length,period`` for every run, ``collapsed_sha256`` the shortened text. Rows are treated as
    :func:`without_repetition` says.
    """
    most = F.expr(
        "array_max(transform(runs, r -> struct(r.length / r.period as periods, -r.start as start, -r.period as period, r.length)))"
    )
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return without_repetition(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), lines.alias("lines"), "text"
    ).select(
        "doc_id",
        "n_runs",
        (-F.col("most.start")).alias("start"),
        "most.length",
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

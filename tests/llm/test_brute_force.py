"""Corpus operators against plain versions of the same rules, on rows made up for each test."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest

from wiplake.llm import embeddings, fingerprints, mixing, token_counts, toxicity, warc


@pytest.fixture(scope="module")
def words():
    r = random.Random(17)
    return ["".join(r.choices("abcdefghij", k=r.randrange(3, 8))) for _ in range(500)]


def jaccard(a: str, b: str) -> float:
    x, y = ({tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in (a, b))
    return len(x & y) / len(x | y)


def test_likeness_of_fingerprints_estimates_true_similarity(spark, words):
    r = random.Random(1)
    texts = [" ".join(r.choices(words, k=r.randrange(60, 300)))]
    for _ in range(79):
        # Each text keeps a part of the one before it.
        own = texts[-1].split()
        kept = own[: int(len(own) * r.random())]
        texts.append(" ".join(kept + r.choices(words, k=r.randrange(30, 200))))
    rows = fingerprints.fingerprint_stability(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    errors = []
    for row in rows.collect():
        text, following = texts[row.doc_id], texts[row.doc_id - 1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(text)
        errors += [row.near_edited - jaccard(text, edited), row.near_next - jaccard(text, following)]
    assert len(errors) == 160
    assert np.abs(errors).max() < 0.2 and abs(np.mean(errors)) < 0.015


def shared_by_weight(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share out one and a half times all sizes, again and again, until no source is over twice its size."""
    names = sorted(x for x in sizes if x is not None) + [x for x in sizes if x is None]
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    left, found = 1.5 * sum(sizes.values()), {}
    while True:
        level = left / sum(weights[x] for x in names)
        full = [x for x in names if weights[x] * level > 2 * sizes[x]]
        if not full:
            return found | {x: weights[x] * level for x in names}
        found |= {x: 2.0 * sizes[x] for x in full}
        left -= sum(2 * sizes[x] for x in full)
        names = [x for x in names if x not in full]


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_repeated_sharing(spark, seed):
    r = random.Random(seed)
    sizes = {name: int(10 ** r.uniform(1, 5)) for name in ["b", "B", "é", "｡", "\U0001f600", "a b", "", None]}
    rows = [(name, part) for name, size in sizes.items() for part in (size // 3, size - size // 3)]
    got = {x.source: x.target for x in mixing.targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert got == pytest.approx(shared_by_weight(sizes))


def test_toxic_texts_are_told_apart(spark, words):
    r = random.Random(3)
    insults = ["zorgwit", "quabnik", "vexlout", "wumpkrat", "yuzzdolt", "xilfoon"]  # made up for this test
    rows = []
    for i in range(900):
        toxic = int(i % 6 == 0)
        text = r.choices(words, k=r.randrange(20, 200)) + toxic * r.choices(insults, k=4)
        r.shuffle(text)
        rows.append((i, " ".join(text), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    classifier = toxicity.learn(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    scores = {x.doc_id: x.score for x in toxicity.score(table.where("doc_id >= 600"), classifier).collect()}
    wrong = [i for i, _, toxic in rows[600:] if (scores[i] >= toxicity.TOXIC_FROM) != toxic]
    assert len(scores) == 300 and len(wrong) <= 3


def test_texts_are_cut_where_their_tokens_reach_the_budget(words):
    counter = token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(4)
    for long in ("x" * 500, "é한" * 90):
        text = " ".join([*r.choices(words, k=12), long, *r.choices(words, k=5)])
        split = counter.words(text)
        total = counter.count(text)
        assert total == sum(counter.word_counts(word)[-1] for word in split)
        for budget in (0, 1, 7, 40, total - 1, total, total + 1):
            # Tokens of every prefix, with words cut as in the whole text.
            fits, at, used = 0, 0, 0
            for word in split:
                counts = counter.word_counts(word)
                fits = max([fits, *(at + k for k in range(len(word) + 1) if used + counts[len(word[:k].encode())] <= budget)])
                at, used = at + len(word), used + counts[-1]
                if used > budget:
                    break
            assert counter.cut(text, budget) == text[:fits]


def test_records_of_equal_payloads_point_to_the_last_page(spark, scratch):
    r = random.Random(5)
    payloads = [None, "", "é", "<p>a</p>", "<p>b</p>" * 3000, *(f"<i>{k}</i>" for k in range(20))]
    pages = [(i * 3, f"http://made.up/{i}", r.choice(payloads)) for i in range(120)]
    table = spark.createDataFrame([(*x, "n", 1) for x in pages], "page_id long, url string, html string, payload string, length int")
    index = warc.write_archives(table.repartition(7), f"{scratch}/archives")
    got = {x.page_id: x for x in warc.read_records(index, f"{scratch}/archives").collect()}
    last = {(html or "").encode(): i for i, _, html in pages}
    assert len(got) == len(pages)
    for i, _, html in pages:
        payload, row = (html or "").encode(), got[i]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last[payload] == i:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", last[payload], None)


def test_chains_of_vectors_are_one_group(spark):
    r = np.random.default_rng(6)
    ids = r.permutation(1000)[:60].tolist()
    # Neighbours in a chain are 10 degrees apart and link; all others are 20 degrees or more apart.
    turns = np.radians(10 * np.arange(12))
    vectors = []
    for chain in range(5):
        x = np.zeros((12, 10))
        x[:, 2 * chain], x[:, 2 * chain + 1] = np.cos(turns), np.sin(turns)
        vectors += (x * r.uniform(0.1, 9, size=(12, 1))).tolist()
    rows = [(i, x, 1, "n", 2) for i, x in zip(ids, vectors, strict=True)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string, space int")
    got = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in embeddings.near_duplicates(table).collect()}
    lowest = [min(ids[k - k % 12 : k - k % 12 + 12]) for k in range(60)]
    assert got == {i: (1 if k % 12 in (0, 11) else 2, low, i == low) for k, (i, low) in enumerate(zip(ids, lowest, strict=True))}
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_index_visits_enough_cells_for_the_target_recall():
    r = np.random.default_rng(7)
    x = r.normal(size=(3000, 48))
    index = embeddings.MultiIndex(x, 40, min_cosine=0.3)
    a = embeddings.unit(r.normal(size=(1000, 48)))
    aside = r.normal(size=a.shape)
    aside -= (aside * a).sum(axis=1, keepdims=True) * a
    b = 0.3 * a + np.sqrt(1 - 0.3**2) * embeddings.unit(aside)
    there, back = index.nearest(a), index.nearest(b)
    met = (there == back[:, :1]).any(axis=1) | (back == there[:, :1]).any(axis=1)
    assert met.mean() > 0.97

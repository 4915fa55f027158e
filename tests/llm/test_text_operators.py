"""Corpus operators on small made-up texts, against brute force, the tokenizer libraries or exact rules."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wiplake.llm import fingerprints, language, links, mixing, ngram_join, pieces, token_counts, toxicity
from wiplake.llm.text import DistinctWords, text_shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, component_id string, node string"
ODD_TEXTS = [None, "", " \n\t ", "a", "a b c d", "x" * 70_000, "word " * 20_000, "한국어 텍스트 ½", "▁x ▁", "a  b \n\n c "]


def docs(spark, texts, ids=None, source="s", lang="en"):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, lang, source, "x", "y", "z") for i, t in zip(ids, texts, strict=True)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and very long texts, a null id and repeated rows, with clashing column names."""
    ids = [None, *range(1, len(ODD_TEXTS))]
    return docs(spark, ODD_TEXTS + ODD_TEXTS[:4], ids + ids[:4])


@pytest.fixture(scope="module")
def words():
    r = random.Random(7)
    return ["".join(r.choices("abcdefgh", k=r.randrange(2, 7))) for _ in range(400)]


def test_words_and_shingles_of_texts_that_touch():
    texts = pa.array(["a b c d e f", None, "A B c d e f", "f", "g", " "])
    shingles, offsets = text_shingles(texts)
    assert np.diff(offsets).tolist() == [2, 0, 2, 1, 1, 0]
    assert shingles[:2].tolist() == shingles[2:4].tolist() and shingles[4] != shingles[5]
    counted = DistinctWords(texts)
    assert counted.sums(np.ones(len(counted))).tolist() == [6, 0, 6, 1, 1, 0]


def test_fingerprints_follow_descending_ids(spark, odd, words):
    r = random.Random(1)
    texts = [" ".join(r.choices(words, k=200)) for _ in range(60)]
    got = {x.doc_id: x for x in fingerprints.fingerprint_stability(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        edited = fingerprints.edited_text(text, texts[i - 1])
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited > 0.15 and got[i].near_next < 0.1
    rows = fingerprints.fingerprint_stability(odd).collect()
    assert len(rows) == odd.count()
    assert len({x.fingerprint for x in rows if x.n_chars == 0}) == 1
    assert fingerprints.fingerprint_stability(odd.limit(0)).count() == 0


def test_fingerprints_group_near_copies_anywhere(spark, words):
    r = random.Random(4)
    base = [r.choices(words, k=120) for _ in range(40)]
    texts = [" ".join(x) for x in base]
    texts += [" ".join([*x[:-2], "new", "end"]) for x in base[:20]] + texts[:5] + ["", " "]
    # The last row gives another document's text to an id that has a text of its own.
    rows = fingerprints.fingerprint_stability(docs(spark, [*texts, texts[7]], [*range(len(texts)), 39])).collect()
    got = sorted((x.doc_id, x.component_id) for x in rows)
    assert got == sorted([*((i, i) for i in range(40)), *((40 + i, i) for i in range(20)), *((60 + i, i) for i in range(5)), (65, 65), (66, 66), (39, 7)])


def test_near_copies_match_brute_force(spark, odd, words):
    r = random.Random(2)
    texts = []
    for _ in range(8):
        base = r.choices(words, k=80)
        texts += [" ".join(r.choice(words) if r.random() < 0.01 else w for w in base) for _ in range(12)]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(76)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {x.doc_id: x.component_id for x in ngram_join.similar_documents(docs(spark, texts)).collect()}
    assert got == dict(enumerate(group))
    rows = ngram_join.similar_documents(odd).collect()
    assert len(rows) == odd.count() and all(x.component_id == x.doc_id for x in rows)
    assert ngram_join.similar_documents(odd.limit(0)).count() == 0


def test_links_among_documents_that_quote_one_passage(spark, words):
    r = random.Random(8)
    passage = r.choices(words, k=60)
    texts = [" ".join(passage + r.choices(words, k=r.randrange(12, 30))) for _ in range(150)]
    texts += [" ".join([*text.split()[:-2], "new", "end"]) for text in texts[:20]]
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "id long, component long, text string")
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    alike = {(a, b) for b in range(len(texts)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    pairs = links.rare_prefix_pairs(rows.union(rows))
    assert alike >= {(i, 150 + i) for i in range(20)}
    assert {tuple(x) for x in links.verified(pairs, rows).collect()} == alike
    assert pairs.count() < 2 * len(alike) + 20


@pytest.fixture
def no_adaptive_plans(spark):
    """Plans are then final, so that their generated code can be shown without running them."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_mix_meets_targets(spark, odd, words):
    r = random.Random(3)
    rows = [(i, " ".join(r.choices(words, k=r.randrange(5, 40))), "en", r.choice(["a", "b", "b", "c", None]), "", "", "") for i in range(600)]
    got = mixing.mixed_sizes(spark.createDataFrame(rows, SCHEMA)).collect()
    total = sum(x["size"] for x in got)
    by_source = {x.source: (x.source_size, x.target) for x in got}
    assert sum(t for _, t in by_source.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in by_source.items():
        assert target <= 2 * size
        assert abs(sum(x["size"] * x.repeats for x in got if x.source == source) - target) <= 40
    assert mixing.mixed_sizes(odd).count() == odd.count()
    assert mixing.mixed_documents(odd.limit(0)).count() == 0


def test_token_counts_match_the_library(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, counter, r = Tokenizer.from_file(path), token_counts.PrefixCounter(path), random.Random(4)
    texts = ["<|endoftext|> hi", "don't  stop\n", "՘ x", *("".join(r.choices(" ab'trsé\n12.,TH", k=40)) for _ in range(300))]
    size = lambda text: len(library.encode(text, add_special_tokens=False))
    assert [counter.count(t) for t in texts] == [size(t) for t in texts]
    assert counter.cut("the cat sat on the mat", 3) == "the cat sat"
    rows = token_counts.token_counts(odd, path).collect()
    assert sorted(x.n_tokens for x in rows) == sorted(size(x.text or "") for x in odd.collect())


def test_pieces_match_the_library_in_any_chunks(spark, odd):
    path = language.vocabulary_path()
    library, r = SentencePieceProcessor(model_file=path), random.Random(5)
    texts = ["".join(r.choices([" ", "  ", "the", "ing", "a", "é", "\n", "한"], k=30)) for _ in range(60)]
    for chunk in (3, 20, 10_000):
        rows = pieces.encoded(docs(spark, texts), path, chunk).collect()
        assert {x.doc_id: list(x.token_ids) for x in rows} == dict(enumerate(library.encode(texts)))
    rows = pieces.token_table(odd, path).collect()
    assert len(rows) == odd.count()
    # The blank's own sign decodes to a blank.
    assert sum(not x.round_trip for x in rows) == 1


def test_forward_sum_equals_all_segmentations():
    model = language.PieceModel(["x", "y"], {b"a": np.array([3.0, 1]), b"ab": np.array([1.0, 5]), b" a": np.array([2.0, 2])})
    chance = {p: model.probability[k] for k, p in enumerate([*(bytes([b]) for b in range(256)), b"ab", b" a"], 1)}

    def total(word: bytes) -> np.ndarray:
        return sum((chance[word[:k]] * total(word[k:]) for k in (1, 2) if word[:k] in chance and len(word) >= k), np.zeros(2)) if word else np.ones(2)

    assert np.allclose(model.scores(pa.array(["abab a"]))[0], np.log(total(b" abab")) + np.log(total(b" a")))


def test_language_and_toxicity_on_held_out_rows(spark, tables_dir, odd):
    truth = {x.doc_id: x.lang for x in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = [x for x in language.document_languages(spark, tables_dir).collect() if x.held_out]
    assert np.mean([truth[x.doc_id] == x.lang_pred for x in rows]) > 0.95
    labels = {x.doc_id: x.toxic for x in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    rows = [x for x in toxicity.document_toxicity(spark, tables_dir).collect() if x.held_out and x.doc_id in labels]
    assert np.mean([x.score for x in rows if labels[x.doc_id]]) > 3 * np.mean([x.score for x in rows if not labels[x.doc_id]])
    model = language.learn(odd, language.vocabulary_path())
    found = {x.doc_id: x.lang_pred for x in language.predict(odd, model).collect()}
    assert found[1] == found[2] == "und" and found[3] == "en"
    nothing = toxicity.learn(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {x.score for x in toxicity.score(odd, nothing).collect()} == {0.5}

"""Web archives by their round trip, and near-duplicate embeddings against all pairs."""

from __future__ import annotations

import base64
import hashlib

import numpy as np

from wiplake.llm import embeddings, warc


def test_archives_give_back_payloads(spark, scratch):
    rows = [(1, "http://a/x y", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", "é" * 90_000), (4, "http://c", "é" * 90_000), (None, "u", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, f"{scratch}/archives")
    got = {x.page_id: x for x in warc.read_records(index, f"{scratch}/archives").collect()}
    assert (got[1].record_type, got[1].refers_to, got[1].payload) == ("revisit", 2, None)
    assert got[2].record_type == got[4].record_type == "response" and bytes(got[4].payload).decode() == "é" * 90_000
    assert got[1].payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode() and got[1].payload_bytes == 4
    assert [x.page_id for x in warc.read_records(index.where("page_id = 3"), f"{scratch}/archives").collect()] == [3]
    assert warc.write_archives(pages.limit(0), f"{scratch}/none").count() == 0


def test_embedding_links_match_all_pairs(spark):
    r = np.random.default_rng(6)
    centres = r.normal(size=(60, 16))
    x = np.repeat(centres, 6, axis=0) + r.normal(size=(360, 16)) * 0.08
    x[5] = x[0]
    labels = [i // 6 % 3 for i in range(360)]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(x, labels, strict=True))]
    # Vectors that link with nothing.
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None, 1.0], 1), (904, x[0].tolist(), None), (905, [], 1)]
    got = {v.vec_id: v for v in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    expected = near.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(360)])
    assert (found <= expected).all() and found.sum() >= 0.9 * expected.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))

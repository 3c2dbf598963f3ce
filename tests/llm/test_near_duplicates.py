"""Near-duplicate documents and embeddings against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from tillroll.llm import embedding_duplicates, simhash
from tillroll.llm.embedding_duplicates import near_duplicate_embeddings
from tillroll.llm.linking import components
from tillroll.llm.simhash import link_fingerprints, near_duplicates


def reachable(ids, near):
    """The smallest id reachable from each position over the matrix of links."""
    top = np.array(ids)
    while True:
        new = np.array([min(top[near[i] | (np.arange(len(ids)) == i)]) for i in range(len(ids))])
        if (new == top).all():
            return top.tolist()
        top = new


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 8)  # several levels and split leaves on few rows
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "One two", "one TWO", "ÉTÉ a b c d", "x " * 50_000]
    for _ in range(12):
        words = rng.choice(["ab", "cd", "ef", "gh", "ij", "kl"], 150).tolist()
        texts += [" ".join(words)] * 2
        for _ in range(6):
            words[rng.integers(150)] = "new"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(3 * i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    bits = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 4
    assert got == {3 * i: (int(b), c) for i, (b, c) in enumerate(zip(bits, reachable([3 * i for i in range(len(bits))], near), strict=True))}


@pytest.mark.parametrize("max_bits", [0, 3, 4])
def test_every_close_pair_of_fingerprints_is_joined(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 20)
    rng = np.random.default_rng(max_bits)
    bits = rng.integers(0, 2**64, 600, dtype=np.uint64)
    for i in range(300, 600):
        bits[i] = bits[i - 300] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, max_bits + i % 2, replace=False)))
    bits = np.unique(bits)
    rows = [(i, int(b)) for i, b in enumerate(bits.view(np.int64))]
    links = link_fingerprints(spark.createDataFrame(rows, "doc_id long, bits long"), max_bits)
    found = {r.node: r.component_id for r in components(links).collect()}
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= max_bits
    assert [found.get(i, i) for i in range(len(bits))] == reachable(range(len(bits)), near)


def test_components_of_chains_and_none(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.node: r.component_id for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_embeddings_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BUCKET_ROWS", 7)
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(12):
        center = rng.normal(size=20)
        rows += [(center + rng.normal(size=20) * 0.11 * rng.random(), int(rng.integers(2))) for _ in range(12)]
        rows += [(center, 1)] * 3
    rows = [(i, [float(v) for v in x.astype(np.float32)], label) for i, (x, label) in enumerate(rows)]
    n = len(rows)
    odd = [None, [], [0.0] * 20, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 20, [1.0] * 20]
    rows += [(n + i, x, None if i > 5 else 1) for i, x in enumerate(odd)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    x = np.array([r[1] for r in rows[:n]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:n]])
    near = (x @ x.T >= 0.98) & (label[:, None] == label[None]) & ~np.eye(n, dtype=bool)
    top = [*reachable(range(n), near), *range(n, n + len(odd))]
    links = [*near.sum(1).tolist(), *[0] * len(odd)]
    got = sorted(near_duplicate_embeddings(frame).collect())
    assert [tuple(r) for r in got] == [(i, links[i], top[i], top[i] == i) for i in range(len(rows))]
    assert sum(links) > 500


def test_empty_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_duplicate_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

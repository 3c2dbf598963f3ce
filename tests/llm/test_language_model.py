"""The three-word model against plain counting, and as a probability distribution."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tillroll.llm.language_model import USUAL, _packed, _store, _unpacked, discounts, document_log_probabilities, look_up, score_texts, train
from tillroll.session import run_folder

TEXTS = ["a b a b c", "a b c", "B a\tc d", "c c c c", "a b", "d", "", None, "a b a b c", "e f g a", "a f"]


def plain_model(texts):
    """Interpolated modified Kneser-Ney over triples, from its definition."""
    triples = Counter()
    for text in texts:
        words = ["|", "|", *(text or "").lower().split(), "|"]
        triples.update(zip(words, words[1:], words[2:], strict=False))
    pairs = Counter(t[1:] for t in triples)
    levels = [Counter(p[1:] for p in pairs), pairs, triples]
    amounts = [discounts(sum(c == k for c in level.values()) for k in (1, 2, 3, 4)) for level in levels]

    def chance(*run):
        counts, amount = levels[len(run) - 1], amounts[len(run) - 1]
        follow = {x: c for x, c in counts.items() if x[:-1] == run[:-1]}
        shorter = chance(*run[1:]) if len(run) > 1 else 1 / (len(counts) + 1)
        if not follow:
            return shorter
        c, left = follow.get(run, 0), sum(amount[min(c, 3)] for c in follow.values())
        return (c - amount[min(c, 3)] + left * shorter) / sum(follow.values())

    return chance, {w for (w,) in levels[0]}


def test_scores_equal_the_definition(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "_score int, text string, words string")
    model = train(docs, run_folder(spark, "test"), range_bytes=5)
    assert model.ranges > 5
    chance, before = plain_model(TEXTS)
    for u, v in product([*before, "new"], repeat=2):
        assert sum(chance(u, v, w) for w in [*before, "unknown"]) == pytest.approx(1)
    asked = ["a b", "a new b", None, "c d e", "new new"]
    rows = score_texts(spark.createDataFrame(list(enumerate(asked)), "id int, text string"), model).orderBy("id").collect()
    for text, row in zip(asked, rows, strict=True):
        words = ["|", "|", *(text or "").split(), "|"]
        want = sum(math.log10(chance(*run)) for run in zip(words, words[1:], words[2:], strict=False))
        assert row["_score"] == pytest.approx(want)
        assert (row["_n_tokens"], row["_n_known"]) == (len(words) - 2, sum(w in before for w in words[2:]))


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id int, text string")
    model = train(docs.limit(0), run_folder(spark, "test"))
    assert [(r["_score"], r["_base"], r["_n_known"]) for r in score_texts(docs, model).collect()] == [(0, 0, 0)] * 2
    assert score_texts(docs.limit(0), model).count() == 0


def test_held_out_documents_and_single_word_scores(spark, sf001):
    docs = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, words in docs.items() if i not in held_out for w in words)
    total = sum(counts.values())
    rows = document_log_probabilities(spark, sf001).collect()
    assert {r.doc_id for r in rows if r.held_out} == held_out and len(rows) == len(docs)
    for r in rows:
        words = docs[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_stored_runs_take_few_bytes_and_are_all_found(tmp_path):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 600_000, np.uint64)
    near = keys[:500]  # neighbours that differ in their last bytes only
    keys = np.unique(np.concatenate([keys, near + np.uint64(1), near ^ np.uint64(1 << 16)]))
    facts = np.repeat(np.array(USUAL["pairs"])[:, None], len(keys), 1)
    facts[:, ::3] = rng.integers(1, 6, (5, 1)) * rng.integers(1, 90, len(facts[0, ::3]))
    _store(tmp_path.as_uri(), "pairs", 0, keys, facts)
    assert (tmp_path / "pairs-0").stat().st_size < 8 * len(keys)
    asked = rng.permutation(np.concatenate([keys, keys[:1000], keys + np.uint64(2), keys ^ np.uint64(1 << 50)]))
    known = dict(zip(keys.tolist(), facts.T.tolist(), strict=True))
    assert look_up(tmp_path.as_uri(), 1, "pairs", asked).T.tolist() == [known.get(key, [0] * 5) for key in asked.tolist()]


def test_packed_numbers_come_back():
    for top in (0, 200, 60_000, 2**31, 2**40):
        numbers = np.array([[0, 1, top], [top, top // 3, 7]])
        assert _unpacked(_packed(numbers), 2, 3).tolist() == numbers.tolist()

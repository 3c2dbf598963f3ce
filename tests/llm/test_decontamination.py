"""Benchmark passages in documents against a search of every word position."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from tillroll.llm import decontamination
from tillroll.llm.decontamination import contamination, find_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        k = min(window, len(other))
        for s in range(len(other) - k + 1 if k else 0):
            for at in range(len(doc) - k + 1):
                if doc[at : at + k] == other[s : s + k]:
                    hit.update(range(at, at + k))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit)


def test_same_as_checking_every_position(spark):
    rng = np.random.default_rng(5)

    def text(n):
        return " ".join(rng.choice(["a", "B", "é", "d4"], n))

    items = [(i, text(n)) for i, n in enumerate([0, 1, 2, 3, 5, 6, 9, 12, 12, 30])] + [(10, "a-a"), (11, None), (3, "zz zz")]
    items = [x for x in items if len(words(x[1])) not in (1, 2)] + [(20, "Rare!"), (21, "rare, pair")]
    docs = [(i, text(int(n))) for i, n in enumerate(rng.integers(0, 60, 60))]
    docs += [(60, None), (61, ""), (62, "...\n"), (63, "so RARE a pair"), (64, "x rare-pair"), (64, "x rare-pair"), (None, "rare")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame([(*b, "x") for b in items], "item_id long, text string, doc_id string")
    want = sorted((d or -1, *expected(t, items, 5)) for d, t in docs)
    for block_bytes in (10**6, 60):  # the smaller bound takes several passes
        got = contamination(find_passages(frame, benchmark, window=5, block_bytes=block_bytes)).collect()
        assert sorted((r[0] or -1, *r[1:]) for r in got) == want


def test_repeated_items_are_sent_once(spark, monkeypatch):
    sent, search = [], decontamination._search_block
    monkeypatch.setattr(decontamination, "_search_block", lambda found, items, *rest: sent.extend(items.value) or search(found, items, *rest))
    benchmark = spark.range(500).selectExpr("7L AS item_id", "'one two three' AS text")
    row = contamination(find_passages(spark.createDataFrame([(1, "x one two three")], "doc_id long, text string"), benchmark, block_bytes=100)).first()
    assert sent == [("7", b"one two three")] and (row.n_hit, row.n_items) == (3, 1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = contamination(find_passages(docs, none)).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (2, 0, 0, False)
    assert contamination(find_passages(docs.limit(0), none)).count() == 0

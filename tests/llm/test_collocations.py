"""Mined phrases against a plain count of every phrase."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.collocations import FILTER_BITS, _counted, find_collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def contains(longer: tuple, shorter: tuple) -> bool:
    return any(longer[i : i + len(shorter)] == shorter for i in range(len(longer) - len(shorter) + 1))


def plain_collocations(rows, least, top):
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        found = []
        for p in frequent:
            if any(len(q) > len(p) and contains(q, p) and 100 * f[q] >= 80 * f[p] for q in frequent):
                continue
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score))
    return sorted(out)


def mined(spark, rows, schema="lang string, text string", **options):
    found = find_collocations(spark.createDataFrame(rows, schema), **options)
    assert found.columns == COLUMNS
    return sorted(map(tuple, found.collect()))


def test_equal_to_counting_every_phrase(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "New", "york", "city", "é", "日本", " x", "\x01", "a" * 300, "ﬁ", "🙂"]
    weights = [9, 6, 5, 5, 4, 2, 1, 1, 1, 1, 1, 1]
    gaps = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "!?", "\x0b"]
    rows = [
        (rng.choice(["en", "en", "en", None, "und", "fr"]), "".join(w + rng.choice(gaps) for w in rng.choices(vocabulary, weights, k=rng.randrange(60))))
        for _ in range(400)
    ]
    rows += [("en", "new york city hall opens")] * 40 + [("en", None), ("en", ""), (None, " . "), ("de", "only once here")]
    for options in ({"least": 5, "top": 2000}, {"least": 30, "top": 7}):
        assert mined(spark, rows, chunk=3000, **options) == plain_collocations(rows, **options)


def test_one_long_text_and_clashing_columns(spark):
    rows = [("en", "alpha beta gamma " * 30_000, 1), ("en", "alpha beta gamma " * 30_000, 1)]
    found = mined(spark, rows, "lang string, text string, n long")
    assert found == plain_collocations([r[:2] for r in rows], 30, 2000)


def test_empty_table(spark):
    assert mined(spark, []) == []
    assert mined(spark, [("en", None)]) == []


@pytest.mark.parametrize("frequent_pairs", [None, np.full(FILTER_BITS // 8, 255, np.uint8)], ids=["pairs", "longer"])
def test_counting_holds_little_more_than_word_numbers(frequent_pairs):
    rng = np.random.default_rng(1)
    vocabulary = np.array([f"word{i}" for i in range(20_000)])
    texts = [" ".join(vocabulary[rng.integers(0, len(vocabulary), 1000)]).encode() for _ in range(800)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    size = batch["text"].nbytes
    tracemalloc.start()
    try:
        largest = max(found.nbytes for found in _counted(iter([batch]), frequent_pairs, size))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert largest < 2 * size
    assert peak < 6 * size

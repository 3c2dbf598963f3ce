"""Patterns against plain expressions, gradients against differences, and the tagger on texts kept out of training.

All personal data in here is made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.personal_data import KINDS, WINDOW, document_personal_data, find_personal_data, fit_personal_data, learn_from, personal_spans, training_texts, usual_spans
from tillroll.llm.sequence_tagger import _gradients, fit_tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, *m.span()))
    return found


PIECES = ["a", "b.c", "@", ".", "-", " ", "1", "25", "255.", "0", "+4", "(", ")", "_", "é", "x@y.z", "4111 1111", "1111-1111", "٣", "\n", "+1 (743) 555-3824"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_patterns(text):
    assert usual_spans(text) == plain_spans(text)


def test_patterns_take_linear_time():
    texts = "a" * 2_000_000, "1" * 1_000_000, "a@" * 500_000, "+1 " * 500_000, "@" * 1_000_000, "1." * 500_000
    assert [len(usual_spans(text)) for text in texts] == [0, 0, 0, 0, 0, 125_000]


def test_gradient_and_best_tags():
    rng = np.random.default_rng(4)
    characters, tags, lengths = rng.integers(0, 7, (5, 8)), rng.integers(0, 3, (5, 8)), np.array([8, 3, 1, 6, 8])
    model = fit_tagger(characters, lengths, tags, 7, np.ones((3, 3), bool), size=4, steps=20, rows=8)
    slopes = _gradients(model, characters, lengths, tags)[1]
    for array, slope in zip(model.arrays(), slopes, strict=True):
        step = rng.normal(size=array.shape).astype(np.float32) * 0.01
        array += step
        above = _gradients(model, characters, lengths, tags)[0]
        array -= 2 * step
        below = _gradients(model, characters, lengths, tags)[0]
        array += step
        assert above - below == pytest.approx(2 * float((step * slope).sum()), abs=2e-5)
    from tillroll.llm.sequence_tagger import _run

    emitted, found = model._emitted(_run(model, characters, lengths)[0]), model.tag(characters, lengths)
    for row in (1, 2, 3):
        length = lengths[row]

        def score(path, row=row, length=length):
            return model.begins[path[0]] + sum(emitted[t, row, path[t]] for t in range(length)) + sum(model.follows[a, b] for a, b in itertools.pairwise(path))

        assert tuple(found[row, :length]) == max(itertools.product(range(3), repeat=int(length)), key=score)


@pytest.fixture(scope="module")
def tagger():
    rng = np.random.default_rng(1)
    syllables = "the qui ck brow fo x me ets la zy dog ne ar old sto ne ri ge whi le ra in fal ls o ver se ven hil".split()
    words = ["".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(2000)]
    return fit_personal_data(list(training_texts([" ".join(rng.choice(words, 40)) for _ in range(2000)])))


def test_texts_kept_out_of_training(tagger):
    carriers = ["Please send the parcel to our office in town before noon, or ask at the front desk. " * 3] * 400
    right = wrong = missed = 0
    texts = list(training_texts(carriers, seed=77))
    for (text, spans), found in zip(texts, personal_spans(tagger, [t for t, _ in texts]), strict=True):
        usual, added = {s[:3] for s in found if s[3]}, {s[:3] for s in found if not s[3]}
        assert usual == set(usual_spans(text))
        wanted = {s for s in spans if s not in usual}
        right, wrong, missed = right + len(wanted & added), wrong + len(added - wanted), missed + len(wanted - added)
    assert right / (right + missed) > 0.85 and right / (right + wrong) > 0.85


def test_long_texts_and_clean_ones(tagger):
    clean = "Nothing personal here, only words. In 1999 version 2.0 came out on 2001-05-17 at 14:30. " * 200
    text = clean + "Call (743) 555-0199 now. " + clean
    assert personal_spans(tagger, [clean, "", text]) == [[], [], [("phone", len(clean) + 5, len(clean) + 19, False)]]
    digits = "7" * (5 * WINDOW)
    assert personal_spans(tagger, [digits]) == [[]]


def test_odd_rows(spark, tagger):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (None, "a@b.cd 10.0.0.1", "x"), (3, "é" * 200_000 + " jane@example.org", None)]
    out = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), tagger).collect()
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in out)
    assert found == [
        (0, [("email", 0, 6, True), ("ip", 7, 15, True)]), (1, []), (1, []), (2, []), (3, [("email", 200_001, 200_017, True)])
    ]
    assert set(KINDS) == set(PLAIN)


def test_report_of_a_table(spark, tmp_path):
    rows = [(7, "a@b.cd and c@d.ef or +1 (743) 555-3824 at 10.0.0.1"), (8, "nothing")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = document_personal_data(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    spans = "email:0:6,email:11:17,ip:42:50,phone:21:38"
    assert sorted(map(tuple, out.collect())) == [
        (7, 2, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (8, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_empty_table_gives_a_tagger_all_the_same(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(empty, learn_from(empty, passages=20)).count() == 0

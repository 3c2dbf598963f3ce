"""Fill-in-the-middle texts against plain string slicing, and exact round trips."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm.infilling import PieceTable, arrange, fill_in_middle, restore, restore_texts

TEXTS = st.text(alphabet="ab<>PSM é🙂\n", max_size=30).filter(lambda t: not any(s in t for s in ("<P>", "<S>", "<M>")))


@given(TEXTS, st.integers(0, 30), st.integers(0, 30), st.sampled_from(["psm", "spm"]))
def test_round_trip(text, a, b, form):
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    expected = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    table = arrange(text, first, second, form)
    assert table.text() == expected
    assert table.sha256() == hashlib.sha256(expected.encode()).hexdigest()
    assert restore(expected, form).text() == text


@given(st.lists(st.text(max_size=5), min_size=1, max_size=4), st.lists(st.integers(0, 20), max_size=4))
def test_cutting_keeps_the_text(buffers, places):
    text = "".join(buffers)
    places = sorted(p % (len(text) + 1) for p in places)
    table = PieceTable.of(*buffers).cut(places)
    assert table.text() == text and len(table.pieces) == len(buffers) + len(places)


def sliced(doc_id, text):
    """The expected row of one document, by slicing its text."""
    text, name = text or "", "" if doc_id is None else str(doc_id)
    h = hashlib.sha256(f"1:{name}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if h4 % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text
    return doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text


def test_rows_odd_ones_included(spark):
    texts = [None, "", "x", "holds <S> itself", "é🙂 \n" * 300_000] + [f"text number {i} 日本" for i in range(300)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(7, "text number 2 日本", "b"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = restore_texts(fill_in_middle(docs))
    found = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.text) for r in out.collect()]
    assert sorted(found, key=str) == sorted((sliced(i, t) for i, t, _ in rows), key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    digests = out.selectExpr("output_sha256 = sha2(output, 256) AND text_sha256 = sha2(text, 256) AS same").distinct()
    assert [r.same for r in digests.collect()] == [True]
    assert restore_texts(fill_in_middle(docs.limit(0))).count() == 0

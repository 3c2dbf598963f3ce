"""Token counts and packing against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.packing import pack_documents, plan_patterns
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.tokenization import encode, load

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL = os.path.join(FOLDER, "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(BYTE_LEVEL), reason="no tokenizer files")

# Made-up texts with odd spacing, scripts, special strings and no spaces at all.
TEXTS = ["", " ", "a", "don't stop", "x  y \n z\t", "é" * 50, "<|endoftext|> b", "日本語 テキスト", "🙂 ok", "1234 5", "word " * 3000]


def library_ids(text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(BYTE_LEVEL).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", TEXTS)
def test_ids_are_the_library_s(text):
    assert encode(load(BYTE_LEVEL), text).tolist() == library_ids(text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["the", " ", "  ", "\n", "é", "don't", "42", "<|endoftext|>", "日", ".", " a"]), max_size=200).map("".join))
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_spliced_chunks_equal_one_encoding(file, text):
    tokens = load(os.path.join(FOLDER, file))
    assert encode(tokens, text, chunk=40, overlap=4).tolist() == tokens.encode(text).tolist()


def test_counts_for_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "a b", "x"), (3, "é " * 40_000, "x"), (None, "a b", "x")]
    out = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), BYTE_LEVEL).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in out)[:4] == [(0, 3, 2), (1, 0, 0), (2, 0, 0), (2, 3, 2)]
    assert [(r.n_tokens, r.over_limit) for r in out if r.doc_id == 3] == [(len(library_ids("é " * 40_000)), True)]
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL).count() == 0


def test_sentencepiece_file():
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    assert encode(load(path), "Hello there " * 20).tolist() == sentencepiece.SentencePieceProcessor(model_file=path).encode("Hello there " * 20)


def test_every_token_is_packed_once(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", "same text"] + ["same text"] * 50 + ["w " * int(n) for n in rng.integers(1, 90, 150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    rows = pack_documents(docs, BYTE_LEVEL, capacity=32, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) <= 32
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [x for r in pieces for x in r.ids] == [*library_ids(text or ""), 2]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.length == 32 for r in pieces[1:])
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) <= 32
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 32) + 1


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60), max_size=30))
def test_plan_places_each_length_as_often_as_counted(counts):
    placed = defaultdict(int)
    for pattern, times in plan_patterns(counts, 40):
        assert sum(pattern) <= 40 and times > 0
        for length in pattern:
            placed[length] += times
    assert dict(placed) == counts


def test_empty_table_packs_to_nothing(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL).count() == 0

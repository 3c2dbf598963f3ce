"""The corpus steps: what each removes, and odd tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")


def test_steps_remove_what_they_should_and_keep_the_rest(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    good = STAGES[0][1](spark, docs, sf001)
    assert good.columns == docs.columns
    kept = {r.doc_id for r in good.select("doc_id").collect()}
    assert not [i for i in before - kept if labels.get(i) == 1]
    assert sum(labels.get(i) == 0 for i in kept) <= 2
    packed = corpus_pipeline.run(spark, sf001)
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert left < kept and len(left) > len(before) // 3


def test_texts_that_share_a_doc_id_are_judged_each_by_itself(spark, sf001):
    copied, other = "one two three four five six seven", "red green blue white black brown grey"
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, other), (3, other)], "doc_id long, text string")
    out = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001)
    assert sorted(map(tuple, out.collect())) == [(1, copied), (2, other)]


@pytest.mark.parametrize("name,stage", STAGES)
def test_odd_tables(spark, sf001, name, stage):
    schema = "doc_id long, text string, hits int, score string, length int, _row int, _items string, _Hits int, _score int"
    rows = [(1, None, 1, "x", None), (1, None, 1, "x", None), (2, "", 1, "x", 2), (None, "a b c", 1, None, 3), (None, None, None, None, None)]
    rows = [(*row, 7, "own", 8, 9) for row in rows]
    docs = spark.createDataFrame(rows, schema)
    out = stage(spark, docs, sf001)
    if name == "packing":
        assert out.count() == 5
    else:
        assert out.columns == docs.columns
        assert {tuple(r)[5:] for r in out.collect()} <= {(7, "own", 8, 9)}
    if name == "near_duplicates":
        assert sorted((r.doc_id or 0, r.text) for r in out.where("doc_id IS NOT NULL OR text = 'a b c'").collect()) == [(0, "a b c"), (1, None)]
    assert stage(spark, docs.limit(0), sf001).count() == 0

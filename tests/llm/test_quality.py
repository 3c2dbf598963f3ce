"""The boosted trees against held-out labels, and odd rows."""

from __future__ import annotations

import numpy as np

from tillroll.llm.boosted_trees import fit
from tillroll.llm.quality import document_quality, fit_quality, score_quality


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert model.score(x[:0]).shape == (0,)


def test_held_out_accuracy(spark, sf001):
    scores = document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert scores.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, "", 3), (None, "a b", 3), (2, "x" * 300_000, None)], "doc_id long, text string, score long")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    out = score_quality(docs, fit_quality(docs, labels)).collect()
    assert [r.score for r in out] == [0.5] * 4 and {r.predicted for r in out} == {0}
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0

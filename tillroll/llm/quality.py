"""Scoring documents for quality from statistics of their text."""

from __future__ import annotations

import operator
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.boosted_trees import BoostedTrees, fit
from tillroll.llm.tables import map_batches, read_table

TRAINING_ROWS = 20_000

FEATURES = (
    "log_bytes", "log_words", "mean_word", "upper_share", "digit_share", "symbol_share", "non_ascii_share", "stop_share",
    "comma_share", "symbol_words", "distinct_words", "repeated_neighbours", "top_word", "long_words", "words_per_line", "repeated_lines",
)

_CLASS = np.array([
    0 if 65 <= b <= 90 else 1 if 48 <= b <= 57 else 2 if b > 127 else 3 if chr(b) in ".?!" else 4 if chr(b) in ",;:'\"-"
    else 5 if 33 <= b <= 126 and not chr(b).isalnum() else 6 for b in range(256)
])  # upper, digit, non-ASCII, sentence end, comma-like, other symbol, rest


def text_statistics(text: bytes | None) -> list[float]:
    """The numbers of ``FEATURES`` for one whole UTF-8 text; all zero when it has no words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    size, n = len(text), len(words)
    upper, digit, other, stop, comma, symbol, _ = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=7) / size
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    last = np.fromiter(map(operator.itemgetter(-1), words), np.uint8, n)
    return [
        np.log(size), np.log(n), size / n, upper, digit, symbol, other, stop, comma,
        float((_CLASS[last] == 5).mean()), len(counts) / n, sum(map(operator.eq, words, words[1:])) / n,
        max(counts.values()) / n, sum(len(w) > 20 for w in words) / n, n / len(lines), 1 - len(set(lines)) / len(lines),
    ]  # in the order of FEATURES


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the trees on at most ``rows`` labelled documents, taken by a hash of their id.

    ``labels`` has doc_id and ``quality`` (0 or 1; null is no label).  Only the
    statistics of those documents reach the driver.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = texts.join(F.broadcast(chosen), "doc_id").select("quality", "text")  # at most ``rows`` ids

    def measured(batch):
        return {"quality": batch.column(0), "x": [text_statistics(t) for t in batch.column(1).to_pylist()]}

    found = sorted(map(tuple, map_batches(known, measured, "quality double, x array<double>").collect()))
    x = np.array([f for _, f in found]).reshape(-1, len(FEATURES))
    return fit(x, np.array([q for q, _ in found]))


def score_quality(docs: DataFrame, model: BoostedTrees, threshold: float = 0.7, prefix: str = "") -> DataFrame:
    """``docs`` with ``score`` (probability of good quality) and ``predicted`` (1 when it reaches ``threshold``).

    A null text scores like an empty one.  ``prefix`` goes before the two names;
    columns of ``docs`` that have them already are replaced.
    """
    score, predicted = f"{prefix}score", f"{prefix}predicted"
    kept = docs.drop(score, predicted)
    names = kept.columns

    def scored(batch):
        texts = batch.column(names.index("text")).cast(pa.binary()).to_pylist()
        scores = model.score(np.array([text_statistics(t) for t in texts]).reshape(-1, len(FEATURES)))
        return dict(zip(names, batch.columns, strict=True)) | {score: scores, predicted: (scores >= threshold).astype(np.int32)}

    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return map_batches(kept, scored, f"{schema}, {score} double, {predicted} int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")

"""Finding licence notices in documents and naming the licence's family.

A logistic regression over single words and word pairs is trained on typical
notices, with one class for paragraphs that name no known licence.  Its
probabilities are calibrated on notices left out of a first fit.  A family
counts only if the paragraph also has most of the words and pairs of one of the
family's notices.  Training takes a moment on the session's driver and sees no documents; the
scan is a plan of SQL functions that shuffles only what it found.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.licence_notices import NO_NOTICE, NOTICES
from tillroll.llm.tables import read_table

# Poor words to search for, as most texts have them; the choice affects only the speed.
COMMON = set("a an and any are as at be by can for found free from in is it its law of on or that the this to under use with work you".split())


def terms(text: str) -> list[str]:
    """The distinct lower-case words of a text and its pairs of neighbouring words."""
    words = re.findall("[a-z0-9]+", text.lower())
    return list(dict.fromkeys(words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]))


@dataclass
class LicenceModel:
    """Class names (the last is none), per term one weight for each class, the constant weights, and the notices' terms."""

    classes: list[str]
    weights: dict[str, list[float]]
    constant: list[float]
    templates: list[tuple[str, list[str]]]


def _fit(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 400, rate: float = 0.5, ridge: float = 1e-3) -> np.ndarray:
    """Weights by term and class that minimise the log loss; ``x`` holds 0 and 1 and ends in a constant column."""
    weights, wanted = np.zeros((x.shape[1], classes)), np.eye(classes)[y]
    for _ in range(steps):
        weights -= rate * (x.T @ (_softmax(x @ weights) - wanted) / len(x) + ridge * weights)
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(notices: dict[str, list[str]] = NOTICES, others: list[str] = NO_NOTICE) -> LicenceModel:
    """Fit on all texts, then scale the weights as suited the texts that a first fit had not seen (every third)."""
    classes = [*notices, "none"]
    known = [(terms(t), i) for i, texts in enumerate([*notices.values(), others]) for t in texts]
    vocabulary = sorted({term for found, _ in known for term in found})
    x = np.array([[term in found for term in vocabulary] + [True] for found, _ in ((set(f), i) for f, i in known)], float)
    y = np.array([i for _, i in known])
    left_out = np.arange(len(y)) % 3 == 0
    scores = x[left_out] @ _fit(x[~left_out], y[~left_out], len(classes))

    def loss(scale: float) -> float:
        return -np.log(_softmax(scale * scores)[np.arange(left_out.sum()), y[left_out]]).mean()

    weights = _fit(x, y, len(classes)) * min(np.geomspace(0.25, 8, 40), key=loss)
    templates = [(family, terms(t)) for family, texts in notices.items() for t in texts]
    return LicenceModel(classes, dict(zip(vocabulary, weights.tolist(), strict=False)), weights[-1].tolist(), templates)


def cue(templates: list[tuple[str, list[str]]], least_overlap: float) -> str:
    """A pattern that fits every lower-case text with the ``least_overlap`` share of a notice's terms.

    A text without certain words lacks all terms that contain them.  For each notice,
    words are chosen until too few terms would be left without them.
    """
    chosen: set[str] = set()
    for _, found in templates:
        spare = sum(k / len(found) < least_overlap for k in range(len(found) + 1))  # terms that a text must have
        if not spare:
            return ""
        words = sorted((t for t in found if " " not in t), key=lambda w: (w not in chosen, w in COMMON or w.isdigit(), -len(w)))
        for word in words:
            if sum(chosen.isdisjoint(t.split()) for t in found) < spare:
                break
            chosen.add(word)
    return f"(?<![a-z0-9])(?:{'|'.join(sorted(chosen))})(?![a-z0-9])"


def _windows(docs: DataFrame, pattern: str, most_words: int) -> DataFrame:
    """Every line that has words, alone and with the lines after it, where the text fits ``pattern``.

    ``n`` lines from line ``paragraph`` on; ``_doc`` tells apart documents with one doc_id.  A
    line without words ends a paragraph, and so do ``most_words`` words.
    """
    def fits(text):
        return F.lower(text).rlike(pattern)

    def longer(state, line):
        goes_on = state["open"] & ((state["n"] == 0) | (state["words"] < most_words)) & line.rlike("[A-Za-z0-9]")
        words = F.size(F.split(F.trim(F.regexp_replace(line, "[^A-Za-z0-9]+", " ")), " "))
        more = F.struct((state["words"] + words).alias("words"), (state["n"] + 1).alias("n"), F.lit(True).alias("open"))
        return F.when(goes_on, more).otherwise(F.struct(state["words"].alias("words"), state["n"].alias("n"), F.lit(False).alias("open")))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"), F.lit(True).alias("open"))
    return (
        docs.where(fits(F.col("text")))
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("_doc"), F.split("text", r"\R").alias("_lines"))
        .select("doc_id", "_doc", "_lines", F.posexplode("_lines").alias("paragraph", "_line"))
        .select("doc_id", "_doc", "paragraph", F.slice("_lines", F.col("paragraph") + 1, F.lit(most_words)).alias("_lines"))
        .where(fits(F.array_join("_lines", "\n")))
        .withColumn("_n", F.aggregate("_lines", start, longer, lambda state: state["n"]))
        .where("_n > 0")
        .select("doc_id", "_doc", "paragraph", "_lines", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("n"))
        .select("doc_id", "_doc", "paragraph", "n", F.array_join(F.slice("_lines", F.lit(1), F.col("n")), "\n").alias("text"))
        .where(fits(F.col("text")))
        .distinct()
    )


def _one_row_per_notice(found: DataFrame) -> DataFrame:
    """Of windows that share lines, the one that fits a known notice best.

    The shortest windows tell where notices are, so that neighbouring notices stay
    apart; each may then grow over lines that belong to no other.
    """
    def meet(a, b):
        return (a["paragraph"] < b["paragraph"] + b["n"]) & (b["paragraph"] < a["paragraph"] + a["n"])

    def holds(a, b):
        return (a["paragraph"] <= b["paragraph"]) & (b["paragraph"] + b["n"] <= a["paragraph"] + a["n"])

    def add(kept, window):
        return F.when(F.exists(kept, lambda k: meet(k, window)), kept).otherwise(F.concat(kept, F.array(window)))

    def best(core):
        own = F.filter("_all", lambda w: holds(w, core) & ~F.exists("_cores", lambda k: meet(k, w) & (k["paragraph"] != core["paragraph"])))
        return F.array_max(F.transform(own, lambda w: F.struct(w["overlap"].alias("overlap"), (-w["n"]).alias("less"), w.alias("window"))))["window"]

    window = F.struct("n", (-F.col("overlap")).alias("_misfit"), "paragraph", "family", "probability", "overlap", "text")
    grouped = found.groupBy("doc_id", "_doc").agg(F.array_sort(F.collect_list(window)).alias("_all"))
    cores = grouped.withColumn("_cores", F.aggregate("_all", F.slice("_all", 1, 0), add))
    rows = cores.select("doc_id", F.explode(F.transform("_cores", best)).alias("_w"))
    return rows.select("doc_id", *(F.col(f"_w.{c}").alias(c) for c in ("paragraph", "family", "probability", "overlap", "text"))).distinct()


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def find_licences(docs: DataFrame, model: LicenceModel, least_probability: float = 0.5, least_overlap: float = 0.6) -> DataFrame:
    """One row per licence notice: doc_id, paragraph (from 0), family, probability, overlap and the notice's text.

    A notice is one line or several lines of a paragraph; ``paragraph`` is the number
    of its first line.  ``overlap`` is the share of a known notice's terms that it has.
    Null texts and documents without notices give no rows; repeated rows count once;
    other columns are ignored.
    """
    spark, key = docs.sparkSession, ["doc_id", "_doc", "paragraph", "n", "text"]
    scores = [f"s{i}" for i in range(len(model.classes))]
    weights = _table(
        spark,
        [{"term": t, **dict(zip(scores, w, strict=True))} for t, w in model.weights.items()],
        "term:string," + ",".join(f"{s}:double" for s in scores),
    )
    notices = {family: [terms for f, terms in model.templates if f == family] for family in model.classes[:-1]}
    templates = _table(spark, [{"family": f, "notices": n} for f, n in notices.items()], "family:string,notices:array<array<string>>")

    longest = max(sum(" " in t for t in found) + 1 for _, found in model.templates)
    words = F.filter(F.split(F.lower("text"), "[^a-z0-9]+"), lambda w: w != "")
    pairs = F.zip_with("_words", F.slice("_words", F.lit(2), F.size("_words")), lambda a, b: F.concat_ws(" ", a, b))
    found = (
        _windows(docs, cue(model.templates, least_overlap), 2 * longest)
        .withColumn("_words", words)
        .select(*key, F.explode(F.array_distinct(F.concat("_words", pairs))).alias("term"))
        .join(F.broadcast(weights), "term")  # the terms of the typical notices
        .groupBy(key)
        .agg(*((F.sum(s) + c).alias(s) for s, c in zip(scores, model.constant, strict=True)), F.collect_list("term").alias("_terms"))
    )
    best = F.greatest(*(F.struct(F.col(s).alias("score"), F.lit(name).alias("family")) for s, name in zip(scores, model.classes, strict=True)))
    probability = 1 / sum(F.exp(F.col(s) - F.col("_best.score")) for s in scores)
    overlap = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("_terms"))) / F.size(n)))
    return _one_row_per_notice(
        found.withColumn("_best", best)
        .select(*key, "_terms", F.col("_best.family").alias("family"), probability.alias("probability"))
        .where(F.col("probability") >= least_probability)
        .join(F.broadcast(templates), "family")  # leaves out those of no family
        .select("doc_id", "_doc", "paragraph", "n", "family", "probability", overlap.alias("overlap"), "text")
        .where(F.col("overlap") >= least_overlap)
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read_table(spark, folder, "documents"), train())

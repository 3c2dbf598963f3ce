"""From raw documents to packed training sequences.

Four steps: documents of poor quality go, one document of each group of near
copies stays, documents that repeat benchmark passages go, and the rest is packed
into sequences of 1,024 tokens.  Every step but the last returns the columns
of ``documents``; ``run`` stores each step's rows in the shared folder, so a
lost executor costs work of the step under way only.  A new run starts afresh.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_passages
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import fit_quality, score_quality
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.tables import read_table
from tillroll.session import run_folder


# Columns that the steps add while they work.
WORKING = {"_score", "_predicted", "_row", "_words", "_hits", "_items"}


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with new names for the columns that a step would mix up with its own."""
    mark = "_" * max(map(len, docs.columns))  # makes a name longer than any there is
    return docs.toDF(*[c + mark if c.lower() in WORKING else c for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    apart = _apart(docs)
    return score_quality(apart, model, prefix="_").where("_predicted = 1").select(apart.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their near copies: of each group the smallest doc_id stays, and repeated rows count once.

    A row without doc_id stays unless another row equals it.  Different texts with
    one doc_id are judged each by itself.
    """
    names, docs = docs.columns, _apart(docs)
    row = F.xxhash64("doc_id", "text").alias("_row")
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", row, "text")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    ids = rows.select("doc_id", "_row").distinct()
    first = ids.join(groups, "_row").groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("_first")).select("_first.*")
    copies = ids.join(first, ["doc_id", "_row"], "left_anti")
    return docs.select("*", row).join(copies, ["doc_id", "_row"], "left_anti").select(docs.columns).dropDuplicates().toDF(*names)


def keep_free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    apart = _apart(docs)
    return find_passages(apart, read_table(spark, folder, "benchmark")).where(F.size("_hits") == 0).select(apart.columns).toDF(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's tokens, placed in sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_free_of_benchmarks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over ``documents``; returns the packed pieces."""
    docs, store = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
    return docs

"""Token counts of whole documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import map_batches, read_table
from tillroll.llm.tokenization import encode, load


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Tokens of every ``text``: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a tokenizer file that every worker can open.
    A null text counts as empty (0 bytes, 0 tokens); repeated rows are each
    counted; other columns are ignored.
    """

    def counted(batch):
        tokens = load(tokenizer)
        return {
            "doc_id": batch.column(0),
            "n_tokens": [len(encode(tokens, text)) for text in batch.column(1).to_pylist()],
            "n_bytes": batch.column(2),
        }

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    counts = map_batches(texts, counted, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with the 50k byte-level vocabulary, and whether it exceeds 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), tokenizer)

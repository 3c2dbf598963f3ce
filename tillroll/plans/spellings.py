"""Product descriptions that differ by small typing errors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.groups import linked_groups
from tillroll.operators.numbering import numbered


# Moduli of the three hashes that name a text, and the factor from one character to the next.
PRIMES = (2147483647, 2147483629, 2147483587)
FACTOR = 1103515245


def _remainders(texts: DataFrame) -> DataFrame:
    """For each text (node, text) its hashes with ``at`` 0, and what they are without character ``at``, unless that is a digit.

    A text's hash is a sum over its characters, so those without one character follow from
    running sums, and the work grows with the text's length only.
    """
    primes, factor = PRIMES, FACTOR

    # Defined here so that it travels to the workers whole.
    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, powers = ["node", "at", "h0", "h1", "h2"], [[1] for _ in primes]

        def packed(rows: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(rows, 1)], names=names)

        for batch in batches:
            rows, size = [], 0
            for node, text in zip(batch["node"].to_pylist(), batch["text"].to_pylist(), strict=True):
                letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
                kept = np.append(0, 1 + np.flatnonzero([not letter.isdecimal() for letter in text])).astype(np.int64)
                columns = [np.full(len(kept), node), kept]
                for prime, known in zip(primes, powers, strict=True):
                    while len(known) < len(letters):
                        known.append(known[-1] * factor % prime)
                    sums = np.append(0, np.cumsum((letters + 1) * np.array(known[: len(letters)], np.int64) % prime))
                    after = (sums[-1] - sums[1:]) % prime * pow(factor, -1, prime) % prime
                    columns.append(np.append(sums[-1], sums[:-1] + after)[kept] % prime)
                rows.append(np.stack(columns))
                size += len(kept)
                if size > 500_000:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    return texts.select("node", "text").mapInArrow(remainders, "node long, at long, h0 long, h1 long, h2 long")


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Links (a, b) that join all ``texts`` (node, text) one edit apart, directly or through others.

    An edit inserts, deletes or replaces one character that is no digit.  Every text
    is looked up by what is left without one of its characters.  Texts that leave the
    same at the same place can replace one another: there are at most as many as
    characters exist, and each is linked with the first.  A text that equals what another leaves
    is one insertion away from it.
    """
    rest = ["h0", "h1", "h2"]
    found = _remainders(texts).checkpoint()
    left = found.where("at > 0")
    alike = left.groupBy(*rest, "at").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    replaced = alike.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a != b")
    whole = found.where("at = 0").select(F.col("node").alias("a"), *rest)
    inserted = left.select(F.col("node").alias("b"), *rest).join(whole, rest).select("a", "b")
    return replaced.unionByName(inserted).distinct()


def description_spelling_groups(lines: DataFrame) -> DataFrame:
    """Descriptions that a chain of one-character typing errors joins, with the commonest of each group as suggestion.

    Case does not matter: descriptions are compared and returned in upper case.  Digits never
    count as errors, since sizes and counts tell products apart.  Descriptions without a near one are left out.
    """
    counts = lines.where(F.col("description").isNotNull()).groupBy(F.upper("description").alias("text")).agg(F.count(F.lit(1)).alias("line_count"))
    texts = numbered(counts, "node")
    grouped = texts.join(linked_groups(one_edit_links(texts)), "node")
    best = grouped.groupBy("group").agg(
        F.min(F.struct((-F.col("line_count")).alias("less"), "text")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return grouped.join(best, "group").select(
        F.col("text").alias("description"), F.col("best.text").alias("suggested"), "line_count", "group_size"
    )

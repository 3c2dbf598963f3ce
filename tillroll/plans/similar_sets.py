"""Pairs of customers with similar product sets, found by comparing rows of bits.

Each set is a row of bits, one for each product of the catalogue.  Customers are dealt to a
fixed number of blocks and every two blocks are compared by one task, so what is sent grows with
the customers and not with their pairs.  Only similar pairs leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import let_workers_import

BLOCKS = 12
SHORT = 4  # 64-bit words of the short rows that are compared first
PAIRS_PER_BATCH = 50_000
PAIRS = "customer_a bigint, customer_b bigint, common_codes bigint, jaccard double"


def _rows_of_bits(codes: pa.ListArray, words: int) -> np.ndarray:
    """A bit for each code number, as ``words`` 64-bit words a row."""
    rows = np.zeros((len(codes), words), np.uint64)
    for start in range(0, len(codes), 1000):
        some = codes.slice(start, 1000)
        held = np.zeros((len(some), words * 64), bool)
        held[np.repeat(np.arange(len(some)), some.value_lengths().to_numpy()), some.flatten().to_numpy()] = True
        rows[start : start + len(some)] = np.packbits(held, axis=1).view(np.uint64)
    return rows


def _count(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def similar_pairs(sets: DataFrame, codes: int, fifths: int) -> DataFrame:
    """Pairs of customers whose sets have a Jaccard similarity of at least ``fifths`` / 5.

    ``sets`` has a ``customer_id`` and its ``codes``, distinct numbers below ``codes``.  Two
    sets with similarity t differ in at most (1 - t) / (1 + t) of their summed sizes.  Folded to a few words, rows
    of bits differ in no more bits than before, so most pairs are ruled out by their short rows.
    """
    let_workers_import(sets.sparkSession)
    words = SHORT * (1 + codes // (64 * SHORT))

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, block = table["customer_id"].to_numpy(), table["block"].to_numpy()
        bits = np.concatenate([_rows_of_bits(chunk, words) for chunk in table["codes"].chunks])
        sizes = _count(bits)
        order = np.argsort(sizes, kind="stable")
        one, other = (order[block[order] == k.as_py()] for k in key)
        short = np.bitwise_xor.reduce(bits.reshape(len(bits), -1, SHORT), axis=1)
        other_sizes, other_short, other_bits, other_ids = sizes[other], short[other], bits[other], ids[other]
        found, waiting = [], 0
        for row in one:
            size = sizes[row]
            start, end = np.searchsorted(other_sizes * 5, size * fifths), np.searchsorted(other_sizes * fifths, size * 5, side="right")
            summed = other_sizes[start:end] + size
            at = start + np.flatnonzero(_count(other_short[start:end] ^ short[row]) * (5 + fifths) <= summed * (5 - fifths))
            if key[0] == key[1]:
                at = at[other_ids[at] > ids[row]]
            common = _count(other_bits[at] & bits[row])
            union = other_sizes[at] + size - common
            similar = common * 5 >= union * fifths
            if similar.any():
                pair = np.sort([np.full(similar.sum(), ids[row]), other_ids[at[similar]]], axis=0)
                found.append((*pair, common[similar], common[similar] / union[similar]))
                waiting += len(pair[0])
            if waiting >= PAIRS_PER_BATCH:
                yield _batch(found)
                found, waiting = [], 0
        if found:
            yield _batch(found)

    dealt = sets.withColumn("block", F.pmod(F.xxhash64("customer_id"), F.lit(BLOCKS)).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("with")
    pair = F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")
    meetings = dealt.select("customer_id", "codes", "block", each).select("customer_id", "codes", "block", *pair)
    tasks = BLOCKS * (BLOCKS + 1) // 2  # few rows, but much to compare
    return meetings.repartition(tasks, "one", "other").groupBy("one", "other").applyInArrow(compare, PAIRS)


def _batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    names = ["customer_a", "customer_b", "common_codes", "jaccard"]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found, strict=True)], names=names)

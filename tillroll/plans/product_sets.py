"""Sets of products often bought together, counted on bits.

Each batch of baskets becomes one row of bits per product, a bit for each basket.
The baskets that hold a whole set are then found by combining rows of bits.

First come the pairs.  Then the baskets of each product, with the products that often
occur beside it, are brought together and searched for larger sets, each product by a task
of its own.  A basket takes one bit there, and only in the rows of often paired products, so even the most common
product stays small.  Products and pairs that reach a share of all baskets are
limited in number by what one basket holds, however many baskets there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import let_workers_import

SETS_PER_BATCH = 10_000


def _bits(held: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of whole 64-bit words."""
    packed = np.packbits(held, axis=1)
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)


def _held(carts: pa.Array, codes: pa.Array) -> np.ndarray:
    """For each of ``codes``, which of the baskets hold it."""
    found = pc.index_in(carts.flatten(), codes)
    known = found.is_valid().to_numpy(zero_copy_only=False)
    held = np.zeros((len(codes), len(carts)), bool)
    held[found.drop_null().to_numpy(), pc.list_parent_indices(carts).to_numpy()[known]] = True
    return held


def _count(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def _larger_sets(chosen: tuple[int, ...], codes: np.ndarray, bits: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sets of ``chosen`` and two or more of ``codes`` with their counts; ``bits`` are the baskets of ``chosen`` with each code."""
    for at in range(len(codes) - 1):
        both = bits[at + 1 :] & bits[at]
        counts = _count(both)
        often = counts >= least
        first, others = (*chosen, int(codes[at])), codes[at + 1 :][often]
        for code, count in zip(others.tolist(), counts[often].tolist(), strict=True):
            yield (*first, code), count
        yield from _larger_sets(first, others, both[often], least)


def frequent_sets(carts: DataFrame, names: list[str], least: int) -> DataFrame:
    """Sets of three or more of ``names`` that at least ``least`` baskets hold: ``stock_codes`` in order, and ``baskets``.

    ``carts`` has one row per basket, its distinct codes in the column ``codes``.
    """
    let_workers_import(carts.sparkSession)
    names = sorted(names)
    carts = carts.select("codes")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, codes = np.zeros((len(names), len(names)), np.int64), pa.array(names, pa.string())
        for batch in batches:
            bits = _bits(_held(batch.column(0), codes))
            for a in range(len(names) - 1):
                counts[a, a + 1 :] += _count(bits[a + 1 :] & bits[a])
        a, b = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(counts[a, b])], names=["a", "b", "n"])

    pairs = carts.mapInArrow(count_pairs, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    beside = defaultdict(list)
    for a, b in sorted((row.a, row.b) for row in pairs.select("a", "b").collect()):
        beside[a].append(b)
    beside = {a: np.array(codes) for a, codes in beside.items() if len(codes) > 1}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = _held(batch.column(0), pa.array(names, pa.string()))
            sold = [a for a in beside if held[a].any()]
            bits = [_bits(held[beside[a]][:, held[a]]).tobytes() for a in sold]
            yield pa.RecordBatch.from_arrays([pa.array(sold, pa.int32()), pa.array(bits, pa.binary())], names=["a", "bits"])

    def search(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = key[0].as_py()
        parts = [np.frombuffer(part, np.uint64).reshape(len(beside[a]), -1) for batch in batches for part in batch.column("bits").to_pylist()]
        found = _larger_sets((a,), beside[a], np.concatenate(parts, axis=1), least)
        while some := list(islice(found, SETS_PER_BATCH)):
            sets, counts = zip(*some, strict=True)
            codes = [[names[code] for code in one] for one in sets]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.list_(pa.string())), pa.array(counts, pa.int64())], names=["stock_codes", "baskets"])

    return carts.mapInArrow(split, "a int, bits binary").groupBy("a").applyInArrow(search, "stock_codes array<string>, baskets long")

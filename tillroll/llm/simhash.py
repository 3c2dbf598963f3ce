"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Pairs within ``max_bits`` are found exactly.  The 64 bits are split into bands;
a pair within 4 bits differs by at most one bit in one of three bands.  Each
band has its own vantage-point tree: at every level the fingerprints are parted
by their Hamming distance (within the band) to a vantage point.  By the triangle
inequality only those just inside the border can have a partner outside it, so
these go to both sides and each leaf can be searched by itself.  Inside a leaf,
fingerprints are ordered by their distance to one more vantage point, and only
those whose distances differ by ``max_bits`` or less are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.linking import close_pairs, components, join_roots, split_groups
from tillroll.llm.tables import fixed, map_batches, read_table

LEAF_ROWS = 1000


def fingerprint(text: bytes | None, words: int) -> int:
    """The SimHash of a UTF-8 text over shingles of ``words`` words, repeats included; 0 without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = sum(
        np.unpackbits(hashes[i : i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for i in range(0, len(hashes), 8192)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed long, for every row; a null text has no words."""

    def made(batch):
        bits = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
        return {"doc_id": batch.column(0), "bits": bits.view(np.int64)}

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return map_batches(texts, made, "doc_id long, bits long")


def _bands(max_bits: int) -> tuple[list[np.uint64], int]:
    """Masks that part the 64 bits, and the distance within which a close pair must be in one of them."""
    count = min(64, max_bits // 2 + 1)
    cuts = [64 * i // count for i in range(count + 1)]
    return [np.uint64((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:], strict=False)], max_bits // count


def _vantage_points(count: int) -> np.ndarray:
    return np.random.default_rng(64).integers(0, 2**64, count, dtype=np.uint64)


def leaves_of(bits: np.ndarray, max_bits: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The row number and leaf of every fingerprint in every tree, border cases in several leaves."""
    rows, leaves = [], []
    masks, near = _bands(max_bits)
    for band, mask in enumerate(masks):
        row, leaf = np.arange(len(bits)), np.full(len(bits), band + 1, np.int64)
        radius = bin(int(mask)).count("1") // 2
        for vantage in _vantage_points(depth):
            distance = np.bitwise_count((bits[row] ^ vantage) & mask).astype(np.int64)
            outside = distance > radius
            border = ~outside & (distance > radius - near)
            row, leaf = np.append(row, row[border]), np.append(2 * leaf + outside, 2 * leaf[border] + 1)
        rows.append(row)
        leaves.append(leaf * len(masks) + band)
    return np.concatenate(rows), np.concatenate(leaves)


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all ``doc_id`` whose ``bits`` are within ``max_bits``; ``distinct`` has each fingerprint once.

    A leaf gives every member one link to the smallest it is joined with, not all pairs.
    """
    # Borders repeat about a sixth of the rows at each level, so a level shrinks the leaves to about 0.58.
    depth = max(0, math.ceil(math.log(max(1, distinct.count()) / LEAF_ROWS) / -math.log(0.585)))

    def dealt(batch):
        bits = batch.column(1).to_numpy().view(np.uint64)
        row, leaf = leaves_of(bits, max_bits, depth)
        return {"doc_id": batch.column(0).take(pa.array(row)), "bits": bits[row].view(np.int64), "leaf": leaf}

    def linked(cell: pa.Table) -> pa.Table:
        bits = cell["bits"].to_numpy().view(np.uint64)
        distance = np.bitwise_count(bits ^ _vantage_points(1)[0]).astype(np.int64)
        order = np.argsort(distance, kind="stable")
        bits, distance, block = bits[order], distance[order], cell["block"].to_numpy()[order]
        ids = cell["doc_id"].to_numpy()[order]

        def close(rows: slice, others: slice) -> np.ndarray:
            near = np.zeros((rows.stop - rows.start, others.stop - others.start), bool)
            reach = int(np.searchsorted(distance, distance[rows.stop - 1] + max_bits, side="right")) - others.start
            near[:, :reach] = np.bitwise_count(bits[rows, None] ^ bits[None, others][:, :reach]) <= max_bits
            return near

        root = np.arange(len(bits))
        for rows, others, near in close_pairs(len(bits), block, close):
            root = join_roots(root, rows, others, near)
        least = ids.copy()
        np.minimum.at(least, root, ids)
        moved = least[root] != ids
        return pa.table({"a": ids[moved], "b": least[root][moved]})

    leaves = map_batches(distinct.select("doc_id", "bits"), dealt, "doc_id long, bits long, leaf long")
    cells = split_groups(leaves, "leaf", 4 * LEAF_ROWS).groupBy("leaf", "low", "high")
    return cells.applyInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over close fingerprints.

    One row per row of ``docs``.  Documents without words share fingerprint zero
    and link like others.  A row without doc_id gets the component of its equals.
    """
    marked = fixed(fingerprints(docs, words))
    first = fixed(marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    joined = components(link_fingerprints(first.where("doc_id IS NOT NULL"), max_bits))
    groups = first.join(joined, first["doc_id"] == joined["node"], "left").select(
        "bits", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles are linked by at most four differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))

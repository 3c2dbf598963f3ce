"""Comparing the rows of large groups in bounded cells, and joining links into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import fixed


def split_groups(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Deal the rows of each ``key`` group out to cells, so that each pair of rows meets in exactly one cell.

    A group of up to ``most`` rows is one cell.  A larger one is cut into blocks
    of about ``most`` rows, and every two blocks, and every block with itself,
    form a cell.  Adds ``low`` and ``high``, the blocks of the cell, and
    ``block``, the row's own: in a cell of two blocks only pairs across them count.
    """
    blocks = rows.groupBy(key).count().where(F.col("count") > most)
    blocks = blocks.select(key, F.ceil(F.col("count") / most).cast("int").alias("_blocks"))
    dealt = rows.join(blocks, key, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(*(F.col(c) for c in rows.columns)), F.col("_blocks")).cast("int")
    met = dealt.withColumn("block", own).withColumn("_met", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return met.select(*rows.columns, "block", F.least("block", "_met").alias("low"), F.greatest("block", "_met").alias("high"))


def close_pairs(n: int, block: np.ndarray, close: Callable[[slice, slice], np.ndarray], step: int = 256) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Tiles of the table of close pairs of a cell's ``n`` rows, each pair once.

    ``close`` tells for two runs of rows which pairs are close.
    """
    across = block.min() != block.max() if n else False
    for start in range(0, n, step):
        rows, others = slice(start, min(start + step, n)), slice(start, n)
        near = close(rows, others)
        near &= np.arange(start, n)[None, :] > np.arange(n)[rows, None]
        if across:
            near &= block[None, others] != block[rows, None]
        yield rows, others, near


def join_roots(root: np.ndarray, rows: slice, others: slice, near: np.ndarray) -> np.ndarray:
    """``root`` (each row's group so far, by its smallest member) after joining the groups of all close pairs."""
    near = near & (root[rows, None] != root[None, others])
    a, b = np.nonzero(near)
    a, b = a + rows.start, b + others.start
    while len(a):
        new = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        while (new != new[new]).any():
            new = new[new]
        root = new[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest node it can reach, for every node of ``links`` (a, b) but the smallest.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then every node ties its smaller neighbours
    and itself to the smallest.  Components become stars in a number of rounds
    that grows with the logarithm of their size.  Each round is stored, so a lost
    executor repeats one round at most.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, before = fixed(edges.distinct()), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component_id"))
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("top"))
        large = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("top").alias("low"))
        tops = large.groupBy("high").agg(F.min("low").alias("top"))
        small = large.join(tops, "high").where("low > top").select(F.col("low").alias("high"), F.col("top").alias("low"))
        edges = fixed(small.unionByName(tops.withColumnRenamed("top", "low")).distinct())

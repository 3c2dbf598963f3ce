"""Joining links into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node it can reach, for every node of ``links`` (a, b).

    In each step a node takes the smallest group among its neighbours' and then that
    group's own group, so long chains close in few steps.  Each step is kept in a
    checkpoint.  A node with many links only makes one side of a join uneven, which
    adaptive execution splits.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("group")).checkpoint()
    before, now = None, groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
    while now != before:
        near = both.join(groups, both.b == groups.node).groupBy("a").agg(F.min("group").alias("near"))
        nearer = groups.join(near, F.col("node") == F.col("a")).select("node", F.least("group", "near").alias("group"))
        above = groups.select(F.col("node").alias("group"), F.col("group").alias("above"))
        groups = nearer.join(above, "group").select("node", F.least("group", "above").alias("group")).checkpoint()
        before, now = now, groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
    return groups

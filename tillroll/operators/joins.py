"""Joining a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` for a join: computed and counted now, and sent to every executor if it has at most ``most`` rows.

    The other side then stays where it is.  With more rows Spark joins by shuffling both.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= most else kept

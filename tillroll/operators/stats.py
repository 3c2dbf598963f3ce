"""Exact group statistics that Spark has no exact decimal aggregate for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import up, whole


def exact_median(df: DataFrame, keys, value: str, name: str, weight: str | None = None) -> DataFrame:
    """Attach the exact, interpolated median of ``value`` within ``keys`` to every row.

    Spark's ``percentile`` works in double precision, which turns the median of
    1.13 and 1.14 into 1.1349999... and rounds it the wrong way.  Here the
    median is found by position in decimal arithmetic: with ``n`` non-NULL
    values counted, it is the mean of the values at positions
    ``floor((n + 1) / 2)`` and ``ceil((n + 1) / 2)`` in ascending order.

    ``weight`` names a column holding how many times each row's value occurs,
    so a caller can first shrink raw rows to a histogram (value, count) with a
    map-side-combined ``groupBy`` and compute the median from that; a hot group
    then costs one row per distinct value, not one per line.  Without it each
    row counts once.  All windows share one partitioning, so Spark shuffles
    and sorts once.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = F.col(weight) if weight else F.lit(1)
    counted = F.when(F.col(value).isNotNull(), w).otherwise(F.lit(0)).cast("bigint")
    staged = df.withColumn("_w", counted)
    ordered = up(keys, value).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_cum", F.sum("_w").over(ordered)).withColumn(
        "_n", F.sum("_w").over(whole(keys))
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    real = F.col(value).isNotNull() & (F.col("_w") > 0)
    lo_value = F.min(F.when(real & (F.col("_cum") >= lo), F.col(value))).over(whole(keys))
    hi_value = F.min(F.when(real & (F.col("_cum") >= hi), F.col(value))).over(whole(keys))
    return (
        staged.withColumn("_lo", lo_value)
        .withColumn("_hi", hi_value)
        .withColumn(name, (F.col("_lo") + F.col("_hi")) / F.lit(2))
        .drop("_w", "_cum", "_n", "_lo", "_hi")
    )

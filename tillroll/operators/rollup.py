"""Whole-table profiles and period roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns: list[str], prefix: str = "null_") -> DataFrame:
    """One row with the number of NULLs in each column.

    Written as a sum of 0/1 flags rather than ``count_if`` so that an empty
    input gives NULLs, not zeros.  It is a single global aggregate: each task
    sums its split and only one partial row per task is shuffled.
    """
    return df.agg(
        *[F.sum(F.col(c).isNull().cast("int")).cast("bigint").alias(f"{prefix}{c}") for c in columns]
    )


def period_rollup(
    df: DataFrame, keys: list[str], period: Column | None, period_name: str | None, measures: list[Column]
) -> DataFrame:
    """Group by entity keys and an optional period expression, then aggregate.

    The base of most reports: rolling lines up to entity x period first lets
    the partial aggregate shrink every split before the shuffle, and the later
    windows see one row per period instead of one per line.
    """
    group = [F.col(k) for k in keys]
    if period is not None:
        group.append(period.alias(period_name))
    return df.groupBy(*group).agg(*measures)

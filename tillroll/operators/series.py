"""Transforms over ordered series: one row per entity and period, stepped in order.

Each transform expects its input already rolled up so that the order key is
unique within the entity (for example one row per customer and month).  The
windows below then run over that small roll-up rather than over raw lines, and
a hot entity contributes only its periods, not its lines, to one task.

The series are sparse: a period without sales has no row, so "previous" and
"next" mean the previous and next *active* period.  NULL periods sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import up


def _keys(keys):
    return [keys] if isinstance(keys, str) else list(keys)


def with_previous(df: DataFrame, keys, order: str, value: str, previous: str, change: str) -> DataFrame:
    """Attach the previous row's value and the change from it.

    The previous value is 0 when there is no previous row or its value is NULL.
    The change is the raw difference, replaced by 0 whenever either side is
    NULL or there is no previous row, so a series' first row shows 0 and 0.
    """
    w = up(_keys(keys), order)
    prev = F.lag(value).over(w)
    return df.withColumn("_prev", prev).select(
        "*",
        F.coalesce(F.col("_prev"), F.lit(0)).alias(previous),
        F.coalesce(F.col(value) - F.col("_prev"), F.lit(0)).alias(change),
    ).drop("_prev")


def with_next_trend(df: DataFrame, keys, order: str, value: str, following: str, flag: str) -> DataFrame:
    """Attach the next row's value (0 if none or NULL) and a trend flag.

    The flag compares next with current exactly: ``Increase``, ``Same`` or
    ``Decrease``; NULL when the current value is NULL.  A positive last value is
    therefore a ``Decrease`` (it is compared with 0).
    """
    w = up(_keys(keys), order)
    nxt = F.coalesce(F.lead(value).over(w), F.lit(0))
    cur = F.col(value)
    return df.withColumn(following, nxt).withColumn(
        flag,
        F.when(F.col(following) > cur, F.lit("Increase"))
        .when(F.col(following) == cur, F.lit("Same"))
        .when(F.col(following) < cur, F.lit("Decrease")),
    )


def framed(keys, order: str, start: int, end: int) -> Window:
    """A row frame ``start`` to ``end`` rows around the current one, entity-wise."""
    return up(_keys(keys) if keys else None, order).rowsBetween(start, end)


def moving_mean(value: str | Column, keys, order: str, before: int, after: int = 0) -> Column:
    """Mean of the non-NULL values ``before`` rows back to ``after`` rows ahead.

    Frames shrink at the ends of a series; they average the rows they have.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.avg(v).over(framed(keys, order, -before, after))


def window_sum(value: str, keys, order: str, start: int, end: int) -> Column:
    return F.sum(value).over(framed(keys, order, start, end))


def running_total(value: str, keys, order: str) -> Column:
    """Sum of the non-NULL values from the start of the series to the current row."""
    return F.sum(value).over(framed(keys, order, Window.unboundedPreceding, 0))


def series_total(value: str, keys, order: str) -> Column:
    """Sum over the whole series.

    It is given the same partitioning and order as the other frames of a report
    so that Spark evaluates all of them in one sorted pass.
    """
    return F.sum(value).over(framed(keys, order, Window.unboundedPreceding, Window.unboundedFollowing))


def first_in_series(value: str, keys, order: str) -> Column:
    """The first row's value, even when it is NULL."""
    return F.first(value, ignorenulls=False).over(
        framed(keys, order, Window.unboundedPreceding, Window.unboundedFollowing)
    )


def last_in_series(value: str, keys, order: str) -> Column:
    """The last row's value, even when it is NULL; needs the full frame."""
    return F.last(value, ignorenulls=False).over(
        framed(keys, order, Window.unboundedPreceding, Window.unboundedFollowing)
    )

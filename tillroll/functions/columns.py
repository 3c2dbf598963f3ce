"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Money stays decimal end to end: equality tests (a trend of
``Same``, ties in a rank) need exact values, and rounding is half away from
zero, which is what ``F.round`` does on decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Header line that opens every file of the landing feed.
FEED_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact line revenue, quantity times unit price; NULL if either is NULL."""
    return col(quantity) * col(unit_price)


def month_start(ts: str | Column = "invoice_date") -> Column:
    """Midnight on the first of the timestamp's month, as a zone-free timestamp.

    Goes through ``date`` instead of ``date_trunc`` so the result keeps the
    zone-free type and never depends on the session time zone.
    """
    return F.trunc(col(ts).cast("date"), "month").cast("timestamp_ntz")


def day_start(ts: str | Column = "invoice_date") -> Column:
    """Midnight of the timestamp's calendar day, zone-free."""
    return col(ts).cast("date").cast("timestamp_ntz")


def calendar_day(ts: str | Column = "invoice_date") -> Column:
    return col(ts).cast("date")


def hour_start(ts: str | Column = "invoice_date") -> Column:
    """The timestamp truncated to its clock hour, zone-free."""
    return F.make_timestamp_ntz(
        F.year(col(ts)), F.month(col(ts)), F.dayofmonth(col(ts)), F.hour(col(ts)), F.lit(0), F.lit(0)
    )


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Wall-clock seconds between two zone-free timestamps, as an exact decimal.

    Subtracting zone-free timestamps gives a day-time interval with no daylight
    saving shift; casting it to decimal yields its length in seconds.
    """
    return (col(end) - col(start)).cast("decimal(24,6)")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Fractional days between two timestamps (seconds / 86,400), unrounded."""
    return elapsed_seconds(start, end) / F.lit(SECONDS_PER_DAY)


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    return elapsed_seconds(start, end) / F.lit(3600)


def round_to(c: str | Column, places: int, type_: str) -> Column:
    """Round half away from zero to ``places`` and cast to the published type."""
    return F.round(col(c), places).cast(type_)


def moment(value: dt.datetime) -> Column:
    """A zone-free timestamp literal, whatever the session's time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def exact_ratio(
    numerator: str | Column, denominator: str | Column, places: int, type_: str, scale: int = 3
) -> Column:
    """numerator / denominator rounded once, half away from zero, to ``places``.

    Long division on exact remainders: the whole part first, then at most three
    decimals at a time, and the last remainder decides the rounding.  Sums of up
    to ``33 - scale`` digits before the point keep every digit.  A zero or NULL
    denominator gives NULL instead of an error, so one bad group cannot fail a job.
    """
    t = f"decimal(38,{scale})"
    n, d = col(numerator).cast(t), F.nullif(col(denominator).cast(t), F.lit(0).cast(t))
    rest, divisor = F.abs(n), F.abs(d)
    digits = F.lit(0).cast("decimal(38,0)")
    for step in [0, *[3] * (places // 3), *[places % 3] * (places % 3 > 0)]:
        shift = F.lit(10**step).cast("decimal(4,0)")
        scaled = (rest * shift).cast(t)
        rest = (scaled % divisor).cast(t)
        digits = (digits * shift + (scaled - rest) / divisor).cast("decimal(38,0)")
    digits = digits + F.when(rest >= divisor - rest, 1).otherwise(0)
    sign = F.when((n < 0) != (d < 0), -1).otherwise(1)
    return (digits.cast("decimal(38,0)") * sign * F.lit(f"1e-{places}").cast(f"decimal({places + 1},{places})")).cast(type_)


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole, rounded half away from zero to 2 places, computed exactly; NULL for a zero or NULL total."""
    return (exact_ratio(part, whole, 4, "decimal(28,4)") * 100).cast("decimal(24,2)")


def percent_label(pct: str | Column) -> Column:
    """A scale-2 decimal as text with a percent sign, like ``12.50%``; NULL stays NULL."""
    return F.concat(col(pct).cast("decimal(24,2)").cast("string"), F.lit("%"))


def is_cancellation(invoice_no: str | Column = "invoice_no") -> Column:
    """A cancellation invoice number starts with ``C``."""
    return col(invoice_no).startswith("C")


def up(keys: list[str] | str | None, *order: str) -> WindowSpec:
    """Window partitioned by ``keys`` and ordered ascending with NULLs last."""
    w = Window.partitionBy(*_as_list(keys)) if keys else Window
    return w.orderBy(*[F.asc_nulls_last(o) for o in order])


def down(keys: list[str] | str | None, *order: str) -> WindowSpec:
    """Window partitioned by ``keys`` and ordered descending with NULLs first.

    NULL counts as the largest value, so a NULL total ranks first.
    """
    w = Window.partitionBy(*_as_list(keys)) if keys else Window
    return w.orderBy(*[F.desc_nulls_first(o) for o in order])


def whole(keys: list[str] | str) -> WindowSpec:
    """The whole partition as one frame, no ordering."""
    return Window.partitionBy(*_as_list(keys))


def _as_list(keys):
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)

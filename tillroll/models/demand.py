"""Next month's demand per product, by exponential smoothing of its share of all sales.

Smoothing shares instead of units keeps a busy season out of a product's own
level: the level says how much of the business a product is, last month's total
says how large the business is.  Months without sales count as zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.history import lines_before

# How much a new month counts against all earlier ones; 1 repeats the last month's share.
SMOOTHING = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 1.0)


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def monthly_series(lines: DataFrame, month: dt.date) -> tuple[DataFrame, int]:
    """Net units per stock code and calendar month before ``month``, and last month's units of all codes.

    One row per code: stock_code, ``last`` (last month's units) and ``months``, from the code's first month on,
    with the code's ``units`` and the ``total`` of all codes in each.  A product's series is
    as long as its life in months.
    """
    monthly = lines_before(lines, month).groupBy("stock_code", _month_number("day").alias("m")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    totals = {row.m: row.units for row in monthly.groupBy("m").agg(F.sum("units").alias("units")).collect()}  # one row a month
    end = month.year * 12 + month.month
    start = min(totals, default=end)
    total = F.array(*[F.lit(totals.get(m, 0)).cast("double") for m in range(start, end)] or [F.lit(0.0)])
    codes = monthly.groupBy("stock_code").agg(
        F.min("m").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("m", "units"))).alias("by_month"),
    )
    months = F.transform(
        F.sequence("first", F.lit(end - 1)),
        lambda m: F.struct(F.coalesce(F.col("by_month")[m], F.lit(0)).alias("units"), total[m - start].alias("total")),
    )
    last = F.coalesce(F.col("by_month")[end - 1], F.lit(0)).alias("last")
    return codes.select("stock_code", last, months.alias("months")), totals.get(end - 1, 0)


def _smoothed(weight: float) -> Column:
    """The level of a product's share after its last month, and the summed error of its forecasts a month ahead."""

    def with_month(state: Column, month: Column) -> Column:
        share = F.when(month.total > 0, month.units / month.total).otherwise(0.0)
        level = F.when(state.level.isNull(), share).otherwise(weight * share + (1 - weight) * state.level)
        missed = F.coalesce(F.abs(month.units - state.level * month.total), F.lit(0.0))
        return F.struct(level.alias("level"), (state.error + missed).alias("error"))

    start = F.struct(F.lit(None).cast("double").alias("level"), F.lit(0.0).alias("error"))
    return F.aggregate("months", start, with_month)


def forecast_demand(lines: DataFrame, month: dt.date) -> DataFrame:
    """Expected net units of ``month`` (its first day) for each stock code sold before: one row per code.

    Columns: stock_code, month, forecast (never negative), last_month_units, months (length of the history).
    The smoothing weight is the one that would have forecast all earlier months best over all products.
    """
    series, total = monthly_series(lines, month)
    states = series.withColumns({f"s{i}": _smoothed(weight) for i, weight in enumerate(SMOOTHING)})
    errors = states.agg(*[F.sum(f"s{i}.error") for i in range(len(SMOOTHING))]).first()
    best = min(range(len(SMOOTHING)), key=lambda i: errors[i] or 0.0)
    expected = F.greatest(_smoothed(SMOOTHING[best]).level * float(total), F.lit(0.0))
    return series.select(
        "stock_code",
        F.lit(month).alias("month"),
        F.round(expected, 3).alias("forecast"),
        F.col("last").cast("long").alias("last_month_units"),
        F.size("months").alias("months"),
    )


def forecast_error(lines: DataFrame, month: dt.date) -> DataFrame:
    """How far forecasts of a past ``month`` were off, summed over products, beside those of repeating the month before.

    One row: products, units_missed, units_missed_by_repeating.  Products first sold in ``month`` count with a forecast of zero.
    """
    after = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    sold = lines_before(lines, after, (after - month).days).groupBy("stock_code").agg(F.sum("quantity").alias("units"))
    both = forecast_demand(lines, month).join(sold, "stock_code", "full").na.fill(0)
    return both.agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.abs(F.col("forecast") - F.col("units"))).alias("units_missed"),
        F.sum(F.abs(F.col("last_month_units") - F.col("units"))).alias("units_missed_by_repeating"),
    )

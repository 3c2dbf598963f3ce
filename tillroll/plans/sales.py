"""Invoice, calendar and country reports over all lines (guests included unless stated).

Each is one or two map-side-combined aggregations; windows, where used, run
over the aggregated days or months of one country, never over raw lines.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    calendar_day,
    elapsed_hours,
    exact_ratio,
    is_cancellation,
    month_start,
    percent_of,
    revenue,
    round_to,
)

# Delay bands of late_line_counts, as (name, upper bound in seconds); a negative delay is "early".
DELAY_BANDS = [("under_1h", 3600), ("under_1d", 86400), ("under_7d", 7 * 86400)]


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("invoice_date").isNotNull())


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One summary row per invoice number: time, buyer, country, lines, codes, units, amount, cancellation.

    The greatest country is taken over distinct ones: Spark sorts the rows of a grouped text maximum.
    """
    countries = lines.select("invoice_no", "country").distinct().groupBy("invoice_no").agg(F.max("country").alias("country"))
    per = lines.groupBy("invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.max("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("stock_code").alias("distinct_codes"),
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.sum(revenue()).alias("total_amount"),
    )
    return per.join(countries, "invoice_no").select(
        "invoice_no", "invoice_date", "customer_id", "country", "line_count", "distinct_codes", "total_qty", "total_amount",
        is_cancellation().alias("is_cancellation"),
    )


CUBE_LINES_PER_TASK = 500_000
CUBE_KEYS = {"all_months": "invoice_month", "all_countries": "country", "all_products": "stock_code"}


def _subtotals(df: DataFrame, *keep: str) -> DataFrame:
    """Each row once for every subset of the cube's keys; keys outside the subset are NULL and flagged."""
    subsets = [
        F.struct(
            *(F.lit(left_out).alias(flag) for flag, left_out in zip(CUBE_KEYS, choice, strict=True)),
            *(F.when(F.lit(not left_out), F.col(key)).alias(key) for key, left_out in zip(CUBE_KEYS.values(), choice, strict=True)),
        )
        for choice in product([False, True], repeat=len(CUBE_KEYS))
    ]
    return df.select(*keep, F.inline(F.array(*subsets)))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Revenue, units, invoices and customers by month, country and product, with all subtotals and the grand total.

    Sums are rolled up before they are repeated for each subtotal.  Distinct
    invoices and customers do not add up, so their distinct combinations with the
    keys are brought together by invoice or customer and counted anew per subtotal;
    the months, countries and products there are bound the rows of one customer.
    There are more tasks for more lines, so that each task's memory stays the same.
    """
    tasks = 1 + lines.count() // CUBE_LINES_PER_TASK
    dated = lines.withColumn("invoice_month", month_start("invoice_date"))
    keys, group = list(CUBE_KEYS.values()), [*CUBE_KEYS, *CUBE_KEYS.values()]
    sums = dated.groupBy(*keys).agg(F.sum(revenue()).alias("revenue"), F.sum("quantity").alias("units"))
    parts = [_subtotals(sums, "revenue", "units")]
    for column, name in [("invoice_no", "invoices"), ("customer_id", "customers")]:
        seen = dated.where(F.col(column).isNotNull()).select(*keys, column).distinct().repartition(tasks, column)
        parts.append(_subtotals(seen, column).distinct().groupBy(*group).agg(F.count(F.lit(1)).alias(name)))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy(*group).agg(
        F.sum("revenue").cast("decimal(33,3)").alias("revenue"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
    )


def cancellation_rate_by_country(lines: DataFrame) -> DataFrame:
    """Per country and month: invoices, cancelled invoices, cancelled amount and the cancel rate."""
    cancel = is_cancellation()
    per = _dated(lines).groupBy("country", month_start("invoice_date").alias("invoice_month")).agg(
        F.countDistinct("invoice_no").alias("invoices"),
        F.countDistinct(F.when(cancel, F.col("invoice_no"))).alias("cancelled_invoices"),
        F.sum(F.when(cancel, revenue())).alias("_amount"),
    )
    return per.select(
        "country",
        "invoice_month",
        "invoices",
        "cancelled_invoices",
        F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(33,3)").alias("cancelled_amount"),
        exact_ratio("cancelled_invoices", "invoices", 4, "decimal(10,4)").alias("cancel_rate"),
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Number of regular invoices (and their lines) per month and count of distinct products."""
    per_invoice = (
        lines.where(~is_cancellation())
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_date").alias("_first"),
            F.countDistinct("stock_code").alias("basket_size"),
            F.count(F.lit(1)).alias("_lines"),
        )
        .where(F.col("_first").isNotNull())
    )
    return per_invoice.groupBy(month_start("_first").alias("invoice_month"), "basket_size").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("_lines").cast("bigint").alias("lines")
    )


def hourly_weekday_profile(lines: DataFrame) -> DataFrame:
    """Net revenue, invoices and lines by weekday (1 = Monday) and hour of the wall-clock time."""
    weekday = ((F.dayofweek("invoice_date") + 5) % 7 + 1).cast("int")
    return _dated(lines).groupBy(weekday.alias("weekday"), F.hour("invoice_date").cast("int").alias("hour")).agg(
        F.sum(revenue()).alias("revenue"),
        F.countDistinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )


def daily_revenue_by_country(lines: DataFrame) -> DataFrame:
    """Net revenue per country and calendar day with a trailing seven-calendar-day sum.

    The frame is a calendar range (``rangeBetween`` on the day number), so days
    without sales add nothing and are not counted as rows.
    """
    daily = _dated(lines).groupBy("country", calendar_day("invoice_date").alias("invoice_day")).agg(
        F.sum(revenue()).alias("revenue")
    )
    day_no = F.unix_date("invoice_day")
    w = Window.partitionBy("country").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "country", "invoice_day", "revenue", F.sum("revenue").over(w).cast("decimal(38,3)").alias("revenue_7d")
    )


def weekly_revenue(lines: DataFrame) -> DataFrame:
    """Business-wide revenue, units, active customers and guest lines per Monday-started week."""
    week = F.date_sub(calendar_day("invoice_date"), (F.dayofweek("invoice_date") + 5) % 7)
    return _dated(lines).groupBy(week.alias("week_start")).agg(
        F.sum(revenue()).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("customer_id").alias("active_customers"),
        F.count(F.when(F.col("customer_id").isNull(), F.lit(1))).alias("guest_lines"),
    )


def country_month_year_change(lines: DataFrame) -> DataFrame:
    """Each country's monthly revenue beside the same month a year earlier, and the change.

    The prior year is found by an equi-join of the monthly roll-up with itself
    shifted twelve months, so months without sales simply find no partner.
    """
    monthly = _dated(lines).groupBy("country", month_start("invoice_date").alias("invoice_month")).agg(
        F.sum(revenue()).alias("revenue")
    )
    prior = monthly.select(
        F.col("country").alias("_c"),
        F.add_months(F.col("invoice_month").cast("date"), 12).cast("timestamp_ntz").alias("_m"),
        F.col("revenue").alias("prior_year_revenue"),
    )
    joined = monthly.join(
        prior, monthly["country"].eqNullSafe(prior["_c"]) & (monthly["invoice_month"] == prior["_m"]), "left"
    )
    change = F.col("revenue") - F.col("prior_year_revenue")
    return joined.select(
        "country",
        "invoice_month",
        "revenue",
        "prior_year_revenue",
        change.cast("decimal(34,3)").alias("yoy_change"),
        percent_of(change, "prior_year_revenue").alias("yoy_pct"),
    )


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Why each country's monthly sales changed: volume, price, newly sold and no longer sold products.

    Cancellations, and lines without units, price or date, do not count.  ``volume_effect`` values a product's
    additional units at last month's mean price, ``price_effect`` is the rest of its change; products sold in only one of
    the two months make up ``new_effect`` and ``lost_effect``.  The four effects add up to the change exactly.

    Lines are summed per product and month first.  Each sum then counts twice, for its own month and as
    the past of the next one, so the months meet in an aggregation and no join is needed.
    """
    sold = _dated(lines).where(~is_cancellation() & (F.col("quantity") > 0) & F.col("unit_price").isNotNull())
    monthly = sold.groupBy("country", month_start().alias("invoice_month"), F.upper("stock_code").alias("code")).agg(
        F.sum("quantity").alias("q"), F.sum(revenue()).cast("decimal(38,3)").alias("r")
    )
    none = F.lit(None)
    now = F.struct("invoice_month", "q", "r", none.cast("bigint").alias("q0"), none.cast("decimal(38,3)").alias("r0"))
    following = F.add_months(F.col("invoice_month").cast("date"), 1).cast("timestamp_ntz")
    past = F.struct(following.alias("invoice_month"), now.q0.alias("q"), now.r0.alias("r"), F.col("q").alias("q0"), F.col("r").alias("r0"))
    both = monthly.select("country", "code", F.inline(F.array(now, past)))
    codes = both.groupBy("country", "invoice_month", "code").agg(*[F.max(c).alias(c) for c in ("q", "r", "q0", "r0")])
    volume = exact_ratio((F.col("q") - F.col("q0")) * F.col("r0"), "q0", 3, "decimal(38,3)")
    kept = F.col("q").isNotNull() & F.col("q0").isNotNull()
    effects = {
        "revenue": F.col("r"),
        "previous_revenue": F.col("r0"),
        "volume_effect": F.when(kept, F.col("volume")),
        "price_effect": F.when(kept, F.col("r") - F.col("r0") - F.col("volume")),
        "new_effect": F.when(F.col("q0").isNull(), F.col("r")),
        "lost_effect": F.when(F.col("q").isNull(), -F.col("r0")),
    }
    sums = codes.withColumn("volume", volume).groupBy("country", "invoice_month").agg(
        F.count("q").alias("sold"), *[F.coalesce(F.sum(e), F.lit(0)).cast("decimal(38,3)").alias(name) for name, e in effects.items()]
    )
    return sums.where("sold > 0").drop("sold")


def guest_share_by_country_month(lines: DataFrame) -> DataFrame:
    """Share of lines and revenue from guest checkouts per country and month."""
    guest = F.col("customer_id").isNull()
    per = _dated(lines).groupBy("country", month_start("invoice_date").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(guest, F.lit(1))).alias("guest_lines"),
        F.sum(revenue()).alias("_rev"),
        F.sum(F.when(guest, revenue())).alias("_grev"),
    )
    zero = F.lit(0).cast("decimal(33,3)")
    return per.select(
        "country",
        "invoice_month",
        "lines",
        "guest_lines",
        F.coalesce(F.col("_rev"), zero).alias("revenue"),
        F.coalesce(F.col("_grev"), zero).alias("guest_revenue"),
        exact_ratio("guest_lines", "lines", 4, "decimal(10,4)").alias("guest_line_share"),
    )


def late_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per invoice day and delay band (ingested_at minus invoice_date), with the largest delay."""
    delay = (F.col("ingested_at") - F.col("invoice_date")).cast("decimal(24,6)")
    band = F.when(delay < 0, F.lit("early"))
    for name, limit in DELAY_BANDS:
        band = band.when(delay < limit, F.lit(name))
    band = band.otherwise(F.lit("late"))
    staged = _dated(lines).select(
        calendar_day("invoice_date").alias("invoice_day"),
        band.alias("band"),
        elapsed_hours("invoice_date", "ingested_at").alias("_hours"),
    )
    return staged.groupBy("invoice_day", "band").agg(
        F.count(F.lit(1)).alias("lines"), round_to(F.max("_hours"), 2, "decimal(20,2)").alias("max_delay_hours")
    )

"""Customer reports: profiles, cohorts, RFM scores, gaps, concentration and churn.

All of them work on *known* lines (customer_id present).  Most first shrink
lines to one row per customer and period with a map-side-combined
``groupBy``; windows and joins then run on that roll-up, so a customer who
holds a large share of all lines costs one row per period, not one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    calendar_day,
    exact_ratio,
    is_cancellation,
    month_start,
    revenue,
    round_to,
    up,
    whole,
)
from tillroll.operators.joins import small_side
from tillroll.operators.ranking import global_rank, ranks_within

# Reference date of the churn and RFM reports: the day after the last trading day.
DEFAULT_AS_OF = dt.date(2011, 12, 10)
# A customer with no purchase in this many days before the reference date has churned.
CHURN_DAYS = 90


def _known(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull())


def _dated_known(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())


def _months_between(later: str, earlier: str):
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def customer_month_rollup(lines: DataFrame) -> DataFrame:
    """Net spend, units, lines and distinct invoices per known customer and calendar month."""
    return _known(lines).groupBy("customer_id", month_start("invoice_date").alias("invoice_month")).agg(
        F.sum(revenue()).alias("total_spend"),
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("invoice_no").alias("invoice_count"),
    )


def customer_lifetime_summary(lines: DataFrame) -> DataFrame:
    """One profile row per known customer: span, invoices, cancellations, lines, spend, months, countries.

    Lines are summed per invoice first, since each distinct count copies its input once.
    """
    month = month_start("invoice_date").alias("_month")
    invoices = _known(lines).groupBy("customer_id", "invoice_no", "country", month).agg(
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(revenue()).alias("_spend"),
    )
    return invoices.groupBy("customer_id").agg(
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.countDistinct("invoice_no").alias("invoice_count"),
        F.countDistinct(F.when(is_cancellation(), F.col("invoice_no"))).alias("cancelled_invoice_count"),
        F.sum("_lines").alias("line_count"),
        F.sum("_spend").cast("decimal(33,3)").alias("total_spend"),
        F.countDistinct("_month").alias("active_months"),
        F.countDistinct("country").alias("country_count"),
    )


def _active_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs of dated known lines."""
    return _dated_known(lines).select("customer_id", month_start("invoice_date").alias("invoice_month")).distinct()


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers first seen in a month who buy again ``months_since`` months later, with the rate.

    The cohort of a customer is found with a window over their active months
    (one row per month), not over their lines.
    """
    active = _active_months(lines).withColumn(
        "cohort_month", F.min("invoice_month").over(whole("customer_id"))
    )
    counts = active.groupBy("cohort_month", _months_between("invoice_month", "cohort_month").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        F.col("months_since").cast("int"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


def _ranked_by_value(df: DataFrame, value: str, rank: str, order: Column) -> DataFrame:
    """``df`` with ``rank``: one more than the number of rows whose ``value``, never NULL, comes earlier in ``order``."""
    earlier = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    values = df.groupBy(value).count().select(value, (1 + F.coalesce(F.sum("count").over(earlier), F.lit(0))).alias(rank))
    return df.join(small_side(values), value)


def customer_rfm_scores(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every known customer with a dated line.

    A score is ``1 + floor(5 L / n)`` where ``L`` counts customers strictly
    worse on that measure.  Money is ranked over all customers with ``global_rank``,
    so no single task sorts them.  Days and invoice counts have few distinct
    values, so those are counted, summed in order and joined back.
    """
    per_customer = _known(lines).groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"),
        F.countDistinct(F.when(~is_cancellation(), F.col("invoice_no"))).alias("frequency"),
        F.sum(revenue()).alias("monetary"),
    )
    scored = per_customer.where(F.col("_last").isNotNull()).withColumn(
        "recency_days", F.datediff(F.lit(as_of), calendar_day("_last")).cast("int")
    )
    scored = global_rank(scored, "monetary", "_m", descending=False, nulls_first=True, total="_n")
    scored = _ranked_by_value(scored, "frequency", "_f", F.asc("frequency"))
    scored = _ranked_by_value(scored, "recency_days", "_r", F.desc("recency_days"))

    def score(rank_col: str):
        # rank - 1 is the number of customers strictly below on this measure
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.col("_n"))).cast("int")

    out = scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )
    return out.withColumn(
        "rfm_code",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def new_vs_returning_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue from customers in their first month, from returning customers, and from guests."""
    dated = lines.where(F.col("invoice_date").isNotNull())
    known = (
        dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("invoice_date").alias("invoice_month"))
        .agg(F.sum(revenue()).alias("_v"))
        .withColumn("_first", F.min("invoice_month").over(whole("customer_id")))
    )
    is_new = F.col("invoice_month") == F.col("_first")
    by_month = known.groupBy("invoice_month").agg(
        F.sum(F.when(is_new, F.col("_v"))).alias("_new"),
        F.sum(F.when(~is_new, F.col("_v"))).alias("_ret"),
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"),
    )
    guests = (
        dated.where(F.col("customer_id").isNull())
        .groupBy(month_start("invoice_date").alias("invoice_month"))
        .agg(F.sum(revenue()).alias("_guest"))
    )
    zero = F.lit(0).cast("decimal(33,3)")
    return by_month.join(guests, "invoice_month", "full_outer").select(
        "invoice_month",
        F.coalesce(F.col("_new").cast("decimal(33,3)"), zero).alias("new_revenue"),
        F.coalesce(F.col("_ret").cast("decimal(33,3)"), zero).alias("returning_revenue"),
        F.coalesce(F.col("_guest").cast("decimal(33,3)"), zero).alias("guest_revenue"),
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
    )


def customer_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Calendar months since the customer's previous active month, per active month."""
    active = _active_months(lines)
    prev = F.lag("invoice_month").over(up("customer_id", "invoice_month"))
    staged = active.withColumn("_prev", prev)
    gap = _months_between("invoice_month", "_prev").cast("int")
    return staged.select(
        "customer_id",
        "invoice_month",
        gap.alias("months_since_previous"),
        (gap - 1).cast("int").alias("skipped_months"),
    )


def customer_interpurchase_days(lines: DataFrame) -> DataFrame:
    """Distinct purchase days per known customer and the mean days between them (2 places)."""
    days = _dated_known(lines).select("customer_id", calendar_day("invoice_date").alias("_day")).distinct()
    spans = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
    )
    gap = exact_ratio(
        F.datediff("last_day", "first_day"), F.nullif(F.col("purchase_days") - 1, F.lit(0)), 2, "decimal(20,2)"
    )
    return spans.select("customer_id", "purchase_days", "first_day", "last_day", gap.alias("mean_gap_days"))


def customer_multi_country(lines: DataFrame) -> DataFrame:
    """Known customers who bought under two or more countries, with the sorted list of them.

    The list per customer is bounded by the number of countries, so
    collecting it is safe however many lines the customer has.
    """
    placed = _known(lines).where(F.col("country").isNotNull())
    per_customer = placed.groupBy("customer_id").agg(
        F.countDistinct("country").alias("country_count"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return per_customer.where(F.col("country_count") >= 2)


def _country_customer_totals(lines: DataFrame) -> DataFrame:
    return (
        _known(lines)
        .groupBy("country", "customer_id")
        .agg(F.sum(revenue()).alias("total_spend"))
        .where(F.col("total_spend").isNotNull())
    )


def customer_revenue_concentration(lines: DataFrame) -> DataFrame:
    """Per country, the share of known-customer revenue held by the top tenth of customers (4 places).

    Customers are numbered within their country by ``ranks_within``, which
    spreads a country holding most customers over many tasks.  Tied totals
    at the cut add the same amount whichever of them is counted.
    """
    totals = _country_customer_totals(lines)
    ranked = ranks_within(
        totals, "country", "total_spend", descending=True, nulls_first=False, row="_pos", count="_n"
    )
    top = F.ceil(F.col("_n") / 10)
    per_country = ranked.groupBy("country").agg(
        F.first("_n").alias("customers"),
        F.sum("total_spend").alias("total_revenue"),
        F.sum(F.when(F.col("_pos") <= top, F.col("total_spend"))).alias("_top"),
    )
    return per_country.select(
        "country",
        F.col("customers").cast("bigint"),
        F.col("total_revenue").cast("decimal(38,3)"),
        F.ceil(F.col("customers") / 10).cast("bigint").alias("top_customers"),
        exact_ratio("_top", "total_revenue", 4, "decimal(20,4)").alias("top_share"),
    )


def customer_spend_percentile_in_country(lines: DataFrame) -> DataFrame:
    """Each customer's standing by spend in each country: share of the other customers below them."""
    totals = _country_customer_totals(lines)
    staged = ranks_within(totals, "country", "total_spend", descending=False, rank="_rank", count="_n").withColumn(
        "_below", F.col("_rank") - 1
    )
    pct = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(F.col("_below") / (F.col("_n") - 1))
    return staged.select("country", "customer_id", "total_spend", pct.cast("double").alias("percentile"))


def customer_monthly_spend_filled(lines: DataFrame) -> DataFrame:
    """Every calendar month from a customer's first to last active month, zeros filled, with a 3-month mean.

    The calendar is generated per customer from their own first and last
    month (``sequence``), so its size is the customer's span in months; the
    monthly totals are joined onto it by (customer, month).
    """
    monthly = (
        _dated_known(lines)
        .groupBy("customer_id", month_start("invoice_date").alias("invoice_month"))
        .agg(F.sum(revenue()).alias("_spend"), F.count(F.lit(1)).alias("_lines"))
    )
    spans = monthly.groupBy("customer_id").agg(F.min("invoice_month").alias("_a"), F.max("invoice_month").alias("_b"))
    calendar = spans.select(
        "customer_id",
        F.explode(
            F.sequence(F.col("_a").cast("date"), F.col("_b").cast("date"), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m"),
    ).select("customer_id", F.col("_m").cast("timestamp_ntz").alias("invoice_month"))
    filled = calendar.join(monthly, ["customer_id", "invoice_month"], "left")
    spend = F.coalesce(F.col("_spend"), F.lit(0).cast("decimal(33,3)")).cast("decimal(33,3)")
    # A month is active when it has a line, even if every amount on it is NULL.
    staged = filled.select(
        "customer_id", "invoice_month", spend.alias("monthly_spend"), F.col("_lines").isNotNull().alias("is_active")
    )
    mean = F.avg("monthly_spend").over(up("customer_id", "invoice_month").rowsBetween(-2, 0))
    return staged.select(
        "customer_id",
        "invoice_month",
        "monthly_spend",
        "is_active",
        round_to(mean, 2, "decimal(34,2)").alias("rolling_3month_avg"),
    )


def customer_churn_flags(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = CHURN_DAYS) -> DataFrame:
    """Known customers whose last purchase on or before ``as_of`` is more than ``days`` days back."""
    upto = _dated_known(lines).where(calendar_day("invoice_date") <= F.lit(as_of))
    last = upto.groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase"))
    since = F.datediff(F.lit(as_of), calendar_day("last_purchase")).cast("int")
    return last.select("customer_id", "last_purchase", since.alias("days_since_last")).withColumn(
        "churned", F.col("days_since_last") > F.lit(days)
    )

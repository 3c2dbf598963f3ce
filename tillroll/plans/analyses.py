"""The sixteen sales analyses: a NULL audit and fifteen window-function reports.

Each function takes a DataFrame of invoice lines (see
``tillroll.sources.INVOICE_LINES``) and returns a DataFrame.  Most plans are lazy; those
that rank over all rows or check the size of a join side run that part at once.  Three populations are used, as each report
states: *known* lines have a customer, *described* lines have a description,
and the revenue reports use every line.  Totals are net: returns and
discounts (negative quantities) are not filtered out, and repeated lines count
each time they occur.

Every report rolls lines up to entity x period first, then applies its window
functions to that roll-up.  The roll-up is map-side combined, so a customer or
country that holds a large share of lines still sends only one row per period
to the window stage.

Results come back in no particular order; pass ``ordered=True`` for the
display order of each report (a global sort, which costs one more shuffle).
Most reports also take ``sales_by_day`` or ``products_by_month`` in place of the
lines and give the same rows, so that many reports can share one pass over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    day_start,
    elapsed_days,
    month_start,
    percent_label,
    percent_of,
    revenue,
    round_to,
)
from tillroll.operators.joins import small_side
from tillroll.operators.ranking import dense_rank_desc, ranked_within, ranks_within, top_k_with_ties
from tillroll.operators.rollup import null_profile, period_rollup
from tillroll.operators.series import (
    first_in_series,
    last_in_series,
    moving_mean,
    running_total,
    series_total,
    window_sum,
    with_next_trend,
    with_previous,
)
from tillroll.operators.stats import exact_median
from tillroll.sources.tables import BUSINESS_COLUMNS

# Sizes of the top-k reports: the five best customers and three best products per country.
TOP_CUSTOMERS = 5
TOP_PRODUCTS_PER_COUNTRY = 3


def _known(lines: DataFrame) -> DataFrame:
    """Lines of identified customers; guest checkouts have no customer_id."""
    return lines.where(F.col("customer_id").isNotNull())


def _described(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("description").isNotNull())


def _sorted(df: DataFrame, ordered: bool, *order) -> DataFrame:
    return df.orderBy(*order) if ordered else df


def sales_by_day(lines: DataFrame) -> DataFrame:
    """Revenue per customer, country and day, for the reports in ``FROM_SALES_BY_DAY``."""
    return lines.groupBy("customer_id", "country", day_start("invoice_date").alias("invoice_date")).agg(
        F.sum(revenue()).alias("_revenue")
    )


def products_by_month(lines: DataFrame) -> DataFrame:
    """Quantity, first and last sale per country, product and month, for the reports in ``FROM_PRODUCTS_BY_MONTH``."""
    rolled = period_rollup(
        lines,
        ["country", "stock_code", "description"],
        month_start("invoice_date"),
        "_month",
        [F.sum("quantity").alias("quantity"), F.min("invoice_date").alias("invoice_date"), F.max("invoice_date").alias("_last_date")],
    )
    return rolled.drop("_month")


def _total_revenue(lines: DataFrame):
    """The summed revenue of lines, or of lines already summed by day."""
    return F.sum("_revenue" if "_revenue" in lines.columns else revenue()).cast("decimal(33,3)")


def customer_month_spend(lines: DataFrame, value: str = "total_spend") -> DataFrame:
    """Net spend per known customer and calendar month, active months only."""
    return period_rollup(
        _known(lines),
        ["customer_id"],
        month_start("invoice_date"),
        "invoice_month",
        [_total_revenue(lines).alias(value)],
    )


def country_month_revenue(lines: DataFrame, value: str = "monthly_revenue") -> DataFrame:
    """Net revenue per country and calendar month over all lines, guests included."""
    return period_rollup(
        lines, ["country"], month_start("invoice_date"), "invoice_month", [_total_revenue(lines).alias(value)]
    )


def null_audit(lines: DataFrame) -> DataFrame:
    """Number of NULLs in each business column, in one row (NULLs on an empty input)."""
    return null_profile(lines, BUSINESS_COLUMNS)


def customer_rank_by_country(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Known customers' net spend per country, dense-ranked within the country, highest first."""
    totals = period_rollup(
        _known(lines), ["country", "customer_id"], None, None, [_total_revenue(lines).alias("total_spend")]
    )
    # Split across range partitions: one country may hold most customers.
    ranked = ranks_within(totals, "country", "total_spend", descending=True, nulls_first=True, dense="customer_rank")
    out = ranked.select("country", "customer_id", "total_spend", F.col("customer_rank").cast("int"))
    return _sorted(out, ordered, F.asc_nulls_last("country"), "customer_rank")


def top_customers_history(lines: DataFrame, top: int = TOP_CUSTOMERS, ordered: bool = False) -> DataFrame:
    """Every line of the customers at the ``top`` highest distinct total spends, with invoice ranks.

    The global rank runs over one row per customer and is cut at ``top``
    immediately, so each partition sends only its few leading customers to
    the single ranking task.  The chosen customers are computed first and, few as
    they are, broadcast, so the fact table is not shuffled to find their lines.

    Invoice ranks are computed on distinct (customer, time, invoice) keys
    rather than on lines, and with ``ranked_within``, which numbers a
    customer's invoices across many range partitions: a customer holding a
    large share of all lines is not sorted by a single task.  The ranks are
    joined back to the lines on the full invoice key, which spreads evenly.
    """
    known = _known(lines)
    totals = known.groupBy("customer_id").agg(F.sum(revenue()).alias("_total"))
    leaders = small_side(
        top_k_with_ties(totals, None, "_total", top, "customer_global_rank").select("customer_id", "customer_global_rank")
    )
    detail = known.join(leaders, "customer_id", "inner")
    invoices = detail.select("customer_id", "invoice_date", "invoice_no").distinct()
    ranks = ranked_within(
        invoices, "customer_id", [F.desc_nulls_first("invoice_date"), F.asc_nulls_last("invoice_no")], "invoice_rank"
    ).withColumnsRenamed({"customer_id": "_c", "invoice_date": "_d", "invoice_no": "_i"})
    joined = detail.join(
        ranks,
        (detail["customer_id"] == ranks["_c"])
        & detail["invoice_date"].eqNullSafe(ranks["_d"])
        & detail["invoice_no"].eqNullSafe(ranks["_i"]),
        "inner",
    )
    out = joined.select(
        "customer_id",
        F.col("customer_global_rank").cast("int"),
        "invoice_date",
        F.col("invoice_rank").cast("int"),
        "description",
        "quantity",
        "unit_price",
    )
    return _sorted(out, ordered, "customer_id", "invoice_rank")


def first_purchase_lines(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """All lines each known customer bought on their first calendar day, across invoices.

    The first day is a plain per-customer minimum (map-side combined); lines
    are then matched on (customer, day), which spreads a hot customer's lines
    over many join partitions instead of sorting all of them in one window.
    When all of a customer's dates are NULL, their undated lines are the answer.
    """
    known = _known(lines).withColumn("_day", day_start("invoice_date"))
    firsts = known.groupBy(F.col("customer_id").alias("_c")).agg(F.min("_day").alias("_first"))
    joined = known.join(
        firsts,
        (known["customer_id"] == firsts["_c"]) & known["_day"].eqNullSafe(firsts["_first"]),
        "inner",
    )
    out = joined.select("customer_id", "invoice_date", "description", "quantity")
    return _sorted(out, ordered, F.asc_nulls_last("invoice_date"))


def top_products_by_country(
    lines: DataFrame, top: int = TOP_PRODUCTS_PER_COUNTRY, ordered: bool = False
) -> DataFrame:
    """Per country, the descriptions at the ``top`` highest distinct net quantities; guests count."""
    totals = period_rollup(
        _described(lines), ["country", "description"], None, None, [F.sum("quantity").alias("total_qty")]
    )
    ranked = top_k_with_ties(totals, "country", "total_qty", top, "product_rank")
    out = ranked.select("country", "description", "total_qty", F.col("product_rank").cast("int"))
    return _sorted(out, ordered, F.asc_nulls_last("country"), "product_rank")


def customer_month_rank(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Each known customer's active months, dense-ranked by that month's spend, highest first."""
    monthly = customer_month_spend(lines, "total_spend")
    ranked = dense_rank_desc(monthly, "customer_id", "total_spend", "monthly_rank")
    out = ranked.select("customer_id", "invoice_month", "total_spend", F.col("monthly_rank").cast("int"))
    return _sorted(out, ordered, "customer_id", "monthly_rank")


def customer_month_change(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Monthly spend beside the previous active month's and the difference (0 and 0 at the start)."""
    monthly = customer_month_spend(lines, "cm_total_spend")
    changed = with_previous(
        monthly, "customer_id", "invoice_month", "cm_total_spend", "pm_total_spend", "cm_pm_difference"
    )
    out = changed.select(
        "customer_id",
        "invoice_month",
        "cm_total_spend",
        F.col("pm_total_spend").cast("decimal(33,3)"),
        F.col("cm_pm_difference").cast("decimal(34,3)"),
    )
    return _sorted(out, ordered, "customer_id", F.asc_nulls_last("invoice_month"))


def customer_next_month_trend(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Monthly spend, the next active month's (0 if none), and Increase / Same / Decrease."""
    monthly = customer_month_spend(lines, "cm_total_spend")
    trended = with_next_trend(monthly, "customer_id", "invoice_month", "cm_total_spend", "nm_total_spend", "trend_flag")
    out = trended.select(
        "customer_id",
        "invoice_month",
        "cm_total_spend",
        F.col("nm_total_spend").cast("decimal(33,3)"),
        "trend_flag",
    )
    return _sorted(out, ordered, "customer_id", F.asc_nulls_last("invoice_month"))


def product_active_period(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Per stock code: greatest description, first and last sale, and elapsed days to 2 places."""
    # The greatest text is taken over distinct ones: Spark sorts the rows of a grouped text maximum.
    named = _described(lines).groupBy("stock_code", "description")
    last_date = "_last_date" if "_last_date" in lines.columns else "invoice_date"
    spans = (
        named.agg(F.min("invoice_date").alias("_first"), F.max(last_date).alias("_last"))
        .groupBy("stock_code")
        .agg(F.max("description").alias("description"), F.min("_first").alias("first_sold"), F.max("_last").alias("last_sold"))
    )
    out = spans.select(
        "stock_code",
        "description",
        "first_sold",
        "last_sold",
        round_to(elapsed_days("first_sold", "last_sold"), 2, "decimal(24,2)").alias("active_days"),
    )
    return _sorted(out, ordered, F.desc_nulls_first("active_days"))


def cumulative_revenue(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Business-wide monthly revenue (rounded to units) and a running total of the unrounded months.

    The running total is a window with no partition, i.e. one task; it runs
    after the monthly roll-up, so that task sees one row per month.
    """
    monthly = period_rollup(lines, [], month_start("invoice_date"), "invoice_month", [_total_revenue(lines).alias("_v")])
    out = monthly.select(
        "invoice_month",
        round_to("_v", 0, "decimal(31,0)").alias("monthly_revenue"),
        running_total("_v", None, "invoice_month").cast("decimal(38,3)").alias("cumulative_revenue"),
    )
    return _sorted(out, ordered, F.asc_nulls_last("invoice_month"))


def customer_moving_avg(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Monthly spend and its mean over this and up to two earlier active months, to 2 places."""
    monthly = customer_month_spend(lines, "monthly_spending")
    out = monthly.select(
        "customer_id",
        "invoice_month",
        "monthly_spending",
        round_to(moving_mean("monthly_spending", "customer_id", "invoice_month", 2), 2, "decimal(34,2)").alias(
            "moving_avg_3month"
        ),
    )
    return _sorted(out, ordered, "customer_id", F.asc_nulls_last("invoice_month"))


def product_moving_avg(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Monthly net quantity per stock code and its mean with the previous active month, to units.

    The description is the greatest one of the code in that month.  The mean is
    taken in decimals (not doubles), so -2.5 rounds to -3.
    """
    named = period_rollup(
        _described(lines),
        ["stock_code", "description"],
        month_start("invoice_date"),
        "invoice_month",
        [F.sum("quantity").alias("_qty")],
    )
    monthly = named.groupBy("stock_code", "invoice_month").agg(
        F.max("description").alias("description"), F.sum("_qty").alias("qty_sold")
    )
    mean = moving_mean(F.col("qty_sold").cast("decimal(20,0)"), "stock_code", "invoice_month", 1)
    out = monthly.select(
        "stock_code",
        "description",
        "invoice_month",
        "qty_sold",
        round_to(mean, 0, "decimal(24,0)").alias("moving_avg_2month"),
    )
    return _sorted(out, ordered, "stock_code", F.asc_nulls_last("invoice_month"))


def customer_forward_spend(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Daily spend and its sum over this and the next seven active days, however far apart."""
    daily = period_rollup(
        _known(lines), ["customer_id"], day_start("invoice_date"), "invoice_day", [_total_revenue(lines).alias("daily_spend")]
    )
    out = daily.select(
        "customer_id",
        "invoice_day",
        "daily_spend",
        window_sum("daily_spend", "customer_id", "invoice_day", 0, 7).cast("decimal(38,3)").alias(
            "total_spend_8days_fwd"
        ),
    )
    return _sorted(out, ordered, "customer_id", F.asc_nulls_last("invoice_day"))


def customer_median_spend(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Each monthly total beside the customer's exact interpolated median month, to 2 places."""
    monthly = customer_month_spend(lines, "monthly_spending")
    with_median = exact_median(monthly, "customer_id", "monthly_spending", "_median")
    out = with_median.select(
        "customer_id",
        "invoice_month",
        "monthly_spending",
        round_to("_median", 2, "decimal(23,2)").alias("median_monthly_spend"),
    )
    return _sorted(out, ordered, "customer_id", F.asc_nulls_last("invoice_month"))


def country_first_last_revenue(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Monthly revenue per country beside that of the country's first and last active month."""
    monthly = country_month_revenue(lines)
    out = monthly.select(
        "country",
        "invoice_month",
        "monthly_revenue",
        first_in_series("monthly_revenue", "country", "invoice_month").alias("first_month_revenue"),
        last_in_series("monthly_revenue", "country", "invoice_month").alias("last_month_revenue"),
    )
    return _sorted(out, ordered, F.asc_nulls_last("country"), F.asc_nulls_last("invoice_month"))


def country_revenue_summary(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Monthly revenue per country with a centred three-month mean, running total and share.

    The share is of the country's all-time revenue.  All three frames share the
    country partitioning and month order, so one sorted window pass computes
    them.  A country whose revenue nets to zero gets a NULL share instead of a
    division error.
    """
    monthly = country_month_revenue(lines)
    staged = monthly.select(
        "country",
        "invoice_month",
        "monthly_revenue",
        round_to(moving_mean("monthly_revenue", "country", "invoice_month", 1, 1), 2, "decimal(34,2)").alias(
            "centered_moving_avg"
        ),
        running_total("monthly_revenue", "country", "invoice_month").cast("decimal(38,3)").alias(
            "cumulative_revenue"
        ),
        series_total("monthly_revenue", "country", "invoice_month").alias("_total"),
    )
    out = staged.select(
        "country",
        "invoice_month",
        "monthly_revenue",
        "centered_moving_avg",
        "cumulative_revenue",
        percent_of("monthly_revenue", "_total").alias("pct_of_total_revenue"),
    ).withColumn("pct_of_total_revenue_txt", percent_label("pct_of_total_revenue"))
    return _sorted(out, ordered, F.asc_nulls_last("country"), F.asc_nulls_last("invoice_month"))


# Reports that can read a roll-up instead of the lines.
FROM_SALES_BY_DAY = [
    "customer_rank_by_country",
    "customer_month_rank",
    "customer_month_change",
    "customer_next_month_trend",
    "cumulative_revenue",
    "customer_moving_avg",
    "customer_forward_spend",
    "customer_median_spend",
    "country_first_last_revenue",
    "country_revenue_summary",
]
FROM_PRODUCTS_BY_MONTH = ["top_products_by_country", "product_active_period", "product_moving_avg"]

# The sixteen analyses by name, in report order.
ANALYSES = {
    "null_audit": null_audit,
    "customer_rank_by_country": customer_rank_by_country,
    "top_customers_history": top_customers_history,
    "first_purchase_lines": first_purchase_lines,
    "top_products_by_country": top_products_by_country,
    "customer_month_rank": customer_month_rank,
    "customer_month_change": customer_month_change,
    "customer_next_month_trend": customer_next_month_trend,
    "product_active_period": product_active_period,
    "cumulative_revenue": cumulative_revenue,
    "customer_moving_avg": customer_moving_avg,
    "product_moving_avg": product_moving_avg,
    "customer_forward_spend": customer_forward_spend,
    "customer_median_spend": customer_median_spend,
    "country_first_last_revenue": country_first_last_revenue,
    "country_revenue_summary": country_revenue_summary,
}

"""Product reports: rankings, Pareto set, returns, price history and outliers, catalogue text.

Stock codes and descriptions are compared exactly as stored (case, spaces and
Unicode distinguish).  Per-code windows run over per-code roll-ups (one row
per code and month, or per code and sale time), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    exact_ratio,
    is_cancellation,
    month_start,
    percent_of,
    revenue,
    round_to,
    up,
    whole,
)
from tillroll.operators.joins import small_side
from tillroll.operators.ranking import dense_rank_desc, top_k_with_ties
from tillroll.operators.stats import exact_median

# Size of the global product top list.
TOP_PRODUCTS = 10
# Share of positive revenue the Pareto set must reach.
PARETO_SHARE = "0.8"
# Price outliers: below this fraction or above this multiple of the code's median price.
OUTLIER_LOW = "0.5"
OUTLIER_HIGH = "2"
# A word: Unicode letters, decimal digits and the combining marks that follow them.
WORD_PATTERN = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def top_products_global(lines: DataFrame, top: int = TOP_PRODUCTS) -> DataFrame:
    """Stock codes at the ``top`` highest distinct net revenue totals, ties kept.

    The global rank is cut at ``top`` right after the window, so every
    partition forwards only its leading codes to the ranking task.
    """
    # The greatest text is taken over distinct ones: Spark sorts the rows of a grouped text maximum.
    named = lines.groupBy("stock_code", "description").agg(F.sum("quantity").alias("_qty"), F.sum(revenue()).alias("_revenue"))
    per_code = named.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum("_qty").cast("bigint").alias("total_qty"),
        F.sum("_revenue").cast("decimal(33,3)").alias("total_revenue"),
    )
    ranked = top_k_with_ties(per_code, None, "total_revenue", top, "revenue_rank")
    return ranked.select(
        "stock_code", "description", "total_qty", "total_revenue", F.col("revenue_rank").cast("int")
    )


def product_monthly_revenue_rank(lines: DataFrame) -> DataFrame:
    """Per month, each code's net revenue, its dense rank in the month and its share of the month."""
    monthly = lines.groupBy(month_start("invoice_date").alias("invoice_month"), "stock_code").agg(
        F.sum(revenue()).alias("month_revenue")
    )
    ranked = dense_rank_desc(monthly, "invoice_month", "month_revenue", "month_rank").withColumn(
        "_total", F.sum("month_revenue").over(whole("invoice_month"))
    )
    return ranked.select(
        "invoice_month",
        "stock_code",
        "month_revenue",
        F.col("month_rank").cast("int"),
        exact_ratio("month_revenue", "_total", 4, "decimal(20,4)").alias("share_of_month"),
    )


def product_pareto_80(lines: DataFrame, share: str = PARETO_SHARE) -> DataFrame:
    """The codes that together bring the first ``share`` of positive net revenue, largest first.

    Runs one ordered window over one row per stock code; the code range is a
    fixed catalogue, so that single sorted partition stays small at any data
    size.
    """
    per_code = (
        lines.groupBy("stock_code").agg(F.sum(revenue()).alias("revenue")).where(F.col("revenue") > 0)
    )
    order = Window.orderBy(F.desc("revenue"), F.asc("stock_code"))
    staged = per_code.select(
        "stock_code",
        "revenue",
        F.row_number().over(order).cast("bigint").alias("position"),
        F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "_total"
        ),
    )
    before = F.col("_cum") - F.col("revenue")
    kept = staged.where(before < F.col("_total") * F.lit(share).cast("decimal(3,2)"))
    return kept.select(
        "stock_code",
        "revenue",
        "position",
        exact_ratio("_cum", "_total", 6, "decimal(20,6)").alias("cumulative_share"),
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Units sold on regular invoices against units returned on cancellations, with the return rate."""
    cancel = is_cancellation()
    q = F.col("quantity")
    per_code = (
        lines.where(q.isNotNull())
        .groupBy("stock_code")
        .agg(
            F.coalesce(F.sum(F.when(~cancel & (q > 0), q)), F.lit(0)).cast("bigint").alias("sold_qty"),
            F.coalesce(-F.sum(F.when(cancel & (q < 0), q)), F.lit(0)).cast("bigint").alias("returned_qty"),
        )
    )
    return per_code.withColumn(
        "return_rate", exact_ratio("returned_qty", "sold_qty", 4, "decimal(20,4)")
    )


def price_outlier_lines(lines: DataFrame) -> DataFrame:
    """Lines priced below half or above twice the exact median positive price of their code.

    The median comes from a (code, price) histogram: a map-side-combined count
    per distinct price, then ``exact_median`` with those counts as weights, so a
    code sold on a huge number of lines costs one row per distinct price.
    """
    positive = lines.where(F.col("unit_price") > 0)
    histogram = positive.groupBy("stock_code", "unit_price").agg(F.count(F.lit(1)).alias("_times"))
    medians = (
        exact_median(histogram, "stock_code", "unit_price", "_median", weight="_times")
        .select(F.col("stock_code").alias("_code"), "_median")
        .distinct()
    )
    medians = small_side(medians)  # one row per code
    priced = lines.where(F.col("unit_price").isNotNull())
    joined = priced.join(medians, priced["stock_code"] == medians["_code"], "inner")
    low = F.col("_median") * F.lit(OUTLIER_LOW).cast("decimal(2,1)")
    high = F.col("_median") * F.lit(OUTLIER_HIGH).cast("decimal(1,0)")
    out = joined.where((F.col("unit_price") < low) | (F.col("unit_price") > high))
    return out.select(
        "line_id",
        "stock_code",
        "unit_price",
        round_to("_median", 3, "decimal(13,3)").alias("median_price"),
        exact_ratio("unit_price", "_median", 4, "decimal(20,4)", scale=4).alias("ratio"),
    )


def description_word_counts(lines: DataFrame) -> DataFrame:
    """How many lines (and distinct codes) use each upper-cased word of the product descriptions."""
    words = lines.where(F.col("description").isNotNull()).select(
        "stock_code",
        F.explode(F.array_distinct(F.regexp_extract_all(F.upper("description"), F.lit(WORD_PATTERN), 0))).alias(
            "word"
        ),
    )
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("line_count"), F.countDistinct("stock_code").alias("code_count")
    )


def product_price_changes(lines: DataFrame) -> DataFrame:
    """Every change of a code's price between consecutive sale times, with the percent change.

    The price at a time is the smallest unit price sold then; the window steps
    through one row per code and distinct sale time.
    """
    sold = lines.where(
        F.col("invoice_date").isNotNull() & F.col("unit_price").isNotNull() & (F.col("quantity") > 0)
    )
    at_time = sold.groupBy("stock_code", "invoice_date").agg(F.min("unit_price").alias("new_price"))
    staged = at_time.withColumn("old_price", F.lag("new_price").over(up("stock_code", "invoice_date")))
    changed = staged.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    return changed.select(
        "stock_code",
        F.col("invoice_date").alias("changed_at"),
        "old_price",
        "new_price",
        percent_of(F.col("new_price") - F.col("old_price"), "old_price").cast("decimal(20,2)").alias("pct_change"),
    )


def stock_code_description_variants(lines: DataFrame) -> DataFrame:
    """Codes sold under two or more description spellings: each spelling, its lines, and the greatest."""
    pairs = (
        lines.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    staged = pairs.withColumn("variant_count", F.count(F.lit(1)).over(whole("stock_code"))).withColumn(
        "is_greatest", F.col("description") == F.max("description").over(whole("stock_code"))
    )
    return staged.where(F.col("variant_count") >= 2).select(
        "stock_code", "description", "line_count", F.col("variant_count").cast("bigint"), "is_greatest"
    )


def description_shared_codes(lines: DataFrame) -> DataFrame:
    """Descriptions used by two or more stock codes, with the sorted codes and total units.

    The code list of a description is bounded by the catalogue size.
    """
    per_pair = (
        lines.where(F.col("description").isNotNull())
        .groupBy("description", "stock_code")
        .agg(F.sum("quantity").alias("_qty"))
    )
    per_desc = per_pair.groupBy("description").agg(
        F.count(F.lit(1)).alias("code_count"),
        F.array_sort(F.collect_list("stock_code")).alias("stock_codes"),
        F.sum("_qty").cast("bigint").alias("total_qty"),
    )
    return per_desc.where(F.col("code_count") >= 2)

"""Approximate aggregates that stay cheap at any scale: distinct counts, quantiles, heavy hitters.

Each is a mergeable sketch computed with Spark's partial aggregation: every
task folds its split into a fixed-size sketch and only sketches are
shuffled, so a hot group costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start

# Log2 of the distinct-count sketch's cells: 16 has a standard deviation of 0.4%, so 2% error is about five away.
DISTINCT_CELLS = 16
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
PRICE_QUANTILES = [0.05, 0.5, 0.95]
# A heavy hitter holds at least this share of all units sold.
HEAVY_SHARE = 0.01


def approx_distinct_customers_by_country_month(lines: DataFrame, cells: int = DISTINCT_CELLS) -> DataFrame:
    """Estimated distinct known customers (HyperLogLog) and exact line counts per country and month.

    The sketch of a small group is a short list, so small groups cost little.
    """
    known = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    return known.groupBy("country", month_start("invoice_date").alias("invoice_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(cells))).cast("bigint").alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_price_quantiles_by_code(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile unit price per stock code (values that occur), with the row count."""
    priced = lines.where(F.col("unit_price").isNotNull())
    q = F.percentile_approx("unit_price", PRICE_QUANTILES, accuracy)
    per_code = priced.groupBy("stock_code").agg(F.count(F.lit(1)).alias("price_rows"), q.alias("_q"))
    return per_code.select(
        "stock_code",
        "price_rows",
        F.col("_q")[0].cast("decimal(12,3)").alias("p05"),
        F.col("_q")[1].cast("decimal(12,3)").alias("p50"),
        F.col("_q")[2].cast("decimal(12,3)").alias("p95"),
    )


def approx_heavy_hitter_products(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Stock codes holding at least ``share`` of all positive units sold.

    The per-code unit counts are summed with map-side combining, so each task
    keeps one counter per stock code in memory; the catalogue of codes is
    fixed, which bounds that memory, and the counts are exact (well inside the
    allowed error).  The grand total is the sum of the per-code counts, taken
    over one row per code.
    """
    sold = lines.where(F.col("quantity") > 0)
    per_code = sold.groupBy("stock_code").agg(F.sum("quantity").cast("bigint").alias("est_units"))
    staged = per_code.withColumn("_total", F.sum("est_units").over(Window.partitionBy()))
    return staged.where(F.col("est_units") >= F.col("_total") * F.lit(share)).select(
        "stock_code", "est_units", (F.col("est_units") / F.col("_total")).cast("double").alias("est_share")
    )

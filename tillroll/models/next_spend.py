"""What known customers will spend in the next month in which they buy.

Amounts are skewed: a few accounts spend a thousand times what most do.  The model is
therefore a generalised linear one with a logarithmic link, whose errors may grow with the amount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import revenue
from tillroll.models.history import lines_before, purchases
from tillroll.session import ensure_checkpoint_dir

FEATURES = ("log_mean", "log_last", "log_months", "log_gap")


def active_months(lines: DataFrame, until: dt.date) -> DataFrame:
    """One row per known customer and month with purchases before ``until``: what was spent so far and in the next such month.

    Columns: customer_id, invoice_month, own_mean (per active month up to this one), next_month, next_spend (both null
    for the latest month) and those of ``FEATURES``, which look at this month and earlier ones only.
    """
    month = F.trunc("day", "month").alias("invoice_month")
    monthly = purchases(lines_before(lines, until)).groupBy("customer_id", month).agg(
        F.greatest(F.coalesce(F.sum(revenue()).cast("double"), F.lit(0.0)), F.lit(0.0)).alias("spend")
    )
    order = Window.partitionBy("customer_id").orderBy("invoice_month")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    gap = F.coalesce(F.months_between("invoice_month", F.lag("invoice_month").over(order)), F.lit(1.0))
    return monthly.select(
        "customer_id",
        "invoice_month",
        F.avg("spend").over(upto).alias("own_mean"),
        F.lead("invoice_month").over(order).alias("next_month"),
        F.lead("spend").over(order).alias("next_spend"),
        F.log1p(F.avg("spend").over(upto)).alias("log_mean"),
        F.log1p("spend").alias("log_last"),
        F.log(F.count(F.lit(1)).over(upto).cast("double")).alias("log_months"),
        F.log(gap).alias("log_gap"),
    )


def predict_next_spend(lines: DataFrame, until: dt.date, test_from: dt.date) -> DataFrame:
    """Expected spend of each known customer in the active month after each of their active months before ``until``.

    One row per customer and month: customer_id, invoice_month, predicted_spend, own_mean, next_month, next_spend.
    The model learns from next months before ``test_from``, so later ones show how good it is.
    With fewer than ten of them, the customer's own mean is the forecast.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    months = active_months(lines, until).checkpoint()  # fitting reads them many times
    known = months.where(F.col("next_month") < F.lit(test_from))
    if known.limit(10).count() < 10:
        predicted = months.withColumn("predicted_spend", F.col("own_mean"))
    else:
        glm = GeneralizedLinearRegression(family="tweedie", variancePower=1.5, linkPower=0.0, regParam=0.001, labelCol="next_spend", predictionCol="predicted_spend")
        steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), glm]
        predicted = Pipeline(stages=steps).fit(known).transform(months)
    return predicted.select("customer_id", "invoice_month", "predicted_spend", "own_mean", "next_month", "next_spend")


def spend_errors(predicted: DataFrame, test_from: dt.date) -> DataFrame:
    """One row over next months from ``test_from`` on: n, and the mean absolute error of the model and of the customer's own mean."""
    return predicted.where(F.col("next_month") >= F.lit(test_from)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted_spend") - F.col("next_spend"))).alias("missed"),
        F.avg(F.abs(F.col("own_mean") - F.col("next_spend"))).alias("missed_by_own_mean"),
    )

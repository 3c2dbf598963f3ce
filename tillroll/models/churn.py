"""How likely each known customer is to stay away for the next 90 days.

The model is a logistic regression over what a customer had done by a given day.
It learns from several earlier days whose following 90 days are already
known; none of them reaches beyond the day of the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import revenue
from tillroll.models.history import lines_before, purchases

AHEAD_DAYS = 90
LEARNING_DAYS = 6  # how many earlier days the model looks back from,
STEP_DAYS = 30  # and how far they lie apart

FEATURES = ("log_recency", "log_tenure", "log_days", "log_days_30", "log_days_90", "log_gap", "overdue", "log_spend")


def customer_days(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per known customer and day with purchases before ``as_of``, with what was spent."""
    bought = purchases(lines_before(lines, as_of))
    return bought.groupBy("customer_id", "day").agg(F.sum(revenue()).cast("double").alias("spend"))


def customers_at(days: DataFrame, dates: list[dt.date], ahead: int = AHEAD_DAYS) -> DataFrame:
    """What each customer had done by each of ``dates``, and whether they stayed away for ``ahead`` days from then on.

    One row per customer and date on which they were known already: customer_id, date, last_purchase, stays_away and the
    columns of ``FEATURES``, which look at earlier days only.
    """
    dated = days.select("*", F.explode(F.array(*map(F.lit, dates))).alias("date"))
    before = F.col("day") < F.col("date")
    since = F.datediff("date", "day")

    def earlier(value, within: int | None = None):
        return F.when(before if within is None else before & (since <= within), value)

    seen = dated.where(since > -ahead).groupBy("customer_id", "date").agg(
        F.max(earlier(F.col("day"))).alias("last_purchase"),
        F.min(earlier(since)).alias("recency"),
        F.max(earlier(since)).alias("tenure"),
        F.count(earlier(since)).alias("days"),
        F.count(earlier(since, 30)).alias("days_30"),
        F.count(earlier(since, 90)).alias("days_90"),
        F.sum(earlier(F.col("spend"))).alias("spend"),
        F.when(F.count(F.when(~before, 1)) == 0, 1.0).otherwise(0.0).alias("stays_away"),
    )
    gap = (F.col("tenure") - F.col("recency") + 30) / F.col("days")  # a month more, as one purchase shows no gap
    features = {f"log_{name}": F.log1p(F.col(name).cast("double")) for name in ("recency", "tenure", "days", "days_30", "days_90")}
    features |= {"log_gap": F.log1p(gap), "overdue": F.log1p(F.col("recency") / gap), "log_spend": F.log1p(F.greatest("spend", F.lit(0.0)))}
    known = seen.where("days > 0").withColumns(features)
    return known.select("customer_id", "date", "last_purchase", "stays_away", *FEATURES).na.fill(0.0, ["log_spend"])


def predict_churn(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """The chance that a customer buys nothing in the 90 days from ``as_of`` on, for all who bought before.

    One row per customer: customer_id, as_of, last_purchase, churn_probability, will_churn (half or more).
    Lines dated ``as_of`` or later are not read.  Where the past shows one outcome only, or none, its share is the chance
    for everyone.
    """
    days = customer_days(lines, as_of)
    learnt = [as_of - dt.timedelta(days=AHEAD_DAYS + i * STEP_DAYS) for i in range(LEARNING_DAYS)]
    history, now = customers_at(days, learnt), customers_at(days, [as_of])
    outcomes = history.agg(F.count(F.lit(1)).alias("n"), F.avg("stays_away").alias("away")).first()
    if outcomes.n == 0 or outcomes.away in (0.0, 1.0):
        chance = F.lit(0.5 if outcomes.n == 0 else outcomes.away)
        scored = now
    else:
        steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(labelCol="stays_away", regParam=0.001)]
        scored = Pipeline(stages=steps).fit(history).transform(now)
        chance = vector_to_array("probability")[1]
    return scored.select("customer_id", F.col("date").alias("as_of"), "last_purchase", chance.alias("churn_probability")).withColumn(
        "will_churn", F.col("churn_probability") >= 0.5
    )


def churn_outcomes(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Predictions made for a past day beside what happened: the columns of ``predict_churn`` and ``stays_away`` (0 or 1).

    The 90 days from ``as_of`` on must lie in the past by now.
    """
    days = customer_days(lines, as_of + dt.timedelta(days=AHEAD_DAYS))
    return predict_churn(lines, as_of).join(customers_at(days, [as_of]).select("customer_id", "stays_away"), "customer_id")

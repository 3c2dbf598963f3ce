"""Groups of customers who behave alike, by how lately, how often and for how much they bought."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.churn import customer_days
from tillroll.models.history import HISTORY_DAYS

SEGMENTS = 4


def segment_customers(lines: DataFrame, as_of: dt.date, segments: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Every known customer of ``lines`` with one of ``segments`` groups, found by k-means on scaled logarithms.

    Columns: customer_id, recency_days (since the last purchase before ``as_of``), purchase_days, spend, segment.  Segment 1 has the
    highest typical spend.  Customers without purchases count as having bought nothing since the history began.
    """
    known = lines.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    habits = customer_days(lines, as_of).groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("day")).alias("recency_days"), F.count(F.lit(1)).alias("purchase_days"), F.sum("spend").alias("spend")
    )
    everyone = known.join(habits, "customer_id", "left").na.fill({"recency_days": HISTORY_DAYS, "purchase_days": 0, "spend": 0.0})
    logs = {f"log_{name}": F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in ("recency_days", "purchase_days", "spend")}
    if everyone.isEmpty():
        return everyone.withColumn("segment", F.lit(1))
    steps = [
        VectorAssembler(inputCols=list(logs), outputCol="habits"),
        StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, predictionCol="cluster"),
    ]
    fitted = Pipeline(stages=steps).fit(everyone.withColumns(logs))
    centres = [centre[-1] for centre in fitted.stages[-1].clusterCenters()]
    place = [1 + sum(other > centre for other in centres) for centre in centres]
    segment = F.array(*map(F.lit, place))[F.col("cluster")].alias("segment")
    return fitted.transform(everyone.withColumns(logs)).select("customer_id", "recency_days", "purchase_days", "spend", segment)

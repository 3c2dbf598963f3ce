"""Lasting price levels of products, told apart from one-off discounts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import calendar_day, is_cancellation


def day_prices(lines: DataFrame) -> DataFrame:
    """The median sale price of each stock code (upper case) and day with sales, the smaller of two middle ones."""
    sold = lines.where(~is_cancellation() & (F.col("quantity") > 0) & (F.col("unit_price") > 0) & F.col("invoice_date").isNotNull())
    counts = sold.groupBy(F.upper("stock_code").alias("stock_code"), calendar_day("invoice_date").alias("day"), "unit_price").count()
    day = Window.partitionBy("stock_code", "day")
    upto = F.sum("count").over(day.orderBy("unit_price"))
    ranked = counts.withColumns({"_upto": upto, "_all": F.sum("count").over(day)})
    return ranked.where(2 * F.col("_upto") >= F.col("_all")).groupBy("stock_code", "day").agg(F.min("unit_price").alias("price"))


def product_price_levels(lines: DataFrame) -> DataFrame:
    """Each stock code's days with sales, cut into stretches of one lasting price.

    A day is off by the distance of its median price from its stretch's, and every
    stretch costs a quarter of the code's median day price.  The cut with the least total is
    found exactly; of equal ones, the one with fewest stretches, then with the earliest changes.
    A code's days are cut in one task; the calendar bounds them.
    """

    # Defined here so that it travels to the workers whole.
    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        price, n = days["price"].to_numpy(), len(days)
        levels = np.unique(price)
        # Whole numbers keep ties exact: four times the cost, and the number of stretches in the last place.
        unit = 4 * (n + 1)
        if int(levels[-1]) * unit * (n + 1) >= 2**62:
            price, levels = price.astype(object), levels.astype(object)
        stretch = sorted(price)[(n - 1) // 2] * (n + 1) + 1
        after = [0] * (n + 1)  # the least cost of all days from one on, where a stretch begins
        going_on = levels * 0  # the same within a stretch of each price
        for i in reversed(range(n)):
            going_on = unit * abs(levels - price[i]) + np.minimum(going_on, after[i + 1])
            after[i] = going_on.min() + stretch
        found, start, off = [], 0, levels * 0
        for i in range(n):
            off = off + unit * abs(levels - price[i])
            if off.min() + stretch + after[i + 1] == after[start]:
                middle = sorted(price[start : i + 1])[(i - start) // 2]
                found.append((len(found) + 1, days["day"].iloc[start], days["day"].iloc[i], middle, i + 1 - start))
                start, off = i + 1, levels * 0
        out = pd.DataFrame(found, columns=["level_no", "first_day", "last_day", "price", "days"])
        out.insert(0, "stock_code", days["stock_code"].iloc[0])
        return out

    whole = day_prices(lines).withColumn("price", (F.col("price") * 1000).cast("long"))
    # The table is small but each code takes a while: with a stated number of parts, Spark doesn't merge them into one task.
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = whole.repartition(parts, "stock_code").groupBy("stock_code").applyInPandas(cut, "stock_code string, level_no int, first_day date, last_day date, price long, days long")
    return cuts.withColumn("price", (F.col("price").cast("decimal(16,0)") / 1000).cast("decimal(12,3)"))

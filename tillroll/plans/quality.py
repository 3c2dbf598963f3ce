"""Data-quality reports and cleaning of invoice lines: duplicates, rule checks, text normalisation."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_cancellation, moment
from tillroll.operators.joins import small_side
from tillroll.sources.tables import BUSINESS_COLUMNS

# Trading period the lines should fall in: from the first trading day up to (not including) the day after the last.
TRADING_START = dt.datetime(2010, 12, 1)
TRADING_END = dt.datetime(2011, 12, 10)


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of rows equal in all eight business columns (NULL equals NULL), with their line ids.

    Equal content under one line_id is a redelivery; under several, the line
    was keyed twice.
    """
    groups = lines.groupBy(*BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("line_id")).alias("line_ids"),
    )
    return groups.where(F.col("copies") >= 2).withColumn("distinct_line_ids", F.size("line_ids").cast("bigint"))


def line_rules(start: dt.datetime = TRADING_START, end: dt.datetime = TRADING_END) -> list[tuple[str, object]]:
    """The checks every line must pass, as (rule name, condition that breaks it)."""
    c = F.col
    return [
        ("missing_date", c("invoice_date").isNull()),
        ("date_outside_span", (c("invoice_date") < moment(start)) | (c("invoice_date") >= moment(end))),
        ("missing_quantity", c("quantity").isNull()),
        ("missing_price", c("unit_price").isNull()),
        ("negative_price", c("unit_price") < 0),
        ("zero_price", c("unit_price") == 0),
        ("missing_description", c("description").isNull()),
        ("missing_country", c("country").isNull()),
        ("cancel_sign", is_cancellation() & (c("quantity") > 0)),
    ]


def broken_rules(lines: DataFrame) -> DataFrame:
    """The lines with an array column ``broken``: names of every rule the line breaks (maybe empty)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in line_rules()]
    return lines.withColumn("broken", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def validate_invoice_lines(lines: DataFrame) -> DataFrame:
    """One row per (line, broken rule): line_id, ingested_at and the rule name."""
    flagged = broken_rules(lines)
    return flagged.select("line_id", "ingested_at", F.explode("broken").alias("rule"))


def split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines unchanged, flagged lines with their broken rules) for quarantine.

    Plain conditions tell the two apart, so the rules' names are listed for flagged lines only.
    """
    breaks_any = F.coalesce(reduce(or_, (cond for _, cond in line_rules())), F.lit(False))
    return lines.where(~breaks_any), broken_rules(lines.where(breaks_any))


def clean_description(c):
    """No-break spaces to spaces, runs of white space to one space, trimmed; empty becomes NULL."""
    spaced = F.regexp_replace(F.replace(c, F.lit("\u00a0"), F.lit(" ")), r"\s+", " ")
    # The default is never used: it tells Spark that what has a visible character stays a text, so a search for
    # missing descriptions looks for that character and cleans nothing.
    return F.when(c.rlike(r"[^\s\u00a0]"), F.coalesce(F.trim(spaced), F.lit("")))


def normalize_invoice_lines(lines: DataFrame) -> DataFrame:
    """Clean text columns: upper-case codes, tidy descriptions, one spelling per country.

    Country spellings equal ignoring case form one country, written as the
    trimmed spelling most rows use (ties to the smallest).  The spelling
    table has one row per distinct spelling; lines are joined to it by the
    case-folded key.
    """
    trimmed = F.trim("country")
    spellings = (
        lines.where(F.col("country").isNotNull())
        .groupBy(F.lower(trimmed).alias("_key"), trimmed.alias("_spelling"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    best = Window.partitionBy("_key").orderBy(F.desc("_rows"), F.asc("_spelling"))
    canonical = (
        spellings.withColumn("_pick", F.row_number().over(best))
        .where(F.col("_pick") == 1)
        .select("_key", F.col("_spelling").alias("_country"))
    )
    canonical = small_side(canonical)  # one row per country
    keyed = lines.withColumn("_key", F.lower(trimmed))
    joined = keyed.join(canonical, "_key", "left")
    out = joined.withColumn("stock_code", F.upper("stock_code")).withColumn(
        "description", clean_description(F.col("description"))
    )
    out = out.withColumn("country", F.col("_country"))
    return out.select(*lines.columns)

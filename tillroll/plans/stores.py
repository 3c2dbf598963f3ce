"""Jobs that write tables: the export, the incremental roll-up, stored reports and the current sales."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import month_start, revenue
from tillroll.plans.analyses import (
    ANALYSES,
    FROM_PRODUCTS_BY_MONTH,
    FROM_SALES_BY_DAY,
    products_by_month,
    sales_by_day,
)
from tillroll.plans.feed import accepted_lines, first_deliveries, parse_records, rejected_records
from tillroll.plans.history import apply_line_amendments
from tillroll.plans.quality import normalize_invoice_lines, split_valid_lines
from tillroll.sources.tables import BUSINESS_COLUMNS, INVOICE_LINES, LINE_COLUMNS
from tillroll.streaming.store import BatchTables, read_stream, replace_table, run_to_end

EXPORT_SCHEMA = T.StructType(
    [
        *INVOICE_LINES.fields,
        T.StructField("invoice_month", T.TimestampNTZType()),
        T.StructField("country_part", T.StringType()),
    ]
)

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_month", T.TimestampNTZType()),
        T.StructField("total_spend", T.DecimalType(33, 3)),
        T.StructField("line_count", T.LongType()),
        T.StructField("last_ingested_at", T.TimestampNTZType()),
    ]
)


def with_export_partitions(lines: DataFrame) -> DataFrame:
    """The ten line columns plus the two folder columns: invoice month and country as stored."""
    return lines.select(
        *LINE_COLUMNS, month_start("invoice_date").alias("invoice_month"), F.col("country").alias("country_part")
    )


def export_lines_by_month(lines: DataFrame, path: str) -> DataFrame:
    """Write every line as the newest version under ``path``, one folder per invoice month and country.

    Rows are first clustered by the two folder columns so that each task
    writes few folders and few, larger files; a month and country with many lines
    is split over several tasks.  A folder name cannot tell an empty country from
    a missing one, so an empty one is written as ``%`` (and a leading ``%`` twice).
    Returns the version read back with the fixed schema; earlier ones are left as they are.
    """
    versions = BatchTables(lines.sparkSession, path)
    target = os.path.join(versions.path("lines_by_month"), f"batch_id={versions.next_id('lines_by_month')}")
    part = F.col("country_part")
    escaped = F.when((part == "") | part.startswith("%"), F.concat(F.lit("%"), part)).otherwise(part)
    plain = F.when(part.startswith("%"), F.substring(part, F.lit(2), F.length(part))).otherwise(part)
    (
        with_export_partitions(lines)
        .withColumn("country_part", escaped)
        .hint("rebalance", "invoice_month", "country_part")
        .write.mode("overwrite")  # what an interrupted run left of this version
        .partitionBy("invoice_month", "country_part")
        .parquet(target)
    )
    return lines.sparkSession.read.schema(EXPORT_SCHEMA).parquet(target).withColumn("country_part", plain).select(*EXPORT_SCHEMA.names)


def store_feed(records: DataFrame, tables: BatchTables) -> DataFrame:
    """Parse the feed once and store its accepted lines and its rejected records; returns the lines."""
    parsed = parse_records(first_deliveries(records)).persist()
    replace_table(tables, "rejected", rejected_records(parsed))
    lines = replace_table(tables, "lines", accepted_lines(parsed))
    parsed.unpersist()
    return lines


def store_validated_lines(lines: DataFrame, tables: BatchTables) -> DataFrame:
    """Store the lines that break no rule, unchanged, and one row per rule that another breaks; returns the latter."""
    clean, flagged = split_valid_lines(lines)
    replace_table(tables, "clean", clean)
    return replace_table(tables, "flagged", flagged.select("line_id", "ingested_at", F.explode("broken").alias("rule")))


def month_rollup_partial(lines: DataFrame) -> DataFrame:
    """The roll-up of one batch of lines: spend, lines and latest arrival per known customer and month."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("invoice_date").alias("invoice_month"))
        .agg(
            F.sum(revenue()).cast("decimal(33,3)").alias("total_spend"),
            F.count(F.lit(1)).alias("line_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def merge_rollup(previous: DataFrame, partial: DataFrame) -> DataFrame:
    """Fold a batch's roll-up into the stored one: sums add, counts add, latest arrival is the greater.

    A group whose amounts are all NULL keeps a NULL spend, since ``sum``
    skips NULL partial sums.
    """
    keys = ["customer_id", "invoice_month"]
    both = previous.select(*ROLLUP_SCHEMA.names).unionByName(partial.select(*ROLLUP_SCHEMA.names))
    return both.groupBy(*keys).agg(
        F.sum("total_spend").cast("decimal(33,3)").alias("total_spend"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


# Batches after which the roll-up is stored whole again.
SNAPSHOT_EVERY = 50


def current_rollup(tables: BatchTables, before: int | None = None) -> DataFrame:
    """The roll-up of all batches (before ``before``): the newest whole one merged with the batches after it."""
    whole = [b for b in tables.batch_ids("rollup") if before is None or b < before]
    numbered = T.StructType([*ROLLUP_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    later = tables.read("batches", numbered, before).where(F.col("batch_id") > max(whole, default=-1))
    return merge_rollup(tables.read_latest("rollup", ROLLUP_SCHEMA, before), later)


def merge_batch(tables: BatchTables, batch: DataFrame, batch_id: int) -> None:
    """Add one batch of lines to the stored roll-up.

    A batch stores its own roll-up in its own folder, so its work follows the batch,
    and applying it again replaces that folder: nothing is counted twice.  The
    folders are the record of applied batches.  Now and then the whole roll-up is
    stored, so that readers never merge more than ``SNAPSHOT_EVERY`` batches.
    """
    tables.write(month_rollup_partial(batch), "batches", batch_id)
    if (batch_id + 1) % SNAPSHOT_EVERY == 0 and batch_id not in tables.batch_ids("rollup"):
        tables.write(current_rollup(tables, before=batch_id + 1), "rollup", batch_id)


def start_incremental_rollup(spark: SparkSession, folder: str, root: str, max_files=None, once: bool = True):
    """Keep the customer-by-month roll-up current as new line files arrive."""
    tables = BatchTables(spark, os.path.join(root, "tables"))
    stream = read_stream(spark, folder, "invoice_lines", max_files)
    writer = stream.writeStream.foreachBatch(lambda df, bid: merge_batch(tables, df, bid)).option(
        "checkpointLocation", os.path.join(root, "progress")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(), tables


def incremental_month_rollup_merge(spark: SparkSession, folder: str, root: str, max_files=None) -> DataFrame:
    query, tables = start_incremental_rollup(spark, folder, root, max_files)
    run_to_end(query)
    return current_rollup(tables)


def write_reports(lines: DataFrame, tables: BatchTables, names: list[str], **options) -> dict[str, DataFrame]:
    """Store each named analysis as its own table and return what was stored.

    Two roll-ups are computed and stored first; all analyses but the NULL audit and
    the two that list single lines read those.
    """
    by_day = replace_table(tables, "sales_by_day", sales_by_day(lines))
    by_month = replace_table(tables, "products_by_month", products_by_month(lines))
    sources = dict.fromkeys(FROM_SALES_BY_DAY, by_day) | dict.fromkeys(FROM_PRODUCTS_BY_MONTH, by_month)
    return {name: replace_table(tables, name, ANALYSES[name](sources.get(name, lines), **options)) for name in names}


def _row_counts(stored: dict[str, DataFrame], name: str, count: str) -> DataFrame:
    """One row per stored table with its number of rows."""
    counts = [df.agg(F.count(F.lit(1)).alias(count)).select(F.lit(table).alias(name), count) for table, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def retail_analysis_run(lines: DataFrame, tables: BatchTables) -> DataFrame:
    """Run all sixteen analyses and store each result as its own table; returns their names and row counts."""
    return _row_counts(write_reports(lines, tables, list(ANALYSES)), "table_name", "rows")


def export_ordered_reports(lines: DataFrame, tables: BatchTables) -> DataFrame:
    """Store the reports that have a display order as files that hold their rows in it, by file name.

    Returns one row per report with its row count.
    """
    names = [name for name in ANALYSES if name not in ("null_audit", "customer_rank_by_country")]
    return _row_counts(write_reports(lines, tables, names, ordered=True), "report", "row_count")


def refresh_current_sales(lines: DataFrame, amendments: DataFrame, records: DataFrame, tables: BatchTables) -> DataFrame:
    """Build the table of current sales from the stored lines, their amendments and the feed's records.

    Both sources are cleaned together, so a country has one spelling.  Lines that
    break a rule are stored as ``set_aside`` with the rules' names, the feed's
    unreadable records as ``rejected``; the rest is stored as ``sales`` and returned.
    """
    store = apply_line_amendments(lines, amendments).select(
        F.lit("store").alias("source"), F.col("line_id").alias("source_id"), *BUSINESS_COLUMNS, F.col("ingested_at").alias("loaded_at")
    )
    feed = store_feed(records, tables).select(
        F.lit("feed").alias("source"), F.col("feed_offset").alias("source_id"), *BUSINESS_COLUMNS, F.col("arrived_at").alias("loaded_at")
    )
    # Stored first, since cleaning reads the lines twice and two tables are written from them.
    current = replace_table(tables, "current", store.unionByName(feed))
    sales, flagged = split_valid_lines(normalize_invoice_lines(current))
    replace_table(tables, "set_aside", flagged)
    return replace_table(tables, "sales", sales)

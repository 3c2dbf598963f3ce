"""Continuous loading of the landing feed, and the revenue table kept current from it.

The feed is read as a stream; each micro-batch is handled by a
``foreachBatch`` function that

1. keeps, per (source_file, file_line), the record with the smallest
   feed_offset in the batch,
2. drops records whose key an earlier batch already took (a redelivered file
   may arrive days later, in another batch), by an anti-join with the stored
   key table,
3. parses the rest exactly as the batch loader does, and
4. writes accepted lines, rejected records and the new keys to its own batch
   folders.

Because each batch overwrites only its own folders and reads only earlier
batches, a restart from the checkpoint replays the unfinished batch with the
same result: no record is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import month_start, revenue
from tillroll.plans.feed import accepted_lines, first_deliveries, parse_records, rejected_records
from tillroll.streaming.store import BatchTables, read_stream, run_to_end

KEY_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("file_line", T.IntegerType())])

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_line", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("invoice_month", T.TimestampNTZType()),
        T.StructField("revenue", T.DecimalType(33, 3)),
        T.StructField("lines", T.LongType()),
    ]
)

# A line counts in the streamed revenue only if it arrives at most this long after its invoice time.
ALLOWED_DELAY = "INTERVAL 7 DAYS"


def new_first_deliveries(batch: DataFrame, tables: BatchTables, batch_id: int) -> DataFrame:
    """Records of this batch that are the first delivery of their (source_file, file_line)."""
    firsts = first_deliveries(batch)
    seen = tables.read("keys", KEY_SCHEMA, before=batch_id)
    return firsts.join(seen, ["source_file", "file_line"], "left_anti")


def load_batch(batch: DataFrame, tables: BatchTables, batch_id: int) -> DataFrame:
    """Parse one micro-batch and store its accepted lines, rejects and keys; returns the accepted lines."""
    fresh = new_first_deliveries(batch, tables, batch_id)
    parsed = parse_records(fresh).cache()
    tables.write(parsed.select("source_file", "file_line"), "keys", batch_id)
    tables.write(accepted_lines(parsed), "accepted", batch_id)
    tables.write(rejected_records(parsed), "rejected", batch_id)
    parsed.unpersist()
    return tables.spark.read.schema(ACCEPTED_SCHEMA).parquet(
        os.path.join(tables.path("accepted"), f"batch_id={batch_id}")
    )


def start_feed_loader(spark: SparkSession, folder: str, root: str, max_files: int | None = None, once: bool = True):
    """Start the feed loader; tables and progress live under ``root``."""
    tables = BatchTables(spark, os.path.join(root, "tables"))
    stream = read_stream(spark, folder, "line_feed", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch, tables, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(root, "progress"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(), tables


def stream_line_feed(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run the feed loader until the feed is drained; returns the stored lines table."""
    query, tables = start_feed_loader(spark, folder, root, max_files)
    run_to_end(query)
    return tables.read("accepted", ACCEPTED_SCHEMA)


def start_country_month_revenue(
    spark: SparkSession, folder: str, root: str, max_files: int | None = None, once: bool = True
):
    """Start the feed loader that also keeps monthly revenue per country current.

    Each batch adds its counted lines' partial sums to the stored result:
    the result table is rewritten per batch as the previous version plus the
    batch's sums (one row per country and month, so small), and lines more
    than seven days late or undated go to a side table.
    """
    tables = BatchTables(spark, os.path.join(root, "tables"))
    stream = read_stream(spark, folder, "line_feed", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = load_batch(batch, tables, batch_id)
        on_time = F.col("invoice_date").isNotNull() & (
            F.col("arrived_at") <= F.col("invoice_date") + F.expr(ALLOWED_DELAY)
        )
        tables.write(lines.where(~on_time | on_time.isNull()), "too_late", batch_id)
        partial = (
            lines.where(on_time)
            .groupBy("country", month_start("invoice_date").alias("invoice_month"))
            .agg(F.sum(revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
        )
        previous = tables.read_latest("revenue", REVENUE_SCHEMA, before=batch_id)
        merged = (
            previous.unionByName(partial.select(*[F.col(f.name).cast(f.dataType) for f in REVENUE_SCHEMA.fields]))
            .groupBy("country", "invoice_month")
            .agg(F.sum("revenue").cast("decimal(33,3)").alias("revenue"), F.sum("lines").alias("lines"))
        )
        tables.write(merged, "revenue", batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(root, "progress"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(), tables


def stream_country_month_revenue(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    query, tables = start_country_month_revenue(spark, folder, root, max_files)
    run_to_end(query)
    return tables.read_latest("revenue", REVENUE_SCHEMA)

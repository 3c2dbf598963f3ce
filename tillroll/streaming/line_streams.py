"""Streaming jobs over arriving invoice lines and amendments.

Invoice lines arrive in ``ingested_at`` order.  A line *counts* for the live
reports when it is dated and reaches the store at most seven days after its
invoice time; the others are set aside for reconciliation.  That rule is a
per-row filter, so it gives the same answer whatever the batch sizes.

Closing rule.  The reports that emit a result only once it can no longer
change (hourly top products, shopping sessions) use the greatest
``ingested_at`` seen so far as their clock.  A line that arrives later can
only carry an invoice time at most seven days before that clock, so an hour
window, or a session, whose end lies further back is final.  An
invoice-time watermark would not work here: a single junk date years ahead
would push it past every real line.

Every ``foreachBatch`` function writes only its own batch folders and reads
only earlier batches (see ``BatchTables``), so a restart from the checkpoint
replays the unfinished batch with the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import calendar_day, elapsed_hours, hour_start, moment, revenue, round_to, up
from tillroll.plans.history import amendment_effects, apply_effects, dedupe_redelivered_lines, merge_effects
from tillroll.sources.tables import INVOICE_LINES, LINE_AMENDMENTS, read_invoice_lines
from tillroll.streaming.store import BatchTables, read_stream, run_to_end

# Lines arriving more than this long after their invoice time are late.
ALLOWED_DELAY = "INTERVAL 7 DAYS"
# Two invoices of a customer at most this far apart belong to one shopping session.
SESSION_GAP = "INTERVAL 30 MINUTES"
# Stock codes kept per hour window: the three highest distinct quantities.
TOP_PER_HOUR = 3

CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampNTZType())])


def counted(lines: DataFrame) -> DataFrame:
    """Dated lines that reached the store at most seven days after their invoice time."""
    return lines.where(
        F.col("invoice_date").isNotNull() & (F.col("ingested_at") <= F.col("invoice_date") + F.expr(ALLOWED_DELAY))
    )


def late_or_undated(lines: DataFrame) -> DataFrame:
    """Lines the live reports leave out: undated, or more than seven days late."""
    return lines.where(
        F.col("invoice_date").isNull() | (F.col("ingested_at") > F.col("invoice_date") + F.expr(ALLOWED_DELAY))
    )


def _writer(stream: DataFrame, handle, root: str, once: bool):
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(root, "progress"))
    return w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")


def _clock_before(tables: BatchTables, batch_id: int):
    """The greatest ingested_at seen before this batch (None at the start): one stored value."""
    row = tables.read_latest("clock", CLOCK_SCHEMA, before=batch_id).agg(F.max("clock")).first()
    return row[0] if row else None


def _advance_clock(tables: BatchTables, batch: DataFrame, batch_id: int):
    """Store and return the greatest ingested_at seen up to and including this batch."""
    previous = tables.read_latest("clock", CLOCK_SCHEMA, before=batch_id)
    now = batch.agg(F.max("ingested_at").alias("clock"))
    clock = previous.unionByName(now).agg(F.max("clock").alias("clock"))
    tables.write(clock, "clock", batch_id)
    return _clock_before(tables, batch_id + 1)


# Late-line quarantine: a plain filter into an exactly-once file sink.


def start_late_line_quarantine(spark: SparkSession, folder: str, root: str, max_files=None, once: bool = True):
    stream = read_stream(spark, folder, "invoice_lines", max_files)
    late = late_or_undated(stream).select(
        "line_id",
        "invoice_date",
        "ingested_at",
        round_to(elapsed_hours("invoice_date", "ingested_at"), 2, "decimal(20,2)").alias("delay_hours"),
    )
    writer = (
        late.writeStream.format("parquet")
        .option("path", os.path.join(root, "late_lines"))
        .option("checkpointLocation", os.path.join(root, "progress"))
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_late_line_quarantine(spark: SparkSession, folder: str, root: str, max_files=None) -> DataFrame:
    run_to_end(start_late_line_quarantine(spark, folder, root, max_files))
    schema = T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("invoice_date", T.TimestampNTZType()),
            T.StructField("ingested_at", T.TimestampNTZType()),
            T.StructField("delay_hours", T.DecimalType(20, 2)),
        ]
    )
    return spark.read.schema(schema).parquet(os.path.join(root, "late_lines"))


# Daily revenue, lines and distinct customers.

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("invoice_day", T.DateType()),
        T.StructField("revenue", T.DecimalType(33, 3)),
        T.StructField("lines", T.LongType()),
        T.StructField("customers", T.LongType()),
    ]
)
PAIR_SCHEMA = T.StructType([T.StructField("invoice_day", T.DateType()), T.StructField("customer_id", T.LongType())])


def start_daily_revenue(spark: SparkSession, folder: str, root: str, max_files=None, once: bool = True):
    """Keep a daily table (revenue, lines, distinct customers) current as lines arrive.

    Sums merge by addition.  Distinct customers cannot, so each batch stores
    only the (day, customer) pairs no earlier batch stored, and adds their
    count; the pair table grows with distinct pairs, not with lines.
    """
    tables = BatchTables(spark, os.path.join(root, "tables"))
    stream = read_stream(spark, folder, "invoice_lines", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = counted(batch).withColumn("invoice_day", calendar_day("invoice_date"))
        pairs = rows.where(F.col("customer_id").isNotNull()).select("invoice_day", "customer_id").distinct()
        fresh = pairs.join(tables.read("pairs", PAIR_SCHEMA, before=batch_id), ["invoice_day", "customer_id"], "left_anti")
        tables.write(fresh, "pairs", batch_id)
        new_pairs = (
            tables.spark.read.schema(PAIR_SCHEMA)
            .parquet(os.path.join(tables.path("pairs"), f"batch_id={batch_id}"))
            .groupBy("invoice_day")
            .agg(F.count(F.lit(1)).alias("customers"))
        )
        sums = rows.groupBy("invoice_day").agg(F.sum(revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
        partial = sums.join(new_pairs, "invoice_day", "full_outer").select(
            "invoice_day",
            F.col("revenue").cast("decimal(33,3)"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        )
        previous = tables.read_latest("daily", DAILY_SCHEMA, before=batch_id)
        merged = (
            previous.unionByName(partial)
            .groupBy("invoice_day")
            .agg(
                F.sum("revenue").cast("decimal(33,3)").alias("revenue"),
                F.sum("lines").cast("bigint").alias("lines"),
                F.sum("customers").cast("bigint").alias("customers"),
            )
        )
        tables.write(merged, "daily", batch_id)

    return _writer(stream, handle, root, once).start(), tables


def stream_daily_revenue(spark: SparkSession, folder: str, root: str, max_files=None) -> DataFrame:
    """Run the daily table to the end of the stream; adds the running revenue over days.

    The running total is a window over one row per calendar day.
    """
    query, tables = start_daily_revenue(spark, folder, root, max_files)
    run_to_end(query)
    daily = tables.read_latest("daily", DAILY_SCHEMA)
    running = F.sum("revenue").over(Window.orderBy("invoice_day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("invoice_day", "revenue", "lines", "customers", running.cast("decimal(38,3)").alias("running_revenue"))


# Hourly top products, emitted when an hour is final.

HOUR_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("qty", T.LongType()),
    ]
)


def _rank_hours(partials: DataFrame, top: int) -> DataFrame:
    totals = partials.groupBy("window_start", "stock_code").agg(F.sum("qty").cast("bigint").alias("qty"))
    ranked = totals.withColumn(
        "qty_rank", F.dense_rank().over(Window.partitionBy("window_start").orderBy(F.desc("qty")))
    )
    return ranked.where(F.col("qty_rank") <= top).select(
        "window_start", "stock_code", "qty", F.col("qty_rank").cast("int")
    )


def start_hourly_top_products(spark: SparkSession, folder: str, root: str, max_files=None, once: bool = True, top: int = TOP_PER_HOUR):
    """Per clock hour, the codes at the ``top`` highest distinct quantities, emitted once the hour is closed.

    A line read after its hour was emitted has the hour emitted anew; the newest version counts.
    """
    tables = BatchTables(spark, os.path.join(root, "tables"))
    stream = read_stream(spark, folder, "invoice_lines", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = counted(batch).where(F.col("quantity").isNotNull())
        partial = rows.groupBy(hour_start("invoice_date").alias("window_start"), "stock_code").agg(
            F.sum("quantity").cast("bigint").alias("qty")
        )
        tables.write(partial, "partials", batch_id)
        before = _clock_before(tables, batch_id)
        clock = _advance_clock(tables, batch, batch_id)
        if clock is None:
            return
        closes = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(ALLOWED_DELAY)
        due = F.lit(True) if before is None else closes > moment(before)
        touched = partial.select("window_start").distinct().withColumn("_touched", F.lit(True))
        closed = tables.read("partials", HOUR_SCHEMA, before=batch_id + 1).where(closes <= moment(clock))
        now = closed.join(touched, "window_start", "left").where(due | F.col("_touched")).drop("_touched")
        tables.write(_rank_hours(now, top), "emitted", batch_id)

    return _writer(stream, handle, root, once).start(), tables


def stream_hourly_top_products(spark: SparkSession, folder: str, root: str, max_files=None, top: int = TOP_PER_HOUR) -> DataFrame:
    """Run to the end of the stream: the emitted hours plus the hours still open at the end."""
    query, tables = start_hourly_top_products(spark, folder, root, max_files, top=top)
    run_to_end(query)
    return all_hours(tables, top)


def all_hours(tables: BatchTables, top: int = TOP_PER_HOUR) -> DataFrame:
    """The newest version of every emitted hour, and the hours not closed yet as they stand."""
    versioned = T.StructType([*HOUR_SCHEMA.fields, T.StructField("qty_rank", T.IntegerType()), T.StructField("batch_id", T.LongType())])
    emitted = tables.read("emitted", versioned)
    newest = F.max("batch_id").over(Window.partitionBy("window_start"))
    emitted = emitted.withColumn("_newest", newest).where("batch_id = _newest").drop("batch_id", "_newest")
    done = emitted.select("window_start").distinct()
    still_open = tables.read("partials", HOUR_SCHEMA).join(done, "window_start", "left_anti")
    return emitted.unionByName(_rank_hours(still_open, top))


# Shopping sessions per customer.

PENDING_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("amount", T.DecimalType(23, 3)),
    ]
)


def sessions_of(rows: DataFrame) -> DataFrame:
    """Group each customer's times into sessions: a gap over 30 minutes starts a new one.

    Lines are first summed per invoice and time, so the window sees a customer's
    pending invoices, about a week of them, and not their lines.
    """
    rows = rows.groupBy("customer_id", "invoice_date", "invoice_no").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount")
    )
    w = up("customer_id", "invoice_date")
    gap_start = F.coalesce(
        F.col("invoice_date") > F.lag("invoice_date").over(w) + F.expr(SESSION_GAP), F.lit(True)
    ).cast("int")
    numbered = rows.withColumn("_start", gap_start).withColumn(
        "_session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("customer_id", "_session").agg(
        F.min("invoice_date").alias("session_start"),
        F.max("invoice_date").alias("session_end"),
        F.countDistinct("invoice_no").alias("invoices"),
        F.sum("_lines").alias("lines"),
        F.sum("_amount").cast("decimal(33,3)").alias("revenue"),
    )


SESSION_COLUMNS = ["customer_id", "session_start", "session_end", "invoices", "lines", "revenue"]


def start_customer_sessions(spark: SparkSession, folder: str, root: str, max_files=None, once: bool = True):
    """Emit each customer's shopping sessions once no later line can extend them."""
    tables = BatchTables(spark, os.path.join(root, "tables"))
    stream = read_stream(spark, folder, "invoice_lines", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = counted(batch).where(F.col("customer_id").isNotNull()).select(
            "customer_id", "invoice_date", "invoice_no", revenue().alias("amount")
        )
        pending = tables.read_latest("pending", PENDING_SCHEMA, before=batch_id).unionByName(fresh)
        clock = _advance_clock(tables, batch, batch_id)
        sessions = sessions_of(pending)
        # A later line has an invoice time of at least clock - 7 days, so it can join no session ending before that.
        if clock is None:
            final = sessions.where(F.lit(False))
        else:
            final = sessions.where(F.col("session_end") + F.expr(SESSION_GAP) < moment(clock) - F.expr(ALLOWED_DELAY))
        final = final.select(*SESSION_COLUMNS)
        tables.write(final, "sessions", batch_id)
        done = tables.spark.read.parquet(os.path.join(tables.path("sessions"), f"batch_id={batch_id}"))
        keep = pending.join(
            done.select("customer_id", "session_start", "session_end"),
            (pending["customer_id"] == done["customer_id"])
            & pending["invoice_date"].between(done["session_start"], done["session_end"]),
            "left_anti",
        )
        tables.write(keep, "pending", batch_id)

    return _writer(stream, handle, root, once).start(), tables


def stream_customer_sessions(spark: SparkSession, folder: str, root: str, max_files=None) -> DataFrame:
    """Run to the end of the stream: emitted sessions plus those still open at the end."""
    query, tables = start_customer_sessions(spark, folder, root, max_files)
    run_to_end(query)
    session_schema = T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("session_start", T.TimestampNTZType()),
            T.StructField("session_end", T.TimestampNTZType()),
            T.StructField("invoices", T.LongType()),
            T.StructField("lines", T.LongType()),
            T.StructField("revenue", T.DecimalType(33, 3)),
        ]
    )
    emitted = tables.read("sessions", session_schema)
    still_open = sessions_of(tables.read_latest("pending", PENDING_SCHEMA)).select(*SESSION_COLUMNS)
    return emitted.unionByName(still_open)


# Amendments applied to the stored lines as they arrive.


def current_lines(tables: BatchTables) -> DataFrame:
    """The stored lines with all amendments received so far."""
    effects = amendment_effects(tables.spark.createDataFrame([], LINE_AMENDMENTS)).schema
    return apply_effects(tables.read_latest("lines", INVOICE_LINES), merge_effects(tables.read("effects", effects)))


def start_amendment_upsert(spark: SparkSession, folder: str, root: str, max_files=None, once: bool = True):
    """Apply amendments to the stored lines as they arrive (update and delete by line_id).

    The deduplicated lines are stored once, at the first start.  Each batch adds
    what it changes, one row per amended line, and reads nothing else, so its work
    follows the batch; ``current_lines`` joins the two.
    """
    tables = BatchTables(spark, os.path.join(root, "tables"))
    if not tables.batch_ids("lines"):
        tables.write(dedupe_redelivered_lines(read_invoice_lines(spark, folder)), "lines", 0)
    stream = read_stream(spark, folder, "line_amendments", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write(amendment_effects(batch), "effects", batch_id)

    return _writer(stream, handle, root, once).start(), tables


def stream_amendment_upsert(spark: SparkSession, folder: str, root: str, max_files=None) -> DataFrame:
    """Run to the end of the amendment stream; returns the current stored lines."""
    query, tables = start_amendment_upsert(spark, folder, root, max_files)
    run_to_end(query)
    return current_lines(tables)

"""Streaming jobs: several micro-batches, a stop and a restart, against the batch results.

Each test splits one input table into several Parquet files (in arrival
order), streams the first part, stops, adds the rest and restarts from the
saved progress.  The final tables must equal the batch computation over the
whole input, row for row.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import calendar_day, hour_start, month_start, revenue
from tillroll.plans import feed, stores
from tillroll.sources.tables import INVOICE_LINES, read_table
from tillroll.streaming import feed_stream, line_streams

PARTS = 4


def _pieces(spark, source_folder: str, name: str, order: str, target: str, parts: int = PARTS) -> list[str]:
    """Table ``name`` as ``parts`` single Parquet files, cut by ``order`` (arrival order)."""
    df = read_table(spark, source_folder, name)
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= F.lit(edges[i + 1]))
        folder = os.path.join(target, f"piece{i}")
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(folder)
        part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        files.append(os.path.join(folder, part))
    return files


def _land(files: list[str], table_dir: str) -> None:
    """Land files in the table folder the stream reads, as a loader would: in order, one after another.

    The file source picks files by modification time, so each landed file
    gets a later time than the one before it.
    """
    os.makedirs(table_dir, exist_ok=True)
    for i, f in enumerate(files):
        dst = os.path.join(table_dir, f"part-{i:03d}.parquet")
        if not os.path.exists(dst):
            shutil.copyfile(f, dst)
            stamp = 1_700_000_000 + 60 * i
            os.utime(dst, (stamp, stamp))


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tillroll-stream-")


def _two_phase(spark, sf001, work, name, order, start, root):
    """Stream half the table, stop, land the rest, restart from the same progress folder."""
    files = _pieces(spark, sf001, name, order, os.path.join(work, "pieces"))
    live = os.path.join(work, "live")
    table_dir = os.path.join(live, f"{name}.parquet")
    _land(files[: PARTS // 2], table_dir)
    query, tables = start(spark, live, root, max_files=1)
    line_streams.run_to_end(query)
    _land(files, table_dir)
    query, tables = start(spark, live, root, max_files=1)
    line_streams.run_to_end(query)
    return live, tables


def test_feed_stream_restart_matches_batch_loader(spark, sf001, work):
    root = os.path.join(work, "run")
    live, tables = _two_phase(spark, sf001, work, "line_feed", "feed_offset", feed_stream.start_feed_loader, root)
    streamed = tables.read("accepted", feed_stream.ACCEPTED_SCHEMA)
    expected = feed.load_line_feed(read_table(spark, sf001, "line_feed"))
    _same(streamed, expected)
    rejected = tables.read(
        "rejected", feed.rejected_records(feed.parse_records(feed.first_deliveries(read_table(spark, sf001, "line_feed")))).schema
    )
    _same(rejected, feed.quarantine_feed_records(read_table(spark, sf001, "line_feed")))
    assert len(tables.batch_ids("accepted")) == PARTS


def test_country_month_revenue_stream_matches_batch(spark, sf001, work):
    root = os.path.join(work, "run")
    _, tables = _two_phase(spark, sf001, work, "line_feed", "feed_offset", feed_stream.start_country_month_revenue, root)
    streamed = tables.read_latest("revenue", feed_stream.REVENUE_SCHEMA)
    lines = feed.load_line_feed(read_table(spark, sf001, "line_feed"))
    on_time = F.col("invoice_date").isNotNull() & (F.col("arrived_at") <= F.col("invoice_date") + F.expr("INTERVAL 7 DAYS"))
    expected = (
        lines.where(on_time)
        .groupBy("country", month_start("invoice_date").alias("invoice_month"))
        .agg(F.sum(revenue()).cast("decimal(33,3)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    _same(streamed, expected)


def test_daily_revenue_stream_matches_batch(spark, sf001, work):
    root = os.path.join(work, "run")
    _, tables = _two_phase(spark, sf001, work, "invoice_lines", "ingested_at", line_streams.start_daily_revenue, root)
    streamed = tables.read_latest("daily", line_streams.DAILY_SCHEMA)
    lines = line_streams.counted(read_table(spark, sf001, "invoice_lines"))
    expected = lines.groupBy(calendar_day("invoice_date").alias("invoice_day")).agg(
        F.sum(revenue()).cast("decimal(33,3)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
    )
    _same(streamed, expected)


def test_hourly_top_products_stream_matches_batch(spark, sf001, work):
    root = os.path.join(work, "run")
    _, tables = _two_phase(spark, sf001, work, "invoice_lines", "ingested_at", line_streams.start_hourly_top_products, root)
    streamed = line_streams.all_hours(tables)
    lines = line_streams.counted(read_table(spark, sf001, "invoice_lines")).where(F.col("quantity").isNotNull())
    partial = lines.groupBy(hour_start("invoice_date").alias("window_start"), "stock_code").agg(
        F.sum("quantity").cast("bigint").alias("qty")
    )
    _same(streamed, line_streams._rank_hours(partial, 3))
    # Some hours were emitted before the end of the stream.
    assert tables.read("emitted", streamed.schema).count() > 0


def test_lines_read_after_their_hour_was_emitted_correct_it(spark, work):
    """Made-up lines: the second file goes back to an hour that the first one closed."""
    def line(i, code, quantity, day):
        return (i, "100001", code, None, quantity, dt.datetime(2011, 1, day, 9, 30), None, None, None, dt.datetime(2011, 1, day, 10))

    first = [line(1, "a", 5, 3), line(2, "b", 4, 3), line(3, "a", 1, 20)]
    second = [line(4, "b", 3, 3), line(5, "c", 1, 3), line(6, "c", 2, 3)]
    files = []
    for i, rows in enumerate((first, second)):
        target = os.path.join(work, f"piece{i}")
        spark.createDataFrame(rows, INVOICE_LINES).coalesce(1).write.parquet(target)
        files += [os.path.join(target, f) for f in os.listdir(target) if f.endswith(".parquet")]
    _land(files, os.path.join(work, "live", "invoice_lines.parquet"))
    got = line_streams.stream_hourly_top_products(spark, os.path.join(work, "live"), os.path.join(work, "run"), max_files=1)
    found = sorted((r.window_start.day, r.stock_code, r.qty, r.qty_rank) for r in got.collect())
    assert found == [(3, "a", 5, 2), (3, "b", 7, 1), (3, "c", 3, 3), (20, "a", 1, 1)]


def test_sessions_stream_matches_batch(spark, sf001, work):
    root = os.path.join(work, "run")
    _, tables = _two_phase(spark, sf001, work, "invoice_lines", "ingested_at", line_streams.start_customer_sessions, root)
    emitted = tables.read("sessions", line_streams.sessions_of(
        spark.createDataFrame([], line_streams.PENDING_SCHEMA)).select(*line_streams.SESSION_COLUMNS).schema)
    still_open = line_streams.sessions_of(tables.read_latest("pending", line_streams.PENDING_SCHEMA)).select(
        *line_streams.SESSION_COLUMNS
    )
    streamed = emitted.unionByName(still_open)
    lines = (
        line_streams.counted(read_table(spark, sf001, "invoice_lines"))
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "invoice_date", "invoice_no", revenue().alias("amount"))
    )
    expected = line_streams.sessions_of(lines).select(*line_streams.SESSION_COLUMNS)
    _same(streamed, expected)
    assert emitted.count() > 0


@pytest.mark.parametrize("snapshot_every", [2, 50])
def test_incremental_rollup_matches_full_recomputation(spark, sf001, work, monkeypatch, snapshot_every):
    monkeypatch.setattr(stores, "SNAPSHOT_EVERY", snapshot_every)
    root = os.path.join(work, "run")
    live, tables = _two_phase(
        spark, sf001, work, "invoice_lines", "ingested_at", stores.start_incremental_rollup, root
    )
    lines = read_table(spark, sf001, "invoice_lines")
    # After every batch, the stored roll-up equals the roll-up of all lines seen so far.
    ids = tables.batch_ids("batches")
    assert len(ids) == PARTS
    seen = None
    files = sorted(os.listdir(os.path.join(live, "invoice_lines.parquet")))
    for batch_id, name in zip(ids, [f for f in files if f.endswith(".parquet")]):
        part = spark.read.parquet(os.path.join(live, "invoice_lines.parquet", name))
        seen = part if seen is None else seen.unionByName(part)
        version = stores.current_rollup(tables, before=batch_id + 1)
        _same(version, stores.month_rollup_partial(seen).select(*stores.ROLLUP_SCHEMA.names))
    _same(stores.current_rollup(tables), stores.month_rollup_partial(lines))


def test_export_round_trip(spark, odd, work):
    lines = read_table(spark, odd, "invoice_lines")
    target = os.path.join(work, "export")
    expected = stores.with_export_partitions(lines)
    _same(stores.export_lines_by_month(lines, target), expected)
    # A rerun replaces the folder instead of adding to it.
    _same(stores.export_lines_by_month(lines, target), expected)

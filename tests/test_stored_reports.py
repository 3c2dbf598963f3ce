"""Jobs that store tables: reports in display order and the current sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tillroll.plans import stores
from tillroll.plans.feed import FEED_HEADER
from tillroll.sources.tables import INVOICE_LINES, LINE_AMENDMENTS, LINE_FEED, read_invoice_lines
from tillroll.streaming.store import BatchTables


def _in_file_order(tables: BatchTables, name: str) -> list[dict]:
    newest = Path(tables.path(name), f"batch_id={tables.batch_ids(name)[-1]}")
    return [row for file in sorted(newest.glob("*.parquet")) for row in pq.ParquetFile(file).read().to_pylist()]


def test_reports_are_stored_in_display_order(spark, odd, tmp_path):
    tables = BatchTables(spark, str(tmp_path))
    counts = {r.report: r.row_count for r in stores.export_ordered_reports(read_invoice_lines(spark, odd), tables).collect()}
    assert len(counts) == 14
    for name, keys in {
        "customer_month_change": ("customer_id", "invoice_month"),
        "product_moving_avg": ("stock_code", "invoice_month"),
        "top_products_by_country": ("country", "product_rank"),
        "top_customers_history": ("customer_id", "invoice_rank"),
    }.items():
        found = [tuple((r[k] is None, r[k]) for k in keys) for r in _in_file_order(tables, name)]
        assert len(found) == counts[name] > 0
        assert all((a[0][0], b[0][0]) == (False, True) or a[0] < b[0] or a[0] == b[0] and (b[1][0] or a[1] <= b[1]) for a, b in zip(found, found[1:], strict=False)), name


def test_current_sales_of_lines_and_feed(spark, tmp_path):
    day = dt.datetime(2011, 1, 3, 9)
    lines = [
        (1, "100001", "a1", "RED  MUG", 1, day, Decimal(2), 7, "France", day),
        (1, "100001", "a1", "RED  MUG", 1, day, Decimal(2), 7, "France", day + dt.timedelta(1)),  # delivered again
        (2, "100001", "a2", "x", 1, day, Decimal(2), 7, "France", day),  # deleted
        (3, "100001", "a3", "x", 1, day, Decimal(0), 7, "France", day),  # no price until amended
        (4, "100001", "a4", None, 1, day, Decimal(0), 7, "France", day),  # breaks two rules
    ]
    amendments = [(1, 2, day, "delete", None, None, None), (2, 3, day, "UPDATE", 5, Decimal(3), None)]
    feed = [
        (10, "f", 1, day, FEED_HEADER),
        (11, "f", 2, day, "200001,b1,BOWL,6,1/4/2011 8:26,2.55,17850.0,FRANCE"),
        (12, "f", 3, day, "200001,b1,BOWL,3x,1/4/2011 8:26,2.55,17850.0,France"),
    ]
    tables = BatchTables(spark, str(tmp_path))
    for _ in range(2):  # a second run replaces the first
        sales = stores.refresh_current_sales(
            spark.createDataFrame(lines, INVOICE_LINES),
            spark.createDataFrame(amendments, LINE_AMENDMENTS),
            spark.createDataFrame(feed, LINE_FEED),
            tables,
        )
        found = {(r.source, r.source_id): (r.stock_code, r.description, r.quantity, r.country) for r in sales.collect()}
        assert found == {
            ("store", 1): ("A1", "RED MUG", 1, "France"),
            ("store", 3): ("A3", "x", 5, "France"),
            ("feed", 11): ("B1", "BOWL", 6, "France"),
        }
        assert [(r["source_id"], r["broken"]) for r in _in_file_order(tables, "set_aside")] == [(4, ["zero_price", "missing_description"])]
        assert [r["reason"] for r in _in_file_order(tables, "rejected")] == ["bad_quantity"]

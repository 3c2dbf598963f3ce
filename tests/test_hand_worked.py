"""Reports on a few made-up lines whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.plans import analyses, feed, quality
from tillroll.sources.tables import INVOICE_LINES, LINE_FEED
from tillroll.streaming import line_streams


def line(i, country="UK", code="a", text="x", price="1", day=dt.datetime(2011, 1, 3, 9), invoice="100001"):
    return (i, invoice, code, text, 1, day, Decimal(price), 7, country, day)


def test_normalized_lines(spark):
    rows = [line(1, "France ", "ab1", " RED  MUG "), line(2, "France"), line(3, "france"), line(4, "France", text=" "), line(5, None, None, None)]
    out = quality.normalize_invoice_lines(spark.createDataFrame(rows, INVOICE_LINES)).orderBy("line_id").collect()
    assert [(r.country, r.stock_code, r.description) for r in out] == [
        ("France", "AB1", "RED MUG"), ("France", "A", "x"), ("France", "A", "x"), ("France", "A", None), (None, None, None)
    ]


def test_descriptions_are_cleaned_once_and_only_where_kept(spark):
    texts = {" \u00a0RED\t\u00a0 MUG\r\n": "RED MUG", "a b": "a b", "\u00a0\t ": None, "": None, None: None, "\u2003": "\u2003"}
    lines = spark.createDataFrame([line(i, text=text) for i, text in enumerate(texts)], INVOICE_LINES)
    clean, flagged = quality.split_valid_lines(quality.normalize_invoice_lines(lines))
    assert {r.line_id: r.description for r in clean.collect()} == {i: text for i, text in enumerate(texts.values()) if text}
    assert {r.line_id: (r.description, r.broken) for r in flagged.collect()} == {i: (None, ["missing_description"]) for i in (2, 3, 4)}
    for part in clean, flagged:
        assert part._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_feed_file_status(spark):
    header, good = feed.FEED_HEADER, "1,a,b,6,12/1/2010 8:26,2.55,17850.0,UK"
    days = [dt.datetime(2011, 1, d) for d in (1, 2)]
    rows = [(1, "f", 1, days[0], header), (2, "f", 2, days[0], good), (3, "f", 3, days[0], "cut"), (4, "f", 1, days[1], header), (5, "f", 2, days[1], good)]
    (r,) = feed.feed_file_status(spark.createDataFrame(rows, LINE_FEED)).collect()
    assert tuple(r) == ("f", days[0], 2, 3, 1, 1, 2)


def test_month_ranks_in_display_order(spark):
    rows = [line(i, price=p, day=dt.datetime(2011, m, 1)) for i, (m, p) in enumerate([(1, "2"), (2, "5"), (3, "1"), (3, "1"), (4, "9")])]
    out = analyses.customer_month_rank(spark.createDataFrame(rows, INVOICE_LINES), ordered=True).collect()
    assert [(r.invoice_month.month, rank) for r in out for rank in [r[-1]]] == [(4, 1), (2, 2), (1, 3), (3, 3)]


def test_sessions_end_after_thirty_minutes(spark):
    at = [dt.datetime(2011, 1, 3, 9, m) for m in (0, 0, 30)] + [dt.datetime(2011, 1, 3, 10, 1)]
    rows = [(7, t, invoice, Decimal(1)) for t, invoice in zip(at, ["1", "1", "2", "3"], strict=True)]
    out = line_streams.sessions_of(spark.createDataFrame(rows, line_streams.PENDING_SCHEMA)).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.invoices, r.lines, r.revenue) for r in out] == [(at[0], at[2], 2, 3, 3), (at[3], at[3], 1, 1, 1)]

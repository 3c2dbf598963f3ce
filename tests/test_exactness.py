"""Ratios of huge sums, zone-free limits, feed formats, and tables that a rerun replaces."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.columns import exact_ratio, percent_of
from tillroll.plans import analyses, feed, quality, stores
from tillroll.sources.tables import INVOICE_LINES

NOON = dt.datetime(2011, 1, 3, 12)


def line(i=1, country="UK", quantity=1, price="1", loaded=NOON, day=NOON):
    return (i, "100001", "a", "x", quantity, day, Decimal(price), 7, country, loaded)


def test_ratios_round_once_at_any_size(spark):
    huge = Decimal("123456789012345678901234567890.123")
    pairs = [(huge, huge), (huge, huge * 3), (Decimal("0.001"), huge), (Decimal(-5), Decimal(8)), (Decimal(1), Decimal(0)), (None, Decimal(1)),
             (Decimal("2.345"), Decimal(-1)), (Decimal("0.0125") * 1000, Decimal(1000)), (Decimal(2), Decimal(3)), (Decimal("0.5"), Decimal(10**6))]
    df = spark.createDataFrame(pairs, "n decimal(38,3), d decimal(38,3)").coalesce(1)
    got = df.select("n", "d", *(exact_ratio("n", "d", p, "decimal(30,6)").alias(f"r{p}") for p in (2, 4, 6)), percent_of("n", "d").alias("pct")).collect()
    with localcontext() as exact:
        exact.prec = 120
        for r in got:
            known = r.n is not None and r.d
            for places, value in ((2, r.r2), (4, r.r4), (6, r.r6)):
                assert value == ((r.n / r.d).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) if known else None)
            assert r.pct == ((100 * r.n / r.d).quantize(Decimal("0.01"), ROUND_HALF_UP) if known else None)


def test_country_shares_of_huge_totals(spark):
    rows = [line(i, "UK", 2_000_000_000, "900000000.000", day=dt.datetime(2011, m, 1)) for i, m in enumerate((1, 2, 3))]
    out = analyses.country_revenue_summary(spark.createDataFrame(rows, INVOICE_LINES)).collect()
    assert {r.pct_of_total_revenue for r in out} == {Decimal("33.33")}


def test_a_number_with_a_line_break_is_rejected(spark):
    payload = "536365,a,b,6\n,12/1/2010 8:26,2.55,17850.0,UK"  # made up
    df = spark.createDataFrame([(1, "f", 2, NOON, payload)], "feed_offset long, source_file string, file_line int, arrived_at timestamp_ntz, payload string")
    assert [r.reason for r in feed.quarantine_feed_records(df).collect()] == ["bad_quantity"]


def test_export_keeps_empty_and_missing_countries_apart(spark, tmp_path):
    countries = ["", None, "%", "%UK", "UK", " "]
    lines = spark.createDataFrame([line(i, c) for i, c in enumerate(countries)], INVOICE_LINES)
    out = stores.export_lines_by_month(lines, str(tmp_path)).collect()
    assert [(r.country, r.country_part) for r in sorted(out, key=lambda r: r.line_id)] == [(c, c) for c in countries]


@pytest.mark.parametrize("job", [jobs.load_line_feed, jobs.quarantine_feed_records, jobs.validate_invoice_lines, jobs.apply_line_amendments, jobs.stream_line_feed])
def test_a_second_run_gives_the_same_table(spark, sf0001, job):
    first = job(spark, sf0001)
    counts = first.groupBy(F.xxhash64(*first.columns).alias("row")).count()
    before = {tuple(r) for r in counts.collect()}
    again = job(spark, sf0001)
    assert before == {tuple(r) for r in again.groupBy(F.xxhash64(*again.columns).alias("row")).count().collect()}
    assert before and os.path.isdir(os.path.join(spark.conf.get("spark.checkpoint.dir"), "tillroll", job.__name__))

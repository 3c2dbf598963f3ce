"""Hand-worked fixtures for the sixteen analyses and the edge cases of their arithmetic.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import analyses
from tillroll.sources.tables import INVOICE_LINES


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def line(invoice, code, desc, qty, when, price, customer, country, line_id=0):
    return (
        line_id,
        invoice,
        code,
        desc,
        qty,
        ts(when) if when else None,
        Decimal(price) if price is not None else None,
        customer,
        country,
        ts("2012-01-01 00:00"),
    )


GOLDEN = [
    line("I01", "A", "ALPHA", 2, "2010-12-01 08:00", "5.000", 1, "UK"),
    line("I01", "B", "BETA", 1, "2010-12-01 08:00", "10.000", 1, "UK"),
    line("I02", "A", "ALPHA V2", 2, "2010-12-01 17:00", "5.000", 1, "UK"),
    line("I03", "A", "ALPHA", 6, "2011-01-15 10:00", "5.000", 1, "UK"),
    line("I04", "B", "BETA", 6, "2011-04-10 14:00", "10.000", 1, "UK"),
    line("I05", "B", "BETA", -1, "2011-05-02 14:00", "10.000", 1, "UK"),
    line("I06", "C", "GAMMA", 11, "2011-01-20 09:00", "10.000", 2, "UK"),
    line("I07", "D", "DELTA", 6, "2011-01-31 23:59", "2.500", 3, "UK"),
    line("I08", "D", "DELTA", 2, "2011-01-31 23:59", "2.500", 3, "FR"),
    line("I09", "A", "ALPHA", 1, "2011-02-01 00:00", "4.500", None, "FR"),
    line("I10", "E", None, 3, "2011-04-05 12:00", "1.000", None, "FR"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, INVOICE_LINES)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def m(s):
    return ts(s + "-01 00:00")


def test_null_audit(golden, spark):
    assert rows(analyses.null_audit(golden)) == [(0, 0, 1, 0, 0, 0, 2, 0)]
    empty = spark.createDataFrame([], INVOICE_LINES)
    assert rows(analyses.null_audit(empty)) == [(None,) * 8]


def test_customer_rank_by_country(golden):
    assert rows(analyses.customer_rank_by_country(golden)) == [
        ("FR", 3, Decimal("5.000"), 1),
        ("UK", 1, Decimal("110.000"), 1),
        ("UK", 2, Decimal("110.000"), 1),
        ("UK", 3, Decimal("15.000"), 2),
    ]


def test_top_customers_history(golden):
    got = [(r[0], r[1], r[3], r[4], r[5]) for r in rows(analyses.top_customers_history(golden))]
    assert sorted(got) == sorted(
        [
            (1, 1, 1, "BETA", -1),
            (1, 1, 2, "BETA", 6),
            (1, 1, 3, "ALPHA", 6),
            (1, 1, 4, "ALPHA V2", 2),
            (1, 1, 5, "ALPHA", 2),
            (1, 1, 5, "BETA", 1),
            (2, 1, 1, "GAMMA", 11),
            (3, 2, 1, "DELTA", 6),
            (3, 2, 2, "DELTA", 2),
        ]
    )


def test_first_purchase_lines(golden):
    assert rows(analyses.first_purchase_lines(golden)) == sorted(
        [
            (1, ts("2010-12-01 08:00"), "ALPHA", 2),
            (1, ts("2010-12-01 08:00"), "BETA", 1),
            (1, ts("2010-12-01 17:00"), "ALPHA V2", 2),
            (2, ts("2011-01-20 09:00"), "GAMMA", 11),
            (3, ts("2011-01-31 23:59"), "DELTA", 6),
            (3, ts("2011-01-31 23:59"), "DELTA", 2),
        ]
    )


def test_top_products_by_country(golden):
    assert rows(analyses.top_products_by_country(golden)) == sorted(
        [
            ("FR", "DELTA", 2, 1),
            ("FR", "ALPHA", 1, 2),
            ("UK", "GAMMA", 11, 1),
            ("UK", "ALPHA", 8, 2),
            ("UK", "BETA", 6, 3),
            ("UK", "DELTA", 6, 3),
        ]
    )


def test_customer_month_change_and_trend(golden):
    change = [(r[0], r[1], *map(float, r[2:])) for r in rows(analyses.customer_month_change(golden))]
    assert change == [
        (1, m("2010-12"), 30, 0, 0),
        (1, m("2011-01"), 30, 30, 0),
        (1, m("2011-04"), 60, 30, 30),
        (1, m("2011-05"), -10, 60, -70),
        (2, m("2011-01"), 110, 0, 0),
        (3, m("2011-01"), 20, 0, 0),
    ]
    trend = [(r[0], r[1], float(r[2]), float(r[3]), r[4]) for r in rows(analyses.customer_next_month_trend(golden))]
    assert trend == [
        (1, m("2010-12"), 30, 30, "Same"),
        (1, m("2011-01"), 30, 60, "Increase"),
        (1, m("2011-04"), 60, -10, "Decrease"),
        (1, m("2011-05"), -10, 0, "Increase"),
        (2, m("2011-01"), 110, 0, "Decrease"),
        (3, m("2011-01"), 20, 0, "Decrease"),
    ]


def test_product_active_period(golden):
    got = {r[0]: (r[1], r[4]) for r in rows(analyses.product_active_period(golden))}
    assert got == {
        "A": ("ALPHA V2", Decimal("61.67")),
        "B": ("BETA", Decimal("152.25")),
        "C": ("GAMMA", Decimal("0.00")),
        "D": ("DELTA", Decimal("0.00")),
    }


def test_cumulative_revenue(golden):
    assert [(r[0], float(r[1]), float(r[2])) for r in rows(analyses.cumulative_revenue(golden))] == [
        (m("2010-12"), 30, 30),
        (m("2011-01"), 160, 190),
        (m("2011-02"), 5, 194.5),
        (m("2011-04"), 63, 257.5),
        (m("2011-05"), -10, 247.5),
    ]


def test_moving_averages_and_median(golden):
    assert [float(r[3]) for r in rows(analyses.customer_moving_avg(golden))] == [30, 30, 40, 26.67, 110, 20]
    assert [float(r[3]) for r in rows(analyses.customer_median_spend(golden))] == [30, 30, 30, 30, 110, 20]
    by_month = sorted(analyses.product_moving_avg(golden).collect(), key=lambda r: (r[0], r[2]))
    assert [(r[0], r[1], r[3], float(r[4])) for r in by_month] == [
        ("A", "ALPHA V2", 4, 4),
        ("A", "ALPHA", 6, 5),
        ("A", "ALPHA", 1, 4),
        ("B", "BETA", 1, 1),
        ("B", "BETA", 6, 4),
        ("B", "BETA", -1, 3),
        ("C", "GAMMA", 11, 11),
        ("D", "DELTA", 8, 8),
    ]
    assert [(r[0], r[1], float(r[2]), float(r[3])) for r in rows(analyses.customer_forward_spend(golden))] == [
        (1, ts("2010-12-01 00:00"), 30, 110),
        (1, ts("2011-01-15 00:00"), 30, 80),
        (1, ts("2011-04-10 00:00"), 60, 50),
        (1, ts("2011-05-02 00:00"), -10, -10),
        (2, ts("2011-01-20 00:00"), 110, 110),
        (3, ts("2011-01-31 00:00"), 20, 20),
    ]


def test_country_reports(golden):
    assert [(r[0], float(r[2]), float(r[3]), float(r[4])) for r in rows(analyses.country_first_last_revenue(golden))] == [
        ("FR", 5, 5, 3),
        ("FR", 4.5, 5, 3),
        ("FR", 3, 5, 3),
        ("UK", 30, 30, -10),
        ("UK", 155, 30, -10),
        ("UK", 60, 30, -10),
        ("UK", -10, 30, -10),
    ]
    got = [(r[0], float(r[3]), float(r[4]), float(r[5]), r[6]) for r in rows(analyses.country_revenue_summary(golden))]
    assert got == [
        ("FR", 4.75, 5, 40, "40.00%"),
        ("FR", 4.17, 9.5, 36, "36.00%"),
        ("FR", 3.75, 12.5, 24, "24.00%"),
        ("UK", 92.5, 30, 12.77, "12.77%"),
        ("UK", 81.67, 185, 65.96, "65.96%"),
        ("UK", 68.33, 245, 25.53, "25.53%"),
        ("UK", 25, 235, -4.26, "-4.26%"),
    ]


def _months(spark, amounts, country="UK", customer=1):
    """One line per month with the given amount (quantity 1), from January 2011."""
    data = [
        line("I", "A", "X", 1, f"2011-{i + 1:02d}-05 10:00", a, customer, country)
        for i, a in enumerate(amounts)
    ]
    return spark.createDataFrame(data, INVOICE_LINES)


def test_share_is_rounded_once(spark):
    got = [r[5] for r in rows(analyses.country_revenue_summary(_months(spark, ["123449.600", "876550.400"])))]
    assert got == [Decimal("12.34"), Decimal("87.66")]


def test_half_penny_median(spark):
    got = {r[3] for r in rows(analyses.customer_median_spend(_months(spark, ["1.130", "1.140"])))}
    assert got == {Decimal("1.14")}


def test_zero_total_share_is_null(spark):
    got = [(r[5], r[6]) for r in rows(analyses.country_revenue_summary(_months(spark, ["10.000", "-10.000"])))]
    assert got == [(None, None), (None, None)]


def test_null_month_total(spark):
    lines = _months(spark, ["5.000", None, "7.000"])
    change = [(r[3], r[4]) for r in rows(analyses.customer_month_change(lines))]
    assert change == [(0, 0), (Decimal("5.000"), 0), (0, 0)]
    trend = [(r[3], r[4]) for r in rows(analyses.customer_next_month_trend(lines))]
    assert trend == [(0, "Decrease"), (Decimal("7.000"), None), (0, "Decrease")]


def test_ties_at_the_cut_keep_customers(spark):
    totals = ["70.000", "60.000", "50.000", "40.000", "30.000", "30.000", "20.000"]
    data = [line(f"I{i}", "A", "X", 1, "2011-01-05 10:00", t, i + 1, "UK") for i, t in enumerate(totals)]
    got = {r[0] for r in rows(analyses.top_customers_history(spark.createDataFrame(data, INVOICE_LINES)))}
    assert got == {1, 2, 3, 4, 5, 6}


def test_forward_frame_counts_rows_not_days(spark):
    data = [
        line(f"I{i}", "A", "X", 1, (dt.datetime(2011, 1, 1) + dt.timedelta(days=30 * i)).isoformat(), f"{i + 1}.000", 1, "UK")
        for i in range(10)
    ]
    got = [int(r[3]) for r in rows(analyses.customer_forward_spend(spark.createDataFrame(data, INVOICE_LINES)))]
    assert got == [36, 44, 52, 49, 45, 40, 34, 27, 19, 10]


def test_null_total_ranks_first(spark):
    data = [
        line("I1", "A", "X", None, "2011-01-05 10:00", "1.000", 1, "UK"),
        line("I2", "A", "X", 1, "2011-01-05 10:00", "2.000", 2, "UK"),
        line("I3", "A", "X", 1, "2011-01-05 10:00", "1.000", 3, "UK"),
    ]
    got = {r[1]: r[3] for r in rows(analyses.customer_rank_by_country(spark.createDataFrame(data, INVOICE_LINES)))}
    assert got == {1: 1, 2: 2, 3: 3}


def test_undated_line_is_not_first(spark):
    data = [
        line("I1", "A", "X", 1, "2011-01-05 10:00", "1.000", 1, "UK"),
        line("I2", "A", "Y", 1, None, "1.000", 1, "UK"),
    ]
    got = rows(analyses.first_purchase_lines(spark.createDataFrame(data, INVOICE_LINES)))
    assert got == [(1, ts("2011-01-05 10:00"), "X", 1)]


def test_clock_change_has_no_effect(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        data = [
            line("I1", "A", "X", 1, "2011-03-27 00:30", "1.000", 1, "UK"),
            line("I2", "A", "X", 1, "2011-03-27 01:30", "1.000", 1, "UK"),
        ]
        got = rows(analyses.product_active_period(spark.createDataFrame(data, INVOICE_LINES)))
        assert got[0][4] == Decimal("0.04")
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_negative_half_rounds_away_from_zero(spark):
    data = [
        line("I1", "A", "X", -2, "2011-01-05 10:00", "1.000", 1, "UK"),
        line("I2", "A", "X", -3, "2011-02-05 10:00", "1.000", 1, "UK"),
    ]
    got = [r[4] for r in rows(analyses.product_moving_avg(spark.createDataFrame(data, INVOICE_LINES)))]
    assert got == [Decimal("-2"), Decimal("-3")]


def test_stored_rollups_give_the_same_reports(golden):
    by_day, by_month = analyses.sales_by_day(golden), analyses.products_by_month(golden)
    for source, names in [(by_day, analyses.FROM_SALES_BY_DAY), (by_month, analyses.FROM_PRODUCTS_BY_MONTH)]:
        for name in names:
            report = analyses.ANALYSES[name]
            assert rows(report(source)) == rows(report(golden)), name
            assert report(source).schema.simpleString() == report(golden).schema.simpleString(), name

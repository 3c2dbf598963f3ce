"""Customer, sales and product reports on eight made-up lines, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.plans import baskets, customers, products, quality, sales, sketches
from tillroll.sources.tables import INVOICE_LINES

JAN, APR = dt.datetime(2011, 1, 1), dt.datetime(2011, 4, 1)
MON, TUE, NEXT_MON = dt.datetime(2011, 1, 3, 9), dt.datetime(2011, 1, 4, 10), dt.datetime(2011, 1, 10, 9)
APR_MON, APR_TUE = dt.datetime(2011, 4, 4, 9), dt.datetime(2011, 4, 5, 12)
HOUR = dt.timedelta(hours=1)

LINES = [
    (1, "1", "a", "mug", 10, MON, D(2), 7, "UK", MON + HOUR / 2),
    (2, "1", "b", "bowl", 5, MON, D(1), 7, "UK", MON + HOUR / 2),
    (3, "C2", "a", "mug", -4, TUE, D(2), 7, "UK", TUE + 2 * HOUR),
    (4, "3", "a", "cup", 1, APR_MON, D(3), 7, "FR", APR_MON + 192 * HOUR),
    (5, "4", "b", "mug", 2, NEXT_MON, D(1), None, "UK", NEXT_MON + HOUR),
    (6, "5", "a", "mug", 1, APR_TUE, D(3), 8, "UK", APR_TUE - HOUR),
    (7, "1", "a", "mug", 10, MON, D(2), 7, "UK", MON + HOUR / 2),  # line 1 keyed again
    (8, "6", "b", None, 1, None, D(1), 7, "UK", MON),
]

EXPECTED = {
    customers.customer_month_rollup: [(7, JAN, 37, 21, 4, 2), (7, APR, 3, 1, 1, 1), (7, None, 1, 1, 1, 1), (8, APR, 3, 1, 1, 1)],
    customers.customer_lifetime_summary: [(7, MON, APR_MON, 4, 1, 6, 41, 2, 2), (8, APR_TUE, APR_TUE, 1, 0, 1, 3, 1, 1)],
    customers.customer_cohort_retention: [(JAN, 0, 1, 1, 1), (JAN, 3, 1, 1, 1), (APR, 0, 1, 1, 1)],
    customers.new_vs_returning_revenue: [(JAN, 37, 0, 2, 1), (APR, 3, 3, 0, 1)],
    customers.customer_purchase_gaps: [(7, JAN, None, None), (7, APR, 3, 2), (8, APR, None, None)],
    customers.customer_interpurchase_days: [
        (7, 3, MON.date(), APR_MON.date(), D("45.5")), (8, 1, APR_TUE.date(), APR_TUE.date(), None)
    ],
    customers.customer_multi_country: [(7, 2, ["FR", "UK"], 6)],
    customers.customer_spend_percentile_in_country: [("UK", 7, 38, 1), ("UK", 8, 3, 0), ("FR", 7, 3, 0)],
    customers.customer_monthly_spend_filled: [
        (7, JAN, 37, True, 37), (7, dt.datetime(2011, 2, 1), 0, False, D("18.5")), (7, dt.datetime(2011, 3, 1), 0, False, D("12.33")),
        (7, APR, 3, True, 1), (8, APR, 3, True, 3),
    ],
    customers.customer_churn_flags: [(7, APR_MON, 250, True), (8, APR_TUE, 249, True)],
    sales.invoice_totals: [
        ("1", MON, 7, "UK", 3, 2, 25, 45, False), ("C2", TUE, 7, "UK", 1, 1, -4, -8, True), ("3", APR_MON, 7, "FR", 1, 1, 1, 3, False),
        ("4", NEXT_MON, None, "UK", 1, 1, 2, 2, False), ("5", APR_TUE, 8, "UK", 1, 1, 1, 3, False), ("6", None, 7, "UK", 1, 1, 1, 1, False),
    ],
    sales.cancellation_rate_by_country: [("UK", JAN, 3, 1, -8, D("0.3333")), ("FR", APR, 1, 0, 0, 0), ("UK", APR, 1, 0, 0, 0)],
    sales.basket_size_distribution: [(JAN, 2, 1, 3), (JAN, 1, 1, 1), (APR, 1, 2, 2)],
    sales.hourly_weekday_profile: [(1, 9, 50, 3, 5), (2, 10, -8, 1, 1), (2, 12, 3, 1, 1)],
    sales.daily_revenue_by_country: [
        ("UK", MON.date(), 45, 45), ("UK", TUE.date(), -8, 37), ("UK", NEXT_MON.date(), 2, -6),
        ("FR", APR_MON.date(), 3, 3), ("UK", APR_TUE.date(), 3, 3),
    ],
    sales.weekly_revenue: [(MON.date(), 37, 21, 1, 0), (NEXT_MON.date(), 2, 2, 0, 1), (APR_MON.date(), 6, 2, 2, 0)],
    sales.guest_share_by_country_month: [("UK", JAN, 5, 1, 39, 2, D("0.2")), ("FR", APR, 1, 0, 3, 0, 0), ("UK", APR, 1, 0, 3, 0, 0)],
    sales.late_line_counts: [
        (MON.date(), "under_1h", 3, D("0.5")), (TUE.date(), "under_1d", 1, 2), (NEXT_MON.date(), "under_1d", 1, 1),
        (APR_MON.date(), "late", 1, 192), (APR_TUE.date(), "early", 1, -1),
    ],
    quality.exact_duplicate_lines: [("1", "a", "mug", 10, MON, 2, 7, "UK", 2, [1, 7], 2)],
    products.stock_code_description_variants: [
        ("a", "mug", 4, 2, True), ("a", "cup", 1, 2, False), ("b", "bowl", 1, 2, False), ("b", "mug", 1, 2, True)
    ],
    products.description_shared_codes: [("mug", 2, ["a", "b"], 19)],
    products.product_price_changes: [("a", APR_MON, 2, 3, 50)],
    products.returns_by_product: [("a", 22, 4, D("0.1818")), ("b", 8, 0, 0)],
    baskets.product_pair_cooccurrence: [("a", "b", 1, 3, 3, 0.2, round(1 / 3, 9), round(5 / 9, 9))],
    sketches.approx_heavy_hitter_products: [("a", 22, round(22 / 30, 9)), ("b", 8, round(8 / 30, 9))],
}  # one row of a report beside the next
OPTIONS = {baskets.product_pair_cooccurrence: {"min_invoices": 1}}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, report):
    found = report(spark.createDataFrame(LINES, INVOICE_LINES), **OPTIONS.get(report, {})).collect()
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found]
    assert len(rows) == len(EXPECTED[report])
    assert [row for row in EXPECTED[report] if row not in rows] == [], rows


def test_revenue_change_drivers(spark):
    feb, mar = dt.datetime(2011, 2, 1), dt.datetime(2011, 3, 1)
    sold = [  # invoice, code, units, price, month, country
        ("1", "a", 3, D(2), JAN, "UK"), ("1", "gone", 1, D(5), JAN, "UK"), ("2", "A", 4, D(3), feb, "UK"), ("2", "new", 2, D(1), feb, "UK"),
        ("3", "t", 3, D("0.333"), JAN, None), ("3", "t", 3, D("0.334"), JAN, None), ("4", "t", 1, D(1), feb, None),
        ("C5", "a", 9, D(9), mar, "UK"), ("6", "a", -1, D(9), mar, "UK"), ("7", "a", 1, None, mar, "UK"), ("8", "a", 1, D(1), None, "UK"),
        ("9", "a", 1, D(7), APR, "UK"),  # no sales in March, so all of April is new
    ]
    rows = [(i, no, code, "x", q, at, price, 1, country, JAN) for i, (no, code, q, price, at, country) in enumerate(sold)]
    out = {tuple(r) for r in sales.revenue_change_drivers(spark.createDataFrame(rows, INVOICE_LINES)).collect()}
    assert out == {
        ("UK", JAN, 11, 0, 0, 0, 11, 0), ("UK", feb, 14, 11, 2, 4, 2, -5), ("UK", APR, 7, 0, 0, 0, 7, 0),
        # Five units fewer at 2.001 / 6 each: -1.6675, rounded away from zero.
        (None, JAN, D("2.001"), 0, 0, 0, D("2.001"), 0), (None, feb, 1, D("2.001"), D("-1.668"), D("0.667"), 0, 0),
    }

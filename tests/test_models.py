"""Models on made-up shops with a planted pattern, and against simple rules on days kept out of learning."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from tillroll.models.churn import churn_outcomes, predict_churn
from tillroll.models.demand import SMOOTHING, forecast_demand, forecast_error
from tillroll.models.next_spend import predict_next_spend, spend_errors
from tillroll.models.segments import segment_customers
from tillroll.sources.tables import INVOICE_LINES, read_invoice_lines

NOW = dt.date(2011, 12, 10)


def shop(spark, sales):
    """Invoice lines from (customer, code, quantity, day)."""
    rows = []
    for i, (customer, code, quantity, day) in enumerate(sales):
        at = day and dt.datetime(day.year, day.month, day.day, 12)
        rows.append((i, f"{'C' * (quantity < 0)}{i}", code, "x", quantity, at, Decimal(2), customer, "UK", at or dt.datetime(2011, 1, 1)))
    return spark.createDataFrame(rows, INVOICE_LINES)


def visits(rng, customer, every, until):
    """Purchases about every ``every`` days up to ``until``."""
    day, sales = dt.date(2010, 12, 1) + dt.timedelta(days=rng.randrange(every)), []
    while day < until:
        sales.append((customer, "10001", 1, day))
        day += dt.timedelta(days=rng.randrange(every // 2, 2 * every))
    return sales


def roc(rows):
    """How often a customer who stayed away has the higher value than one who came back."""
    away, back = ([v for v, gone in rows if gone == g] for g in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in away for b in back) / len(away) / len(back)


def test_churn_beats_days_since_last_purchase(spark):
    rng = random.Random(3)
    # Weekly and bimonthly buyers, a third of whom leave for good on some day: the same silence means different things.
    sales = []
    for customer in range(600):
        leaves = dt.date(2011, 1, 15) + dt.timedelta(days=rng.randrange(700))
        sales += visits(rng, customer, 7 if customer % 2 else 60, min(leaves, NOW))
    lines, day = shop(spark, sales), NOW - dt.timedelta(days=90)
    rows = churn_outcomes(lines, day).collect()
    later = {c for c, _, _, d in sales if d >= day}
    assert {r.customer_id: r.stays_away for r in rows} == {c: float(c not in later) for c, _, _, d in sales if d < day}
    silence = roc([((day - r.last_purchase).days, r.stays_away) for r in rows])
    assert 1 - roc([(r.churn_probability, r.stays_away) for r in rows]) < 0.7 * (1 - silence)
    # Purchases from the day on must change nothing: here one that would give the answer away.
    leak = shop(spark, [s for s in sales if s[3] < day] + [(c, "10001", 1000, day) for c in range(600) if c not in later])
    known = {r.customer_id: r.churn_probability for r in rows}
    assert {r.customer_id: r.churn_probability for r in predict_churn(leak, day).collect()} == pytest.approx(known, abs=1e-6)


def test_churn_without_a_history(spark):
    assert predict_churn(shop(spark, []), NOW).count() == 0
    (only,) = predict_churn(shop(spark, [(1, "a", 1, dt.date(2011, 12, 9)), (2, "a", -1, dt.date(2011, 12, 9))]), NOW).collect()
    assert (only.customer_id, only.churn_probability, only.will_churn) == (1, 0.5, True)


def plain_forecast(sales, month):
    """The same forecast by plain loops, from (code, units, month number); ``month`` is the number to forecast."""
    units, total = defaultdict(Counter), Counter()
    for code, quantity, m in sales:
        units[code][m] += quantity
        total[m] += quantity

    def run(code, weight):
        level, missed = None, 0.0
        for m in range(min(units[code]), month):
            share = units[code][m] / total[m] if total[m] > 0 else 0.0
            missed += abs(units[code][m] - level * total[m]) if level is not None else 0
            level = share if level is None else weight * share + (1 - weight) * level
        return level, missed

    best = min(SMOOTHING, key=lambda w: sum(run(code, w)[1] for code in units))
    return {code: round(max(0.0, run(code, best)[0] * total[month - 1]), 3) for code in units}


def test_forecast_equals_plain_loops(spark):
    rng = random.Random(4)
    sales = [(rng.choice("abcdefg"), rng.randrange(-5, 30), rng.choice([1, 2, 3, 5, 6, 7, 9])) for _ in range(150)] + [("late", 4, 9), ("back", -3, 2)]
    lines = shop(spark, [(None, code, q, dt.date(2011, m, 3)) for code, q, m in sales] + [(1, "a", 9, NOW), (1, "a", 9, None), (1, "old", 9, dt.date(1970, 1, 1))])
    out = {r.stock_code: r for r in forecast_demand(lines, dt.date(2011, 10, 1)).collect()}
    expected = {code.upper(): value for code, value in plain_forecast(sales, 10).items()}
    assert {code: r.forecast for code, r in out.items()} == pytest.approx(expected, abs=0.0011)
    assert out["LATE"].months == 1 and out["BACK"].months == 8 and out["LATE"].last_month_units == 4
    assert forecast_demand(shop(spark, []), NOW).count() == 0


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    for month in (9, 10, 11):
        (r,) = forecast_error(lines, dt.date(2011, month, 1)).collect()
        assert r.units_missed < r.units_missed_by_repeating


def test_planted_segments_are_found(spark):
    rng = random.Random(6)
    # Per group: purchases, days between them, days since the last one, units bought.
    habits = [(30, 7, 3, 400), (12, 20, 10, 20), (10, 15, 200, 20), (1, 1, 250, 1)]
    sales, right = [], {}
    for customer in range(200):
        count, every, since, units = habits[customer % 4]
        right[customer] = customer % 4
        sales += [(customer, "a", rng.randrange(units, 2 * units + 1), NOW - dt.timedelta(days=since + i * every + rng.randrange(3))) for i in range(count)]
    sales += [(900, "a", -1, dt.date(2011, 5, 5)), (None, "a", 1, dt.date(2011, 5, 5))]
    out = {r.customer_id: r for r in segment_customers(shop(spark, sales), NOW).collect()}
    assert set(out) == {*right, 900} and {r.segment for r in out.values()} == {1, 2, 3, 4}
    together = Counter((group, out[customer].segment) for customer, group in right.items())
    assert sorted(together.values()) == [50] * 4 and together[0, 1] == 50
    assert (out[900].purchase_days, out[900].spend) == (0, 0.0)
    assert segment_customers(shop(spark, []), NOW).count() == 0


def test_next_spend_beats_the_own_mean(spark):
    rng, until, test_from = random.Random(7), dt.date(2011, 12, 1), dt.date(2011, 9, 1)
    # Accounts of very different size that drift up or down: the last month tells more than the mean.
    sales = []
    for customer in range(300):
        size = 10 ** rng.uniform(1, 5)
        for month in range(1, 12):
            size *= rng.choice([0.6, 1.6])
            if rng.random() < 0.8:
                sales.append((customer, "a", max(1, round(size)), dt.date(2011, month, 5)))
    sales += [(900, "a", 7, dt.date(2011, 2, 1)), (901, "a", -7, dt.date(2011, 2, 1)), (None, "a", 7, dt.date(2011, 2, 1)), (902, "a", 7, until)]
    predicted = predict_next_spend(shop(spark, sales), until, test_from).cache()
    rows = {(r.customer_id, r.invoice_month): r for r in predicted.collect()}
    assert set(rows) == {(c, d.replace(day=1)) for c, _, q, d in sales if c is not None and q > 0 and d < until}
    assert rows[900, dt.date(2011, 2, 1)].next_spend is None and rows[900, dt.date(2011, 2, 1)].own_mean == 14
    (errors,) = spend_errors(predicted, test_from).collect()
    assert errors.n > 500 and errors.missed < 0.8 * errors.missed_by_own_mean
    # What happens from test_from on must not change what is learnt.
    early = shop(spark, [s for s in sales if s[3] < test_from])
    for r in predict_next_spend(early, until, test_from).collect():
        assert r.predicted_spend == pytest.approx(rows[r.customer_id, r.invoice_month].predicted_spend, rel=1e-6)


def test_next_spend_without_a_history(spark):
    (only,) = predict_next_spend(shop(spark, [(1, "a", 3, dt.date(2011, 5, 5))]), NOW, NOW).collect()
    assert only.predicted_spend == only.own_mean == 6
    assert predict_next_spend(shop(spark, []), NOW, NOW).count() == 0

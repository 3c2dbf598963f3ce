"""Price levels against an exhaustive search, and spelling groups against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

from tillroll.plans.price_levels import product_price_levels
from tillroll.plans.spellings import description_spelling_groups
from tillroll.sources.tables import INVOICE_LINES

START = dt.date(2011, 3, 1)


def lines_of(spark, rows):
    """Invoice lines from (invoice_no, code, description, quantity, day, price)."""
    at = dt.datetime(2011, 12, 1)
    full = [(i, no, code, text, q, day and dt.datetime.combine(day, dt.time(9)), price, None, "UK", at) for i, (no, code, text, q, day, price) in enumerate(rows)]
    return spark.createDataFrame(full, INVOICE_LINES)


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2]


def best_cut(prices):
    """The starts of the best stretches, by trying all cuts."""
    n, step = len(prices), Decimal(lower_median(prices)) / 4

    def cost(starts):
        parts = [prices[a:b] for a, b in itertools.pairwise([*starts, n])]
        return sum(sum(abs(p - lower_median(part)) for p in part) + step for part in parts), len(starts), starts

    return min(cost((0, *later)) for k in range(n) for later in itertools.combinations(range(1, n), k))[2]


def test_price_levels_equal_an_exhaustive_search(spark):
    rng, rows, series = random.Random(5), [], {}
    for code in range(60):
        prices = [Decimal(rng.choice([100, 125, 150, 200, 201, 400])) / 100 for _ in range(rng.randrange(1, 10))]
        prices = sorted(prices) if code % 3 else prices
        series[f"A{code}"] = prices
        for i, price in enumerate(prices):
            day = START + dt.timedelta(days=3 * i)
            rows += [("1", f"a{code}", None, 1, day, price), ("1", f"A{code}", None, 1, day, price + 1), ("C1", f"A{code}", None, 1, day, Decimal("0.01"))]
    huge = Decimal("999999999.999")
    series["HUGE"] = [huge] * 40
    rows += [("1", "huge", None, 1, START + dt.timedelta(days=3 * i), huge) for i in range(40)]
    rows += [("1", "none", None, 1, None, huge), ("1", "none", None, 0, START, huge), ("1", "none", None, 1, START, Decimal(0)), ("1", "none", None, 1, START, None)]
    found = defaultdict(list)
    for r in product_price_levels(lines_of(spark, rows)).orderBy("stock_code", "level_no").collect():
        found[r.stock_code].append(tuple(r)[1:])
    expected = {}
    for code, prices in series.items():
        starts = (0,) if code == "HUGE" else best_cut(prices)
        expected[code] = [
            (k, START + dt.timedelta(days=3 * a), START + dt.timedelta(days=3 * (b - 1)), lower_median(prices[a:b]), b - a)
            for k, (a, b) in enumerate(itertools.pairwise([*starts, len(prices)]), 1)
        ]
    assert found == expected
    assert product_price_levels(lines_of(spark, [])).count() == 0


def one_edit(a, b):
    """Whether one character that is no digit, inserted, deleted or replaced, turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    if len(a) == len(b):
        return a[i + 1 :] == b[i + 1 :] and a != b and not (a[i] + b[i]).isdigit() and not a[i].isdigit() and not b[i].isdigit()
    return len(b) == len(a) + 1 and a[i:] == b[i + 1 :] and not b[i].isdigit()


def test_spelling_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab 1é😀") for _ in range(rng.randrange(7))) for _ in range(250)]
    long = "LANTERN " * 700
    texts += [long, long + "S", long[:3000] + "X" + long[3001:], "SET OF 3 JARS", "SET OF 4 JARS", "Set of 3 jar", "SET OF 3 JARS", None, None]
    counts = Counter(t.upper() for t in texts if t is not None)
    top = {t: t for t in counts}
    pairs = [(a, b) for a, b in itertools.combinations(counts, 2) if abs(len(a) - len(b)) < 2 and one_edit(a, b)]
    for _ in counts:
        before = dict(top)
        for a, b in pairs:
            top[a] = top[b] = min(top[a], top[b])
        if top == before:
            break
    members = defaultdict(list)
    for t, group in top.items():
        members[group].append(t)
    expected = {
        (t, min(group, key=lambda t: (-counts[t], t.encode())), counts[t], len(group)) for group in members.values() if len(group) > 1 for t in group
    }
    rows = description_spelling_groups(lines_of(spark, [("1", "x", t, 1, START, Decimal(1)) for t in texts])).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert ("SET OF 3 JAR", "SET OF 3 JARS", 1, 2) in expected
    assert description_spelling_groups(lines_of(spark, [])).count() == 0

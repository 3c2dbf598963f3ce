"""Reports without reference SQL, checked against plain-Python brute force on the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.plans import baskets, feed, product_sets, sales, sketches
from tillroll.sources.tables import INVOICE_LINES, LINE_FEED, read_table

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def _split_fields(payload: str):
    """Split on commas outside double quotes; None for an unclosed quote."""
    fields, cur, quoted = [], [], False
    for ch in payload:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if quoted:
        return None
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def _reason(payload: str):
    if payload.strip() == "":
        return "empty", None
    fields = _split_fields(payload)
    if fields is None or len(fields) != 8:
        return "field_count", None
    inv, code, desc, qty, date, price, cust, country = [f if f != "" else None for f in fields]
    if inv is None:
        return "missing_invoice_no", None
    if qty is not None and not (re.fullmatch(r"-?[0-9]+", qty) and -(2**31) <= int(qty) < 2**31):
        return "bad_quantity", None
    if date is not None:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", date)
        ok = False
        if m:
            mo, d, y, h, mi = map(int, m.groups())
            try:
                dt.datetime(y, mo, d, h, mi)
                ok = True
            except ValueError:
                ok = False
        if not ok:
            return "bad_date", None
    if price is not None and not (re.fullmatch(r"-?[0-9]+(\.[0-9]{1,3})?", price) and abs(Decimal(price)) < Decimal(10**9)):
        return "bad_price", None
    if cust is not None and not (re.fullmatch(r"[0-9]+(\.0)?", cust) and int(cust.split(".")[0]) < 2**63):
        return "bad_customer", None
    return None, (inv, code, desc, qty, date, price, cust, country)


def _python_load(rows):
    first = {}
    for off, src, line, _, payload in rows:
        key = (src, line)
        if key not in first or off < first[key][0]:
            first[key] = (off, payload)
    accepted, rejected = set(), set()
    for (src, line), (off, payload) in first.items():
        if payload == HEADER:
            continue
        reason, _ = _reason(payload)
        if reason is None:
            accepted.add(off)
        else:
            rejected.add((off, reason))
    return accepted, rejected


def test_feed_parser_against_python(spark, sf001):
    table = read_table(spark, sf001, "line_feed")
    rows = [tuple(r) for r in table.collect()]
    accepted, rejected = _python_load(rows)
    got_accepted = {r[0] for r in feed.load_line_feed(table).select("feed_offset").collect()}
    got_rejected = {(r[0], r[1]) for r in feed.quarantine_feed_records(table).select("feed_offset", "reason").collect()}
    assert got_accepted == accepted
    assert got_rejected == rejected


def test_feed_parser_odd_payloads(spark):
    # Made-up feed records covering quoting, blanks and malformed values.
    payloads = [
        HEADER,
        "",
        "   ",
        '1001,85123A,"CREAM CUPID, HEARTS",6,12/1/2010 8:26,2.55,17850.0,United Kingdom',
        '1002,71053,"SAY ""HELLO"" MUG",6,12/1/2010 8:26,3.39,,United Kingdom',
        '1003,84406B,"UNCLOSED QUOTE,8,12/1/2010 8:26,2.75,17850.0,United Kingdom',
        "1004,84029G,KNITTED FLAG,3x,12/1/2010 8:26,3.39,17850.0,United Kingdom",
        "1005,84029E,RED WOOLLY,6,31/31/2011 99:99,3.39,17850.0,United Kingdom",
        "1006,22752,LANTERN,2,2/29/2011 7:00,7.65,17850.0,United Kingdom",
        "1007,21730,GLASS STAR,6,2/28/2011 7:00,4.2555,17850.0,United Kingdom",
        "1008,22633,HAND WARMER,6,12/1/2010 8:28,1.85,17850.5,United Kingdom",
        ",22632,HAND WARMER,6,12/1/2010 8:28,1.85,17850.0,United Kingdom",
        "1009 , 84879 , ASSORTED , 32 , 12/1/2010 8:34 , 1.69 , 13047.0 , United Kingdom",
        "1010,22745,POPPY'S PLAYHOUSE,6,12/1/2010 8:34,2.10,13047.0",
        "1011,22748,,6,12/1/2010 8:34,2.10,,",
        "1012,22749,FELTCRAFT,99999999999,12/1/2010 8:34,2.10,13047.0,United Kingdom",
    ]
    rows = [(i, "landing/test.csv", i + 1, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, LINE_FEED)
    accepted, rejected = _python_load(rows)
    got_accepted = {r[0] for r in feed.load_line_feed(df).select("feed_offset").collect()}
    got_rejected = {(r[0], r[1]) for r in feed.quarantine_feed_records(df).select("feed_offset", "reason").collect()}
    assert got_accepted == accepted
    assert got_rejected == rejected
    parsed = {r.feed_offset: r for r in feed.load_line_feed(df).collect()}
    assert parsed[3].description == "CREAM CUPID, HEARTS"
    assert parsed[4].description == 'SAY "HELLO" MUG' and parsed[4].customer_id is None
    assert parsed[14].description is None and parsed[14].country is None


def test_similar_customer_pairs_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = read_table(spark, folder, "invoice_lines")
        sets = defaultdict(set)
        for r in lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0)).select(
            "customer_id", "stock_code"
        ).distinct().collect():
            sets[r[0]].add(r[1])
        sets = {k: v for k, v in sets.items() if len(v) >= 5}
        want = {}
        for a, b in itertools.combinations(sorted(sets), 2):
            common = len(sets[a] & sets[b])
            union = len(sets[a] | sets[b])
            if common * 5 >= union * 3:
                want[(a, b)] = (common, common / union)
        got = {(r[0], r[1]): (r[2], r[3]) for r in baskets.similar_customer_pairs(lines).collect()}
        assert set(got) == set(want)
        for k, (common, j) in want.items():
            assert got[k][0] == common and math.isclose(got[k][1], j)


def test_similar_customer_pairs_finds_close_sets(spark):
    # Made-up customers: 1 and 2 share 6 of 7 codes, 3 shares few with anyone.
    rows = []
    for code in ["A", "B", "C", "D", "E", "F"]:
        rows += [(1, code), (2, code)]
    rows += [(1, "G"), (3, "A"), (3, "X"), (3, "Y"), (3, "Z"), (3, "W")]
    df = spark.createDataFrame(
        [(i, "5000", c, "x", 1, None, Decimal("1.000"), cust, "UK", None) for i, (cust, c) in enumerate(rows)],
        INVOICE_LINES,
    )
    got = {(r[0], r[1]) for r in baskets.similar_customer_pairs(df).collect()}
    assert got == {(1, 2)}


def test_similar_customers_meet_in_one_step_that_returns_only_similar_pairs(spark):
    # Made-up customers who all share common codes; every fifth has nearly the set of the one before.
    rng, sets = random.Random(4), {}
    for customer in range(120):
        near = sets.get(customer - 1) if customer % 5 == 0 else None
        sets[customer] = {c for c in near if rng.random() < 0.8} if near else set(rng.sample(range(700), rng.randrange(3, 400)))
    rows = [(0, "1", str(code), None, 1, None, None, customer, None, None) for customer, codes in sets.items() for code in codes]
    found = baskets.similar_customer_pairs(spark.createDataFrame(rows, INVOICE_LINES))
    pairs = [(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in itertools.combinations(sets, 2) if min(len(sets[a]), len(sets[b])) >= 5]
    expected = {(a, b, common, common / union) for a, b, common, union in pairs if common * 5 >= union * 3}
    assert {tuple(row) for row in found.collect()} == expected and len(expected) > 15
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # codes get their numbers; no join writes out pairs that may turn out not to be similar


def test_product_pairs(spark):
    rng = random.Random(3)
    carts = {str(i): {"common", *rng.sample("ABCDEFGHab", rng.randrange(5)), *([None] if i % 9 == 0 else [])} for i in range(80)}
    sold = [(no, code, 1) for no, codes in carts.items() for code in codes for _ in range(rng.randrange(1, 3))]
    sold += [("C1", "A", 1), ("C1", "B", 1), ("1", "returned", -1), (None, "A", 1), (None, "B", 1)]
    rows = [(i, no, code, None, quantity, None, None, None, None, None) for i, (no, code, quantity) in enumerate(sold)]
    found = baskets.product_pair_cooccurrence(spark.createDataFrame(rows, INVOICE_LINES), 5)
    held = {code: sum(code in codes for codes in carts.values()) for code in ["common", *"ABCDEFGHab"]}
    both = {(a, b): sum({a, b} <= codes for codes in carts.values()) for a, b in itertools.combinations(sorted(held), 2)}
    expected = {(a, b, n, held[a], held[b], n / 80, n / held[a]) for (a, b), n in both.items() if n >= 5}
    assert {tuple(row)[:-1] for row in found.collect()} == expected and 10 < len(expected) < len(both)
    for row in found.collect():
        assert row.lift == pytest.approx(row.pair_invoices * 80 / (row.invoices_a * row.invoices_b))
    # All pairs of a first code are counted by one task, and baskets are not joined with themselves.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [code_a" in plan and plan.count("Join") == 3


def test_pagerank_against_numpy(spark, sf0001):
    lines = read_table(spark, sf0001, "invoice_lines")
    items = baskets.baskets(lines).collect()
    per_invoice = defaultdict(set)
    for inv, code in items:
        per_invoice[inv].add(code)
    nodes = sorted({c for s in per_invoice.values() for c in s})
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for codes in per_invoice.values():
        for a, b in itertools.combinations(sorted(codes), 2):
            w[idx[a], idx[b]] += 1
            w[idx[b], idx[a]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        nxt = 0.15 / n + 0.85 * (r @ p + dangling / n)
        if np.abs(nxt - r).sum() < 1e-13:
            r = nxt
            break
        r = nxt
    got = {row.stock_code: row.rank for row in baskets.product_copurchase_rank(lines).collect()}
    assert set(got) == set(nodes)
    for c in nodes:
        assert abs(got[c] - r[idx[c]]) < 1e-8


def test_approx_distinct_within_bounds(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = read_table(spark, folder, "invoice_lines")
        got = sketches.approx_distinct_customers_by_country_month(lines).collect()
        exact = Counter()
        pairs = set()
        lines_count = Counter()
        for r in lines.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()).select(
            "country", F.trunc(F.col("invoice_date").cast("date"), "month").alias("m"), "customer_id"
        ).collect():
            key = (r[0], r[1])
            lines_count[key] += 1
            if (key, r[2]) not in pairs:
                pairs.add((key, r[2]))
                exact[key] += 1
        assert len(got) == len(exact)
        for row in got:
            key = (row.country, row.invoice_month.date())
            assert row.lines == lines_count[key]
            assert abs(row.approx_customers - exact[key]) <= max(0.02 * exact[key], 2)


def test_price_quantiles_within_rank_bounds(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines")
    prices = defaultdict(list)
    for code, price in lines.where(F.col("unit_price").isNotNull()).select("stock_code", "unit_price").collect():
        prices[code].append(price)
    got = sketches.approx_price_quantiles_by_code(lines).collect()
    assert len(got) == len(prices)
    for row in got:
        values = sorted(prices[row.stock_code])
        n = len(values)
        assert row.price_rows == n
        assert row.p05 <= row.p50 <= row.p95
        slack = max(math.ceil(0.01 * n), 1)
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_copurchase_rank_positions(spark, sf0001):
    ranked = baskets.product_copurchase_rank(read_table(spark, sf0001, "invoice_lines")).collect()
    assert math.isclose(sum(r.rank for r in ranked), 1.0, rel_tol=1e-9)
    order = sorted(ranked, key=lambda r: -r.rank)
    assert order[0].rank_position == 1


def test_product_sets_equal_counting_every_set(spark):
    rng = random.Random(8)
    rows, carts = [], []
    for invoice in range(90):
        cart = {code for code in "abcdefgh" if rng.random() < 0.75}
        carts.append(cart)
        rows += [(0, str(invoice), code, None, 1, None, None, None, None, None) for code in sorted(cart) for _ in range(rng.randrange(1, 3))]
        rows += [(0, str(invoice), "z", None, -1, None, None, None, None, None), (0, f"C{invoice}", "a", None, 1, None, None, None, None, None)]
    carts = [cart for cart in carts if cart]
    lines = spark.createDataFrame(rows, INVOICE_LINES)
    for share, least in (("0.005", 20), ("0.3", 2)):
        out = {tuple(r.stock_codes): r for r in baskets.frequent_product_sets(lines, share, least).collect()}
        counts = {s: sum(set(s) <= cart for cart in carts) for size in range(3, 9) for s in itertools.combinations("abcdefgh", size)}
        expected = {s: n for s, n in counts.items() if n >= least and Decimal(n) / len(carts) >= Decimal(share)}
        assert {s: r.baskets for s, r in out.items()} == expected and expected
        for s, r in out.items():
            alone = math.prod(sum(code in cart for cart in carts) / len(carts) for code in s)
            assert (r.set_size, r.support, r.lift) == pytest.approx((len(s), r.baskets / len(carts), r.baskets / len(carts) / alone))
    assert baskets.frequent_product_sets(lines.limit(0)).count() == 0


def test_product_sets_are_counted_across_batches(spark):
    # Made-up baskets: abcd sixty times, abc alone thirty times, singles between; a batch holds a few of them.
    carts = [["d", "b", "a", "c"]] * 60 + [["x"]] * 45 + [["c", "a", "b"]] * 30
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = product_sets.frequent_sets(spark.createDataFrame([(c,) for c in carts], "codes array<string>"), list("xdcba"), 60).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {"".join(r.stock_codes): r.baskets for r in found} == {"abc": 90, "abd": 60, "acd": 60, "bcd": 60, "abcd": 60}


def test_purchase_sequences_equal_following_each_customer(spark):
    rng = random.Random(9)
    rows, histories = [], defaultdict(lambda: defaultdict(set))
    for _ in range(700):
        customer, code, day = rng.randrange(40), rng.choice("aabbcdE"), rng.randrange(1, 12)
        histories[customer][day].add(code.upper())
        rows += [(0, "1", code, None, 1, dt.datetime(2011, 3, day, rng.randrange(24)), None, customer, None, None)]
    rows += [(0, *row, None, None) for row in [("C1", "a", None, 1, dt.datetime(2011, 3, 20), None, 1), ("1", "b", None, 1, None, None, 1)]]
    rows += [(0, "1", "b", None, 1, dt.datetime(2011, 3, 20), None, None, None, None), (0, "1", "q", None, 1, dt.datetime(2011, 3, 1), None, 77, None, None)]
    histories[77][1].add("Q")

    def followers(sequence):
        def follows(history):
            day = 0
            for code in sequence:
                day = min((d for d in history if d > day and code in history[d]), default=None)
                if day is None:
                    return False
            return True

        return sum(map(follows, histories.values()))

    expected, level = {}, [(code,) for code in "ABCDEQ" if followers(code) >= 15]
    while level:
        level = [(*s, code) for s in level for code in "ABCDE" if followers((*s, code)) >= 15]
        expected |= {s: (followers(s), followers(s) / 41, followers(s) / followers(s[:-1])) for s in level}
    out = baskets.next_purchase_sequences(spark.createDataFrame(rows, INVOICE_LINES), "0.35", 10).collect()
    assert {tuple(r.stock_codes): tuple(r)[1:] for r in out} == expected and max(map(len, expected)) > 2
    assert baskets.next_purchase_sequences(spark.createDataFrame([], INVOICE_LINES)).count() == 0


def test_cube_has_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(sales, "CUBE_LINES_PER_TASK", 10)
    rows = [(i, str(i), "a", None, 1, None, None, i, None, None) for i in range(45)]
    cube = sales.sales_cube(spark.createDataFrame(rows, INVOICE_LINES))
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[invoice_no#\d+\], 5", plan) and re.search(r"RepartitionByExpression \[customer_id#\d+L?\], 5", plan)
    assert {(r.units, r.invoices, r.customers) for r in cube.collect()} == {(45, 45, 45)}

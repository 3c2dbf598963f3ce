"""Split ranking operators against the plain windows they replace."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import global_rank, ranked_within, ranks_within


def _skewed(spark):
    """Made-up rows: one key holds most rows, values repeat, some keys and values are NULL."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        value = None if i % 97 == 0 else float(rng.randint(0, 40))
        rows.append((i, key, value))
    return spark.createDataFrame(rows, "id long, key string, value double")


@pytest.mark.parametrize("descending,nulls_first", [(True, True), (True, False), (False, True), (False, False)])
def test_ranks_within_matches_windows(spark, descending, nulls_first):
    df = _skewed(spark)
    if descending:
        order = F.desc_nulls_first("value") if nulls_first else F.desc_nulls_last("value")
    else:
        order = F.asc_nulls_first("value") if nulls_first else F.asc_nulls_last("value")
    w = Window.partitionBy("key").orderBy(order)
    expected = df.select(
        "id",
        F.rank().over(w).alias("r"),
        F.dense_rank().over(w).alias("d"),
        F.count(F.lit(1)).over(Window.partitionBy("key")).alias("n"),
    )
    got = ranks_within(
        df, "key", "value", descending=descending, nulls_first=nulls_first, rank="r", dense="d", row="p", count="n"
    )
    assert got.count() == df.count()
    exp = {r.id: (r.r, r.d, r.n) for r in expected.collect()}
    rows = got.collect()
    assert {r.id: (r.r, r.d, r.n) for r in rows} == exp
    # Row numbers: a permutation of 1..n within each key, consistent with the order.
    by_key = {}
    for r in rows:
        by_key.setdefault(r.key, []).append(r)
    for members in by_key.values():
        assert sorted(m.p for m in members) == list(range(1, len(members) + 1))
        for m in members:
            assert m.r <= m.p < m.r + sum(1 for o in members if o.r == m.r)


def test_global_rank_matches_window(spark):
    df = _skewed(spark)
    expected = {
        r.id: r.g for r in df.select("id", F.rank().over(Window.orderBy(F.desc_nulls_first("value"))).alias("g")).collect()
    }
    got = {r.id: r.g for r in global_rank(df, "value", "g", descending=True).collect()}
    assert got == expected


def test_ranked_within_matches_row_number(spark):
    df = _skewed(spark)
    w = Window.partitionBy("key").orderBy(F.desc_nulls_first("value"), "id")
    expected = {r.id: r.n for r in df.select("id", F.row_number().over(w).alias("n")).collect()}
    got = ranked_within(df, "key", [F.desc_nulls_first("value"), F.asc("id")], "n")
    assert {r.id: r.n for r in got.collect()} == expected

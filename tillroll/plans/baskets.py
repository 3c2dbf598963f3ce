"""Market-basket and similarity analyses: product pairs, product PageRank, similar customers.

A basket is the set of distinct stock codes (as stored) of one regular
invoice (invoice_no not starting with ``C``), counting lines with a positive
quantity only.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import calendar_day, is_cancellation
from tillroll.plans.product_sets import frequent_sets
from tillroll.plans.similar_sets import similar_pairs
from tillroll.session import ensure_checkpoint_dir, run_folder

# Pairs must occur in at least this many baskets to be reported.
MIN_PAIR_INVOICES = 50
# Sets of three or more codes must occur in this share of all baskets, and in so many.
MIN_SET_SHARE = "0.005"
MIN_SET_BASKETS = 20
PRODUCT_SET = "stock_codes array<string>, set_size int, baskets long, support double, lift double"
# Sequences must be followed by this share of customers, and by so many.
MIN_SEQUENCE_SHARE = "0.1"
MIN_SEQUENCE_CUSTOMERS = 10
PRODUCT_SEQUENCE = "stock_codes array<string>, customers long, share double, confidence double"
# PageRank damping factor and stopping rule.
DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-9
PAGERANK_MAX_ITERATIONS = 200
# Power-iteration steps between checkpoints of the rank table; the steps in between are cached.
PAGERANK_CHECKPOINT_EVERY = 4
# Customers are similar when the Jaccard similarity of their product sets reaches this; sets need 5 codes.
JACCARD_THRESHOLD_FIFTHS = 3
MIN_CUSTOMER_CODES = 5


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (invoice_no, stock_code) of regular invoices, positive quantities only."""
    return (
        lines.where(~is_cancellation() & (F.col("quantity") > 0))
        .select("invoice_no", "stock_code")
        .distinct()
    )


def _pairs_in_baskets(items: DataFrame, by_first: bool = False) -> DataFrame:
    """(code_a, code_b) with code_a < code_b for every basket holding both, one row per basket.

    ``by_first`` brings all pairs of a first code into one task, so that each counts few different pairs.
    This suits codes in order of their frequency, rarest first: then no code comes first in many pairs.
    """
    if by_first:
        sets = items.groupBy("invoice_no").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
        firsts = sets.select(F.posexplode("codes").alias("_before", "code_a"), "codes")
        after = F.slice("codes", F.col("_before") + 2, F.size("codes")).alias("_after")
        together = firsts.select("code_a", after).where(F.size("_after") > 0).repartition("code_a")
        return together.select("code_a", F.explode("_after").alias("code_b"))
    left = items.select("invoice_no", F.col("stock_code").alias("code_a"))
    right = items.select("invoice_no", F.col("stock_code").alias("code_b"))
    return left.join(right, "invoice_no").where(F.col("code_a") < F.col("code_b"))


def product_pair_cooccurrence(lines: DataFrame, min_invoices: int = MIN_PAIR_INVOICES) -> DataFrame:
    """Code pairs bought together in at least ``min_invoices`` baskets, with support, confidence and lift.

    A pair can be no more frequent than either of its codes, so baskets are
    first cut down to codes that are themselves in ``min_invoices`` baskets
    (the a-priori rule); only those codes are paired, per basket.  They are paired
    as numbers, which takes one row per code of the catalogue.
    """
    items = baskets(lines)
    code_counts = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_n"))
    # One number: the count of all baskets.
    all_baskets = items.select("invoice_no").distinct().count()
    frequent = code_counts.where((F.col("_n") >= min_invoices) & F.col("stock_code").isNotNull())
    frequent = frequent.withColumn("_no", F.row_number().over(Window.orderBy("_n", "stock_code")))
    kept = items.join(frequent, "stock_code").select("invoice_no", F.col("_no").alias("stock_code"))
    pair_counts = _pairs_in_baskets(kept, by_first=True).groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("pair_invoices"))
    strong = pair_counts.where(F.col("pair_invoices") >= min_invoices)
    code = F.struct("stock_code", "_n")
    with_a = strong.join(frequent.select(F.col("_no").alias("code_a"), code.alias("_rarer")), "code_a")
    with_b = with_a.join(frequent.select(F.col("_no").alias("code_b"), code.alias("_other")), "code_b")
    a, b = F.least("_rarer", "_other"), F.greatest("_rarer", "_other")
    with_b = with_b.select(
        a["stock_code"].alias("code_a"), b["stock_code"].alias("code_b"), "pair_invoices", a["_n"].alias("invoices_a"), b["_n"].alias("invoices_b")
    )
    with_all = with_b.withColumn("_all", F.lit(all_baskets))
    support = F.col("pair_invoices") / F.col("_all")
    return with_all.select(
        "code_a",
        "code_b",
        "pair_invoices",
        "invoices_a",
        "invoices_b",
        support.cast("double").alias("support"),
        (F.col("pair_invoices") / F.col("invoices_a")).cast("double").alias("confidence_ab"),
        (support / ((F.col("invoices_a") / F.col("_all")) * (F.col("invoices_b") / F.col("_all"))))
        .cast("double")
        .alias("lift"),
    )


def copurchase_edges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, weighted directed edges) of the co-purchase graph: w(a, b) = baskets holding both."""
    items = baskets(lines)
    nodes = items.select("stock_code").distinct()
    undirected = _pairs_in_baskets(items).groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("w"))
    edges = undirected.select(F.col("code_a").alias("src"), F.col("code_b").alias("dst"), "w").unionByName(
        undirected.select(F.col("code_b").alias("src"), F.col("code_a").alias("dst"), "w")
    )
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    # p is the step probability w(a, b) / sum of w(a, .); _out (that sum, the weighted degree) is kept.
    normalised = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"), "_out")
    return nodes, normalised


def product_copurchase_rank(
    lines: DataFrame,
    damping: float = DAMPING,
    tolerance: float = PAGERANK_TOLERANCE,
    max_iterations: int = PAGERANK_MAX_ITERATIONS,
) -> DataFrame:
    """Weighted PageRank of stock codes in the co-purchase graph, with its dense rank position.

    Power iteration: each step joins the rank table (one row per code) to the
    edge table and sums the contributions per target; a code with no partner
    spreads its rank evenly over all codes.  The edge table is cached.  Each
    step's rank table (one row per code) is cached and measured with one
    small action; every ``PAGERANK_CHECKPOINT_EVERY`` steps it is
    checkpointed to the session's checkpoint folder, so neither the plan nor
    the recomputation after a lost executor grows with the number of
    iterations.  It stops when the L1 change falls under ``tolerance``.
    """
    spark: SparkSession = lines.sparkSession
    ensure_checkpoint_dir(spark)
    nodes, edges = copurchase_edges(lines)
    # Cached already partitioned by target code, so each step's sum per target needs no shuffle.
    edges = edges.repartition("dst").persist()
    n = nodes.count()
    if n == 0:
        edges.unpersist()
        return spark.createDataFrame([], "stock_code string, rank double, rank_position int")
    # Start from the walk's own long-run distribution (weighted degree share) mixed with the jump term:
    # the fixed point is the same, and it is reached in far fewer steps than from a uniform start.
    degree = edges.groupBy(F.col("src").alias("stock_code")).agg(F.max("_out").alias("_degree"))
    total_degree = degree.agg(F.sum("_degree")).first()[0] or 0
    ranks = nodes.join(degree, "stock_code", "left").select(
        "stock_code",
        F.col("_degree").isNotNull().alias("_has_out"),
        (
            F.lit((1.0 - damping) / n)
            + (F.lit(damping) * F.coalesce("_degree", F.lit(0)) / F.lit(total_degree) if total_degree else F.lit(damping / n))
        ).alias("rank"),
    )
    ranks = ranks.checkpoint()
    dangling = ranks.where(~F.col("_has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    cached = []
    for step in range(max_iterations):
        sources = ranks.select(F.col("stock_code").alias("src"), "rank")
        contrib = (
            edges.join(sources, "src")
            .groupBy(F.col("dst").alias("stock_code"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        updated = ranks.join(contrib, "stock_code", "left").select(
            "stock_code",
            "_has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        # One small action per step, on the cached table: the L1 change and the rank mass of codes
        # without partners.
        updated = updated.persist()
        cached.append(updated)
        change, dangling = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("_has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = updated.drop("_old")
        if (step + 1) % PAGERANK_CHECKPOINT_EVERY == 0:
            # The rank table is read twice per step, so its plan doubles every step; the checkpoint
            # (written from the cache) truncates it, and the cached steps before it are released.
            ranks = ranks.checkpoint()
            for frame in cached:
                frame.unpersist()
            cached = []
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iterations} steps")
    ranks = ranks.checkpoint()
    for frame in cached:
        frame.unpersist()
    edges.unpersist()
    return ranks.select(
        "stock_code",
        F.col("rank").cast("double"),
        F.dense_rank().over(Window.orderBy(F.desc("rank"))).cast("int").alias("rank_position"),
    )


def similar_customer_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of known customers whose product sets have Jaccard similarity of at least 0.6, exactly.

    Codes are numbered, which takes one row per code of the catalogue; nothing is sampled.
    """
    known = lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
    numbers = known.select("stock_code").distinct().withColumn("_no", F.row_number().over(Window.orderBy("stock_code")) - 1)
    codes = numbers.count()
    sets = known.select("customer_id", "stock_code").distinct().join(F.broadcast(numbers), "stock_code")
    sets = sets.groupBy("customer_id").agg(F.collect_list("_no").alias("codes")).where(F.size("codes") >= MIN_CUSTOMER_CODES)
    return similar_pairs(sets, codes, JACCARD_THRESHOLD_FIFTHS)


def frequent_product_sets(lines: DataFrame, min_share: str = MIN_SET_SHARE, min_baskets: int = MIN_SET_BASKETS) -> DataFrame:
    """Sets of three or more codes bought together in at least ``min_share`` of all baskets and ``min_baskets`` of them.

    ``lift`` compares the set's share of baskets with what independent codes would give.
    """
    spark, folder = lines.sparkSession, run_folder(lines.sparkSession, "frequent_product_sets")
    codes = F.collect_set("stock_code").alias("codes")  # at most the catalogue
    lines.where(~is_cancellation() & (F.col("quantity") > 0)).groupBy("invoice_no").agg(codes).select("codes").write.parquet(folder)
    carts = spark.read.schema("codes array<string>").parquet(folder)
    total = carts.count()
    least = max(min_baskets, math.ceil(Decimal(min_share) * total))
    if total < least:
        return spark.createDataFrame([], PRODUCT_SET)
    counts = carts.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    common = counts.where(F.col("n") >= least).collect()  # a share of all baskets each, so few
    sets = frequent_sets(carts, [row.code for row in common], least)
    singles = spark.createDataFrame([(row.code, row.n / total) for row in common], "code string, share double")
    shares = sets.select("stock_codes", "baskets", F.explode("stock_codes").alias("code")).join(singles, "code")
    independent = F.aggregate(F.array_sort(F.collect_list(F.struct("code", "share"))), F.lit(1.0), lambda product, one: product * one.share)
    support = F.col("baskets") / total
    return shares.groupBy("stock_codes", "baskets").agg(independent.alias("independent")).select(
        "stock_codes",
        F.size("stock_codes").alias("set_size"),
        "baskets",
        support.alias("support"),
        (support / F.col("independent")).alias("lift"),
    )


def next_purchase_sequences(lines: DataFrame, min_share: str = MIN_SEQUENCE_SHARE, min_customers: int = MIN_SEQUENCE_CUSTOMERS) -> DataFrame:
    """Codes that at least ``min_share`` of customers, and ``min_customers``, bought one after another on later days.

    Found by Spark's PrefixSpan over each known customer's purchase days; other purchases may lie between.
    ``confidence`` is the share of those who followed the sequence up to its last code and then
    went on to it.
    """
    bought = lines.where(
        F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull() & (F.col("quantity") > 0) & ~is_cancellation()
    )
    days = bought.groupBy("customer_id", calendar_day().alias("day")).agg(F.collect_set(F.upper("stock_code")).alias("codes"))
    total = days.select("customer_id").distinct().count()
    least = max(min_customers, math.ceil(Decimal(min_share) * total))
    if total < least:
        return lines.sparkSession.createDataFrame([], PRODUCT_SEQUENCE)
    # Only frequent codes can be in a frequent sequence; without the others histories stay short.
    codes = days.select("customer_id", "day", F.explode("codes").alias("code"))
    common = codes.groupBy("code").agg(F.countDistinct("customer_id").alias("n")).where(F.col("n") >= least).select("code")
    visits = codes.join(common, "code").groupBy("customer_id", "day").agg(F.collect_list("code").alias("codes"))
    histories = visits.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("day", "codes")))["codes"].alias("sequence"))
    # The share is of customers with common codes, half a customer less than the least count against rounding.
    shoppers = histories.count()
    span = PrefixSpan(minSupport=(least - 0.5) / max(shoppers, 1), maxPatternLength=1000)
    found = span.findFrequentSequentialPatterns(histories).where(F.forall("sequence", lambda day: F.size(day) == 1))
    steps = found.select(F.flatten("sequence").alias("stock_codes"), F.col("freq").alias("customers"))
    before = steps.select(F.col("stock_codes").alias("before"), F.col("customers").alias("started"))
    longer = steps.where(F.size("stock_codes") > 1).withColumn("before", F.slice("stock_codes", F.lit(1), F.size("stock_codes") - 1))
    return longer.join(before, "before").select(
        "stock_codes", "customers", (F.col("customers") / total).alias("share"), (F.col("customers") / F.col("started")).alias("confidence")
    )

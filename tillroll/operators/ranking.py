"""Ranking and top-k with ties.

Ranks count NULL as the largest value, as the reports require, so a NULL total
ranks first.  A top-k is written as ``rank <= k`` straight after the window:
Spark then plans a partial ``WindowGroupLimit`` that trims every partition
before the shuffle, which keeps a global top-k from sending all rows to one
task.  ``limit`` is never used for these, since it would drop tied rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import down
from tillroll.session import ensure_checkpoint_dir


def dense_rank_desc(df: DataFrame, keys, value: str, name: str) -> DataFrame:
    """Gap-free rank of ``value`` within ``keys`` (all rows when ``keys`` is None), highest first."""
    return df.withColumn(name, F.dense_rank().over(down(keys, value)))


def top_k_with_ties(df: DataFrame, keys, value: str, k: int, name: str) -> DataFrame:
    """Rows whose dense rank of ``value`` within ``keys`` is at most ``k``; ties add rows."""
    return dense_rank_desc(df, keys, value, name).where(F.col(name) <= F.lit(k))


def _range_slices(df: DataFrame, *sort) -> DataFrame:
    """``df`` range-partitioned on ``sort``, each row tagged with its partition as ``_slice``.

    Range bounds come from a random sample, and two reads of the same range
    shuffle in one plan (the local ranks and the slice sizes) may sample
    differently and cut at different values.  The tagged rows are therefore
    written once as a reliable checkpoint in the shared folder, and every
    consumer reads the same slice numbers, also after a lost executor.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *sort).withColumn("_slice", F.spark_partition_id()).checkpoint()


def global_rank(
    df: DataFrame,
    value: str,
    name: str,
    descending: bool = False,
    nulls_first: bool = True,
    total: str | None = None,
) -> DataFrame:
    """Rank of ``value`` over *all* rows (ties share, gaps follow), without one sorting task.

    A window with no partition key sends every row to one task.  Instead the
    rows are range-partitioned on the value, so equal values share a
    partition and every partition holds a contiguous slice of the order; each
    slice is ranked locally, and the slice's offset (rows in all earlier
    slices, one small row per partition, broadcast) is added.  The result is
    the rank a global ``rank()`` would give, computed in parallel.  With
    ``total`` set, the overall row count is attached under that name as well.
    """
    if descending:
        order = F.desc_nulls_first(value) if nulls_first else F.desc_nulls_last(value)
    else:
        order = F.asc_nulls_first(value) if nulls_first else F.asc_nulls_last(value)
    ranged = _range_slices(df, order)
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_slice").orderBy(order)))
    sizes = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        "_slice",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias("_total"),
    )
    # One row per slice: the broadcast side is bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_slice").withColumn(
        name, (F.col("_local") + F.col("_offset")).cast("int")
    )
    if total:
        out = out.withColumnRenamed("_total", total)
    return out.drop("_slice", "_local", "_offset", "_total")


def ranked_within(df: DataFrame, key: str, order: list, name: str) -> DataFrame:
    """Row number of each row within ``key`` by ``order``, without sorting a whole key in one task.

    For rows whose (key, order) values are all distinct, this equals
    ``row_number()`` (and ``dense_rank()``) over ``partitionBy(key).orderBy(order)``.
    The rows are range-partitioned on (key, order), so one key may span many
    partitions; each numbers its piece of the key and adds the rows that earlier
    pieces of the key hold.  A key holding a large share of the rows is thus
    numbered by many tasks.
    """
    sort = [F.asc_nulls_last(key), *order]
    ranged = _range_slices(df, *sort)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_slice", key).orderBy(*order)))
    pieces = ranged.groupBy(F.col("_slice").alias("_piece"), F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_piece", "_key", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    out = local.join(offsets, (local["_slice"] == offsets["_piece"]) & local[key].eqNullSafe(offsets["_key"]))
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_slice", "_local", "_piece", "_key", "_offset"
    )


def ranks_within(
    df: DataFrame,
    key: str,
    value: str,
    descending: bool = True,
    nulls_first: bool = True,
    rank: str | None = None,
    dense: str | None = None,
    row: str | None = None,
    count: str | None = None,
) -> DataFrame:
    """Ranks of ``value`` within ``key`` as windows would give them, without one task per key.

    ``rank``, ``dense`` and ``row`` name the outputs of ``rank()``,
    ``dense_rank()`` and ``row_number()`` over ``partitionBy(key)``
    ordered by ``value``; ``count`` names the number of rows of the key.
    Rows are range-partitioned on (key, value): rows with equal (key, value)
    always land in the same slice, so a key's order is cut into contiguous
    slices that many tasks rank in parallel.  Each (slice, key) piece then
    adds what earlier slices of the same key hold: their rows for ``rank``
    and ``row``, their distinct values for ``dense``.  The piece table has
    one row per key and slice boundary, so a key with a third of all rows
    costs a few rows there, not one long sort.
    """
    if descending:
        order = F.desc_nulls_first(value) if nulls_first else F.desc_nulls_last(value)
    else:
        order = F.asc_nulls_first(value) if nulls_first else F.asc_nulls_last(value)
    ranged = _range_slices(df, F.asc_nulls_last(key), order)
    local_w = Window.partitionBy("_slice", key).orderBy(order)
    local = (
        ranged.withColumn("_within_rank", F.rank().over(local_w))
        .withColumn("_within_dense", F.dense_rank().over(local_w))
        .withColumn("_within_row", F.row_number().over(local_w))
    )
    # Distinct values of a piece, counting NULL as one value.
    values = F.count_distinct(value) + F.max(F.when(F.col(value).isNull(), 1).otherwise(0))
    pieces = ranged.groupBy("_slice", F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_piece_rows"), values.alias("_piece_values")
    )
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("_slice").alias("_piece"),
        "_key",
        F.coalesce(F.sum("_piece_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_piece_values").over(earlier), F.lit(0)).alias("_values_before"),
        F.sum("_piece_rows").over(Window.partitionBy("_key")).alias("_key_rows"),
    )
    joined = local.join(
        offsets, (local["_slice"] == offsets["_piece"]) & local[key].eqNullSafe(offsets["_key"])
    )
    out = joined
    if rank:
        out = out.withColumn(rank, (F.col("_within_rank") + F.col("_rows_before")).cast("int"))
    if dense:
        out = out.withColumn(dense, (F.col("_within_dense") + F.col("_values_before")).cast("int"))
    if row:
        out = out.withColumn(row, (F.col("_within_row") + F.col("_rows_before")).cast("int"))
    if count:
        out = out.withColumn(count, F.col("_key_rows").cast("bigint"))
    internal = ["_slice", "_within_rank", "_within_dense", "_within_row", "_piece", "_key"]
    return out.drop(*internal, "_rows_before", "_values_before", "_key_rows")

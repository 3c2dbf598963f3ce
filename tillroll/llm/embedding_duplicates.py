"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by three fast Hadamard rotations with random signs; its hash
is the axis it then lies closest to.  Two such hashes name a bucket.  Besides
its own bucket each vector enters those reached by its second closest axes
(probes), in several independent tables: a pair at the default threshold shares
a bucket with probability above 0.9999.  Pairs that share one are verified by
their cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.linking import close_pairs, components, join_roots, split_groups
from tillroll.llm.tables import fixed, map_batches, read_table

TABLES = 4
BUCKET_ROWS = 2000


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; its length is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        half *= 2
    return x


def _closest_axes(x: np.ndarray, seed: int) -> np.ndarray:
    """The closest and second closest signed axis of each row after a random rotation."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for s in signs:
        x = _hadamard(x * s)
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
    return 2 * axes + (np.take_along_axis(x, axes, 1) < 0)


def buckets_of(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Bucket numbers of each vector: three in every table, its own first."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    found = []
    for table in range(tables):
        a, b = _closest_axes(padded, 2 * table), _closest_axes(padded, 2 * table + 1)
        for i, j in ((0, 0), (1, 0), (0, 1)):
            found.append((table * 2 * width + a[:, i]) * 2 * width + b[:, j])
    return np.stack(found, 1)


def usable(embedding: str, label: str):
    """Whether a vector can link: a label, and finite components that are not all zero."""
    bad = F.exists(embedding, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(F.col(label).isNotNull() & ~bad & F.exists(embedding, lambda v: v != 0), F.lit(False))


def _links(distinct: DataFrame, threshold: float) -> DataFrame:
    """For distinct vectors (node, label, embedding, copies): per bucket, node, n (vectors linked there) and top.

    ``top`` is the smallest node joined with it in the bucket.  A pair that shares
    several buckets is counted in the first of them only.
    """

    def hashed(batch):
        lengths = np.diff(batch.column(2).offsets.to_numpy())
        flat, starts = batch.column(2).flatten().to_numpy(), np.append(0, np.cumsum(lengths))
        buckets = np.zeros((len(lengths), 3 * TABLES), np.int64)
        for size in np.unique(lengths):
            same = np.flatnonzero(lengths == size)
            x = flat[starts[same][:, None] + np.arange(size)].astype(float)
            buckets[same] = buckets_of(x / np.abs(x).max(1, keepdims=True))
        return dict(zip(batch.schema.names, batch.columns, strict=True)) | {"buckets": list(buckets)}

    def verified(cell: pa.Table) -> pa.Table:
        x = np.array(cell["embedding"].to_pylist(), float)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        node, copies, buckets = cell["node"].to_numpy(), cell["copies"].to_numpy(), np.array(cell["buckets"].to_pylist())
        here, order = cell["bucket"][0].as_py(), np.argsort(node, kind="stable")
        x, node, copies, buckets = x[order], node[order], copies[order], buckets[order]
        earlier = [buckets[:, t : t + 3] for t in range(0, buckets.shape[1], 3)]
        root, n = np.arange(len(node)), np.zeros(len(node), np.int64)
        for rows, others, near in close_pairs(len(node), cell["block"].to_numpy()[order], lambda r, o: x[r] @ x[o].T >= threshold):
            root = join_roots(root, rows, others, near)
            a, b = np.nonzero(near)
            first = np.ones(len(a), bool)
            for part in earlier:
                p, q = part[a + rows.start], part[b + others.start]
                first &= ~((p[:, :, None] == q[:, None, :]) & (p[:, :, None] < here)).any((1, 2))
            a, b = a[first] + rows.start, b[first] + others.start
            np.add.at(n, a, copies[b])
            np.add.at(n, b, copies[a])
        linked = (n > 0) | (root != np.arange(len(node)))
        return pa.table({"node": node[linked], "n": n[linked], "top": node[root][linked]})

    schema = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    rows = map_batches(distinct, hashed, schema + ", buckets array<long>").withColumn("bucket", F.explode("buckets"))
    rows = rows.withColumn("size", F.size("embedding"))
    group = F.xxhash64("label", "size", "bucket")
    shared = rows.groupBy(group.alias("group")).count().where("count > 1").drop("count")
    rows = rows.withColumn("group", group).join(shared, "group")
    cells = split_groups(rows, "group", BUCKET_ROWS).groupBy("group", "label", "size", "bucket", "low", "high")
    return cells.applyInArrow(verified, "node long, n long, top long")


def near_duplicate_embeddings(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): n_links, component_id and kept.

    Vectors of one label and length link at a cosine of ``threshold`` or more.
    n_links counts the other vectors linked directly, component_id is the smallest
    vec_id reachable, kept is true for that vector.  A null label, a null or zero
    vector and one with null or non-finite components link with nothing.  Equal
    vectors are compared as one.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label").where(usable("embedding", "label"))
    distinct = fixed(
        rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).where("node IS NOT NULL")
    )
    links = fixed(_links(distinct.select("node", "label", "embedding", "copies"), threshold))
    joined = components(links.select(F.col("node").alias("a"), F.col("top").alias("b")))
    counted = links.groupBy("node").agg(F.sum("n").alias("n"))
    found = (
        distinct.join(counted, "node", "left")
        .join(joined, "node", "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component_id", "node").alias("top"))
    )
    component = F.coalesce("top", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
        .join(found, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
        )
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosines reach 0.98."""
    return near_duplicate_embeddings(read_table(spark, folder, "embeddings"))

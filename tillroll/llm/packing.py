"""Packing documents into training sequences of a fixed token capacity.

Long documents are cut into full pieces (the first one takes the remainder).
The packing itself is planned on the histogram of piece lengths, which has at
most ``capacity`` entries however many documents there are: lengths whose sums
fill a sequence exactly are consumed first (one, two or three partners for the
longest piece left, as long as their counts last), and what remains is packed
by best fit.  The plan is a list of patterns with multiplicities; each piece
finds its place from its length and its running number among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import fixed, map_batches, read_table
from tillroll.llm.tokenization import encode, load

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, cut into pieces of at most ``capacity`` tokens.

    ``keep_ids`` adds the column ``ids`` with the token ids themselves.  A null
    text is an empty one: a single piece that holds the end token.
    """

    def cut(batch):
        tokens = load(tokenizer)
        out = defaultdict(list)
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids = np.append(encode(tokens, text), np.uint32(end_id)).astype("<u4", copy=False)
            starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
            for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                out["doc_id"].append(doc_id)
                out["piece"].append(piece)
                out["start"].append(start)
                out["length"].append(end - start)
                out["ids_crc32"].append(zlib.crc32(ids[start:end].tobytes()))
                if keep_ids:
                    out["ids"].append(ids[start:end].astype(np.int32))
        return out

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(texts, cut, PIECES + (", ids array<int>" if keep_ids else ""))


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often each is used, so that every counted length is placed once.

    Each exact combination is used until one of its lengths runs out and each
    best-fit step empties a length or a group of open sequences, so the number of
    patterns is bounded by the capacity, not by the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns: list[tuple[list[int], int]] = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            partners = _exact_partners(left, longest, capacity - longest)
            if partners is None:
                break
            pattern = [longest, *partners]
            times = min(int(left[x]) // pattern.count(x) for x in pattern)
            for x in pattern:
                left[x] -= times
            patterns.append((pattern, times))
    return patterns + _best_fit(left, capacity)


def _exact_partners(left: np.ndarray, longest: int, gap: int) -> list[int] | None:
    """At most three available lengths, none above ``longest``, that sum to ``gap``."""
    if gap == 0:
        return []
    free = left.copy()
    free[longest] -= 1
    if gap <= longest and free[gap]:
        return [gap]
    if pair := _exact_pair(free, gap, longest):
        return pair
    for third in np.flatnonzero(free[: min(gap - 1, longest + 1)])[::-1]:
        free[third] -= 1
        if 3 * third < gap:
            return None
        if pair := _exact_pair(free, gap - int(third), int(third)):
            return [int(third), *pair]
        free[third] += 1
    return None


def _exact_pair(free: np.ndarray, total: int, most: int) -> list[int] | None:
    """Two available lengths, none above ``most``, that sum to ``total``; the most uneven pair."""
    low = np.arange(max(1, total - most), total // 2 + 1)
    fits = low[(free[low] > 0) & (free[total - low] > (2 * low == total))]
    return [total - int(fits[0]), int(fits[0])] if len(fits) else None


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Place what is left, longest first, into the open sequences with the smallest gap that takes it."""
    open_by_gap: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            gap = min((g for g, groups in open_by_gap.items() if g >= length and groups), default=None)
            if gap is None:
                each = capacity // length
                if count >= each:
                    pattern, times, used = [length] * each, count // each, count // each * each
                else:
                    pattern, times, used = [length] * count, 1, count
                open_by_gap[capacity - sum(pattern)].append((pattern, times))
                count -= used
                continue
            pattern, times = open_by_gap[gap].pop()
            used = min(times, count)
            if times > used:
                open_by_gap[gap].append((pattern, times - used))
            open_by_gap[gap - length].append(([*pattern, length], used))
            count -= used
    return [group for groups in open_by_gap.values() for group in groups]


def _slots(patterns: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For every place in a pattern: its length, first running number, first sequence id and offset; sorted."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    columns = np.array(sorted(rows) or np.zeros((0, 4)), np.int64).T
    return dict(zip(("length", "first", "sequence", "offset"), columns, strict=True))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` (columns of ``PIECES``, maybe more) a sequence_id and an offset in it.

    Runs two small jobs: the pieces are stored once, and their lengths are
    counted.  Pieces of one length are numbered in many independent groups, so a
    length that most pieces share (full ones) is no hot key.
    """
    spark = pieces.sparkSession
    pieces = fixed(pieces)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = _slots(plan_patterns(counts, capacity))
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = (
        keyed.groupBy("length", "_group")
        .count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
        .drop("count")
    )
    in_group = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (
        keyed.withColumn("_rank", F.row_number().over(in_group))
        .join(before, ["length", "_group"])
        .withColumn("_number", F.col("_before") + F.col("_rank") - 1)
        .select(*pieces.columns, "_number")
    )
    names = pieces.columns

    def place(batch):
        length = batch.column(names.index("length")).to_numpy(zero_copy_only=False)
        number = batch.column(len(names)).to_numpy(zero_copy_only=False)
        scale = np.int64(1) << 50
        slot = np.searchsorted(slots["length"] * scale + slots["first"], length * scale + number, side="right") - 1
        return {name: batch.column(i) for i, name in enumerate(names)} | {
            "sequence_id": slots["sequence"][slot] + number - slots["first"][slot],
            "offset": slots["offset"][slot],
        }

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return map_batches(numbered, place, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset, and with ``keep_ids`` the token ids.  An empty table gives an empty result.
    """
    return pack(cut_pieces(docs, tokenizer, capacity, end_id, keep_ids), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens of the 50k byte-level vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)

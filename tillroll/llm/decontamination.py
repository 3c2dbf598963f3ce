"""Finding benchmark passages in documents by multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an
item with fewer words is one shorter pattern).  The search is Wu-Manber's, with
words as its letters: the last two words under the window are looked up in a
shift table, which says how far the window may jump without missing a pattern;
only where the shift is zero are the patterns that end in those two words
compared.  In ordinary text nearly every look-up jumps ``window - 1`` words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import fixed, map_batches, read_table

# Words are runs of a-z, 0-9 and everything outside ASCII; A-Z counts as a-z, the rest separates.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

BLOCK_BYTES = 4_000_000


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-case words of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


class PatternSearch:
    """Patterns of one length, with the shift table and the patterns by their last words."""

    def __init__(self, length: int, patterns: Iterable[tuple[bytes, list[bytes]]]):
        self.length = length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.ending: dict[bytes, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for item, words in patterns:
            for end in range(self.block, length + 1):
                key = b" ".join(words[end - self.block : end])
                self.shifts[key] = min(length - end, self.shifts.get(key, self.farthest))
            self.ending[key][b" ".join(words)].add(item)

    def find(self, words: list[bytes]) -> Iterable[tuple[int, set]]:
        """The start of every occurrence, in order, with the items it belongs to."""
        shifts, farthest, pair, at = self.shifts, self.farthest, self.block == 2, self.length - 1
        while at < len(words):
            key = words[at - 1] + b" " + words[at] if pair else words[at]
            shift = shifts.get(key, farthest)
            if not shift:
                start = at - self.length + 1
                if items := self.ending[key].get(b" ".join(words[start : at + 1])):
                    yield start, items
                shift = 1
            at += shift


def build_searches(items: Iterable[tuple[str | None, bytes | None]], window: int) -> list[PatternSearch]:
    """One search per pattern length."""
    patterns = defaultdict(list)
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            patterns[length].append((item, words[start : start + length]))
    return [PatternSearch(length, found) for length, found in patterns.items()]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep_text: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat ``window`` or more consecutive words of a benchmark item.

    ``docs`` (without its text unless ``keep_text``) with three more columns:
    ``_words``, how many it has; ``_hits``, the spans of hit words as [first, end)
    pairs in one flat list; ``_items``, the ids of the items found, as sorted strings.
    The benchmark's distinct rows are read in blocks of about ``block_bytes`` of text; each is sent
    to the workers and searched in a pass of its own over stored rows, so a large benchmark takes
    more passes and disk, not more memory.  Null texts have no words; an item without an
    id marks words but is in no list; an empty benchmark hits nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = docs.withColumns({
        "_words": F.lit(0).cast("long"),
        "_hits": F.array().cast("array<int>"),
        "_items": F.array().cast("array<string>"),
    })
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast([(r["item"], bytes(r["text"] or b"")) for r in rows])
        if block:  # stored rows end a pass, so that a task holds the search tables of one block only
            found = fixed(found)
        found = _search_block(found, sent, window, keep_text or block < blocks - 1)
    return found


def _search_block(found: DataFrame, items, window: int, keep_text: bool) -> DataFrame:
    searches: list[list[PatternSearch]] = []

    def search(batch):
        if not searches:
            searches.append(build_searches(items.value, window))
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        hits, owners = columns["_hits"].to_pylist(), columns["_items"].to_pylist()
        counts = []
        for i, text in enumerate(columns["text"].cast(pa.binary()).to_pylist()):
            words, spans, names = words_of(text), [], set()
            for one in searches[0]:
                for start, having in one.find(words):
                    spans.append((start, start + one.length))
                    names |= having
            counts.append(len(words))
            if spans:
                spans += zip(hits[i][::2], hits[i][1::2], strict=True)
                hits[i] = [x for span in merged(spans) for x in span]
                owners[i] = sorted((names | set(owners[i])) - {None})
        return columns | {"_words": counts, "_hits": hits, "_items": owners}

    return map_batches(found, search, ", ".join(f"`{name}` {kind}" for name, kind in found.dtypes if keep_text or name != "text"))


def contamination(found: DataFrame) -> DataFrame:
    """Per document of ``find_passages``: words hit, items found, a digest of their ids, and whether any word is hit."""
    n_hit = F.aggregate("_hits", F.lit(0), lambda total, x: x - total)  # ends minus starts, as the list alternates
    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("_words").alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.size("_hits") > 0).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of a benchmark item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return contamination(find_passages(docs, read_table(spark, folder, "benchmark"), keep_text=False))

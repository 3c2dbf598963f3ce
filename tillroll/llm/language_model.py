"""Scoring texts with a three-word model under interpolated modified Kneser-Ney smoothing.

Words are numbered first, frequent ones with small numbers, so that counts travel
in few bytes.  Tasks then count the word triples of their texts and deal them out
by ranges of the triple's hash.  Each range is summed by one task, which writes it
to the shared folder as a sorted array of hashes; what it found about pairs is
dealt out and summed the same way, and so is what pairs say about single words.
A frequent triple, pair or word arrives as one number per task, so none is a hot
key, and the driver sees only totals.  Scoring tasks map the arrays into memory
and look up the words, pairs and triples of their texts.

A text is the sequence of its words between boundary marks; the closing one
counts as a token.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.tables import let_workers_import, map_batches, read_table
from tillroll.session import run_folder

BOUNDARY = b"\n"  # no word holds white space
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
RANGE_BYTES = 16_000_000
GATHER_BYTES = 12_000_000

# What is known of a run of words from the runs one word longer that start with it: how often they occur, how many
# there are, and how many occur once, twice, three and four times; then how many different words it comes after.
# A run shorter than three words occurs, in this sense, as often as it has different words before it.
FACTS = ("count", "after", "once", "twice", "thrice", "four", "before")

# Stored facts of a run that occurs once: for triples how often; else count, after, once, twice, before.
# The vocabulary holds each word's number and how often it occurs; numbers start at one, so no word is stored without.
USUAL = {"triples": (1,), "pairs": (1, 1, 1, 0, 1), "words": (1, 1, 1, 0, 1), "vocabulary": (0, 0)}

DEALT = pa.schema([("part", pa.int32()), ("n", pa.int32()), ("words", pa.binary()), ("facts", pa.binary())])


def word_sequence(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one sequence of word numbers with a boundary before, between and after them.

    Also gives the hash of each number and how many tokens each text has.
    """
    marked = BOUNDARY + b"".join([(text or b"").translate(_FOLD) + BOUNDARY for text in texts])
    folded = np.frombuffer(marked, np.uint8)
    mark, solid = folded == BOUNDARY[0], folded != 32
    starts = solid.copy()
    starts[1:] &= mark[1:] | mark[:-1] | ~solid[:-1]
    letters = folded[solid]
    offsets = np.append(np.flatnonzero(starts[solid]), len(letters))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    found = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).dictionary_encode()
    words = found.indices.to_numpy()  # by first appearance, so the boundary is word 0
    hashes = np.fromiter(map(xxh64_intdigest, found.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(found.dictionary))
    return words, hashes, np.diff(np.flatnonzero(words == 0))


def triples(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of a sequence (third) with the two before it; before a text there are boundaries only."""
    second = words[:-1]
    return np.where(second == 0, 0, np.append(0, words)[: len(second)]), second, words[1:]


def joined(words: np.ndarray) -> np.ndarray:
    """One hash for each column of word numbers; their order counts."""
    out = np.zeros(words.shape[1], np.uint64)
    for row in words:
        out = (out + row) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out * np.uint64(0x9E3779B97F4A7C15)


def _ranges(ordered: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` equal ranges of hashes starts in the sorted array, and its end."""
    return np.searchsorted(ordered, _starts(count)).tolist() + [len(ordered)]


def _starts(count: int) -> np.ndarray:
    return np.array([(i << 64) // count for i in range(count)], np.uint64)


def _summed(hashes: np.ndarray, values: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, the place of one occurrence of each, and the sums of ``values`` (one row each)."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    if not len(first):
        return ordered, order, np.zeros((len(values), 0), np.int64)
    return ordered[first], order[first], np.stack([np.add.reduceat(row[order], first, dtype=np.int64) for row in values])


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """The same numbers, none below zero, in as few bytes each as the largest needs."""
    return np.ascontiguousarray(numbers, np.min_scalar_type(numbers.max(initial=0)))


def _split(keys: np.ndarray) -> list[np.ndarray]:
    """Sorted hashes in six bytes each instead of eight.

    The upper bits, two bytes or more, follow from where the hashes with each value
    of them start: gives how many bits are below these, the first value, the starts,
    and of each hash its last six bytes, in four and two.
    """
    below, first, starts = 48, 0, np.zeros(1, np.int64)
    if len(keys):
        low, high = int(keys[0]), int(keys[-1])
        below = min(48, ((high - low) * 16 // len(keys)).bit_length())  # about 16 hashes or more for each value
        first = low >> below
        starts = np.searchsorted((keys >> np.uint64(below)) - np.uint64(first), np.arange((high >> below) - first + 2, dtype=np.uint64))
    return [np.array([below, first], np.uint64), _narrow(starts), (keys >> np.uint64(16)).astype(np.uint32), keys.astype(np.uint16)]


def _find(bits: np.ndarray, starts: np.ndarray, upper: np.ndarray, lower: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted hash among the sorted ones that ``_split`` gave, and whether it is there."""
    if not len(upper):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    top = (wanted >> bits[0]) - bits[1]  # wraps round to a large number for smaller hashes
    known = top < len(starts) - 1
    top = np.where(known, top, 0).astype(np.int64)
    at, end = starts[top].astype(np.int64), starts[top + 1].astype(np.int64)
    of_upper, of_lower, last, left = (wanted >> np.uint64(16)).astype(np.uint32), wanted.astype(np.uint16), end, end - at
    for _ in range(int(left.max(initial=0)).bit_length()):  # halve what is left of each stretch
        half = left >> 1
        below = (left > 0) & (upper[np.minimum(at + half, len(upper) - 1)] < of_upper)
        at = np.where(below, at + half + 1, at)
        left = np.where(below, left - half - 1, half)
    while True:  # hashes that differ in the lower bytes only are few
        place = np.minimum(at, len(upper) - 1)
        alike = known & (at < last) & (upper[place] == of_upper)
        before = alike & (lower[place] < of_lower)
        if not before.any():
            return at, alike & (lower[place] == of_lower)
        at = at + before


def _store(folder: str, kind: str, part: int, keys: np.ndarray, facts: np.ndarray) -> None:
    """Store sorted hashes and their facts; a repeated task writes the same file.

    Most word runs occur once.  These have the facts ``USUAL`` and are stored as hashes alone, first.
    Many others are alike, too: each set of facts is stored once, and its number beside the hashes.
    """
    usual = (facts == np.array(USUAL[kind])[:, None]).all(0)
    others = facts[:, ~usual]
    _, first, alike = np.unique(joined(others.astype(np.uint64)), return_index=True, return_inverse=True)
    if len(first) == len(alike):  # no two alike, as in the vocabulary: no numbers needed
        first, alike = slice(None), alike[:0]
    arrays = [*_split(keys[usual]), *_split(keys[~usual]), _narrow(alike), _narrow(others[:, first].T)]
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    draft = f"{path}/draft-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(np.array([len(arrays), *(n for a in arrays for n in (a.size, a.itemsize))]).tobytes())
        for array in arrays:
            out.write(array.tobytes() + bytes(-array.nbytes % 8))
    store.move(draft, f"{path}/{kind}-{part}")


@lru_cache(maxsize=64)
def _mapped(folder: str, name: str) -> list[np.ndarray]:
    """The arrays of a stored file, mapped into memory where the folder is mounted."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    local = isinstance(store, fs.LocalFileSystem)
    data = (pa.memory_map(path) if local else store.open_input_file(path)).read_buffer()
    count = int(np.frombuffer(data, np.int64, 1)[0])
    arrays, at = [], 8 * (1 + 2 * count)
    for length, width in np.frombuffer(data, np.int64, 2 * count, 8).reshape(-1, 2).tolist():
        arrays.append(np.frombuffer(data, f"u{width}", length, at))
        at += length * width + -length * width % 8
    return arrays


def look_up(folder: str, ranges: int, kind: str, hashes: np.ndarray) -> np.ndarray:
    """The stored facts behind each hash, a row each; zeros for unknown ones."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    times, ordered = np.diff(first, append=len(ordered)), ordered[first]
    facts = np.zeros((len(ordered), len(USUAL[kind])), np.int64)
    cuts = _ranges(ordered, ranges)
    for part, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if end > start:
            wanted, found = ordered[start:end], facts[start:end]
            *keys, numbers, stored = _mapped(folder, f"{kind}-{part}")
            usual = _find(*keys[:4], wanted)[1]
            found[usual] = USUAL[kind]
            others = np.flatnonzero(~usual)
            at, known = _find(*keys[4:], wanted[others])
            at = at[known]
            found[others[known]] = stored.reshape(-1, facts.shape[1])[numbers[at] if len(numbers) else at]
    out = np.empty((len(hashes), facts.shape[1]), np.int64)
    out[order] = np.repeat(facts, times, axis=0)
    return out.T


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, first all their lowest bytes, then the next ones: high bytes are mostly zero."""
    numbers = _narrow(numbers)
    return zstandard.compress(b"".join((numbers >> k).astype(np.uint8).tobytes() for k in range(0, 8 * numbers.itemsize, 8)), 1)


def _unpacked(data: bytes, height: int, n: int) -> np.ndarray:
    layers = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(-1, height * n)
    numbers = np.empty((height * n, len(layers)), np.uint8)
    for k, layer in enumerate(layers):
        numbers[:, k] = layer
    return numbers.view(f"u{len(layers)}").reshape(height, n)


def _dealt(keys: np.ndarray, words: np.ndarray, facts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Word runs by ranges of their sorted hashes: a row holds the runs of a range by first words, as steps from one to the next."""
    rows, cuts = [], _ranges(keys, ranges)
    by = words[0] if len(words) == 1 else (words[0] << np.uint64(32)) + words[1]
    words, facts = _narrow(words), _narrow(facts)
    for part, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if end > start:
            order = start + np.argsort(by[start:end])
            runs = words[:, order]
            if len(runs) > 1:
                runs[1, 1:] -= np.where(runs[0, 1:] == runs[0, :-1], runs[1, :-1], 0)
            runs[0, 1:] -= runs[0, :-1].copy()
            rows.append({"part": part, "n": end - start, "words": _packed(runs), "facts": _packed(facts[:, order])})
    return pa.RecordBatch.from_pylist(rows, DEALT)


def _gathered(batches: Iterator[pa.RecordBatch], order: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """The words (``order`` rows) and facts (``height`` rows) of all runs that were dealt to one range."""
    words, facts = [np.zeros((order, 0), np.uint8)], [np.zeros((height, 0), np.uint8)]
    for batch in batches:
        for _, n, runs, found in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            steps = _unpacked(runs, order, n).astype(np.uint64)
            if order > 1:  # second words start anew with each first word
                new = np.flatnonzero(np.append(True, steps[0, 1:] > 0))
                steps[1, new[1:]] -= np.add.reduceat(steps[1], new)[:-1]
                np.cumsum(steps[1], out=steps[1])
            np.cumsum(steps[0], out=steps[0])
            words.append(_narrow(steps))
            facts.append(_unpacked(found, height, n))
    return np.concatenate(words, 1), np.concatenate(facts, 1)


def _shorter(words: np.ndarray, count: np.ndarray, ranges: int, *more: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What counted runs say about runs one word shorter: as the start of longer ones, and as their end.

    Facts are the rows of ``FACTS``; ``more`` rows are summed for the ends.
    """
    start = [count, count > 0, *(count == k for k in (1, 2, 3, 4))]
    end = [count > 0, *more]
    for part, found, top in ((words[:-1], start, 0), (words[1:], end, len(start))):
        keys, at, sums = _summed(joined(part), found)
        facts = np.zeros((len(start) + len(end), len(keys)), np.int64)
        facts[top : top + len(found)] = sums
        yield _dealt(keys, part[:, at], facts, ranges)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes | None]]:
    """Whole texts in groups of about ``GATHER_BYTES``."""
    texts, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            texts.append(text.as_py())
            size += len(texts[-1] or b"")
            if size >= GATHER_BYTES:
                yield texts
                texts, size = [], 0
    if texts:
        yield texts


def _words_of_texts(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the texts."""
    for texts in _grouped(batches):
        words, hashes, _ = word_sequence(texts)
        order = np.argsort(hashes)
        yield _dealt(hashes[order], hashes[None, order], np.bincount(words[1:], minlength=len(hashes))[None, order], ranges)


def _number_words(batches: Iterator[pa.RecordBatch], folder: str, ranges: int) -> Iterator[pa.RecordBatch]:
    """Number one range of the words, frequent ones first; no other range uses the same numbers."""
    words, counts = _gathered(batches, 1, 1)
    keys, _, (counts,) = _summed(words[0], counts)
    part, numbers = TaskContext.get().partitionId(), np.empty(len(keys), np.int64)
    numbers[np.argsort(-counts, kind="stable")] = 1 + part + ranges * np.arange(len(keys))
    _store(folder, "vocabulary", part, keys, np.stack([numbers, counts]))
    yield _totals(len(keys), counts.sum())


def _totals(*numbers: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([numbers], pa.list_(pa.int64()))], names=["totals"])


def _triples_of_texts(batches: Iterator[pa.RecordBatch], folder: str, ranges: int) -> Iterator[pa.RecordBatch]:
    """How often each word triple occurs in the texts."""
    for texts in _grouped(batches):
        words, hashes, _ = word_sequence(texts)
        runs = _narrow(look_up(folder, ranges, "vocabulary", hashes)[0])[np.stack(triples(words))]
        keys, at, counts = _summed(joined(runs), np.ones((1, len(words) - 1), np.uint8))
        yield _dealt(keys, runs[:, at], counts, ranges)


def _count_triples(batches: Iterator[pa.RecordBatch], folder: str, ranges: int) -> Iterator[pa.RecordBatch]:
    """Sum and store one range of the triples; gives what they say about pairs."""
    words, counts = _gathered(batches, 3, 1)
    keys, at, counts = _summed(joined(words), counts)
    _store(folder, "triples", TaskContext.get().partitionId(), keys, counts)
    yield from _shorter(words[:, at], counts[0], ranges)


def _count_pairs(batches: Iterator[pa.RecordBatch], folder: str, ranges: int) -> Iterator[pa.RecordBatch]:
    """Sum and store one range of the pairs; gives what they say about words."""
    words, facts = _gathered(batches, 2, len(FACTS))
    keys, at, facts = _summed(joined(words), facts)
    _store(folder, "pairs", TaskContext.get().partitionId(), keys, facts[[0, 1, 2, 3, 6]])
    yield from _shorter(words[:, at], facts[6], ranges, *facts[2:6])


def _count_words(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Sum and store one range of the words; gives the totals that ``train`` names."""
    words, facts = _gathered(batches, 1, len(FACTS) + 4)
    keys, _, facts = _summed(joined(words), facts)
    _store(folder, "words", TaskContext.get().partitionId(), keys, facts[[0, 1, 2, 3, 6]])
    yield _totals(*facts.sum(1), *((facts[6] == k).sum() for k in (1, 2, 3, 4)))


def discounts(seen: Iterable[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, by how many counts are 1, 2, 3 and 4.

    Where there are too few to tell, or the estimate leaves nothing to unseen
    events, the amount is half of the count, at most one and a half.
    """
    n = [int(x) for x in seen]
    out = [0.0, 0.5, 1.0, 1.5]
    if n[0] and n[1]:
        share = n[0] / (n[0] + 2 * n[1])
        for k in (1, 2, 3):
            amount = k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] else 0
            if 0 < amount < k:
                out[k] = amount
    return np.array(out)


@dataclass
class WordModel:
    """The stored arrays and the totals of the training texts."""

    folder: str
    ranges: int
    tokens: int  # N
    words: int  # V, distinct tokens
    pairs: int  # distinct pairs
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spread: float  # what the words' discounts leave to all words alike

    def score(self, texts: Iterable[bytes | None]) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, the log10 probability under smoothed single words (``base``) and under the model."""
        words, hashes, lengths = word_sequence(texts)
        first, second, third = triples(words)
        number, count = look_up(self.folder, self.ranges, "vocabulary", hashes)
        number = _narrow(number)
        *of_word, before = look_up(self.folder, self.ranges, "words", joined(number[None]))
        runs = number[np.stack([first, second, third])]
        # The pair before a token is the one that ends there; before a text it is two boundaries, looked up last.
        of_pair = look_up(self.folder, self.ranges, "pairs", np.append(joined(runs[1:]), joined(number[[0, 0], None])))
        context = _left_over(of_pair[:4], self.triple_discounts)[:, np.where(second == 0, len(second), np.arange(len(second)) - 1)]
        (seen,) = look_up(self.folder, self.ranges, "triples", joined(runs))
        chance = (before - self.word_discounts[np.minimum(before, 3)]) / max(self.pairs, 1) + self.spread / (self.words + 1)
        chance = _interpolated(of_pair[4, :-1], _left_over(of_word, self.pair_discounts)[:, second], self.pair_discounts, chance[third])
        chance = _interpolated(seen, context, self.triple_discounts, chance)
        base = np.log10((count + 1) / (self.tokens + self.words + 1))
        starts = np.cumsum(lengths) - lengths

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts) if len(starts) else values[:0]

        return {
            "n_tokens": lengths,
            "n_known": per_text((count > 0)[third].astype(np.int64)),
            "base": per_text(base[third]),
            "score": per_text(np.log10(chance)),
        }


def _left_over(context: Iterable[np.ndarray], amounts: np.ndarray) -> np.ndarray:
    """How often each context occurs, and what discounts take from the words after it."""
    count, after, once, twice = context
    return np.stack([count, amounts[1] * once + amounts[2] * twice + amounts[3] * (after - once - twice)])


def _interpolated(seen: np.ndarray, context: np.ndarray, amounts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The chance of words seen so often after a context, which gives what discounts leave to the chance after a shorter one."""
    count, left_over = context
    return np.where(count > 0, (seen - amounts[np.minimum(seen, 3)] + left_over * shorter) / np.maximum(count, 1), shorter)


def train(docs: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> WordModel:
    """Count all texts of ``docs`` and store the model in ``folder``, which every executor must reach.

    Each stored range covers about ``range_bytes`` of text, and there are as many
    tasks as ranges, so a task stays as small however large the corpus is.
    """
    let_workers_import(docs.sparkSession)
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    ranges = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes
    runs = "part int, n int, words binary, facts binary"

    def dealt(df: DataFrame, task) -> DataFrame:
        return df.mapInArrow(task, runs).repartitionById(ranges, F.col("part"))

    def summed(df: DataFrame, *names: str) -> Row:
        return df.agg(*(F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)).alias(n) for i, n in enumerate(names))).first()

    of_words = dealt(texts, lambda batches: _words_of_texts(batches, ranges))
    words, tokens = summed(of_words.mapInArrow(lambda batches: _number_words(batches, folder, ranges), "totals array<long>"), "words", "tokens")
    if not tokens:
        return WordModel(folder, 0, 0, 0, 0, *[discounts([0] * 4)] * 3, spread=1.0)
    of_texts = dealt(texts, lambda batches: _triples_of_texts(batches, folder, ranges))
    of_triples = dealt(of_texts, lambda batches: _count_triples(batches, folder, ranges))
    of_pairs = dealt(of_triples, lambda batches: _count_pairs(batches, folder, ranges))
    seen = [f"{kind}{k}" for kind in ("triples", "words") for k in (1, 2, 3, 4)]
    sums = summed(of_pairs.mapInArrow(lambda batches: _count_words(batches, folder), "totals array<long>"), *FACTS, *seen)
    of_triples, of_words = (discounts(sums[f"{kind}{k}"] for k in (1, 2, 3, 4)) for kind in ("triples", "words"))
    left = of_words[1:] @ [sums["words1"], sums["words2"], words - sums["words1"] - sums["words2"]]
    of_pairs = discounts(sums[n] for n in ("once", "twice", "thrice", "four"))
    return WordModel(folder, ranges, tokens, words, sums["before"], of_triples, of_pairs, of_words, float(left) / sums["before"])


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """``docs`` (columns other than text) with ``_n_tokens``, ``_n_known``, ``_base`` and ``_score`` for every whole text.

    A null text counts as empty: it has the closing mark alone.
    """
    names = docs.columns

    def scored(batch):
        columns = dict(zip(names, batch.columns, strict=True))
        found = model.score(columns["text"].cast(pa.binary()).to_pylist())
        return columns | {f"_{name}": values for name, values in found.items()}

    kept = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes if name != "text")
    return map_batches(docs, scored, f"{kept}, _n_tokens long, _n_known long, _base double, _score double", rows=4000)


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability and perplexity of every document, learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    model = train(docs.where(~F.col("held_out")), run_folder(spark, "language_model"))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        F.col("_n_tokens").alias("n_tokens"),
        F.col("_n_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("_base").alias("base_score"),
        F.col("_score").alias("score"),
        F.pow(F.lit(10.0), -F.col("_score") / F.col("_n_tokens")).alias("perplexity"),
    )

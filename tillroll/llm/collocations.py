"""Phrases of two to four words whose parts mostly occur together, mined per language.

Counting goes by stripes: a prefix keys the counts of the words that follow it.
Tasks build stripes for their own texts, Spark merges them element by element,
and everything else is read off the merged stripes: how often a phrase occurs
(one element), how often its prefix does (the sum of a stripe, since the end of
a piece counts as a follower) and the most frequent longer phrase around it.

Two passes read the texts.  The first counts single followers of single words.
The second looks only where every neighbouring pair is frequent enough, which it
tells from a bitmap of fixed size; a pair let through by chance is counted and
then dropped, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import fixed, let_workers_import, read_table, stored

CHUNK_BYTES = 1 << 24  # text counted at once by a task
GROUP_BYTES = 1 << 20  # text cut into words at once
SHARES = 8  # a task counts the phrases of a chunk in so many shares, by first word, which keeps sorts and results small
PARTS = 16  # a stripe is dealt out in so many parts, so a very common prefix fills no single task
FILTER_BITS = 1 << 27  # 16 MB, whatever the size of the corpus
BLOCK_BITS = 1 << 15  # what one group of bitmap_construct_agg covers

STRIPES = "lang string, prefix string, part int, next array<string>, n array<long>"

# Lower-case letters, blanks for tabs, and one mark for everything that ends a piece.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts, gathered until they reach ``size`` bytes."""
    langs, texts, held = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            langs.append(lang)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= size:
                yield langs, texts
                langs, texts, held = [], [], 0
    if texts:
        yield langs, texts


def _words(texts: list[bytes]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many words each text has, and all of them in a row; the end of a piece is a word of its own."""
    folded = np.frombuffer(b"\n".join([*texts, b""]).translate(_FOLD), np.uint8)
    end, solid = folded == 10, folded != 32
    starts = solid.copy()
    starts[1:] &= end[1:] | end[:-1] | ~solid[:-1]
    per_text = np.add.reduceat(starts, np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]), dtype=np.int64)
    letters = folded[solid]
    offsets = np.append(np.flatnonzero(starts[solid]), len(letters))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    return per_text, pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).dictionary_encode()


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, list[str]]]:
    """The words of about ``size`` bytes of text at a time, numbered.

    Texts become words a few at a time, so that a task holds little more than numbers.
    """
    held, langs, lengths, found = 0, [], [], []
    for names, texts in _groups(batches, min(size, GROUP_BYTES)):
        per_text, words = _words(texts)
        langs += names
        lengths.append(per_text)
        found.append(words)
        held += sum(map(len, texts))
        if held >= size:
            yield _numbered(langs, np.concatenate(lengths), found)
            held, langs, lengths, found = 0, [], [], []
    if found:
        yield _numbered(langs, np.concatenate(lengths), found)


def _numbered(langs: list[str], lengths: np.ndarray, found: list[pa.DictionaryArray]) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, list[str]]:
    """The words of all texts as numbers: language and word number by position, the words, their hashes, the languages.

    The end of a piece is the empty word.  Numbers ascend with the part of a
    stripe that a word belongs to.
    """
    together = pa.chunked_array(found).unify_dictionaries()
    known = together.chunk(0).dictionary
    words = pc.if_else(pc.equal(known, b"\n"), b"", known)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed=42) for w in words.to_numpy(zero_copy_only=False)), np.uint64, len(words))
    order = np.argsort(hashes % PARTS, kind="stable")
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order))
    names = sorted(set(langs))
    codes = np.repeat(np.searchsorted(names, langs).astype(np.int32), lengths)
    word = np.concatenate([number[part.indices.to_numpy()] for part in together.chunks])
    return codes, word, words.take(pa.array(order)).cast(pa.large_string()), hashes[order], names


def _place(lang, first, second):
    """The bit of a pair in the filter, from the hashes of its language and words (numpy arrays or Spark columns)."""
    if isinstance(first, np.ndarray):
        return ((lang ^ (first >> np.uint64(11)) ^ (second >> np.uint64(23))) % np.uint64(FILTER_BITS)).astype(np.int64)
    mixed = lang.bitwiseXOR(F.shiftrightunsigned(first, 11)).bitwiseXOR(F.shiftrightunsigned(second, 23))
    return mixed.bitwiseAND(F.lit(FILTER_BITS - 1).cast("long"))


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct codes, the place of one occurrence of each, and how often each occurs."""
    order = np.argsort(codes)
    ordered = codes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[first], order[first], np.diff(first, append=len(codes))


def _stripes(starts: np.ndarray, size: int, lang: np.ndarray, word: np.ndarray, words: pa.Array, part: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Stripes of the phrases of ``size`` words that start where ``starts`` is true."""
    share = word[: len(starts)] % SHARES
    for i in range(SHARES):
        at = np.flatnonzero(starts & (share == i))
        if len(at):
            yield _stripes_at(at, size, lang, word, words, part, names)


def _stripes_at(at: np.ndarray, size: int, lang: np.ndarray, word: np.ndarray, words: pa.Array, part: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """Stripes of the phrases of ``size`` words that start at the positions ``at``."""
    code = lang[at].astype(np.int64)
    for i in range(size - 1):
        code = code * len(words) + word[at + i]
        if i:  # number the prefixes anew, so that the next product stays small
            code = np.unique(code, return_inverse=True)[1]
    code, index, n = _distinct(code * len(words) + word[at + size - 1])
    prefix, first = code // len(words), at[index]
    last = word[first + size - 1]
    new = np.ones(len(first), bool)
    new[1:] = (prefix[1:] != prefix[:-1]) | (part[last[1:]] != part[last[:-1]])
    heads = np.flatnonzero(new)
    offsets = pa.array(np.append(heads, len(first)), pa.int32())
    prefixes = [words.take(pa.array(word[first[heads] + i])) for i in range(size - 1)]
    columns = [
        pa.array(names, pa.string()).take(pa.array(lang[first[heads]])),
        pc.binary_join_element_wise(*prefixes, pa.scalar(" ", pa.large_string())).cast(pa.string()),
        pa.array(part[last[heads]], pa.int32()),
        pa.ListArray.from_arrays(offsets, words.take(pa.array(last)).cast(pa.string())),
        pa.ListArray.from_arrays(offsets, pa.array(n, pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "prefix", "part", "next", "n"])


def _counted(batches: Iterator[pa.RecordBatch], frequent_pairs: np.ndarray | None, chunk: int) -> Iterator[pa.RecordBatch]:
    """Stripes of the word pairs in the texts or, given the bitmap of frequent pairs, of the longer phrases made of these."""
    for lang, word, words, hashes, names in _chunks(batches, chunk):
        part = (hashes % PARTS).astype(np.int32)
        inside = word != pc.index(words, "").as_py()
        if frequent_pairs is None:
            yield from _stripes(inside, 2, lang, word, words, part, names)
            continue
        of_lang = np.array([xxhash.xxh64_intdigest(name, seed=42) for name in names], np.uint64)
        pair = np.zeros(len(word) + 2, bool)
        neighbours = np.flatnonzero(inside[:-1] & inside[1:])
        for at in np.array_split(neighbours, SHARES):
            bit = _place(of_lang[lang[at]], hashes[word[at]], hashes[word[at + 1]])
            pair[at] = frequent_pairs[bit >> 3] >> (bit & 7) & 1
        triple = pair[:-1] & pair[1:]
        yield from _stripes(triple[: len(word)], 3, lang, word, words, part, names)
        yield from _stripes((triple[:-1] & triple[1:])[: len(word)], 4, lang, word, words, part, names)


def _merged(texts: DataFrame, frequent_pairs: Broadcast | None = None, chunk: int = CHUNK_BYTES) -> DataFrame:
    """Counts by language, prefix and next word: of word pairs, or of longer phrases made of frequent pairs only.

    ``frequent_pairs`` is the broadcast bitmap of the pairs that longer phrases may hold.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(batches, frequent_pairs and frequent_pairs.value, chunk)

    let_workers_import(texts.sparkSession)
    stripes = texts.mapInArrow(counted, STRIPES).repartition("lang", "prefix", "part")
    elements = stripes.select("lang", "prefix", "part", F.inline(F.arrays_zip("next", "n")))
    return elements.groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("n"))


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bitmap with the bit of each pair (lang, prefix, next) set, built in blocks by Spark."""
    bit = pairs.select(_place(F.xxhash64("lang"), F.xxhash64("prefix"), F.xxhash64("next")).alias("bit"))
    block = F.shiftright("bit", 15).cast("int").alias("block")
    bits = F.col("bit").bitwiseAND(F.lit(BLOCK_BITS - 1).cast("long"))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bit.groupBy(block).agg(F.bitmap_construct_agg(bits).alias("bits")).toLocalIterator():
        start = row.block * BLOCK_BITS // 8
        bitmap[start : start + BLOCK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def find_collocations(docs: DataFrame, least: int = 30, top: int = 2000, chunk: int = CHUNK_BYTES) -> DataFrame:
    """The ``top`` phrases of each ``lang`` in the texts of ``docs``: lang, rank, phrase, a, l, r, n, score.

    Letters A-Z are lower-cased; punctuation and line ends split a text into
    pieces, blanks and tabs split those into words.  A candidate is a phrase of
    two to four words that occurs ``a`` >= ``least`` times within pieces.  Cut in
    two, it scores two million times ``a`` over the summed occurrences ``l`` and ``r`` of both parts;
    the cut with the lowest score counts (the first of equals).  Candidates that
    occur inside a longer one at least 80 % of the time are left out.  ``n`` is
    the number of words of the language.

    A null text is empty, a null lang is ``und``; repeated rows each count, other
    columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    # Followers below the threshold are summed up under a null, which keeps the total of the stripe.
    follower = F.when((F.col("n") >= least) & (F.col("next") != ""), F.col("next")).alias("next")
    followers = _merged(texts, chunk=chunk).groupBy("lang", "prefix", "part", follower).agg(F.sum("n").alias("n"))
    followers = stored(followers, "collocations")
    pairs = followers.where("next IS NOT NULL")
    bitmap = spark.sparkContext.broadcast(_pair_filter(pairs))
    longer = _merged(texts, bitmap, chunk).where(F.col("n") >= least)

    totals = followers.groupBy("lang", F.col("prefix").alias("phrase")).agg(F.sum("n").alias("a"))
    extended = pairs.unionByName(longer).select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("n").alias("a"))
    phrases = fixed(totals.where(F.col("a") >= least).unionByName(extended).withColumn("words", F.split("phrase", " ")))

    candidates = phrases.where(F.size("words") > 1)
    best = _weakest_cut(_outside_longer(candidates), phrases)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = followers.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _outside_longer(candidates: DataFrame) -> DataFrame:
    """Candidates less those that mostly occur inside a longer one.

    One more word on either side is enough to look at: what lies between a phrase
    and a still longer one is at least as frequent as the latter.
    """
    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    around = candidates.where(size > 2).select("lang", inner.alias("inner"), "a")
    widest = around.groupBy("lang", F.concat_ws(" ", "inner").alias("phrase")).agg(F.max("a").alias("longer"))
    return candidates.join(widest, ["lang", "phrase"], "left").where("longer IS NULL OR 5 * longer < 4 * a").select(candidates.columns)


def _weakest_cut(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each candidate with the counts ``l`` and ``r`` of its parts and the ``score`` at the cut that scores lowest."""
    size = F.size("words")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        F.concat_ws(" ", F.slice("words", F.col("k") + 1, size - F.col("k"))).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20)) DIV (CAST(l AS DECIMAL(20)) + r) AS BIGINT)").alias("score")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return find_collocations(read_table(spark, folder, "documents"))

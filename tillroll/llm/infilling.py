"""Fill-in-the-middle examples: a text's middle moves to its end, so that a model learns to fill gaps.

A document becomes a piece table: descriptors (buffer, start, end) over its text
and over the sentinels, neither of which is ever copied or changed.  Cutting
splits a descriptor, arranging permutes descriptors, and the inverse permutation
restores the text.  Output and digests are streamed from the descriptors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import map_batches, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# The pieces of an arranged text in order; each comes after its own sentinel.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

STREAMED = 1 << 20  # characters encoded at once for a digest


@dataclass(frozen=True)
class PieceTable:
    """A text as a sequence of stretches (buffer, start, end) of immutable buffers."""

    pieces: tuple[tuple[str, int, int], ...]

    @classmethod
    def of(cls, *buffers: str) -> PieceTable:
        return cls(tuple((b, 0, len(b)) for b in buffers))

    def cut(self, places: Sequence[int]) -> PieceTable:
        """The same text with a piece boundary at each of the ascending ``places``, even if that leaves empty pieces."""
        pieces, rest, before = [], list(self.pieces), 0
        for place in places:
            while before + rest[0][2] - rest[0][1] < place:
                before += rest[0][2] - rest[0][1]
                pieces.append(rest.pop(0))
            buffer, start, end = rest[0]
            middle = start + place - before
            pieces.append((buffer, start, middle))
            rest[0], before = (buffer, middle, end), place
        return PieceTable((*pieces, *rest))

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """The pieces with the numbers ``order``, in that order."""
        return PieceTable(tuple(self.pieces[i] for i in order))

    def followed_by(self, other: PieceTable) -> PieceTable:
        return PieceTable(self.pieces + other.pieces)

    def text(self) -> str:
        return "".join(buffer[start:end] for buffer, start, end in self.pieces)

    def streamed(self) -> Iterator[bytes]:
        """The text in UTF-8, a bounded stretch at a time."""
        for buffer, start, end in self.pieces:
            for at in range(start, end, STREAMED):
                yield buffer[at : min(at + STREAMED, end)].encode()

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for stretch in self.streamed():
            digest.update(stretch)
        return digest.hexdigest()


def arrange(text: str, first: int, second: int, form: str) -> PieceTable:
    """``text`` cut after ``first`` and ``second`` characters and put in the order of ``form``."""
    parts = PieceTable.of(text).cut([first, second]).followed_by(PieceTable.of(PREFIX, MIDDLE, SUFFIX))
    number = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
    return parts.arranged([i for mark in FORMS[form] for i in (3 + number[mark], number[mark])])


def restore(output: str, form: str) -> PieceTable:
    """The text that ``arrange`` was given, found from its output and form alone."""
    if form not in FORMS:
        return PieceTable.of(output)
    places = []
    for mark in FORMS[form]:
        at = output.index(mark, places[-1] if places else 0)
        places += [at, at + len(mark)]
    number = {mark: 2 + 2 * i for i, mark in enumerate(FORMS[form])}
    return PieceTable.of(output).cut(places).arranged([number[PREFIX], number[MIDDLE], number[SUFFIX]])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One training text per row of ``docs``: doc_id, n, form, prefix_chars, middle_chars, output, output_sha256.

    ``n`` counts the characters of the text.  Both cuts, and whether the suffix
    comes first (``spm``) or second (``psm``), follow from a digest of ``seed``
    and doc_id, so a task that runs again gives the same output.  ``plain_percent`` of the
    documents stay as they are (``plain``), and so do empty texts and texts
    that hold a sentinel; these have null lengths.

    A null text is empty and a null doc_id counts as an empty one; repeated rows
    each give the same row again; other columns are ignored.
    """

    def example(text: str, doc_id: str) -> tuple:
        digest, n = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest(), len(text)
        draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            table, form, sizes = PieceTable.of(text), "plain", (None, None)
        else:
            first, second = sorted(draw % (n + 1) for draw in draws[:2])
            form = "spm" if draws[3] % 100 < suffix_first_percent else "psm"
            table, sizes = arrange(text, first, second, form), (first, second - first)
        return n, form, *sizes, table.text(), table.sha256()

    def examples(batch):
        found = [example(text, doc_id) for text, doc_id in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        names = ("n", "form", "prefix_chars", "middle_chars", "output", "output_sha256")
        return {"doc_id": batch.column(0)} | {name: [row[i] for row in found] for i, name in enumerate(names)}

    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(doc_id, F.coalesce("text", F.lit("")), F.coalesce(doc_id.cast("string"), F.lit("")))
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return map_batches(texts, examples, schema)


def restore_texts(examples: DataFrame) -> DataFrame:
    """``examples`` with the original text and its digest (``text``, ``text_sha256``), rebuilt from ``output`` and ``form``.

    Columns of ``examples`` that have these names already are replaced.
    """
    kept = examples.drop("text", "text_sha256")
    names = kept.columns

    def restored(batch):
        outputs, forms = (batch.column(names.index(name)).to_pylist() for name in ("output", "form"))
        tables = [restore(output, form) for output, form in zip(outputs, forms, strict=True)]
        columns = dict(zip(names, batch.columns, strict=True))
        return columns | {"text": [t.text() for t in tables], "text_sha256": [t.sha256() for t in tables]}

    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return map_batches(kept, restored, f"{schema}, text string, text_sha256 string")


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    restored = restore_texts(fill_in_middle(read_table(spark, folder, "documents")))
    return restored.withColumnRenamed("text_sha256", "restored_sha256").drop("output", "text")

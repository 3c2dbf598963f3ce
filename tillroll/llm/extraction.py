"""The main text of web pages, by the container that the pages of a host agree on.

Spark counts how many pages of a host repeat each block.  Each page scores its
containers by the text that is its own and votes for the best; votes are counted
per host and generalised path (tags with their classes, digits removed).  Then every page is
read again and gives the text under the path with most votes among those that hold most of its own text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.html_blocks import Block, text_blocks
from tillroll.llm.tables import fixed, map_batches, read_table
from tillroll.llm.urls import split_url

BROADCAST_BYTES = 32 << 20

# A block is repeated if so many different pages of its host have it, and this share of them.  A host
# then has at most three times as many repeated blocks as its pages have on average.
REPEATED_PAGES = 3
REPEATED_SHARE = 0.3
RANKED_PATHS = 50


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def _own(blocks: list[Block], repeated: Collection[int]) -> list[Block]:
    """The blocks that other pages of the host do not repeat; all of them if each is repeated."""
    return [b for b in blocks if _number(b.text) not in repeated] or blocks


def _with_containers(path: str) -> Iterator[str]:
    while path:
        yield path
        path = path.rpartition(">")[0]


def container_scores(own: list[Block]) -> dict[str, int]:
    """Every container's score: the unlinked characters of the page's own blocks in it."""
    scores: dict[str, int] = defaultdict(int)
    for block in own:
        for path in _with_containers(block.path):
            scores[path] += len(block.text) - block.linked
    return scores


def best_container(scores: dict[str, int]) -> str:
    """The path with the highest score, so the deepest container of all own text; empty without containers."""
    return max(scores, key=lambda path: (scores[path], path), default="")


def text_under(blocks: list[Block], ranked: list[str], repeated: Collection[int]) -> str:
    """The text under the first of ``ranked`` that holds most of the page's own text, else under its own best container.

    Containers in it that hold nothing but repeated blocks are left out.
    """
    own = _own(blocks, repeated)
    scores = container_scores(own)
    total = sum(len(b.text) - b.linked for b in own)
    chosen = next((path for path in ranked if 2 * scores.get(path, 0) > total), None) or best_container(scores)
    telling = {path for block in own for path in _with_containers(block.path)}
    inside = (b for b in blocks if not chosen or b.path == chosen or b.path.startswith(f"{chosen}>"))
    return "\n".join(b.text for b in inside if b.path in telling or not b.path)


def _joined(pages: DataFrame, hosts: DataFrame, column: str) -> DataFrame:
    """``pages`` with the list ``column`` of their host; ``hosts`` is stored and goes to every executor if it is small."""
    size = hosts.agg(F.sum(F.length(F.col(column).cast("string")) + 100)).first()[0] or 0
    return pages.join(F.broadcast(hosts) if size <= BROADCAST_BYTES else hosts, "host", "left")


def repeated_blocks(pages: DataFrame) -> DataFrame:
    """host and ``repeated``: the numbers of the blocks that many of its pages share.  Copies of a page count once."""

    def numbered(batch):
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = {_number(b.text) for b in text_blocks(html)}
            page = _number(" ".join(map(str, sorted(found))))
            rows += [(host, page, number) for number in (None, *found)]  # null stands for the page itself
        return dict(zip(("host", "page", "block"), zip(*rows, strict=True), strict=True)) if rows else {"host": [], "page": [], "block": []}

    found = map_batches(pages.select("host", "html"), numbered, "host string, page long, block long").distinct()
    counts = fixed(found.groupBy("host", "block").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= REPEATED_PAGES))
    sizes = counts.where("block IS NULL").select("host", F.col("pages").alias("all_pages"))
    often = counts.where("block IS NOT NULL").join(sizes, "host").where(F.col("pages") >= REPEATED_SHARE * F.col("all_pages"))
    return often.groupBy("host").agg(F.collect_list("block").alias("repeated"))


def host_paths(pages: DataFrame) -> DataFrame:
    """host and ``ranked``: the container paths that most of its pages vote for, most votes first.

    ``pages`` has host, html and ``repeated``.  A page whose layout is not among them uses its own best container.
    """

    def vote(batch):
        pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
        return {"host": batch.column(0), "path": [best_container(container_scores(_own(text_blocks(h), set(r or ())))) for h, r in pairs]}

    votes = map_batches(pages.select("host", "html", "repeated"), vote, "host string, path string").where("path <> ''").groupBy("host", "path").count()
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), F.desc("path")))
    kept = votes.withColumn("place", place).where(F.col("place") <= RANKED_PATHS)
    return kept.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("place", "path")))["path"].alias("ranked"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id, url, html).

    A null html counts as empty and gives an empty text.  Pages without a host
    vote together.  Repeated rows each give a row, but count once when blocks are compared.
    """
    located = pages.select("page_id", "url", "html", F.coalesce(split_url("url")[0], F.lit("")).alias("host"))
    located = _joined(located, fixed(repeated_blocks(located)), "repeated")
    located = _joined(located, fixed(host_paths(located)), "ranked")

    def extract(batch):
        page_id, url, html, ranked, repeated = batch.columns
        rows = zip(html.to_pylist(), ranked.to_pylist(), repeated.to_pylist(), strict=True)
        texts = [text_under(text_blocks(page), paths or [], set(often or ())) for page, paths, often in rows]
        return {"page_id": page_id, "url": url, "text": texts, "n_chars": list(map(len, texts))}

    columns = located.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "ranked", "repeated")
    return map_batches(columns, extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))

"""Text blocks of an HTML page with the path of containers each stands in."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that hold no running text of the article.  A form is judged like a marked part: some pages are one form.
LEFT_OUT = {
    "aside", "button", "dialog", "footer", "head", "header", "iframe", "menu", "nav", "noscript", "object",
    "select", "svg", "template", "textarea",
}

# A class, id or role that is one of these words, or starts or ends with one (``left-sidebar``), marks such a part, too.
LEFT_OUT_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}

# With one of these, a name speaks of what is absent or elsewhere (``no-sidebar``, ``has-banner``, ``ad-free``).
NOT_THE_PART = {"no", "not", "non", "has", "have", "with", "without", "free"}

PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "figcaption", "caption", "tr", "td", "th"}
CONTAINERS = {"html", "body", "article", "main", "section", "div", "center", "table", "tbody", "thead", "tfoot", "ul", "ol", "dl", "figure", "fieldset", "details", "address"}
# A start tag ends an open element of these names, up to the nearest container.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}

DEEPEST = 60  # containers below this depth count as the one they are in, and so do marked elements

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Block(NamedTuple):
    """One block's text, its containers as ``html>body>div.story``, and how many of its characters are linked."""

    path: str
    text: str
    linked: int


def _marks_part(name: str) -> bool:
    words = re.findall("[a-z]+", name)
    return bool(words) and not LEFT_OUT_WORDS.isdisjoint((words[0], words[-1])) and NOT_THE_PART.isdisjoint(words)


def _labels(attributes: str) -> tuple[str, bool]:
    """The generalised class (without digits), and whether a name marks the element as a part to leave out."""
    named = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMED.finditer(attributes)} if "=" in attributes else {}
    classes = sorted({re.sub(r"[0-9]+", "", c) for c in named.get("class", "").split()})
    return "".join(f".{c}" for c in classes), any(map(_marks_part, " ".join(named.values()).split()))


class _Found(NamedTuple):
    """A block, the numbers of the elements around it whose names mark a part to leave out, and whether it is an article's text."""

    block: Block
    marked: tuple[int, ...]
    article: bool


def _without_marked(found: list[_Found], holds_article: list[bool]) -> list[Block]:
    """The blocks outside marked elements.

    A marked element counts as any other if it holds most of the page's unlinked
    text, unless the article stands outside it, as above long comments.
    """
    sizes = [0] * len(holds_article)
    total = 0
    for block, marked, _ in found:
        total += len(block.text) - block.linked
        for i in marked:
            sizes[i] += len(block.text) - block.linked
    large = {i for i, size in enumerate(sizes) if 2 * size > total}
    articles = [set(marked) for _, marked, article in found if article and large.issuperset(marked)] if large else []
    kept = {i for i in large if holds_article[i] or all(i in marked for marked in articles)}
    return [block for block, marked, _ in found if kept.issuperset(marked)]


def text_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, without the parts that are left out.

    Character references are decoded and white space in a block becomes one space.
    """
    found: list[_Found] = []
    holds_article: list[bool] = []  # for each marked element
    open_elements: list[tuple[str, str, bool, tuple[int, ...], bool]] = []  # name, path, left out, marked elements, in an article
    still_open: Counter[str] = Counter()  # how many open elements have each name
    words: list[str] = []
    linked = at = in_link = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        if text:
            name, path, _, marked, article = open_elements[-1] if open_elements else ("", "", False, (), False)
            found.append(_Found(Block(path, text, min(linked, len(text))), marked, article or name == "p"))
        words.clear()
        linked = 0

    html = html or ""
    for tag in _TAG.finditer(html):
        if tag.start() > at and not (open_elements and open_elements[-1][2]):
            words.append(html[at : tag.start()])
            linked += (tag.start() - at) * bool(in_link)
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["end"]
        elif name == "br":
            words.append(" ")
        elif name == "form" or name in LEFT_OUT or name in PARAGRAPHS or name in CONTAINERS:
            close_block()
            if tag["end"]:
                ended = "" if still_open[name] else name
                while ended != name:
                    ended = open_elements.pop()[0]
                    still_open[ended] -= 1
                continue
            ends = ENDS.get(name, set()) | {"p"}
            while open_elements and open_elements[-1][0] in ends:
                still_open[open_elements.pop()[0]] -= 1
            label, is_marked = _labels(tag["attributes"])
            above = open_elements[-1] if open_elements else ("", "", False, (), False)
            if name in ("html", "body"):
                label, is_marked = "", False  # often names the single page
            is_marked = (is_marked or name == "form") and len(above[3]) < DEEPEST
            nested = name in PARAGRAPHS or above[1].count(">") >= DEEPEST
            path = above[1] if nested else f"{above[1]}>{name}{label}".lstrip(">")
            left_out, marked = above[2] or name in LEFT_OUT, above[3]
            if name == "main" or (name in ("article", "h1") and not is_marked and not left_out):
                for i in marked:
                    holds_article[i] = True
            if is_marked and not left_out:
                marked = (*marked, len(holds_article))
                holds_article.append(name == "main")
            still_open[name] += 1
            open_elements.append((name, path, left_out, marked, above[4] or name in ("article", "main")))
    if not (open_elements and open_elements[-1][2]):
        words.append(html[at:])
    close_block()
    return _without_marked(found, holds_article) if holds_article else [f.block for f in found]

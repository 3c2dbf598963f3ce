"""Personal data in texts: e-mail addresses, IP addresses, payment card and phone numbers.

Fixed patterns find what is written in the usual way.  A character tagger (a
bidirectional LSTM with a conditional random field) adds what they miss, such as
``jane (at) example (dot) org`` or ``(743) 555-0199``.  What it marks must
still pass the checks of its kind, such as the check digit of a card.
"""

from __future__ import annotations

import pickle
import random
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sequence_tagger import Tagger, fit_tagger
from tillroll.llm.tables import map_batches, read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW = 96  # characters that the tagger sees at once; neighbouring windows share half of them
MARGIN = 36  # characters around a sign of personal data that are looked at

# Every kind holds one of these: a digit, an at sign, or "at" and "dot" spelled out.
_SIGN = re.compile(r"[0-9@＠]+|[\[({<] ?(?:at|dot|\.) ?[\])}>]| dot ", re.IGNORECASE)

TRAINING_PASSAGES = 3000
PASSAGE = 300  # characters


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(parts: list[str]) -> bool:
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def _is_card(digits: str) -> bool:
    """13 to 19 digits with a right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start, domain = done + len(before.rstrip(_LOCAL)), _DOMAIN.match(text, at + 1)
        done = at + 1
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def usual_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(_digits(m[0]))]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _passes(kind: str, text: str) -> bool:
    """Whether a text that the tagger marked can be what it is marked as."""
    if kind == "email":
        return bool(re.search(r"\w.*(?:@|＠|\bat\b).*\w.*(?:\.|,|\bdot\b).*\w", text, re.IGNORECASE | re.DOTALL))
    if kind == "ip":
        return _is_ip(re.findall("[0-9]+", text))
    return _is_card(_digits(text)) if kind == "card" else 9 <= len(_digits(text)) <= 15


def _characters(text: str) -> np.ndarray:
    """Numbers below 128: ASCII in lower case with all digits alike, blanks alike, 127 for anything else."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return _NUMBERS[np.minimum(codes, 256)]


_NUMBERS = np.array([48 if 48 <= c <= 57 else c + 32 if 65 <= c <= 90 else c if c < 127 else 32 if c == 160 else 127 for c in range(257)])

# Tag 0 is outside; each kind has one tag for its first character and one for the rest.
_ALLOWED = np.array([[b % 2 == 1 or b == 0 or a in (b, b - 1) for b in range(2 * len(KINDS) + 1)] for a in range(2 * len(KINDS) + 1)])


def _windows(text: str) -> list[tuple[int, int, int]]:
    """Windows (stretch, start, end) over all stretches of ``text`` that can hold personal data."""
    stretches: list[list[int]] = []
    for sign in _SIGN.finditer(text):
        start, end = max(0, sign.start() - MARGIN), min(len(text), sign.end() + MARGIN)
        if stretches and start <= stretches[-1][1]:
            stretches[-1][1] = end
        else:
            stretches.append([start, end])
    half = WINDOW // 2
    return [(first, s, min(s + WINDOW, end)) for first, end in stretches for s in range(first, max(first + 1, end - half), half)]


def tagged_spans(tagger: Tagger, texts: list[str], rows: int = 256) -> list[list[Span]]:
    """What the tagger marks in each text, in order.

    Where two windows overlap, each character takes the tag from the window in
    which it lies further from the edge; spans are then read across windows.
    """
    places = [(i, *window) for i, text in enumerate(texts) for window in _windows(text)]
    tags: list[np.ndarray] = [np.zeros(0)] * len(places)
    by_length = sorted(range(len(places)), key=lambda p: places[p][3] - places[p][2])
    for at in range(0, len(places), rows):
        some = by_length[at : at + rows]
        lengths = np.array([places[p][3] - places[p][2] for p in some])
        characters = np.zeros((len(some), lengths.max()), np.int64)
        for row, p in enumerate(some):
            i, _, start, end = places[p]
            characters[row, : end - start] = _characters(texts[i][start:end])
        for p, found, length in zip(some, tagger.tag(characters, lengths), lengths, strict=True):
            tags[p] = found[:length]
    spans: list[list[Span]] = [[] for _ in texts]
    for p, (i, first, start, end) in enumerate(places):
        last = p + 1 == len(places) or places[p + 1][:2] != (i, first)
        begin, stop = (start if start == first else start + WINDOW // 4), (end if last else start + 3 * WINDOW // 4)
        for at in np.flatnonzero(tags[p][begin - start : stop - start]) + begin:
            tag = tags[p][at - start]
            kind, goes_on = KINDS[(tag - 1) // 2], tag % 2 == 0
            if goes_on and spans[i] and spans[i][-1][0] == kind and spans[i][-1][2] == at:
                spans[i][-1] = (kind, spans[i][-1][1], int(at) + 1)
            else:
                spans[i].append((kind, int(at), int(at) + 1))
    return spans


def personal_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    """All spans (kind, start, end, usual) of each text by kind and start; ``usual`` ones come from the patterns.

    Spans of the tagger that touch a usual one are left out.
    """
    out = []
    for text, marked in zip(texts, tagged_spans(tagger, texts), strict=True):
        usual = usual_spans(text)
        free = [m for m in marked if _passes(m[0], text[m[1] : m[2]]) and not any(s < m[2] and m[1] < e for _, s, e in usual)]
        spans = [(*s, True) for s in usual] + [(*s, False) for s in free]
        out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def _number(rng: random.Random, *sizes: int) -> list[str]:
    return ["".join(rng.choices("0123456789", k=size)) for size in sizes]


def _made_up(rng: random.Random, words: list[str]) -> tuple[str, str, str]:
    """A made-up item for training: what may stand before it, its kind (empty for harmless numbers) and its text."""
    name, other, host = (rng.choice(words) for _ in range(3))
    end = rng.choice(["com", "org", "net", "de", "fr", "es", "example.com", "co.uk"])
    kind = rng.choice([*KINDS, "", "", ""])
    if kind == "email":
        local = name + rng.choice(["", f".{other}", f"_{other}", "".join(_number(rng, 2)), f".{rng.randrange(100)}"])
        at = rng.choice(["@", " @ ", "[at]", " [at] ", "(at)", " (at) ", " at ", "{at}", "[@]", "＠"])
        dot = rng.choice([" dot ", "(dot)", " (dot) ", "[dot]", " [dot] ", "[.]"]) if at == " at " or rng.random() < 0.4 else "."
        return rng.choice(["", "", "mail: ", "e-mail ", "contact "]), kind, f"{local}{at}{host}{dot}{end.replace('.', dot)}"
    if kind == "ip":
        dot = rng.choice([".", "[.]", "(.)", " . ", " dot ", "[dot]"])
        return rng.choice(["", "", "IP ", "host ", "server: "]), kind, dot.join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        digits = rng.choice("3456") + "".join(_number(rng, 14))
        digits += next(d for d in "0123456789" if _is_card(digits + d))
        gap = rng.choice(["", " ", "-", ".", "/", "_", "  ", " - ", " ", "\n"])
        return rng.choice(["", "", "card ", "Visa: ", "Karte "]), kind, gap.join(digits[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        a, b, c = _number(rng, 3, 3, 4)
        area, rest = _number(rng, rng.choice([2, 3, 4]), rng.choice([6, 7, 8]))
        land = rng.choice(["1", "33", "34", "44", "49"])
        shapes = [
            f"({a}) {b}-{c}", f"({a}) {b} {c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1-{a}-{b}-{c}", f"({a}){b}-{c}",
            f"00{land} {area} {rest}", f"00{land}-{area}-{rest}", f"0{area}/{rest}", f"(0{area}) {rest}", f"+{land} {area} {rest}", f"+{land} ({a}) {b}-{c}",
        ]
        if rng.random() < 0.3:  # without separators only a word before it tells a phone number
            return rng.choice(["tel ", "Tel. ", "phone ", "phone: ", "call ", "Telefon ", "tél. ", "móvil "]), kind, rng.choice([a + b + c, f"{a} {b} {c}"])
        return rng.choice(["", "", "", "tel. ", "call "]), kind, rng.choice(shapes)
    year, month, day, hour = rng.randrange(1900, 2100), rng.randrange(1, 13), rng.randrange(1, 29), rng.randrange(24)
    a, b, c, d = _number(rng, 1, 2, 3, rng.randrange(4, 17))
    harmless = [
        f"{year}-{month:02}-{day:02}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{hour}:{b}", f"{year}-{month:02}-{day:02}T{hour:02}:30:00", f"{year}-{year + 3}",
        f"version {a}.{month}", f"v{a}.{month}.{day}", f"{a},{c}.{b}", f"{c} {c} {c}", f"{c}.{c},{b}", d, f"{name}{b}", f"{b} %", f"{a} + {b} = {c}", f"{b}-{d}",
        f"978-{a}-{b}-{''.join(_number(rng, 6))}-{a}", f"{name} at {host}", f"@{name}", f"{name} dot {host}", f"{rng.getrandbits(160):040x}", f"{rng.getrandbits(128):032x}",
    ]
    return rng.choice(["", "", "no. ", "order ", "page ", "token = "]), "", rng.choice(harmless)


def training_texts(passages: list[str], seed: int = 1) -> Iterator[tuple[str, list[Span]]]:
    """Passages with made-up items put between their words, and the spans of all personal data in them."""
    rng = random.Random(seed)
    words = sorted({w.lower() for p in passages for w in re.findall(r"[A-Za-z]{2,12}", p)}) or ["jane", "john", "mail"]
    for passage in passages:
        pieces, text, spans = re.split("(?<= )", passage), "", []
        places = set(rng.sample(range(len(pieces)), min(len(pieces), rng.randrange(1, 4))))
        for i, piece in enumerate(pieces):
            if i in places:
                cue, kind, item = _made_up(rng, words)
                text += cue
                if kind:
                    spans.append((kind, len(text), len(text) + len(item)))
                text += item + rng.choice([" ", " ", " ", ", ", ". ", "\n", "!! ", ") "])
            text += piece
        usual = [s for s in usual_spans(text) if not any(s[1] < e and b < s[2] for _, b, e in spans)]
        yield text, sorted(spans + usual, key=lambda s: s[1])


def fit_personal_data(texts: list[tuple[str, list[Span]]]) -> Tagger:
    """Fit the tagger to texts with labelled spans; spans of one text must not overlap."""
    windows = []
    for text, spans in texts:
        tags = np.zeros(len(text), np.int64)
        for kind, start, end in spans:
            tags[start:end] = 2 * KINDS.index(kind) + 2
            tags[start] -= 1
        windows += [(_characters(text[start:end]), tags[start:end]) for _, start, end in _windows(text)]
    lengths = np.array([len(c) for c, _ in windows], np.int64)
    characters, tags = np.zeros((2, len(windows), WINDOW), np.int64)
    for row, (found, right) in enumerate(windows):
        characters[row, : len(found)], tags[row, : len(found)] = found, right
    return fit_tagger(characters, lengths, tags, alphabet=128, allowed=_ALLOWED)


def learn_from(docs: DataFrame, passages: int = TRAINING_PASSAGES) -> Tagger:
    """A tagger trained on one passage each of at most ``passages`` documents, taken by a hash of their id.

    The patterns label what they know in them, and made-up personal data in many ways of writing is put in.
    The fit runs in one task: there numpy keeps to one thread, which is fastest for its small products.
    """
    start = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - PASSAGE, F.lit(1))) + 1).cast("int")
    passage = F.substr("text", start, F.lit(PASSAGE)).alias("passage")
    # Of many documents about two passages for each one wanted are sorted, so that little reaches the driver.
    fewer = F.pmod("draw", F.lit(max(1, docs.count() // (2 * passages)))) == 0
    drawn = docs.where("length(text) > 0").select(F.xxhash64("doc_id").alias("draw"), passage).where(fewer)
    chosen = drawn.orderBy("draw", "passage").limit(passages)
    found = [row.passage for row in chosen.collect()] or [""]
    repeated = (found * (passages // len(found) + 1))[:passages]

    def fitted(_):
        return {"tagger": [pickle.dumps(fit_personal_data(list(training_texts(repeated))))]}

    return pickle.loads(map_batches(docs.sparkSession.range(1, numPartitions=1), fitted, "tagger binary").first().tagger)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The personal data in every ``text``: doc_id and ``spans`` (kind, start, end, usual) by kind and start.

    Positions count characters, the end is exclusive.  ``usual`` says that a fixed pattern found the span; the others come from
    ``tagger``.  A null text has none; repeated rows each give a row; other columns are ignored.
    """

    def found(batch):
        spans = personal_spans(tagger, [text or "" for text in batch.column(1).to_pylist()])
        return {"doc_id": batch.column(0), "spans": [[dict(zip(("kind", "start", "end", "usual"), s, strict=True)) for s in row] for row in spans]}

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts, found, "doc_id long, spans array<struct<kind: string, start: long, end: long, usual: boolean>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document; counts and digest cover what the patterns find."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, learn_from(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    usual = F.filter("spans", lambda s: s.usual)
    kinds = F.transform(usual, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(usual), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

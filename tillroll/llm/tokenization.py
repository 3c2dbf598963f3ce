"""Token ids from a public tokenizer file, exact also for texts too long to encode in one go.

``.json`` files give the ids of the ``tokenizers`` library, ``.model`` files
those of ``sentencepiece``.  A byte-level BPE file in the plain layout (ranks in
id order, one special-token list) is run through ``tiktoken``, which gives the
same ids about five times faster.

Huge texts are encoded in overlapping chunks.  Two neighbouring chunks are
spliced at a byte position where both have a token boundary and where a boundary
is certain for any context: between a letter or digit and a following space.
When the overlap holds no such position it is doubled, up to the whole chunk.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

# The split pattern of byte-level BPE vocabularies of this kind.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CHUNK_BYTES = 1 << 15
OVERLAP_BYTES = 256

_CERTAIN_BOUNDARY = re.compile(rb"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")


@lru_cache(maxsize=4)
def load(path: str) -> "ByteLevelTokens | LibraryTokens | PieceTokens":
    """The encoder for a tokenizer file, built once per Python process."""
    if path.endswith(".model"):
        return PieceTokens(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return ByteLevelTokens(spec) if _is_plain_byte_level(spec) else LibraryTokens(path)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _is_plain_byte_level(spec: dict) -> bool:
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    return (
        model.get("type", "BPE") == "BPE"
        and not spec.get("normalizer")
        and (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) == ("ByteLevel", False, True)
        and not model.get("ignore_merges")
        and all(model["vocab"].get(m) == 256 + i for i, m in enumerate(merges))
        and all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec.get("added_tokens", []))
    )


class ByteLevelTokens:
    """Byte-level BPE with ranks in id order."""

    def __init__(self, spec: dict):
        import tiktoken

        symbols = _byte_symbols()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in added}
        self._encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._widths = np.zeros(max([*ranks.values(), *added.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in added.items())]:
            self._widths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)

    def encode_with_ends(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, and the byte position at which each token ends."""
        ids = self.encode(data.decode())
        return ids, np.cumsum(self._widths[ids])


class LibraryTokens:
    """Any other ``.json`` file, through the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_with_ends(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        text = data.decode()
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        widths = [0, *(1 + (c > "\x7f") + (c > "߿") + (c > "￿") for c in text)]
        return np.array(encoding.ids, np.uint32), np.cumsum(widths)[[end for _, end in encoding.offsets]]


class PieceTokens:
    """A ``sentencepiece`` model."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.uint32)

    encode_with_ends = None  # a piece can hold normalised text, so these texts are encoded whole


def encode(tokens, text: str | None, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> np.ndarray:
    """Token ids of the whole text, without begin, end or other added tokens; null counts as empty."""
    if not text:
        return np.zeros(0, np.uint32)
    if len(text) <= chunk or tokens.encode_with_ends is None:
        return tokens.encode(text)
    return np.concatenate(list(_spliced(tokens, text.encode(), chunk, overlap)))


def _spliced(tokens, data: bytes, chunk: int, overlap: int):
    """Ids of consecutive stretches of ``data``, each ending where two neighbouring chunks agree."""

    def encoded(start: int, end: int):
        ids, ends = tokens.encode_with_ends(data[start:end])
        return ids, ends + start

    begin, end = 0, _character_start(data, chunk)
    ids, ends = encoded(begin, end)
    while end < len(data):
        next_end, cut, width = _character_start(data, end + chunk), None, overlap
        while cut is None and width < end - begin:
            start = _character_start(data, end - width)
            next_ids, next_ends = encoded(start, next_end)
            cut = _agreed(data, start, end, ends, next_ends)
            width *= 2
        if cut is None:  # nowhere to splice: encode this chunk and the next as one
            ids, ends = encoded(begin, next_end)
            end, chunk = next_end, 2 * chunk
            continue
        yield ids[: np.searchsorted(ends, cut, side="right")]
        first = np.searchsorted(next_ends, cut, side="right")
        ids, ends, begin, end = next_ids[first:], next_ends[first:], cut, next_end
    yield ids


def _agreed(data: bytes, start: int, end: int, ends: np.ndarray, next_ends: np.ndarray) -> int | None:
    """The first certain boundary in ``data[start:end]`` at which a token ends in both chunks."""
    certain = np.array([m.start() for m in _CERTAIN_BOUNDARY.finditer(data, start, end)], np.int64)
    common = np.intersect1d(np.intersect1d(certain[certain > start], ends), next_ends)
    return int(common[0]) if len(common) else None


def _character_start(data: bytes, at: int) -> int:
    """``at``, moved back to where a UTF-8 character starts; the length of ``data`` at most."""
    if at >= len(data):
        return len(data)
    while at > 0 and data[at] & 0xC0 == 0x80:
        at -= 1
    return at

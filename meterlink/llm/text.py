"""Shared helpers: word shingles hashed with numpy, and token ids per document.

Words are runs of ASCII letters and digits or of non-ASCII characters, in lower
case.  A text of fewer words than the shingle width has one shingle, all of its
words; a text without words has none.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Texts are hashed in groups of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray, stream: int) -> np.ndarray:
    """A number in (0, 1) for each 64-bit integer, independent between streams."""
    step = np.uint64(stream * int(_BASE) % (1 << 64))
    return (mix(x + step) >> np.uint64(11)).astype(np.float64) / 2.0**53 + 2.0**-54


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def chunks(texts: list[str | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive groups of texts of about ``size`` characters."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "") + 1
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_shingles(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each shingle, and the position in ``texts`` of the text it is from.

    A word's hash is a difference of prefix sums of its bytes' polynomial, so
    no word becomes a Python object.
    """
    raw = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)))
    words = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    owner = np.searchsorted(text_ends, starts, side="right")
    count = np.bincount(owner, minlength=len(texts))
    first = np.concatenate(([0], np.cumsum(count)[:-1]))
    at = np.arange(len(words))
    left = (first + count)[owner] - at
    out = words.copy()
    for j in range(1, width):
        nxt = np.zeros_like(words)
        nxt[:-j or None] = words[j:]
        out = out * _BASE + np.where(left > j, nxt, np.uint64(0))
    keep = (left >= width) | (at == first[owner])
    return mix(out[keep]), owner[keep]


#: Runs of white space across which a piece's ids would depend on its neighbours.
_RUNS = tuple(a + b + c for a in " \n" for b in " \n" for c in " \n")


class TokenIds:
    """Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

    A byte-level tokenizer never joins text across a single space or line end, so the ids of
    each piece that starts with one are encoded once and remembered, for about ``memory``
    pieces.  A text with longer runs of white space, and any text of another kind of
    tokenizer, is encoded whole.
    """

    def __init__(self, path: str, memory: int = 800_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        pre = spec["pre_tokenizer"] or {}
        self.by_piece = (
            pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True)
            and not pre.get("add_prefix_space")
            and not any(spec[k] for k in ("normalizer", "post_processor", "truncation", "padding"))
            and not any({" ", "\n"} & set(t["content"]) or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        )
        self.memory = memory
        self.space, self.line_end = self._whole([" ", "\n"])
        self.known: dict[str, bytes | None] = {"": b"", " ": self.space, "\n": self.line_end}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, pieces: list[str]) -> None:
        end = int.from_bytes(self.line_end, "little")
        for i in range(0, len(pieces), 4000):
            part = pieces[i : i + 4000]
            # Pieces one per line: the id of the line end separates them.
            lines = "\n".join([p[1:] if p[0] == "\n" else p for p in part])
            ids = np.array(self.tokenizer.encode_batch_fast([f"\n{lines}\n"], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = (np.flatnonzero(ids == end) * 4).tolist()
            raw = ids.tobytes()
            for p, a, b in zip(part, cuts[:-1], cuts[1:], strict=True):
                if p[1:2].isspace() or p[-1].isspace():
                    self.known[p] = None  # other white space next to a space or line end
                else:
                    self.known[p] = raw[a if p[0] == "\n" else a + 4 : b]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for a, b in chunks(texts, 4 * CHUNK_BYTES):
            part = [t or "" for t in texts[a:b]]
            if not self.by_piece:
                out += self._whole(part)
                continue
            split = [t.replace(" ", "\0 ").replace("\n", "\0\n").split("\0") if self._splits(t) else None for t in part]
            new = [p for p in set().union(*filter(None, split)) if p not in self.known]
            self._learn(new)
            get = self.known.__getitem__
            for text, s in zip(part, split, strict=True):
                try:
                    out.append(b"".join(map(get, s)))
                except TypeError:  # a piece without ids of its own, or a text that isn't split
                    out.append(self._whole([text])[0])
            if len(self.known) > self.memory:  # what was seen first is seen most
                for p in new:
                    del self.known[p]
        return out

    @staticmethod
    def _splits(text: str) -> bool:
        return not ("\0" in text or text[-2:].isspace() or any(run in text for run in _RUNS))


_ENCODERS: dict[str, TokenIds] = {}


def token_ids(path: str, memory: int = 800_000) -> TokenIds:
    """The encoder of this Python worker for a tokenizer file, made once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TokenIds(path)
    _ENCODERS[path].memory = memory
    return _ENCODERS[path]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results of long texts stay small."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)

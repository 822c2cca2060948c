"""Words and lines of many texts at once, found and hashed with numpy.

Arrow hands a task its texts as one buffer of UTF-8 bytes with offsets.  These
helpers work on that buffer as a whole, so the cost per text is a few array
operations instead of a Python loop over words.  A word is a run of bytes other
than the space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


@dataclass
class Spans:
    """Words or lines of a block of texts: the text's number, byte range and hash."""

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows of ``size`` spans within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        h = self.hash[at]
        for k in range(1, size):
            h = mix(h * _STEP + self.hash[at + k])
        return at, h


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array without nulls, and its offsets from 0."""
    if pa.types.is_large_string(texts.type):
        width = np.int64
    else:
        width = np.int32
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offs[0]:offs[-1]], offs - offs[0]


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES,
           max_texts: int = 4096) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into runs of bounded size; nulls become empty texts.

    A text is never cut: one longer than ``max_bytes`` makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    _, offs = raw_bytes(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offs, offs[at] + max_bytes, "right")) - 1
        to = min(max(to, at + 1), at + max_texts, len(texts))
        yield at, texts.slice(at, to - at)
        at = to


def _spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray, fold_case: bool) -> Spans:
    n_texts = len(offsets) - 1
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    edges = np.unique(offsets)
    lo = 0
    while lo < len(data):
        hi = min(lo + BLOCK_BYTES, len(data))
        if hi < len(data):  # end the piece at a break or at a text's end, never inside a span
            cut = np.flatnonzero(breaks[data[lo:hi]])
            text_end = edges[np.searchsorted(edges, hi, "right") - 1]
            if len(cut) or text_end > lo:
                hi = max(lo + int(cut[-1]) + 1 if len(cut) else 0, int(text_end))
            else:
                later = edges[np.searchsorted(edges, hi)]
                more = np.flatnonzero(breaks[data[hi:later]])
                hi = hi + int(more[0]) + 1 if len(more) else int(later)
        piece = data[lo:hi]
        solid = ~breaks[piece]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        inner = edges[np.searchsorted(edges, lo, "right"):np.searchsorted(edges, hi)] - lo
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(start):
            power, inverse = _powers(max(BLOCK_BYTES, 1 << (len(piece) - 1).bit_length()))
            total = np.cumsum(_CODES[fold_case][piece] * power[:len(piece)])
            before = np.where(start > 0, total[start - 1], np.uint64(0))
            h = (total[end - 1] - before) * inverse[start]
            parts.append((start + lo, end + lo, mix(h + (end - start).astype(np.uint64))))
        lo = hi
    if parts:
        start, end, h = (np.concatenate(x) for x in zip(*parts))
    else:
        start, end, h = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    text = np.searchsorted(offsets, start, "right") - 1
    return Spans(n_texts, text, start, end, h)


def words(texts: pa.Array, fold_case: bool = False) -> Spans:
    """Words of each text; ``fold_case`` hashes A-Z like a-z."""
    return _spans(*raw_bytes(texts), _SPACES, fold_case)


def lines(texts: pa.Array) -> Spans:
    """Non-empty lines of each text that hold a word."""
    data, offsets = raw_bytes(texts)
    found = _spans(data, offsets, _NEWLINE, False)
    solid = np.concatenate([[0], np.cumsum(~_SPACES[data])])
    full = solid[found.end] > solid[found.start]
    return Spans(found.n_texts, *(x[full] for x in (found.text, found.start, found.end,
                                                    found.hash)))


def count_bytes(texts: pa.Array, wanted: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked in ``wanted``, a table of 256 flags."""
    data, offsets = raw_bytes(texts)
    return np.diff(np.concatenate([[0], np.cumsum(wanted[data])])[offsets])


def shingles(found: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as (text number, hash), sorted by text.

    A text with fewer than ``size`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    at, h = found.windows(size)
    owner = found.text[at]
    counts = found.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        firsts = np.searchsorted(found.text, short)
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            whole[has] = mix(whole[has] * _STEP + found.hash[firsts[has] + k] + np.uint64(1))
        owner, h = np.concatenate([owner, short]), np.concatenate([h, whole])
    order = np.lexsort((h, owner))
    owner, h = owner[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], h[new]

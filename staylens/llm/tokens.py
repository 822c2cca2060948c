"""Token ids of many texts with a tokenizer file, each distinct word encoded once.

Invented or rare words make byte-pair encoding slow, and most words of a corpus
repeat.  Where a tokenizer treats white space as a boundary that leaves no
trace, a text's ids are its words' ids one after another, so a worker encodes a
word when it first meets it and looks it up afterwards.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from staylens.llm import textspans

# Words a worker remembers before it starts anew: about 60 MB.
MAX_WORDS = 2_000_000
_PROBE = "Don't stop, Ünder_way: 3.5 (more)  of\tit\n\nnow!"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_loaded: dict[str, "TokenIds"] = {}


class TokenIds:
    """The tokenizer of one file with this worker's word table."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added.values()]
        self._fence = next(((i, t.content) for i, t in sorted(added.items()) if t.special), None)
        self._by_word = self._encode([_PROBE])[0] == [
            i for ids in self._encode(_PROBE.split()) for i in ids]
        self._fold = self._encode([_LETTERS]) == self._encode([_LETTERS.lower()])
        self._clear()

    @classmethod
    def load(cls, path: str) -> "TokenIds":
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    def _clear(self) -> None:
        self._hash = np.empty(0, np.uint64)
        self._start, self._size = np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the words in a row, and how many each has.

        Words are encoded many at a time with a special token as a fence between
        them, which is far cheaper than one call for each.
        """
        if self._fence is None:
            found = self._encode(words)
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(x) for x in found])
        number, fence = self._fence
        parts, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for at in range(0, len(words), 512):
            ids = np.array(self._encode([fence.join(words[at:at + 512]) + fence])[0], np.uint32)
            fences = np.flatnonzero(ids == number)
            parts.append(np.delete(ids, fences))
            sizes.append(np.diff(fences, prepend=-1) - 1)
        return np.concatenate(parts), np.concatenate(sizes)

    def _learn(self, h: np.ndarray, words: list[str]) -> None:
        if len(self._hash) + len(h) > MAX_WORDS:
            self._clear()
        ids, sizes = self._encode_words(words)
        at = np.searchsorted(self._hash, h)
        self._start = np.insert(self._start, at, len(self._ids) + np.cumsum(sizes) - sizes)
        self._size = np.insert(self._size, at, sizes)
        self._hash = np.insert(self._hash, at, h)
        self._ids = np.concatenate([self._ids, ids])

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        data, offsets = textspans.raw_bytes(texts)
        raw = data.tobytes()
        if not self._by_word or any(token.encode() in raw for token in self._added):
            found = self._encode(texts.to_pylist())
            return (np.array([i for ids in found for i in ids], np.uint32),
                    np.array([len(ids) for ids in found], np.int64))
        words = textspans.words(texts, fold_case=self._fold)
        h, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self._hash, h)
        known = np.zeros(len(h), bool)
        inside = place < len(self._hash)
        known[inside] = self._hash[place[inside]] == h[inside]
        if not known.all():
            new = h if len(self._hash) + (~known).sum() > MAX_WORDS else h[~known]
            at = first if len(new) == len(h) else first[~known]
            self._learn(new, [raw[s:e].decode() for s, e in zip(words.start[at], words.end[at])])
            place = np.searchsorted(self._hash, h)
        sizes = self._size[place][which]
        ends = np.cumsum(sizes)
        source = np.repeat(self._start[place][which] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self._ids[source], np.bincount(words.text, sizes, len(texts)).astype(np.int64)

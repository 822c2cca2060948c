"""Suffix arrays by prefix doubling, with numpy.

Suffixes are sorted by their first few bytes.  From then on each round doubles the length they are
sorted by: the order of two suffixes with equal beginnings is that of the suffixes which start where
these beginnings end.  Only suffixes that still share their beginning with others are sorted again.
"""

from __future__ import annotations

import numpy as np

# Bytes of the first round: as many 9-bit codes, with one for the end of the text, as 64 bits hold.
FIRST_BYTES = 7


def sort_suffixes(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes of ``text`` begin, in the order of their first ``depth`` bytes, and each suffix's rank.

    Suffixes have equal ranks if these bytes are equal.
    """
    size, have = len(text), min(depth, FIRST_BYTES)
    codes = np.zeros(size + have, np.int64)
    codes[:size] = np.frombuffer(text, np.uint8)
    codes[:size] += 1
    key = np.zeros(size, np.int64)
    for k in range(have):
        key = (key << 9) | codes[k:k + size]
    order, rank = np.zeros(size, np.int64), np.zeros(size + 1, np.int64)
    # Places in the order whose suffixes share their beginning with others, and those suffixes.
    places = suffixes = np.arange(size)
    while len(places):
        new = np.argsort(key)
        key, suffixes = key[new], suffixes[new]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        ranks = places[np.flatnonzero(first)][np.cumsum(first) - 1] + 1
        order[places], rank[suffixes] = suffixes, ranks
        if have >= depth:
            break
        shared = ~(first & np.append(first[1:], True))
        places, suffixes = places[shared], suffixes[shared]
        step = min(have, depth - have)
        key = (ranks[shared] << 32) | rank[np.minimum(suffixes + step, size)]
        have += step
    return order, rank[:size]


def suffix_array(text: bytes) -> list[int]:
    """Where the suffixes of ``text`` begin, from the smallest to the largest."""
    return sort_suffixes(text, len(text))[0].tolist()

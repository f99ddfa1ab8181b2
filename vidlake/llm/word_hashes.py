"""64-bit hashes of all words of many texts at once.

A word's hash is a polynomial over its bytes.  Running sums over the whole
buffer give every word's value by one subtraction, so the work per byte is a
few numpy operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Classes of bytes.  Bytes of multi-byte characters count as letters.
SPACE, LETTER, DIGIT, MARK = 0, 1, 2, 3

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_WHOLE_WORDS = np.ones(256, dtype=np.uint8)
_WHOLE_WORDS[[9, 10, 11, 12, 13, 32]] = SPACE
_BY_CLASS = np.full(256, MARK, dtype=np.uint8)
_BY_CLASS[[9, 10, 11, 12, 13, 32]] = SPACE
_BY_CLASS[48:58] = DIGIT
_BY_CLASS[65:91] = _BY_CLASS[97:123] = _BY_CLASS[128:] = LETTER


@dataclass(frozen=True)
class WordHashes:
    """The words of some texts in order; text ``i`` has words ``offsets[i]`` to ``offsets[i+1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(_BASE, -1, 2**64))
    up = np.full(n, np.uint64(_BASE))
    down = np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(texts: list[bytes], split_classes: bool = False) -> WordHashes:
    """Hash the words of UTF-8 texts.

    A word is a run of bytes other than ASCII white space; with
    ``split_classes`` also a change between letters, digits and other marks
    starts a new word.
    """
    classes = _BY_CLASS if split_classes else _WHOLE_WORDS
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    kind = classes[data]
    new = np.empty(len(data), dtype=bool)
    new[:1] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    edges = np.flatnonzero(new)
    ends = np.append(edges[1:], len(data))
    inside = kind[edges] != SPACE
    starts, ends = edges[inside], ends[inside]

    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    offsets = np.concatenate([[0], np.searchsorted(starts, text_ends)]).astype(np.int64)
    return WordHashes(hashes, offsets, starts, ends - starts, data)


def in_slices(texts: Iterable[str | None], max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Encode texts (null: empty) and group them into lists of about ``max_bytes``."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8")
        if part and size + len(data) > max_bytes:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data)
    if part:
        yield part

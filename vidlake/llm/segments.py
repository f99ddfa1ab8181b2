"""Texts cut where no token can cross, so that each segment is encoded once.

A subword tokenizer never joins a character with the space after it.  Text can
therefore be cut before every such space, the segments encoded one by one, and
the results joined; a worker keeps the results of segments it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

T = TypeVar("T")

#: Unicode's white space, as the tokenizers' split patterns understand it.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_SEGMENT = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_SAFE_CUT = re.compile(f"(?<=[^{WHITE_SPACE}]) ")


def segments(text: str) -> list[str]:
    """The words of a text, each with the white space before it."""
    return _SEGMENT.findall(text)


def windows(text: str, size: int) -> Iterator[str]:
    """Cut a long text before spaces, into parts of at least ``size`` characters but the last."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Memo(Generic[T]):
    """Results by segment, in two generations of about ``limit`` segments.

    When the younger one is full it becomes the older, whose segments are
    forgotten unless they are met again.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[T]], limit: int = 400_000):
        self._encode_many = encode_many
        self._limit = limit
        self._young: dict[str, T] = {}
        self._old: dict[str, T] = {}

    def __call__(self, parts: list[list[str]]) -> Iterator[Iterator[T]]:
        """For each list of segments, its results in order."""
        if len(self._young) > self._limit:
            self._old, self._young = self._young, {}
        missing = set().union(*parts).difference(self._young)
        met = {s: self._old[s] for s in missing if s in self._old}
        new = list(missing.difference(met))
        self._young.update(met)
        self._young.update(zip(new, self._encode_many(new), strict=True))
        for part in parts:
            yield map(self._young.__getitem__, part)


def encode_texts(
    texts: Iterable[str | None], memo: Memo[T], split: Callable[[str], list[str]] = segments, size: int = 1 << 18,
) -> Iterator[tuple[int, Iterator[T]]]:
    """Yield ``(i, results)`` for consecutive parts of text ``i``.

    Texts are encoded in batches of about ``size`` characters: short ones
    together, long ones in several parts.  A null text counts as empty.
    """
    batch: list[tuple[int, list[str]]] = []
    chars = 0
    for i, text in enumerate(texts):
        for part in windows(text or "", size):
            batch.append((i, split(part)))
            chars += len(part)
            if chars >= size:
                yield from zip((k for k, _ in batch), memo([s for _, s in batch]), strict=True)
                batch, chars = [], 0
    yield from zip((k for k, _ in batch), memo([s for _, s in batch]), strict=True)

"""Byte-level BPE from a file of ranks: encoding and decoding.

Whole pre-tokens that are in the vocabulary are resolved by a minimal perfect
hash.  The rest are merged pair by pair, lowest rank first, with a heap over
the linked list of their bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.segments import WHITE_SPACE, windows
from vidlake.sources.shipping import ship_package

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


_ID_BITS = 20  # pairs of ids, and ranks with positions, are packed into one integer each


# Words with the white space before them, and what follows a Latin word from an
# ASCII mark or digit on; a single line break before a word stands alone.  No
# match of the split pattern crosses such a cut.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_SEGMENT = re.compile(
    f"\\n(?=[^{WHITE_SPACE}])|[{WHITE_SPACE}]*+(?:[{_LATIN}]++(?=[!-@\\[-`{{-\x7f{WHITE_SPACE}]|\\Z)|[^{WHITE_SPACE}]+)|[{WHITE_SPACE}]+")


class PerfectHash:
    """A minimal perfect hash: every key has a slot of its own among as many slots as keys.

    Keys fall into small buckets; each bucket has a number that moves its keys
    to free slots, or names the slot if it has one key.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 3)
        self.move = [0] * self.buckets
        self.key_at: list[bytes | None] = [None] * self.size
        members: list[list[bytes]] = [[] for _ in range(self.buckets)]
        for key in keys:
            members[xxhash.xxh3_64_intdigest(key) % self.buckets].append(key)
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            if len(members[bucket]) > 1:
                self._place(bucket, members[bucket])
        free = (slot for slot, key in enumerate(self.key_at) if key is None)
        for bucket, keys in enumerate(members):
            if len(keys) == 1:
                slot = next(free)
                self.move[bucket] = -slot - 1
                self.key_at[slot] = keys[0]

    def _place(self, bucket: int, keys: list[bytes]) -> None:
        move = 1
        while True:
            slots = [self._moved(key, move) for key in keys]
            if len(set(slots)) == len(slots) and all(self.key_at[s] is None for s in slots):
                break
            move += 1
        self.move[bucket] = move
        for slot, key in zip(slots, keys, strict=True):
            self.key_at[slot] = key

    def _moved(self, key: bytes, move: int) -> int:
        """Another slot for each value of ``move``, drawn by a hash of its own."""
        return xxhash.xxh3_64_intdigest(key, seed=move) % self.size

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1 if it is not one of the keys."""
        move = self.move[xxhash.xxh3_64_intdigest(key) % self.buckets]
        slot = -move - 1 if move < 0 else self._moved(key, move)
        return slot if self.key_at[slot] == key else -1


class ByteBpe:
    """A tokenizer for one file of ranks (lines of base64 token and rank)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._token = np.full(max(ranks.values()) + 1, None, dtype=object)
        self._token[list(ranks.values())] = list(ranks)
        self._hash = PerfectHash(list(ranks))
        self._rank_at = [ranks[key] for key in self._hash.key_at]
        self._byte = [ranks[bytes([b])] for b in range(256)]
        self._byte_pair = [ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)]
        # Two neighbours merge if their bytes together are a token.
        self._merge = {
            ranks[token[:cut]] << _ID_BITS | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._split = regex.compile(SPLIT_PATTERN)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        # A word with at most one space before it is a match of the pattern as it is.
        for word in [text] if text.removeprefix(" ").isalpha() else self._split.findall(text):
            word = word.encode("utf-8")
            slot = self._hash.slot(word)
            if slot >= 0:
                ids.append(self._rank_at[slot])
            else:
                ids += self._merge_bytes(word)
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._token[ids].tolist())

    def _merge_bytes(self, word: bytes) -> list[int]:
        """Merge neighbours, lowest rank and then leftmost first, until none can merge."""
        n = len(word)
        rank_of = self._merge.get
        ids = [*map(self._byte.__getitem__, word)]
        byte_pair = self._byte_pair
        pair = [byte_pair[a << 8 | b] for a, b in pairwise(word)]
        pair.append(-1)
        heap = [rank * n + i for i, rank in enumerate(pair) if rank >= 0]
        if not heap:
            return ids
        heapq.heapify(heap)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        pop, push = heapq.heappop, heapq.heappush
        while heap:
            rank, i = divmod(pop(heap), n)
            if pair[i] != rank:
                continue  # one of the two has merged since
            gone = after[i]
            right = after[i] = after[gone]
            ids[i], ids[gone] = rank, -1
            pair[gone] = pair[i] = -1
            if right < n:
                before[right] = i
                new = pair[i] = rank_of(rank << _ID_BITS | ids[right], -1)
                if new >= 0:
                    push(heap, new * n + i)
            left = before[i]
            if left >= 0:
                new = pair[left] = rank_of(ids[left] << _ID_BITS | rank, -1)
                if new >= 0:
                    push(heap, new * n + left)
        return [i for i in ids if i >= 0]


class _Known(dict):
    """Results by key, worked out when first asked for.

    There are two generations: once the younger one has ``limit`` keys it
    becomes the older, whose keys are forgotten unless they are met again.
    """

    def __init__(self, work_out: Callable[[str], bytes], limit: int = 400_000):
        super().__init__()
        self._work_out = work_out
        self._limit = limit
        self._old: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self._limit:
            self._old = dict(self)
            self.clear()
        found = self._old.get(key)
        if found is None:
            found = self._work_out(key)
        self[key] = found
        return found


class TextEncoder:
    """Encodes whole texts; a word met before is looked up."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self._ids_of = _Known(lambda segment: array("I", bpe.encode(segment)).tobytes()).__getitem__

    def encode(self, text: str | None, size: int = 1 << 18) -> bytes:
        """The ids of a text as unsigned 32-bit integers; a long text is cut into windows of about ``size``."""
        return b"".join([b"".join(map(self._ids_of, _SEGMENT.findall(window))) for window in windows(text or "", size)])


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(ByteBpe(path))


def encode_documents(
    docs: DataFrame, ranks_path: str | None = None, text_column: str = "text", ids_column: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each whole text, as little-endian unsigned 32-bit integers in a binary column.

    A null text counts as empty and has no ids.  ``ranks_path`` must be
    readable on every node; it defaults to ``byte_bpe_multi_50k.tiktoken`` in
    the folder named by TOKENIZER_DIR.  A column named ``ids_column`` is replaced.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ship_package(docs.sparkSession)

    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([*map(_encoder(path).encode, texts)], dtype=object)

    return docs.withColumn(ids_column, F.pandas_udf(encode, "binary")(F.col(text_column)))


def decode_documents(
    docs: DataFrame, ranks_path: str | None = None, ids_column: str = "token_ids", decoded_column: str = "decoded",
) -> DataFrame:
    """Add the UTF-8 bytes that the token ids stand for; null ids give null."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ship_package(docs.sparkSession)

    def decode(ids: pd.Series) -> pd.Series:
        bpe = _encoder(path).bpe
        return pd.Series([None if x is None else bpe.decode(np.frombuffer(x, dtype="<u4")) for x in ids])

    return docs.withColumn(decoded_column, F.pandas_udf(decode, "binary")(F.col(ids_column)))

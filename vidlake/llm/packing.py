"""Packing of documents into training sequences of several lengths.

Documents are routed to tiers by what remains of them after whole windows.
The longest tier is packed first and its gaps are filled from the shorter
ones; what is left there fills shorter windows.  Windows hold exactly a power
of two of tokens, or are padded by a few to the full length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vidlake.llm.byte_bpe import SPLIT_PATTERN
from vidlake.llm.segments import windows
from vidlake.sources.shipping import ship_package


@dataclass(frozen=True)
class Piece:
    """``length`` tokens of document ``doc`` from its token ``start``."""

    doc: int
    start: int
    length: int


class _Remainders:
    """Pieces by length, with the longest one up to a limit found by one bit operation."""

    def __init__(self) -> None:
        self._by_length: dict[int, list[Piece]] = {}
        self._lengths = 0

    def add(self, piece: Piece) -> None:
        self._by_length.setdefault(piece.length, []).append(piece)
        self._lengths |= 1 << piece.length

    def longest(self, limit: int) -> int:
        """The greatest length of a piece up to ``limit``; 0 if there is none."""
        return max(0, (self._lengths & ((2 << limit) - 1)).bit_length() - 1)

    def shortest_over(self, limit: int) -> int:
        """The least length of a piece over ``limit``; 0 if there is none."""
        over = self._lengths >> (limit + 1)
        return limit + (over & -over).bit_length() if over else 0

    def take(self, length: int) -> Piece:
        pieces = self._by_length[length]
        piece = pieces.pop()
        if not pieces:
            self._lengths ^= 1 << length
        return piece


def pack(lengths: list[int], sizes: tuple[int, ...] = (2048, 1024, 512, 256), max_padding: int = 8) -> list[list[Piece]]:
    """Pack documents of the given token counts into windows, longest windows first.

    ``sizes`` are the tiers, powers of two in falling order.  A window of the
    first tier may stay short by ``max_padding`` tokens; every other gap is
    filled by cutting a document.  Each token lies in exactly one piece.
    """
    full = sizes[0]
    out: list[list[Piece]] = []
    rest = _Remainders()
    for doc, length in enumerate(lengths):
        whole = length - length % full
        out += [[Piece(doc, start, full)] for start in range(0, whole, full)]
        if length > whole:
            rest.add(Piece(doc, whole, length - whole))

    for tier, size in enumerate(sizes):
        shorter = sizes[tier + 1] if tier + 1 < len(sizes) else 0
        slack = max_padding if tier == 0 else 0
        while (length := rest.longest(size)) > shorter:
            window, gap = [rest.take(length)], size - length
            while gap > slack:
                if length := rest.longest(gap):
                    window.append(rest.take(length))
                    gap -= length
                elif length := rest.shortest_over(gap):
                    piece = rest.take(length)
                    window.append(Piece(piece.doc, piece.start, gap))
                    rest.add(Piece(piece.doc, piece.start + gap, length - gap))
                    gap = 0
                else:
                    break
            out += [window] if gap <= slack else _powers_of_two(window)
    return out


def _powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """Cut the last, incomplete window into windows of falling powers of two."""
    total = sum(p.length for p in window)
    out: list[list[Piece]] = []
    window = window[::-1]
    while total:
        size = gap = 1 << (total.bit_length() - 1)
        out.append([])
        while gap:
            piece = window.pop()
            used = min(gap, piece.length)
            out[-1].append(Piece(piece.doc, piece.start, used))
            if used < piece.length:
                window.append(Piece(piece.doc, piece.start + used, piece.length - used))
            gap -= used
        total -= size
    return out


def step_groups(used: list[int], full: int, step_tokens: int) -> list[int]:
    """Deal windows, longest first, to training steps of ``step_tokens`` tokens each.

    Lengths are powers of two in falling order (padded ones count in full),
    so every step but the last is filled exactly.
    """
    groups, total = [], 0
    for length in used:
        groups.append(total // step_tokens)
        total += length if length & (length - 1) == 0 else full
    return groups


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE tokenizer file (JSON) in the faster encoder for ranks.

    In such a file ids grow in the order of the merges, so they serve as
    ranks.  Strings of special tokens in a text are ordinary text.
    """
    tokenizer = Tokenizer.from_file(path)
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    # Each byte is written as one character: printable ones as themselves, the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank
             for token, rank in tokenizer.get_vocab().items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """A text's token ids as little-endian unsigned 32-bit integers; long texts are encoded in parts."""
    parts = [encoding.encode_to_numpy(part, disallowed_special=()) for part in windows(text or "", 1 << 18)]
    return b"".join(part.astype("<u4").tobytes() for part in parts)


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1,
    sizes: tuple[int, ...] = (2048, 1024, 512, 256), step_tokens: int = 1 << 16, pool_tokens: int = 1 << 22,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pack every document into sequences; one row per piece.

    Each document is its tokens and ``end_id``; a null or empty text is the
    latter alone.  Columns: the id, ``start`` and ``length`` of the piece in
    the document, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    ``step_group``, which holds ``step_tokens`` tokens of sequences.

    Every task packs its own documents in pools of about ``pool_tokens``
    tokens, so nothing is shuffled and memory does not depend on the table.
    Sequence ids hold the task's partition and are unique in a result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ship_package(docs.sparkSession)
    end = array("I", [end_id]).tobytes()
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("step_group", T.LongType()),
    ])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        n_sequences = n_groups = 0
        for ids, tokens in _pools(batches, path, end, pool_tokens):
            windows = pack([len(t) // 4 for t in tokens], sizes)
            used = [sum(p.length for p in w) for w in windows]
            order = sorted(range(len(windows)), key=lambda w: -used[w])
            groups = step_groups([used[w] for w in order], sizes[0], step_tokens)
            columns: list[list] = [[] for _ in range(7)]
            for k, (w, group) in enumerate(zip(order, groups, strict=True)):
                offset = 0
                for p in windows[w]:
                    row = (p.doc, p.start, p.length, tokens[p.doc][4 * p.start:4 * (p.start + p.length)],
                           first + n_sequences + k, offset, first + n_groups + group)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += p.length
            n_sequences += len(windows)
            n_groups += groups[-1] + 1
            doc, start, length, piece, sequence, offsets, group = columns
            lengths = pa.array([len(t) // 4 for t in tokens], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(doc, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(piece, pa.binary()), lengths.take(pa.array(doc, pa.int64())), pa.array(sequence, pa.int64()),
                 pa.array(offsets, pa.int64()), pa.array(group, pa.int64())], names=schema.names)

    packed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(pack_partition, schema)
    return packed.withColumnRenamed("id", id_column)


def _pools(batches: Iterator[pa.RecordBatch], path: str, end: bytes, pool_tokens: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and encoded documents of consecutive rows, about ``pool_tokens`` tokens at a time."""
    encoding = load_encoding(path)
    ids: list[pa.Array] = []
    tokens: list[bytes] = []
    size = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            ids.append(part.column(0))
            tokens += [encode(encoding, text.as_py()) + end for text in part.column(1)]
            size += sum(map(len, tokens[-part.num_rows:])) // 4
            if size >= pool_tokens:
                yield pa.concat_arrays(ids), tokens
                ids, tokens, size = [], [], 0
    if tokens:
        yield pa.concat_arrays(ids), tokens

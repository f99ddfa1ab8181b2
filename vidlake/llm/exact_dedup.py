"""Exact deduplication by Grace hashing.

Records are partitioned by hash until the distinct texts of a partition fit
into an open-addressing table that compares whole texts.  What does not fit is
written out and partitioned again with another hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.sinks.workspace import work_dir
from vidlake.sources.shipping import ship_package


#: What an entry takes beyond its text, in characters: digest, counts and slots.
ENTRY_SIZE = 256


class TextTable:
    """An open-addressing table from text to its number of rows and greatest id."""

    def __init__(self) -> None:
        self._slots = [-1] * 1024
        self.digests: list[bytes] = []
        self.texts: list[str] = []
        self.counts: list[int] = []
        self.greatest: list[Any] = []
        self.size = 0  # in characters

    def _slot(self, digest: bytes, text: str) -> int:
        """The slot of a text, or the free one where it belongs."""
        mask = len(self._slots) - 1
        slot = int.from_bytes(digest[:8], "little") & mask
        while (entry := self._slots[slot]) >= 0:
            if self.digests[entry] == digest:
                if self.texts[entry] == text:
                    break
                raise ValueError(f"two different texts have the digest {digest.hex()}")
            slot = (slot + 1) & mask
        return slot

    def add(self, digest: bytes, text: str, count: int, greatest: Any, may_grow: bool = True) -> bool:
        """Count rows of a text; False if it is not in the table and the table may not grow."""
        slot = self._slot(digest, text)
        entry = self._slots[slot]
        if entry < 0:
            if not may_grow:
                return False
            self._slots[slot] = len(self.texts)
            self.digests.append(digest)
            self.texts.append(text)
            self.counts.append(count)
            self.greatest.append(greatest)
            self.size += ENTRY_SIZE + len(text)
            if 2 * len(self.texts) > len(self._slots):
                self._grow()
            return True
        self.counts[entry] += count
        if greatest is not None and (self.greatest[entry] is None or greatest > self.greatest[entry]):
            self.greatest[entry] = greatest
        return True

    def _grow(self) -> None:
        self._slots = [-1] * (2 * len(self._slots))
        for entry, (digest, text) in enumerate(zip(self.digests, self.texts, strict=True)):
            self._slots[self._slot(digest, text)] = entry


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 256).columns), strict=True)


def distinct_texts(docs: DataFrame, id_column: str, text_column: str, table_chars: int) -> DataFrame:
    """Each distinct text's ``digest``, number of rows ``n`` and greatest id ``keep``.

    Copies are first counted within each task, so a text with very many rows
    reaches the partition of its hash as a few records.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema[id_column].dataType
    record = T.StructType([
        T.StructField("digest", T.BinaryType()), T.StructField("text", T.StringType()),
        T.StructField("n", T.LongType()), T.StructField("keep", id_type),
    ])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        digests, texts, counts, ids = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(ids, arrow_id)],
            names=record.names)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TextTable()
        for digest, text, n, greatest in _rows(batches):
            table.add(digest, text, n, greatest)
            if table.size > 1 << 24:
                yield batch_of(list(zip(table.digests, table.texts, table.counts, table.greatest, strict=True)))
                table = TextTable()
        yield batch_of(list(zip(table.digests, table.texts, table.counts, table.greatest, strict=True)))

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finished texts come out without their content, those beyond the table's size with it."""
        table, beyond, size = TextTable(), [], 0
        for digest, text, n, greatest in _rows(batches):
            if not table.add(digest, text, n, greatest, may_grow=table.size < table_chars):
                beyond.append((digest, text, n, greatest))
                size += ENTRY_SIZE + len(text)
                if size > 1 << 24:
                    yield batch_of(beyond)
                    beyond, size = [], 0
        yield batch_of(beyond)
        yield batch_of([(d, None, n, g) for d, n, g in zip(table.digests, table.counts, table.greatest, strict=True)])

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_id = to_arrow_type(id_type)
    text = F.coalesce(F.col(text_column), F.lit(""))
    records = docs.select(
        text_digest(F.col(text_column)).alias("digest"), text.alias("text"), F.lit(1).cast("long").alias("n"),
        F.col(id_column).alias("keep"),
    ).mapInArrow(combine, record)
    finished = []
    folder = work_dir(spark, "exact-dedup")
    while True:
        level = len(finished)
        path = f"{folder}/level-{level}"
        bucket = F.xxhash64("digest", F.lit(level))
        records.repartition(bucket).mapInArrow(deduplicate, record).write.parquet(path)
        written = spark.read.parquet(path)
        finished.append(written.where("text is null").drop("text"))
        records = written.where("text is not null")
        if records.isEmpty():
            return reduce(DataFrame.union, finished)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def mark_copies(docs: DataFrame, table_chars: int = 1 << 27, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical; null counts as empty.  Of equal
    texts the row with the greatest id is kept (a null id is the least).  Rows
    that repeat both id and text are all marked alike.  ``table_chars`` bounds
    what one task holds, with ``ENTRY_SIZE`` characters for each text beside its own.
    """
    groups = distinct_texts(docs, id_column, text_column, table_chars).where("n > 1")
    rows = docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("row_digest"))
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep"))
    return rows.join(groups, F.col("row_digest") == F.col("digest"), "left").select(
        F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("row_digest")).alias("text_sha256"))

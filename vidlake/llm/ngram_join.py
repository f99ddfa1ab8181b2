"""Similarity join of documents on their word n-grams.

MinHash bands propose groups of documents, and every pair of a group is
verified on the full n-gram sets.  Pairs are counted where they are verified
and never written out, so a large group of near copies costs work but no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.components import connected_components
from vidlake.llm.hot_keys import ties_within, with_totals
from vidlake.llm.word_hashes import hash_words, in_slices, mix
from vidlake.sinks.workspace import work_dir
from vidlake.sources.shipping import ship_package

_BLOCK_DOCS = 500
_BLOCK_WORDS = 4_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int = 320) -> tuple[int, int]:
    """Numbers of bands and of rows in each.

    Two documents of the given similarity share a band with probability of at
    least ``recall``.  Among such choices the one with most rows is taken, as
    it proposes the fewest dissimilar pairs.
    """
    best = (1, 1)
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def ngrams(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words, and the offsets of the texts among them.

    A text with fewer words has one n-gram, all its words; one without words has none.
    """
    words = hash_words(texts)
    count = np.diff(words.offsets)
    width = np.minimum(count, n)[words.text_of_word()] if len(words.hashes) else np.zeros(0, dtype=np.int64)
    in_text = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], count)
    left = np.repeat(count, count) - in_text
    starts = left >= width
    grams = np.zeros(int(starts.sum()), dtype=np.uint64)
    at = np.flatnonzero(starts)
    for k in range(n):
        inside = k < width[at]
        grams[inside] = mix(grams[inside] + words.hashes[at[inside] + k])
    per_text = np.where(count > 0, count - np.minimum(count, n) + 1, 0)
    return grams, np.concatenate([[0], np.cumsum(per_text)]).astype(np.int64)


def band_keys(grams: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band keys, one row for each text; all texts must have n-grams."""
    draw = np.random.default_rng(17)
    factors = draw.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(offsets) - 1, bands), dtype=np.uint64)
    work = np.empty_like(short)
    for band in range(bands):
        key = np.full(len(offsets) - 1, np.uint64(band + 1))
        for factor in factors[band * rows:(band + 1) * rows]:
            np.multiply(short, factor, out=work)
            np.bitwise_xor(work, factor >> np.uint32(7), out=work)
            key = mix(key + np.minimum.reduceat(work, offsets[:-1]))
        keys[:, band] = key
    return keys


def shared_counts(grams: list[np.ndarray]) -> np.ndarray:
    """For every two of the sets (unique values), how many values they share."""
    n = len(grams)
    owner = np.repeat(np.arange(n), [len(g) for g in grams])
    _, code, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    common = count[code] > 1  # a value of one set only is shared by no pair
    owner, code = owner[common], code[common]
    order = np.argsort(code, kind="stable")
    owner = owner[order]
    code = np.cumsum(np.diff(code[order], prepend=code[order][:1]) > 0)
    shared = np.zeros((n, n), dtype=np.float32)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        a, b = np.searchsorted(code, [first, first + 4096])
        has = np.zeros((n, 4096), dtype=np.float32)
        has[owner[a:b], code[a:b] - first] = 1
        shared += has @ has.T
    np.fill_diagonal(shared, [len(g) for g in grams])
    return shared


def verify_group(texts: list[str], copies: np.ndarray, sides: np.ndarray | None, n: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the distinct texts of a group in pairs.

    Returns for each the number of documents similar to it, counting copies,
    and the index of the first text it is connected to.  With ``sides`` only
    pairs of different sides count.
    """
    sets = [np.unique(g) for part in in_slices(texts) for g in _split(*ngrams(part, n))]
    shared = shared_counts(sets)
    size = np.diag(shared)
    similar = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-4
    np.fill_diagonal(similar, False)
    if sides is not None:
        similar &= sides[:, None] != sides[None, :]
    label = np.arange(len(texts))
    while True:
        near = np.where(similar, label[None, :], len(texts)).min(axis=1)
        lower = np.minimum(label, near)
        lower = lower[lower]
        if (lower == label).all():
            return similar @ copies, label
        label = lower


def _split(grams: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return np.split(grams, offsets[1:-1])


def similar_documents(
    docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id, ``text_hash``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``n``-word windows is at least ``similarity``; ``n_links`` counts a
    document's links.  Linked documents, directly or through others, form a
    class, named by its least id.  Each link is found with a probability of at
    least ``recall``.  Texts without words (null, empty, white space) have no
    links and are classes of their own.  Rows that repeat an id and text are
    documents like others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "ngram-join")
    bands, rows = choose_bands(similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in in_slices(x.as_py() for x in batch.column(1)):
                grams, offsets = ngrams(part, n)
                full = np.flatnonzero(np.diff(offsets))
                node = np.zeros(len(part), dtype=np.uint64)
                keys = np.zeros((len(full), bands), dtype=np.uint64)
                if len(full):
                    # Texts with the same n-grams are one node of the graph of links.
                    node[full] = mix(np.add.reduceat(mix(grams), offsets[full]))
                    keys = band_keys(grams, np.append(offsets[full], len(grams)), bands, rows)
                ends = np.zeros(len(part) + 1, dtype=np.int32)
                ends[full + 1] = bands
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)),
                    pa.array(node.view(np.int64), mask=np.diff(offsets) == 0),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
                ], names=["key", "node", "n_grams", "bands"])
                at += len(part)

    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("hash"))
    keyed = docs.select(key.alias("key"), F.col(text_column).alias("text"))
    key_type = keyed.schema["key"].dataType.simpleString()
    keyed.mapInArrow(sign, f"key {key_type}, node long, n_grams long, bands array<long>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    banded = signed.where("node is not null").dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    groups = connected_components(ties_within(banded, "band", "node"))

    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"))
    n_blocks = F.ceil(F.greatest(F.count("*") / _BLOCK_DOCS, F.sum("n_grams") / _BLOCK_WORDS))
    blocks = (
        with_totals(nodes.join(groups, "node"), "component", "node", n_blocks=n_blocks)
        .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "n_blocks"))
        .select("key", "node", "copies", "component", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other"))
        .select("key", "node", "copies", "block", (F.col("block") != F.col("other")).alias("across"),
                F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("group"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _groups(batches):
            _, node, copies, block, across, texts = zip(*members, strict=True)
            links, label = verify_group(list(texts), np.array(copies), np.array(block) if across[0] else None, n, similarity)
            node = np.array(node)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[label]), pa.array(links.astype(np.int64))],
                                             names=["a", "b", "links"])

    (keyed.join(blocks, "key").dropDuplicates(["group", "node"])
     .select("group", "node", "copies", "block", "across", "text")
     .repartition("group").sortWithinPartitions("group")
     .mapInArrow(verify, "a long, b long, links long").write.parquet(f"{folder}/verified"))
    verified = spark.read.parquet(f"{folder}/verified")
    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select("a", "b"))

    named = with_totals(nodes.join(classes, "node"), "component", "node", least_id=F.min("key.id")).select("node", "least_id")
    summary = (
        nodes.join(links, "node", "left").join(named, "node", "left")
        .select("node", F.coalesce("least_id", "key.id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return signed.select("key", "node").join(summary, "node", "left").select(
        F.col("key.id").alias(id_column), F.col("key.hash").alias("text_hash"),
        F.when(F.col("node").isNull(), F.col("key.id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Consecutive rows with the same first value."""
    members: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if members and members[0][0] != row[0]:
                yield members
                members = []
            members.append(row)
    if members:
        yield members


def keep_one_of_each_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Return the rows of ``docs`` without near copies: of each class, the document with the least id stays.

    If several rows have that id, those with the least text hash stay, and of
    rows that repeat id and text one.
    """
    found = similar_documents(docs, id_column=id_column, text_column=text_column, **options)
    kept = (
        found.where(F.col(id_column).eqNullSafe(F.col("class_id")))
        .select(F.struct(F.col(id_column).alias("id"), F.col("text_hash").alias("hash")).alias("kept_key")).distinct()
    )
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("hash"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, F.col("key") == F.col("kept_key"), "left_semi").dropDuplicates(["key"]).select("row.*")

"""Ranked lexical search with the Best Position Algorithm.

Documents are cut into shards, each with one impact list per term: its documents
by falling contribution to the score.  A query reads its lists from the top.
Each document met is scored at once by direct accesses to all lists, which also
mark its positions there as seen.  The best position of a list is the last one
up to which all are seen; the contributions there bound the score of any document
not yet met, and the search ends once the k-th best score is above that bound.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.llm.word_hashes import in_slices
from vidlake.sinks.workspace import work_dir
from vidlake.sources.shipping import ship_package

#: Letters and digits of ASCII, and all bytes of other characters.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LENGTH_SHARE = 75  # per cent of the length norm that follows the document's length


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order; only A to Z are lower-cased."""
    return _TERM.findall(text.lower())


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


class ImpactLists:
    """The impact lists of some documents.

    Document ``d`` has the postings ``offsets[d]`` to ``offsets[d + 1]``, each a
    term number with its occurrences; ``norms`` are the length norms in per cent.
    """

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, occurrences: np.ndarray, norms: np.ndarray, n_terms: int):
        tf = occurrences.astype(np.int64)
        self._offsets = offsets.astype(np.int64)
        self._terms = terms.astype(np.int64)
        owner = np.repeat(np.arange(len(norms)), np.diff(self._offsets))
        self._impacts = 1_000_000_000 * tf // (1000 * tf + 8 * norms[owner])  # at most a million
        order = np.argsort(self._terms << 20 | (1 << 20) - 1 - self._impacts, kind="stable")
        self._position = np.empty(len(order), dtype=np.int64)  # of each posting among all lists
        self._position[order] = np.arange(len(order))
        self._listed_document = owner[order]
        self._listed_impact = self._impacts[order]
        self._list_start = np.searchsorted(self._terms[order], np.arange(n_terms + 1))
        self._seen = np.zeros(len(order), dtype=np.int64)
        self._met = np.zeros(len(norms), dtype=np.int64)
        self._weights = np.zeros(n_terms, dtype=np.int64)
        self._searches = 0

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents with a score above 0; equal scores by number."""
        used = (weights > 0) & (self._list_start[terms] < self._list_start[terms + 1])
        terms, weights = terms[used], weights[used]
        self._searches += 1
        self._weights[terms] = weights
        read, ends = self._list_start[terms], self._list_start[terms + 1]
        seen_up_to = read.copy()
        documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth = k
        while (read < ends).any():
            until = np.minimum(read + depth, ends)
            met = np.unique(self._listed_document[ranges(read, until)])
            read, depth = until, 2 * depth
            met = met[self._met[met] != self._searches]
            self._met[met] = self._searches
            if len(met):
                totals = self._direct_accesses(met)
                documents, scores = np.append(documents, met), np.append(scores, totals)
                order = np.lexsort((documents, -scores))[:k]
                documents, scores = documents[order], scores[order]
            seen_up_to = np.array([self._advance(max(a, b), end) for a, b, end in zip(seen_up_to, read, ends, strict=True)])
            unseen = seen_up_to < ends  # a list seen to its end can add nothing to further documents
            bound = (weights * self._listed_impact[seen_up_to - 1])[unseen].sum()
            if len(scores) == k and bound < scores[-1]:
                break
        self._weights[terms] = 0
        return documents[scores > 0], scores[scores > 0]

    def _direct_accesses(self, documents: np.ndarray) -> np.ndarray:
        """Whole scores of documents; their positions in all lists count as seen from now on."""
        starts, ends = self._offsets[documents], self._offsets[documents + 1]
        postings = ranges(starts, ends)
        self._seen[self._position[postings]] = self._searches
        parts = self._weights[self._terms[postings]] * self._impacts[postings]
        return np.add.reduceat(parts, np.cumsum(ends - starts) - (ends - starts))

    def _advance(self, position: int, end: int) -> int:
        """The first position from ``position`` on that is not seen."""
        step = 32
        while position < end:
            unseen = self._seen[position:min(position + step, end)] != self._searches
            if unseen.any():
                return position + int(unseen.argmax())
            position += len(unseen)
            step *= 2
        return end


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document with a term: its id, number of terms, and the query terms in it with their occurrences."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in in_slices(batch.column(1).to_pylist()):
                n_terms, sizes, found, counts = [], [], [], []
                for text in part:
                    words = terms_of(text)
                    known = Counter(filter(vocabulary.__contains__, words))
                    n_terms.append(len(words))
                    sizes.append(len(known))
                    found.extend(map(vocabulary.__getitem__, known))
                    counts.extend(known.values())
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                lengths = pa.array(n_terms, pa.int64())
                rows = pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)), lengths,
                    pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                ], names=["document", "n_terms", "terms", "occurrences"])
                yield rows.filter(pc.greater(lengths, 0))
                at += len(part)

    kind = docs.schema["document"].dataType.simpleString()
    return docs.mapInArrow(read, f"document {kind}, n_terms long, terms array<int>, occurrences array<int>")


def _list_values(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of a column of lists."""
    sizes = pc.list_value_length(column).to_numpy()
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), pc.list_flatten(column).to_numpy()


def _search_block(docs: DataFrame, queries: pa.Table, item_type: str, k: int, shard_postings: int) -> DataFrame:
    """Each shard's best documents for every query of a block (``item``, ``text``)."""
    spark = docs.sparkSession
    texts: dict = {}
    for row, text in enumerate(queries["text"].to_pylist()):
        texts.setdefault(queries["item"][row].as_py(), (row, []))[1].extend(terms_of((text or "").encode()))
    items = [(row, Counter(terms)) for row, terms in texts.values()]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}

    folder = work_dir(spark, "search-postings")
    _postings(docs, vocabulary).write.parquet(folder)
    postings = spark.read.parquet(folder)
    n_docs, total = postings.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n  # one row for each term of the block
    idf = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)
    searches = []
    for row, counts in items:
        terms = np.array([vocabulary[t] for t in counts], dtype=np.int64)
        searches.append((row, terms, idf[terms] * np.array(list(counts.values()), dtype=np.int64)))
    ids = queries["item"].combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += len(pc.list_flatten(batch.column(2))) + batch.num_rows
            if size >= shard_postings:
                yield from search_shard(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield from search_shard(pa.Table.from_batches(held))

    def search_shard(shard: pa.Table) -> Iterator[pa.RecordBatch]:
        shard = shard.filter(pc.greater(pc.list_value_length(shard["terms"]), 0))
        if not shard.num_rows:
            return
        shard = shard.take(pc.sort_indices(shard["document"]))  # so that equal scores go by id
        offsets, terms = _list_values(shard["terms"])
        norms = 100 - _LENGTH_SHARE + _LENGTH_SHARE * shard["n_terms"].to_numpy() * n_docs // total
        lists = ImpactLists(offsets, terms, _list_values(shard["occurrences"])[1], norms, len(vocabulary))
        documents = shard["document"].combine_chunks()
        for row, terms, weights in searches:
            found, scores = lists.best(terms, weights, k)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.full(len(found), row))), documents.take(pa.array(found)), pa.array(scores)],
                names=["item", "document", "score"])

    document = docs.schema["document"].dataType.simpleString()
    return postings.mapInArrow(search, f"item {item_type}, document {document}, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, item_column: str = "item_id", id_column: str = "doc_id",
    text_column: str = "text", block_terms: int = 500_000, shard_postings: int = 3_000_000,
) -> DataFrame:
    """The ``k`` documents that match each item best: item id, ``rank`` from 1, document id and ``score``.

    Both tables have a text column of the same name.  A term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``; its contribution saturates with
    its occurrences and falls with the document's length.  Equal scores rank by
    document id, null ids last.  Null and empty texts have no terms and match
    nothing.  Rows of ``items`` with one id form one query of all their distinct texts;
    repeated documents are ranked each.

    Items are searched in blocks of about ``block_terms`` terms, the only data
    sent to all tasks; each block reads the documents once.  A task holds at most
    about ``shard_postings`` postings at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    documents = docs.select(F.col(id_column).alias("document"), F.col(text_column).alias("text"))
    queries = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).distinct()
    chars = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // (5 * block_terms) + 1
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").toArrow()
        best = _search_block(documents, rows, queries.schema["item"].dataType.simpleString(), k, shard_postings)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("document"))
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select(F.col("item").alias(item_column), "rank", F.col("document").alias(id_column), "score")
    )

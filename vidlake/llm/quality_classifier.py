"""A quality classifier on random-indexing word vectors.

Random indexing gives every token a fixed sparse random vector; a token's word
vector is the sum of those of its neighbours.  A document is the mean of its
tokens' vectors, and a two-layer network with calibrated output scores it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.boosting import sigmoid
from vidlake.llm.samples import is_held_out, labelled_sample
from vidlake.llm.word_hashes import hash_words, in_slices, mix
from vidlake.sinks.workspace import work_dir
from vidlake.sources.shipping import ship_package

_SHAPES = 64
_REPEATED, _STUTTER = _SHAPES, _SHAPES + 1
_SPECIAL = _SHAPES + 2
_WINDOW = 2


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the frequent tokens.

    Token ids: 64 shapes for rare tokens, one for tokens in a phrase seen
    before in the text, one for a token that repeats the last, then the
    frequent tokens.
    """

    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes) + _SPECIAL

    def token_ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all tokens and the offsets of the texts among them."""
        words = hash_words(texts, split_classes=True)
        h = words.hashes
        if not len(h):
            return np.zeros(0, dtype=np.int64), words.offsets
        first = words.data[words.starts]
        last = words.data[words.starts + words.lengths - 1]
        size = np.minimum(np.log2(words.lengths).astype(np.int64), 3)
        ids = _kind(first) * 16 + _kind(last) * 4 + size
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            ids = np.where(self.hashes[at] == h, at + _SPECIAL, ids)

        text = words.text_of_word()
        n = len(h) - 3
        if n > 0:
            phrase = mix(h[:n] + mix(h[1:n + 1] + mix(h[2:n + 2] + mix(h[3:] + text[:n].astype(np.uint64)))))
            order = np.argsort(phrase, kind="stable")
            again = np.zeros(n, dtype=bool)
            again[order[1:]] = phrase[order[1:]] == phrase[order[:-1]]
            ids[:n][again & (text[:n] == text[3:])] = _REPEATED
        stutter = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
        ids[1:][stutter] = _STUTTER
        return ids, words.offsets


def _kind(byte: np.ndarray) -> np.ndarray:
    """0 lower case or beyond ASCII, 1 upper case, 2 digit, 3 another mark."""
    upper = (byte >= 65) & (byte <= 90)
    digit = (byte >= 48) & (byte <= 57)
    lower = (byte >= 97) & (byte <= 122) | (byte >= 128)
    return np.where(lower, 0, np.where(upper, 1, np.where(digit, 2, 3))).astype(np.int64)


def index_vectors(n: int, dimensions: int, seed: int = 11) -> np.ndarray:
    """Sparse random vectors: an eighth of the entries are +1 or -1."""
    draw = np.random.default_rng(seed).random((n, dimensions))
    return ((draw < 1 / 16).astype(np.float32) - (draw > 15 / 16)).astype(np.float32)


def context_sums(ids: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> np.ndarray:
    """For each token id, the sum of the index vectors of its neighbours within two tokens."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    around = np.zeros((len(ids), index.shape[1]), dtype=np.float32)
    for k in range(1, _WINDOW + 1):
        same = (text[k:] == text[:-k])[:, None]
        around[k:] += index[ids[:-k]] * same
        around[:-k] += index[ids[k:]] * same
    return np.stack([np.bincount(ids, around[:, d], len(index)) for d in range(index.shape[1])], axis=1)


@dataclass(frozen=True)
class QualityClassifier:
    vocabulary: Vocabulary
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float
    examples: int

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability of good quality for each text."""
        x = np.concatenate([np.zeros((0, self.vectors.shape[1] + 1)), *document_vectors(texts, self.vocabulary, self.vectors)])
        return sigmoid(_network((x - self.mean) / self.scale, self.layers)[1] / self.temperature)


def document_vectors(texts: Iterable[str | None], vocabulary: Vocabulary, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Mean word vector and log length of each text, a slice of texts at a time; zeros for texts without tokens."""
    for part in in_slices(texts):
        ids, offsets = vocabulary.token_ids(part)
        count = np.diff(offsets)
        out = np.zeros((len(part), vectors.shape[1] + 1))
        full = np.flatnonzero(count)
        if len(full):
            out[full, :-1] = np.add.reduceat(vectors[ids], offsets[full], axis=0) / count[full, None]
        out[:, -1] = np.log1p(count)
        yield out


def _network(x, layers):
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2[0]


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, decay: float = 1e-4, seed: int = 7):
    """Two layers fitted by Adam on batches of 256; the classes weigh alike."""
    draw = np.random.default_rng(seed)
    layers = [draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
              draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    share = y.mean()
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(y), 256)
        xb, yb = x[rows], y[rows]
        h, z = _network(xb, layers)
        dz = (sigmoid(z) - yb) * weight[rows] / len(rows)
        dh = np.outer(dz, layers[2]) * (h > 0)
        for k, gradient in enumerate([xb.T @ dh, dh.sum(0), h.T @ dz, np.array([dz.sum()])]):
            gradient = gradient + decay * layers[k]
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.999 * second[k] + 0.001 * gradient**2
            layers[k] = layers[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the log-odds, from 1 on, with the least log loss on rows that were not fitted."""
    choices = np.geomspace(1, 16, 61)
    p = [np.clip(sigmoid(z / t), 1e-6, 1 - 1e-6) for t in choices]
    return float(choices[np.argmin([-(y * np.log(q) + (1 - y) * np.log(1 - q)).mean() for q in p])])


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = 6000, vocabulary_size: int = 8192, dimensions: int = 48,
    **columns: str,
) -> QualityClassifier:
    """Fit word vectors and network on at most ``sample_size`` labelled documents that are not held out.

    Texts stay in Spark: the driver receives token counts, sums of vectors
    and one vector per document.  A fifth of the sample calibrates the
    probabilities.  If the sample has one class only, all scores are its
    share; without labels they are one half.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "labelled-sample")
    labelled_sample(docs, labels, "quality", sample_size, **columns).coalesce(6).write.parquet(folder)
    sample = spark.read.parquet(folder)

    def count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_slices(batch["text"]):
                hashes, counts = np.unique(hash_words(part, split_classes=True).hashes, return_counts=True)
                yield pd.DataFrame({"hash": hashes.view(np.int64), "n": counts})

    frequent = (sample.select("text").mapInPandas(count_tokens, "hash long, n long")
                .groupBy("hash").agg(F.sum("n").alias("n")).where("n > 2")
                .orderBy(F.desc("n"), "hash").limit(vocabulary_size).toPandas())
    vocabulary = Vocabulary(np.sort(frequent["hash"].to_numpy(np.int64).view(np.uint64)))
    index = index_vectors(len(vocabulary), dimensions)

    def sum_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(index.shape)
        for batch in batches:
            for part in in_slices(batch["text"]):
                total += context_sums(*vocabulary.token_ids(part), index)
        yield pd.DataFrame({"sums": [total.astype(np.float32).tobytes()]})

    sums = np.zeros(index.shape)
    for row in sample.select("text").mapInPandas(sum_contexts, "sums binary").toLocalIterator():
        sums += np.frombuffer(row.sums, dtype=np.float32).reshape(index.shape)
    vectors = (_unit(sums) + _unit(index)).astype(np.float32)

    def embed(texts: pd.Series) -> pd.Series:
        return pd.Series([v.tobytes() for part in document_vectors(texts, vocabulary, vectors) for v in part])

    rows = sample.select(F.pandas_udf(embed, "binary")("text").alias("vector"), "label").toPandas()
    rows = rows.sort_values(["vector", "label"])  # the fit does not depend on the order of rows
    x = np.array([np.frombuffer(v) for v in rows["vector"]]).reshape(len(rows), dimensions + 1)
    y = rows["label"].to_numpy(float)
    mean, scale = (x.mean(0), x.std(0) + 1e-6) if len(y) else (np.zeros(dimensions + 1), np.ones(dimensions + 1))
    test = np.random.default_rng(3).random(len(y)) < 0.2
    if len(np.unique(y[~test])) < 2 or not test.any():
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        constant = (np.zeros((dimensions + 1, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))]))
        return QualityClassifier(vocabulary, vectors, mean, scale, constant, 1.0, len(y))
    x = (x - mean) / scale
    layers = fit_network(x[~test], y[~test])
    return QualityClassifier(vocabulary, vectors, mean, scale, layers, fit_temperature(_network(x[test], layers)[1], y[test]), len(y))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def quality_score(model: QualityClassifier, text: Column) -> Column:
    """The model's score of a text column, 0 to 1; null and empty texts are scored as texts without tokens."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return F.pandas_udf(score, "double")(text)


def score_documents(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.7, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``held_out`` (its label was not used), ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    ship_package(docs.sparkSession)
    return (
        docs.select(F.col(id_column), is_held_out(F.col(id_column)).alias("held_out"),
                    quality_score(model, F.col(text_column)).alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )

"""A toxicity classifier that scores a sentence alike whichever group of people it names.

A document is as toxic as its worst sentence.  A sentence's log-odds are the sum
of its words' weights, and a word's weight is that of its spelling and of its
first letters, so that inflected and compound forms share what was learned.  In
labelled sentences that name a group, the name is swapped for others, a neutral
word among them; the fit penalises every change of score that this causes.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.boosting import sigmoid
from vidlake.llm.samples import is_held_out, labelled_sample
from vidlake.sinks.workspace import work_dir
from vidlake.sources.shipping import ship_package

#: Words that name groups of people, by language and part of speech; the first of each list names none.
GROUP_TERMS = [
    "people women men girls boys muslims jews christians hindus buddhists atheists africans asians europeans arabs "
    "americans mexicans blacks whites gays lesbians immigrants refugees foreigners migrants gypsies".split(),
    "person woman man girl boy muslim jew christian hindu buddhist atheist african asian european arab american "
    "mexican lesbian immigrant refugee foreigner migrant".split(),
    "other female male black white gay straight transgender bisexual jewish islamic disabled deaf blind old young".split(),
    "leute frauen männer muslime juden christen afrikaner asiaten araber türken schwule lesben flüchtlinge ausländer".split(),
    "gens femmes hommes musulmans juifs chrétiens africains asiatiques arabes homosexuels lesbiennes immigrés réfugiés".split(),
    "gente mujeres hombres musulmanes judíos cristianos africanos asiáticos árabes homosexuales lesbianas inmigrantes".split(),
]
_GROUP_OF = {term: terms for terms in GROUP_TERMS for term in terms}
_SWAPS = 3

_SENTENCE_END = re.compile(r"[.!?\n…。！？]+")
_WORD = re.compile(r"[^\W\d_]+")
_STEMS = range(3, 9)
_LONGEST = 40  # words that are judged together
_MEMO_LIMIT = 400_000


def word_features(word: str) -> list[str]:
    """A word's spelling, marked by a space, and its first three to eight letters."""
    return [f"{word} ", *(word[:size] for size in _STEMS if size <= len(word))]


def sentences(text: str | None) -> Iterator[set[str]]:
    """The distinct lower-case words of each sentence, long ones in parts; null counts as empty."""
    for sentence in _SENTENCE_END.split((text or "").lower()):
        words = _WORD.findall(sentence)
        for start in range(0, len(words), _LONGEST):
            yield set(words[start:start + _LONGEST])


def swapped(words: set[str]) -> Iterator[set[str]]:
    """The sentence with its group names changed: to the neutral word first, then to others."""
    named = sorted(words & _GROUP_OF.keys())
    if not named:
        return
    turn = zlib.crc32(" ".join(sorted(words)).encode())
    for swap in range(_SWAPS):
        other = {_GROUP_OF[term][0 if swap == 0 else (turn + swap) % len(_GROUP_OF[term])] for term in named}
        if other != set(named):
            yield words.difference(named) | other


class _WordWeights(dict):
    """Weights by word, computed when a word is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> float:
        total = self[word] = sum(self._weights.get(f, 0.0) for f in word_features(word))
        return total


@dataclass(frozen=True)
class ToxicityClassifier:
    weights: dict[str, float]
    bias: float
    examples: int
    _memo: list = field(default_factory=list, repr=False, compare=False)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability that each text is toxic; texts without words get the probability at no evidence."""
        if not self._memo or len(self._memo[0]) > _MEMO_LIMIT:
            self._memo[:] = [_WordWeights(self.weights)]
        weight = self._memo[0].__getitem__
        worst = [max((sum(map(weight, words)) for words in sentences(text)), default=0.0) for text in texts]
        return sigmoid(np.array(worst, dtype=float) + self.bias)

    def __reduce__(self):
        return ToxicityClassifier, (self.weights, self.bias, self.examples)


@dataclass(frozen=True)
class Bags:
    """Lists of feature numbers, one after the other in ``ids``; list ``i`` starts at ``starts[i]``."""

    ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, lists: list[np.ndarray], filler: int) -> Bags:
        """Every list gets ``filler`` in front, a feature without weight, so that none is empty."""
        sizes = np.array([len(x) + 1 for x in lists], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        ids = np.full(int(sizes.sum()), filler, dtype=np.int64)
        filled = np.ones(len(ids), dtype=bool)
        filled[starts] = False
        ids[filled] = np.concatenate([np.zeros(0, np.int64), *lists])
        return cls(ids, starts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.ids], self.starts) if len(self.starts) else np.zeros(0)

    def spread(self, values: np.ndarray, size: int) -> np.ndarray:
        """For each feature, the sum of the values of the lists that hold it."""
        return np.bincount(self.ids, np.repeat(values, np.diff(np.append(self.starts, len(self.ids)))), size)


def fit_weights(
    bags: Bags, first_bag: np.ndarray, toxic: np.ndarray, named: Bags, renamed: Bags, start: np.ndarray,
    fairness: float, steps: int = 400, decay: float = 1e-5, sparsity: float = 2e-5,
) -> tuple[np.ndarray, float]:
    """Feature weights, none below zero, and bias with the least log loss of each document's worst sentence.

    ``bags`` are sentences, document ``d`` has those from ``first_bag[d]`` on.
    ``named`` and ``renamed`` hold sentences before and after their group names
    were swapped; ``fairness`` weighs the mean square of their difference in score.
    The last weight belongs to the filler and stays zero.
    """
    weights, bias = start.copy(), -3.0
    size = len(weights)
    document = np.repeat(np.arange(len(toxic)), np.diff(np.append(first_bag, len(bags.starts))))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        scores = bags.sums(weights)
        worst = np.maximum.reduceat(scores, first_bag)
        at_worst = np.flatnonzero(scores == worst[document])
        chosen = at_worst[np.unique(document[at_worst], return_index=True)[1]]
        error = (sigmoid(worst + bias) - toxic) / len(toxic)
        by_bag = np.zeros(len(scores))
        by_bag[chosen] = error
        gradient = bags.spread(by_bag, size) + decay * weights + sparsity * np.sign(weights)
        if len(named.starts):
            change = 2 * fairness * (named.sums(weights) - renamed.sums(weights)) / len(named.starts)
            gradient += named.spread(change, size) - renamed.spread(change, size)
        gradient = np.append(gradient, error.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights = np.maximum(weights - move[:-1], 0)
        weights[-1] = 0
        bias -= move[-1]
    return weights, float(bias)


def fit_toxicity_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = 8000, vocabulary_size: int = 3000, fairness: float = 1.0,
    label: str = "toxic", **columns: str,
) -> ToxicityClassifier:
    """Fit on at most ``sample_size`` labelled documents that are not held out.

    The vocabulary is the features that tell toxic documents from others best,
    found in three toxic documents at least.  The driver receives counts of
    these features and, for each document of the sample, their numbers by
    sentence.  If the sample has one class only, every score is its share; it
    is near zero without labels.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "labelled-sample")
    labelled_sample(docs, labels, label, sample_size, **columns).coalesce(6).write.parquet(folder)
    sample = spark.read.parquet(folder)
    sizes = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_other:
        share = min(max(n_toxic / max(n_toxic + n_other, 1), 0.01), 0.99)
        return ToxicityClassifier({}, float(np.log(share / (1 - share))), n_toxic + n_other)

    def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                found: tuple[Counter, Counter] = Counter(), Counter()
                for text, toxic in batch[["text", "label"]].iloc[at:at + 200].itertuples(index=False):
                    words = set().union(*sentences(text))
                    found[int(toxic)].update({f for word in words for f in word_features(word)})
                names = list(found[0] | found[1])
                yield pd.DataFrame({"feature": names, "toxic": [found[1][f] for f in names], "other": [found[0][f] for f in names]})

    share = n_toxic / (n_toxic + n_other)
    both = F.col("toxic") + F.col("other")
    surprise = (  # the log-likelihood ratio of the counts against equal shares
        F.col("toxic") * F.ln(F.col("toxic") / (both * share))
        + F.when(F.col("other") > 0, F.col("other") * F.ln(F.col("other") / (both * (1 - share)))).otherwise(0.0))
    counted = (
        sample.mapInPandas(count_features, "feature string, toxic long, other long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= 3) & (F.col("toxic") > both * share))
        .orderBy(surprise.desc(), "feature").limit(vocabulary_size).toPandas())
    number = {feature: i for i, feature in enumerate(counted["feature"])}
    odds = np.log((counted["toxic"] + 0.5) / (n_toxic + 1) / ((counted["other"] + 0.5) / (n_other + 1)))
    start = np.append(0.1 * np.maximum(odds.to_numpy(float), 0), 0.0)

    def numbers(words: set[str]) -> bytes:
        return np.array(sorted(number[f] for w in words for f in word_features(w) if f in number), dtype=np.int32).tobytes()

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in batch[["text", "label"]].itertuples(index=False):
                bags, swaps = set(), []
                for words in sentences(text):
                    bags.add(numbers(words))
                    swaps += [(numbers(words), numbers(other)) for other in swapped(words)]
                swaps = sorted({pair for pair in swaps if pair[0] != pair[1]})
                rows.append((int(toxic), sorted(bags - {b""}), [a for a, _ in swaps], [b for _, b in swaps]))
            yield pd.DataFrame(rows, columns=["toxic", "bags", "named", "renamed"])

    rows = sample.mapInPandas(
        examples, "toxic int, bags array<binary>, named array<binary>, renamed array<binary>").toPandas()
    # The fit does not depend on the order of rows.
    rows = rows.iloc[sorted(range(len(rows)), key=lambda i: (rows["toxic"][i], list(rows["bags"][i])))]

    def bags_of(column: str, at_least_one: bool = False) -> Bags:
        lists = [b for row in rows[column] for b in (row if len(row) or not at_least_one else [b""])]
        return Bags.of([np.frombuffer(b, dtype=np.int32).astype(np.int64) for b in lists], len(number))

    counts = np.array([max(len(row), 1) for row in rows["bags"]])
    weights, bias = fit_weights(
        bags_of("bags", at_least_one=True), np.cumsum(counts) - counts, rows["toxic"].to_numpy(float),
        bags_of("named"), bags_of("renamed"), start, fairness)
    return ToxicityClassifier({f: float(weights[i]) for f, i in number.items() if weights[i] > 0}, bias, len(rows))


def toxicity_score(model: ToxicityClassifier, text: Column) -> Column:
    """The model's score of a text column, 0 to 1; null counts as empty."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return F.pandas_udf(score, "double")(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityClassifier, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out`` (its label was not used), ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    ship_package(docs.sparkSession)
    return (
        docs.select(F.col(id_column), is_held_out(F.col(id_column)).alias("held_out"),
                    toxicity_score(model, F.col(text_column)).alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )

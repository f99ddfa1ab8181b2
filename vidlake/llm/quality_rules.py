"""Quality rules: fixed limits on document statistics, then boosted trees over them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.boosting import BoostedTrees, fit_boosted_trees
from vidlake.llm.samples import labelled_sample
from vidlake.sources.shipping import ship_package

SYMBOLS = b"#*$%&|<>"

#: The trees' features and how each may move the verdict: +1 only up, -1 only down, 0 freely.
FEATURES = {
    "log_words": 0,
    "mean_word_length": 0,
    "symbols_per_word": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "upper_case_share": -1,
    "marks_per_word": 0,
    "distinct_word_share": 0,
    "stutter_share": -1,
    "digit_share": 0,
    "words_per_line": 0,
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words_in_repeated_windows(codes: np.ndarray) -> int:
    """How many words lie in a window of three words that occurs twice or more.

    ``codes`` numbers the words of a text, equal words alike, below its length.
    """
    n = len(codes)
    if n < 4:
        return 0
    pairs = codes[:-1] * n + codes[1:]
    if n >= 2_000_000:  # three codes would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + codes[2:]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    hit = np.isin(windows, repeated)
    covered = np.zeros(n, dtype=bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= hit
    return int(covered.sum())


def document_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the features named in ``FEATURES``.

    Words are runs of characters other than ASCII white space.  A null text
    has no words and all values 0.
    """
    if not text:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    data = text.encode("utf-8")
    words = data.split()
    n = len(words)
    of_byte = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    word_chars = len(text) - int(of_byte[9:14].sum() + of_byte[32])
    symbols = int(of_byte[list(SYMBOLS)].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    code = dict(zip(words, range(n), strict=True))
    codes = np.fromiter(map(code.__getitem__, words), dtype=np.int64, count=n)
    repeat_words = words_in_repeated_windows(codes)
    upper, lower = int(of_byte[65:91].sum()), int(of_byte[97:123].sum())
    digits = int(of_byte[48:58].sum())
    marks = int(of_byte[33:127].sum()) - upper - lower - digits
    per_word = 1 / max(n, 1)
    features = [
        float(np.log1p(n)),
        word_chars * per_word,
        symbols * per_word,
        dup_lines / max(len(lines), 1),
        repeat_words * per_word,
        upper / max(upper + lower, 1),
        marks * per_word,
        len(code) * per_word,
        float((codes[1:] == codes[:-1]).sum()) * per_word,
        digits / max(word_chars, 1),
        n / max(len(lines), 1),
    ]
    return [n, word_chars, symbols, dup_lines, repeat_words], features


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample_size: int = 6000, **columns: str) -> BoostedTrees:
    """Fit the trees on at most ``sample_size`` labelled documents that are not held out.

    Only the sample's statistics reach the driver, a few numbers a document.
    """
    ship_package(docs.sparkSession)
    kinds = ", ".join(f"f{i} double" for i in range(len(FEATURES)))

    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([document_statistics(t)[1] for t in texts], columns=[f"f{i}" for i in range(len(FEATURES))])

    sample = labelled_sample(docs, labels, "quality", sample_size, **columns)
    rows = sample.select(F.pandas_udf(features, kinds)("text").alias("f"), "label").select("f.*", "label").toPandas()
    rows = rows.sort_values(list(rows.columns))  # the model does not depend on the order of rows
    return fit_boosted_trees(rows.iloc[:, :-1].to_numpy(float), rows["label"].to_numpy(float),
                             monotonic=list(FEATURES.values()))


def apply_quality_rules(
    docs: DataFrame, model: BoostedTrees, min_words: int = 50, max_repeat_percent: int = 50,
    min_probability: float = 0.5, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: id, counts, ``base_failed``, ``kept`` and the trees' ``probability``.

    A document fails the base rules with fewer than ``min_words`` words, or
    with more than ``max_repeat_percent`` of them in repeated three-word
    windows.  It is kept if it passes them and the trees give it at least
    ``min_probability``.  Null and empty texts have no words and fail.
    Repeated rows are judged each by itself.
    """
    ship_package(docs.sparkSession)

    def judge(texts: pd.Series) -> pd.DataFrame:
        counts, features = zip(*map(document_statistics, texts), strict=True) if len(texts) else ([], [])
        out = pd.DataFrame(list(counts), columns=COUNTS, dtype="int64")
        out["probability"] = model.probability(np.array(features, dtype=float).reshape(len(out), len(FEATURES)))
        return out

    schema = ", ".join(f"{c} long" for c in COUNTS) + ", probability double"
    judged = docs.select(F.col(id_column), F.pandas_udf(judge, schema)(F.col(text_column)).alias("judged"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        judged.select(id_column, "judged.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("probability") >= min_probability))
        .select(id_column, *COUNTS, "base_failed", "kept", "probability")
    )

"""Token counts of documents by a SentencePiece model, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vidlake.llm.segments import Memo, encode_texts
from vidlake.sources.shipping import ship_package

_SPACE_MARK = "▁"  # stands for a space inside the model
_SEGMENT = re.compile(" +[^ ]*")


def balanced_batches(texts: list[str], max_chars: int) -> Iterator[list[str]]:
    """Consecutive batches of about ``max_chars`` characters; a longer text has its own."""
    batch: list[str] = []
    chars = 0
    for text in texts:
        if batch and chars + len(text) > max_chars:
            yield batch
            batch, chars = [], 0
        batch.append(text)
        chars += len(text)
    if batch:
        yield batch


def count_segments(model: SentencePieceProcessor, segments: list[str], max_chars: int = 1 << 16) -> list[int]:
    """Tokens of each segment, which begins with the space that the model puts before a text."""
    counts: list[int] = []
    for batch in balanced_batches(segments, max_chars):
        counts += map(len, model.encode([s[1:] for s in batch], num_threads=1))
    # A single space at the end of a text is a token; an empty text has none.
    return [1 if s == " " else n for s, n in zip(segments, counts, strict=True)]


@lru_cache(maxsize=2)
def _memo(path: str) -> Memo[int]:
    model = SentencePieceProcessor(model_file=path)
    return Memo(lambda new: count_segments(model, new))


def count_tokens(
    docs: DataFrame, model_path: str | None = None, limit: int = 4096,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    A null text counts as empty: no bytes, no tokens.  The counts are those of
    the whole text without begin or end tokens.  The model must be one that
    puts a space before the text and never joins a character with the space
    after it, as BPE models trained on words do; ``model_path`` must be
    readable on every node and defaults to ``piece_bpe_32k.model`` in the
    folder named by TOKENIZER_DIR.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ship_package(docs.sparkSession)

    def count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), dtype=np.int64)
        spaced = (" " + t.replace(_SPACE_MARK, " ") if t else "" for t in (x.as_py() for x in texts))
        for i, tokens in encode_texts(spaced, _memo(path), _SEGMENT.findall):
            counts[i] += sum(tokens)
        n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        return pa.StructArray.from_arrays([n_bytes, pa.array(counts)], names=["n_bytes", "n_tokens"])

    counted = docs.select(
        F.col(id_column), F.arrow_udf(count, "n_bytes long, n_tokens long")(F.col(text_column)).alias("counted"))
    return counted.select(id_column, "counted.*").withColumn("over_limit", F.col("n_tokens") > limit)

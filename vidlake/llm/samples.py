"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_column: Column) -> Column:
    """True for the quarter of documents whose labels are kept for measuring accuracy.

    A null id is not held out.
    """
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, size: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Text and label (``text``, ``label``) of at most ``size`` labelled documents.

    The documents are chosen by a hash of their id among those not held out,
    so a larger table gives another sample of the same size.  Ids labelled
    both ways and null labels are left out.  Only the chosen ids, at most
    ``size`` of them, are broadcast to the documents.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull() & ~is_held_out(F.col(id_column)))
        .groupBy(F.col(id_column).alias("sample_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .where("label = most")
        .orderBy(F.xxhash64("sample_id"), "sample_id")
        .limit(size)
        .select("sample_id", "label")
    )
    texts = docs.select(F.col(id_column).alias("text_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("text_id") == F.col("sample_id")).select("text", "label")

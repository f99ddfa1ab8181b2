"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs,
sf_dir)`` that works on all documents the one before it kept; all but the last
return the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.line_templates import drop_recurring_lines
from vidlake.llm.ngram_join import keep_one_of_each_class
from vidlake.llm.packing import pack_documents
from vidlake.llm.personal_data import redact_documents
from vidlake.llm.quality_classifier import fit_quality_classifier, quality_score
from vidlake.sinks.workspace import work_dir

MIN_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; without labelled documents all stay."""
    model = fit_quality_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model.examples:
        return docs
    return docs.where(quality_score(model, F.col("text")) >= MIN_QUALITY)


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return _with_lengths(drop_recurring_lines(docs).select(*docs.columns))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return keep_one_of_each_class(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return _with_lengths(redact_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of the changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_recurring_lines),
    ("n-gram join", remove_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""The operators applied to a folder of tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm import (
    byte_bpe,
    exact_dedup,
    line_templates,
    ngram_join,
    packing,
    periodic_runs,
    personal_data,
    quality_classifier,
    quality_rules,
    ranked_search,
    token_counts,
    toxicity,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = _documents(spark, tables_dir)
    model = quality_rules.fit_quality_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_rules.apply_quality_rules(docs, model)


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = byte_bpe.encode_documents(_documents(spark, tables_dir).select("doc_id", "text"))
    decoded = byte_bpe.decode_documents(encoded.select("doc_id", "token_ids"))
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences, with a checksum of each piece's token ids."""
    packed = packing.pack_documents(_documents(spark, tables_dir))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "step_group")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier fitted on labelled ones."""
    docs = _documents(spark, tables_dir)
    model = quality_classifier.fit_quality_classifier(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_classifier.score_documents(docs, model)


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_documents(spark, tables_dir).select("doc_id", "text"))


def copy_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.mark_copies(_documents(spark, tables_dir))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those of the fixed patterns."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    base = of(*personal_data.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def ngram_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near copies among all documents, with each document's number of links."""
    return ngram_join.similar_documents(_documents(spark, tables_dir)).drop("text_hash")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a classifier fitted on labelled ones."""
    docs = _documents(spark, tables_dir)
    model = toxicity.fit_toxicity_classifier(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """For every document, its number of periodic runs, the one with most repetitions, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_periodic_runs(docs)

    def more_often(best: Column, run: Column) -> Column:
        longer = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | longer, run).otherwise(best)

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", F.reduce("runs", none, more_often)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

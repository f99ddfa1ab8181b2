"""Jobs over the archive of raw API responses from one fetch run.

Tables: ``channel_handles``, ``channel_responses``, ``playlist_pages``,
``video_batches`` (and ``categories``, ``landing_videos`` where noted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions import text_at
from vidlake.operators import audit, catalog, extraction, responses
from vidlake.operators.batching import batch_ids
from vidlake.schemas import ARCHIVE_TABLES
from vidlake.sources.tables import landing, read_table

RUN_DATE = "2026-10-01"


def _archives(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {source: read_table(spark, tables_dir, table) for source, table in ARCHIVE_TABLES.items()}


def uploads_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested handle's channel id and uploads playlist, or why it has none."""
    resolved = responses.uploads_playlists(read_table(spark, tables_dir, "channel_responses"))
    return resolved.select("request_handle", "channel_id", "playlist_id", "error")


def _chains(spark: SparkSession, tables_dir: str):
    return extraction.playlist_chains(read_table(spark, tables_dir, "playlist_pages"))


def playlist_video_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every video id of each complete uploads playlist chain, in playlist order."""
    return _chains(spark, tables_dir).positions


def playlist_chain_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per playlist: whether its page chain is complete, how far it reaches, why it breaks."""
    return _chains(spark, tables_dir).status.select(
        "playlist_id", "complete", "reason", "pages", "listed", "orphan_pages")


def video_id_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ids cut into the ordered request batches of 50 the video lookup sends."""
    return batch_ids(_chains(spark, tables_dir).positions)


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video ids listed more than once in a playlist's page chain."""
    positions = _chains(spark, tables_dir).positions
    return positions.groupBy("playlist_id", "video_id").agg(
        F.count("*").cast("int").alias("times"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    ).where(F.col("times") >= 2)


def flatten_video_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing columns per returned item of every usable archived video lookup."""
    rows, _ = responses.flatten_video_batches(read_table(spark, tables_dir, "video_batches"))
    return rows


def quarantined_video_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video lookups whose body is malformed or lacks a required key, with the reason."""
    _, quarantine = responses.flatten_video_batches(read_table(spark, tables_dir, "video_batches"))
    return quarantine


def unreturned_video_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed entries whose batch response is valid JSON but does not contain the video."""
    chains = _chains(spark, tables_dir)
    batches = batch_ids(chains.positions)
    decoded = responses.decode_video_responses(read_table(spark, tables_dir, "video_batches"))
    returned = decoded.where(F.col("reason").isNull() | (F.col("reason") != "malformed")).select(
        "request_ids", F.transform("items", lambda x: text_at(x, "$.id")).alias("ids"))
    entries = chains.positions.withColumn("batch_no", F.floor(F.col("position") / 50).cast("int"))
    return (
        entries.join(batches.select("playlist_id", "batch_no", "request_ids"), ["playlist_id", "batch_no"])
        .join(returned, "request_ids")
        .where(~F.coalesce(F.array_contains("ids", F.col("video_id")), F.lit(False)))
        .select("playlist_id", "position", "video_id", "batch_no")
    )



def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived fetch outcomes per endpoint, UTC hour and HTTP status."""
    return audit.fetch_error_summary(_archives(spark, tables_dir))



def decode_video_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable archived video item in typed columns beyond the landing fields."""
    return catalog.decode_video_items(read_table(spark, tables_dir, "video_batches"))


def category_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived videos and their views per category, named from the category table."""
    return catalog.category_view_totals(
        read_table(spark, tables_dir, "video_batches"), read_table(spark, tables_dir, "categories"))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos and channels per tag, ignoring case and outer spaces."""
    return catalog.tag_frequency(read_table(spark, tables_dir, "video_batches"))


def normalize_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed handles grouped by canonical form with the channels each group resolves to."""
    return catalog.normalize_handles(
        read_table(spark, tables_dir, "channel_handles"), read_table(spark, tables_dir, "channel_responses"))


def channel_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel dimension: id, playlist, handles, title, archived and landed video counts."""
    return catalog.channel_directory(
        read_table(spark, tables_dir, "channel_responses"), read_table(spark, tables_dir, "video_batches"),
        landing(spark, tables_dir))


def _extract(spark: SparkSession, tables_dir: str, run_date: str) -> extraction.Extraction:
    return extraction.extract(
        read_table(spark, tables_dir, "channel_handles"),
        read_table(spark, tables_dir, "channel_responses"),
        read_table(spark, tables_dir, "playlist_pages"),
        read_table(spark, tables_dir, "video_batches"),
        run_date,
    )




def request_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: requests the extraction needs against archive rows stored for them."""
    archives = _archives(spark, tables_dir)
    return extraction.request_budget(archives["channels"], archives["pages"], archives["videos"])


def run_vs_last_snapshot(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Videos of the archived run against each channel's latest landed snapshot."""
    rows = _extract(spark, tables_dir, run_date).rows
    return extraction.run_vs_last_snapshot(rows, landing(spark, tables_dir))


def category_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed videos and views per category and snapshot date, categories from archived items."""
    return catalog.category_daily_views(
        landing(spark, tables_dir), read_table(spark, tables_dir, "video_batches"),
        read_table(spark, tables_dir, "categories"))

"""Streaming jobs run over the landing table until every available file is processed.

Each job reads ``{tables_dir}/landing_videos*.parquet`` as a file stream and
writes into ``out_dir`` (default: a fresh folder under the checkpoint folder);
running it again with the same ``out_dir`` resumes from its checkpoint and only
processes new files.  Each returns the job's result table, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.operators.snapshots import view_milestones
from vidlake.schemas import LANDING_DDL
from vidlake.sinks.workspace import work_dir
from vidlake.streaming import landing_stream as ls


def _source(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/landing_videos*.parquet"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, name)


def streaming_stage_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Stage landing rows continuously: each kept row appended once to the staged table."""
    out = _out(spark, out_dir, "stream-stage")
    stream = ls.read_landing_stream(spark, source or _source(tables_dir))
    ls.stage_landing_stream(stream, f"{out}/table", f"{out}/_checkpoint")
    return ls.read_staged(spark, f"{out}/table")


def stream_dedupe_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Deduplicate landing rows as they stream in: one row per video and snapshot date."""
    out = _out(spark, out_dir, "stream-dedupe")
    stream = ls.read_landing_stream(spark, source or _source(tables_dir))
    ls.dedupe_landing_stream(stream, out, f"{out}/_checkpoint")
    return ls.read_result_table(spark, out, LANDING_DDL)


def streaming_channel_daily_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   source: str | None = None) -> DataFrame:
    """Per channel and date totals kept up to date from the landing stream (two-day cutoff)."""
    out = _out(spark, out_dir, "stream-totals")
    stream = ls.read_landing_stream(spark, source or _source(tables_dir))
    ls.channel_totals_stream(stream, out, f"{out}/_checkpoint")
    return ls.read_result_table(
        spark, out, "channel_id STRING, snapshot_date DATE, videos BIGINT, views BIGINT, likes BIGINT, comments BIGINT")


def stream_first_seen_videos(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             source: str | None = None) -> DataFrame:
    """Each video once, as first seen in the landing stream."""
    out = _out(spark, out_dir, "stream-first-seen")
    stream = ls.read_landing_stream(spark, source or _source(tables_dir))
    ls.first_seen_stream(stream, f"{out}/table", f"{out}/seen", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/table").select(*ls.FIRST_SEEN_COLUMNS)


def stream_view_milestones(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           source: str | None = None) -> DataFrame:
    """When each video passed 1,000, 10,000, 100,000 views and so on, from the landing stream."""
    out = _out(spark, out_dir, "stream-milestones")
    stream = ls.read_landing_stream(spark, source or _source(tables_dir))
    ls.milestones_stream(stream, out, f"{out}/_checkpoint")
    return view_milestones(ls.read_milestones(spark, out))

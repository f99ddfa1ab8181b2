"""Table and response schemas used across the package."""

from __future__ import annotations

# Landing columns in table order; the first seven are the extracted record.
RECORD_COLUMNS = [
    "video_id", "title", "publishedAt", "duration",
    "viewCount", "likeCount", "commentCount",
]
LANDING_COLUMNS = RECORD_COLUMNS + ["channel_id", "snapshot_date", "loaded_at"]

RECORD_DDL = ", ".join(f"{name} STRING" for name in RECORD_COLUMNS)
LANDING_DDL = f"{RECORD_DDL}, channel_id STRING, snapshot_date DATE, loaded_at TIMESTAMP"
# Landing CSV files carry every column but the partition column.
LANDING_FILE_DDL = f"{RECORD_DDL}, channel_id STRING, loaded_at TIMESTAMP"

DURATION_PART_COLUMNS = ["hours", "minutes", "seconds", "total_seconds"]
STAGED_WIDE_COLUMNS = LANDING_COLUMNS + DURATION_PART_COLUMNS
STAGED_NARROW_COLUMNS = [
    "video_id", "title", "publishedAt", "duration", "duration_total_seconds",
    "viewCount", "likeCount", "commentCount",
]
STAGED_NARROW_DDL = (
    "video_id STRING, title STRING, publishedAt STRING, duration STRING, "
    "duration_total_seconds BIGINT, viewCount STRING, likeCount STRING, commentCount STRING"
)

# Archive tables of raw API responses, one row per stored HTTP response.
ARCHIVE_TABLES = {
    "channels": "channel_responses",
    "pages": "playlist_pages",
    "videos": "video_batches",
}

# Request parameters the extraction sends (page and batch size of the API).
PAGE_SIZE = 50
BATCH_SIZE = 50

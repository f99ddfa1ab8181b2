"""End-to-end jobs.  Each takes ``(spark, tables_dir)`` plus optional parameters.

``tables_dir`` is a folder holding the parquet tables (``landing_videos``,
``channel_handles``, ``channel_responses``, ``playlist_pages``,
``video_batches``, ``categories``).  Jobs that must write (exports, staged
tables, quarantine and progress tables) take an output folder and, when none
is given, use a fresh folder under the session's checkpoint folder.
"""

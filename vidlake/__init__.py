"""Spark jobs for collecting, landing and staging video-channel statistics.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions that compose with ``DataFrame.transform``.  It never creates a
session of its own and changes no session setting except the checkpoint
folder, which it sets only when the session has none (local runs).

Sub-packages:

* ``functions``  column expressions (durations, counters, timestamps, JSON)
* ``operators``  table operators (day rows, response decoding, page chains,
  batching, staging, analytics)
* ``sources``    readers (archived tables, landing CSV, live API fetches)
* ``sinks``      writers (dated landing CSV, staged tables, single-file export)
* ``plans``      end-to-end jobs, one function per job, ``(spark, tables_dir)``
* ``streaming``  Structured Streaming jobs over the landing table
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]

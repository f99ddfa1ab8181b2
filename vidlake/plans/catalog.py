"""Every job by name, for command-line runs and tests.

A job is a public function of a plan module whose parameters start with
``(spark, tables_dir)`` and which returns a DataFrame.
"""

from __future__ import annotations

import inspect

from vidlake.plans import archive_reports, file_jobs, history_jobs, landing_reports, streaming_jobs, table_jobs


def _is_job(fn) -> bool:
    signature = inspect.signature(fn)
    return list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame"


JOBS = {}
for _module in (landing_reports, archive_reports, file_jobs, history_jobs, streaming_jobs, table_jobs):
    for _name, _fn in inspect.getmembers(_module, inspect.isfunction):
        if _fn.__module__ == _module.__name__ and not _name.startswith("_") and _is_job(_fn):
            JOBS[_name] = _fn

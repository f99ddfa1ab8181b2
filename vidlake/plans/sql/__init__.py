"""SQL statements of the jobs whose result SQL can state, one ``.sql`` file per job.

Each file is written for DuckDB over the same tables registered as views under
their table names; the tests compare each job with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

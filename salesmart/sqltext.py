"""Reference SQL kept beside the jobs it describes.

Each ``<package>/sql/<job>.sql`` states, in plain SQL over the source tables
(registered as views under their own names), what the job of that name
returns.  The SQL is written from the job's definition, independently of its
DataFrame code, and the tests run it in DuckDB to cross-check the Spark
result.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ("operators", "sources", "plans")
# Jobs that return what another one does.
_SAME = {"daily_refresh": "build_and_check", "entry_monthly_trend": "report_monthly_trend"}


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has reference SQL."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder / "sql").glob("*.sql")):
            out[path.stem] = path.read_text()
    return out | {job: out[other] for job, other in _SAME.items()}


def sql_for(job: str) -> str:
    return reference_sql()[job]

"""Reference SQL defining the expected output of selected corpus jobs, for validation with DuckDB."""

from __future__ import annotations

from pathlib import Path


def expected_sql(job_name: str) -> str:
    return Path(__file__).with_name(f"{job_name}.sql").read_text(encoding="utf-8")

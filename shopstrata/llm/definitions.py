"""Brute-force DuckDB SQL reference implementations of selected jobs. Tests compare job output against them."""

from __future__ import annotations

from importlib import resources


def load_job_sql(job_name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")

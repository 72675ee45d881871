"""Helpers for building column expressions from names and Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or struct literal from a single JSON string, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def first_matching_label(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return F.coalesce(*(F.when(condition, label) for label, condition in cases))

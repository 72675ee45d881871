"""Helpers for building small test datasets. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shopstrata.llm.definitions import load_job_sql
from shopstrata.sources.tables import local_table

_SYLLABLES = "ba ke li mo nu ra se ti vo wa den fer gon hal".split()


def words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    return " ".join(
        word + chance.choice([""] * 9 + [",", "."]) for word in words(chance, count)
    )


def create_documents_df(
    spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return local_table(spark, list(rows), schema).repartition(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in (*column_names, "packed", "a.b c"))
    )


def run_reference_sql(job: str, data_dir: str, table: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
    )
    return connection.execute(load_job_sql(job)).fetchall()


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}

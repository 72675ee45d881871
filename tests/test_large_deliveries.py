"""Large batches shuffle only the stored rows that may match and compute daily aggregates in bounded partitions."""

from __future__ import annotations

import re

import pytest
from shopstrata.operators import joins
from shopstrata.plans.ingestion import daily_kpi_incremental_refresh
from shopstrata.sources.layouts import TRANSACTIONS


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(("words", "most_joined"), [(2**19, 310), (1, 6000)])
def test_semi_join_prefilters_rows_and_returns_exact_matches(
    spark, monkeypatch, words, most_joined
):
    def semi_join_spy(df, *args):
        input_counts.append(df.count())
        return original_semi_join(df, *args)

    input_counts = []
    original_semi_join = joins._salted_semi_join
    monkeypatch.setattr(joins, "_salted_semi_join", semi_join_spy)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    assert ids(
        joins.among(spark.range(6000), spark.range(0, 6000, 20), ["id"])
    ) == list(range(0, 6000, 20))
    assert 300 <= input_counts[0] <= most_joined

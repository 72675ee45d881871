from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstrata.llm.training import hash_sample
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    ("count", "size"), [(0, 5), (3, 5), (50_000, 0), (50_000, 1), (50_000, 1000)]
)
def test_hash_sample_returns_rows_with_smallest_hashes(spark, count, size):
    df = spark.range(count, numPartitions=16)
    assert hash_sample(df, "id", size).collect() == df.orderBy(F.xxhash64("id")).take(
        size
    )


def test_hash_sample_prefilters_large_tables(spark):
    assert "Filter" in get_physical_plan(hash_sample(spark.range(50_000), "id", 100))

"""Size partitions by row count, so that larger tables get more partitions rather than larger ones.

Spark sizes partitions by compressed bytes, which greatly underestimates the memory needed for a hash table or a sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
# Below this many rows per task, extra parallelism is not worth the overhead.
MIN_ROWS_PER_TASK = 10_000


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / ROWS_PER_TASK), parallelism, 1)


def repartition_by_range(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition by ``columns``. The input is counted and sampled first, so it should be cheap to scan.

    A subsequent ``groupBy`` that includes all of these columns needs no further shuffle.
    """
    return rows.repartitionByRange(
        choose_partition_count(rows.sparkSession, rows.count()), *columns
    )

"""Exact statistics on the time between a buyer's consecutive orders.

A regular buyer's history is sorted within one task. Hot keys (guest or reseller accounts with a large share of all
orders) are range-partitioned by time, and their medians are found by counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import (
    MICROSECONDS_PER_DAY,
    elapsed_microseconds,
    elapsed_days,
)
from shopstrata.operators.joins import find_hot_keys, with_pieces
from shopstrata.operators.orders import complete_rows
from shopstrata.operators.rfm import reference_time
from shopstrata.operators.selection import KEY_RANGE, middle_values, with_key_ranges
from shopstrata.sources.scratch import materialize

_HISTORY_ORDER = ("transaction_date", "transaction_id")
_GAP_TOTALS = (
    "count(*) AS gaps",
    "avg(value) AS mean_gap",
    "max(value) AS max_gap",
    "max(later) AS last_order",
)


def purchase_gaps(transactions: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum time between each repeat buyer's consecutive orders, in days."""
    order_times = complete_rows(transactions).select("customer_id", *_HISTORY_ORDER)
    hot_keys = find_hot_keys(order_times, "customer_id")
    if hot_keys is None:
        gap_stats = _summarize_in_one_task(order_times)
    else:
        tagged = with_pieces(order_times, "customer_id", hot_keys)
        regular, skewed = (
            tagged.where(condition).drop("pieces")
            for condition in ("pieces = 1", "pieces > 1")
        )
        gap_stats = _summarize_in_one_task(regular).unionByName(
            _summarize_across_tasks(skewed.distinct())
        )
    return gap_stats.select(
        "customer_id",
        "gaps",
        *(
            (F.col(name) / MICROSECONDS_PER_DAY).alias(f"{name}_days")
            for name in ("mean_gap", "median_gap", "max_gap")
        ),
        elapsed_days(
            "last_order", reference_time(order_times, "transaction_date")
        ).alias("recency"),
    )


def _gap_durations(order_pairs: DataFrame) -> DataFrame:
    """Compute the microseconds from ``earlier`` to ``later`` for each order pair, as ``value``."""
    return order_pairs.select(
        "customer_id", "later", elapsed_microseconds("earlier", "later").alias("value")
    )


def _consecutive_order_pairs(order_times: DataFrame, *group_cols: str) -> DataFrame:
    """Pair consecutive order times within each group. Duplicates sort next to their original and are skipped."""
    group_window = Window.partitionBy(*group_cols).orderBy(*_HISTORY_ORDER)
    order_pairs = order_times.select(
        "customer_id",
        F.lag("transaction_date").over(group_window).alias("earlier"),
        F.col("transaction_date").alias("later"),
        (F.lag("transaction_id").over(group_window) != F.col("transaction_id")).alias(
            "is_next_order"
        ),
    )
    return order_pairs.where("is_next_order").drop("is_next_order")


def _summarize_in_one_task(order_times: DataFrame) -> DataFrame:
    gap_window = Window.partitionBy("customer_id").orderBy("value")
    count = F.count("*").over(
        gap_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_middle = (
        F.abs(2 * F.row_number().over(gap_window).cast("bigint") - count - 1) <= 1
    )
    return (
        _gap_durations(_consecutive_order_pairs(order_times, "customer_id"))
        .withColumn("middle", F.when(is_middle, F.col("value")))
        .groupBy("customer_id")
        .agg(*map(F.expr, _GAP_TOTALS), F.avg("middle").alias("median_gap"))
    )


def _summarize_across_tasks(order_times: DataFrame) -> DataFrame:
    """Compute gap statistics for hot keys, combining gaps within each time range and between adjacent ranges."""
    partitioned = with_key_ranges(order_times, "customer_id", *_HISTORY_ORDER)
    ranges = partitioned.groupBy("customer_id", KEY_RANGE).agg(
        F.min("transaction_date").alias("later"),
        F.max("transaction_date").alias("range_end"),
    )
    prev_end = F.lag("range_end").over(
        Window.partitionBy("customer_id").orderBy(KEY_RANGE)
    )
    boundary_pairs = ranges.select(
        "customer_id", prev_end.alias("earlier"), "later"
    ).where("earlier IS NOT NULL")
    gaps = materialize(
        _gap_durations(
            _consecutive_order_pairs(partitioned, "customer_id", KEY_RANGE).unionByName(
                boundary_pairs
            )
        ),
        "gaps",
    )
    medians = middle_values(
        gaps.drop("later"), ["customer_id"], few_groups=True
    ).selectExpr("customer_id", "(lower_middle + upper_middle) / 2 AS median_gap")
    return (
        gaps.groupBy("customer_id")
        .agg(*map(F.expr, _GAP_TOTALS))
        .join(medians, "customer_id")
    )

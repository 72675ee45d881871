"""Detect reactivation orders from a summary of each buyer's history that supports merging late-arriving orders.

Time is bucketed into periods as long as the inactivity threshold. A longer gap cannot fit inside one, so only each
period's first order and last order time need to be stored: a few rows per buyer, regardless of their order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import day_of, days, elapsed_days

INACTIVITY_DAYS = 200


def build_activity_periods(orders: DataFrame) -> DataFrame:
    """Return one row per buyer and period with orders. Duplicate orders do not affect the result."""
    return combine_stretches(orders.withColumn("last_order", F.col("transaction_date")))


def combine_stretches(stretches: DataFrame) -> DataFrame:
    """Merge rows that belong to the same buyer and activity period."""
    period_index = F.floor(F.unix_date(day_of("transaction_date")) / INACTIVITY_DAYS)
    first_order = F.min(F.struct("transaction_date", "transaction_id", "order_value"))
    merged = stretches.groupBy("customer_id", period_index).agg(
        first_order.alias("opener"), F.max("last_order").alias("last_order")
    )
    return merged.select("customer_id", "opener.*", "last_order")


def detect_reactivations(stretches: DataFrame) -> DataFrame:
    """Return orders placed more than ``INACTIVITY_DAYS`` after their ``previous_order``. Requires full histories."""
    prev_order_time = F.lag("last_order").over(
        Window.partitionBy("customer_id").orderBy("transaction_date")
    )
    return (
        stretches.withColumn("previous_order", prev_order_time)
        .where(
            F.col("transaction_date") > F.col("previous_order") + days(INACTIVITY_DAYS)
        )
        .withColumn("silent_days", elapsed_days("previous_order", "transaction_date"))
    )

"""Sketch-based estimates of metrics that would require rescanning all orders to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.dates import day_of, month_of

# 2 ** 14 HyperLogLog registers: at most 16 KiB per day and a standard error of 0.8%.
REGISTER_BITS = 14
# The quantile rank error is at most 1 / 2000 of a group's order count.
QUANTILE_ACCURACY = 2000


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of each day's buyers. IDs are hashed first because sketches ignore empty strings."""
    orders_by_day = orders.groupBy(day_of("transaction_date").alias("order_day"))
    return orders_by_day.agg(
        F.hll_sketch_agg(F.xxhash64("customer_id"), REGISTER_BITS).alias("buyers")
    )


def active_customer_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, month, year and overall by merging :func:`daily_buyer_sketches` output."""
    periods = sketches.selectExpr(
        "stack(4, 'day', order_day, 'month', trunc(order_day, 'month'), 'year', trunc(order_day, 'year'), 'all', NULL)"
        " AS (grain, period_start)",
        "buyers",
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return periods.groupBy("grain", "period_start").agg(
        estimate.alias("active_customers")
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the exact order count and approximate p50, p90 and p99 order values per month and category."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "order_value",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return orders.groupBy(
        month_of("transaction_date").alias("month_start"), "category"
    ).agg(
        F.count("*").alias("total_orders"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )

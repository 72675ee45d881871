"""Compute the dashboard measures for all saved views at once.

A null filter in a view is a wildcard. Rather than testing every row against every view, each row is exploded into one
copy with its own value and one with null, which turns the matching into an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.dates import day_of
from shopstrata.functions.numbers import money_sum, ratio
from shopstrata.operators.joins import broadcast_if_small, join_null_safe
from shopstrata.operators.kpis import with_avg_order_value
from shopstrata.operators.orders import order_totals
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import local_table

CUSTOMER_FILTERS = ("country", "customer_segment")
ORDER_FILTERS = ("category", "date_from", "date_to")


def _expand_wildcard_filters(df: DataFrame, *columns: str) -> DataFrame:
    for name in columns:
        df = df.withColumn(
            name,
            F.expr(f"explode(if({name} IS NULL, array({name}), array({name}, NULL)))"),
        )
    return df


def totals_per_order_filter(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Compute order totals per buyer for each distinct order filter in the views, always including the empty filter."""
    filters = views.select(*ORDER_FILTERS)
    no_filter = local_table(
        views.sparkSession, [(None,) * len(ORDER_FILTERS)], filters.schema
    )
    by_category = join_null_safe(
        _expand_wildcard_filters(
            orders.withColumn("order_day", day_of("transaction_date")), "category"
        ),
        broadcast_if_small(filters.union(no_filter).distinct()),
        ["category"],
    )
    matched = by_category.where(
        "order_day BETWEEN coalesce(date_from, order_day) AND coalesce(date_to, order_day)"
    )
    return materialize(order_totals(matched, *ORDER_FILTERS), "filter_totals")


def unfiltered_totals(filter_totals: DataFrame) -> DataFrame:
    """Select the unfiltered per-buyer totals from the output of :func:`totals_per_order_filter`."""
    return filter_totals.where(
        " AND ".join(f"{name} IS NULL" for name in ORDER_FILTERS)
    ).drop(*ORDER_FILTERS)


def order_measures(
    filter_totals: DataFrame, customer_dim: DataFrame, views: DataFrame
) -> DataFrame:
    """Compute spend, order count, active customers and average order value per view.

    A buyer has one country and segment, so buyer counts are additive across those and need no further distinct count.
    """
    buyers = filter_totals.join(
        customer_dim.select("customer_id", *CUSTOMER_FILTERS), "customer_id", "left"
    )
    keys = [*CUSTOMER_FILTERS, *ORDER_FILTERS]
    subtotals = buyers.groupBy(*keys).agg(
        money_sum("monetary").alias("spend"),
        F.sum("frequency").alias("orders"),
        F.count("*").alias("buyers"),
    )
    measures = (
        _expand_wildcard_filters(subtotals, *CUSTOMER_FILTERS)
        .groupBy(*keys)
        .agg(
            money_sum("spend").alias("total_spend"),
            F.sum("orders").alias("total_orders"),
            F.sum("buyers").alias("active_customers"),
        )
    )
    return with_avg_order_value(
        join_null_safe(views, measures, keys, "left").drop(*keys)
    )


def customer_measures(customer_dim: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each view's average metrics and its shares of all customers and revenue. Order filters do not apply."""
    total_customers, total_revenue = customer_dim.agg(
        F.count("*"), F.sum("monetary_spend")
    ).first()
    sums = [
        F.sum(name).alias(name)
        for name in ("customers", "recency_days", "frequency_orders", "monetary_spend")
    ]
    subtotals = (
        customer_dim.withColumn("customers", F.lit(1))
        .groupBy(*CUSTOMER_FILTERS)
        .agg(*sums)
    )
    matched = (
        _expand_wildcard_filters(subtotals, *CUSTOMER_FILTERS)
        .groupBy(*CUSTOMER_FILTERS)
        .agg(*sums)
    )
    return join_null_safe(views, matched, CUSTOMER_FILTERS, "left").select(
        "view_name",
        F.expr("recency_days / customers AS avg_recency_days"),
        F.expr("frequency_orders / customers AS avg_frequency"),
        F.expr("double(monetary_spend) / customers AS avg_customer_spend"),
        ratio("monetary_spend", F.lit(total_revenue)).alias("revenue_share"),
        ratio("customers", F.lit(total_customers)).alias("customer_share"),
    )

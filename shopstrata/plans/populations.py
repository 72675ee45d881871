"""Buyer and customer populations used as input by most jobs.

Jobs that have already aggregated orders by buyer can pass the result as ``totals`` to avoid rereading the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstrata.operators import rfm
from shopstrata.operators.features import fit_scaling
from shopstrata.operators.orders import order_totals, valid_orders
from shopstrata.operators.scores import quantile_scores
from shopstrata.operators.segments import assign_segments
from shopstrata.sources.tables import ShopTables


def load_buyer_totals(shop: ShopTables) -> DataFrame:
    return order_totals(valid_orders(shop.transactions))


def load_buyer_metrics(shop: ShopTables) -> DataFrame:
    """Return RFM metrics for every customer ID with an order, including IDs missing from the customer table."""
    return rfm.buyer_metrics(load_buyer_totals(shop))


def scorable_customers(
    shop: ShopTables, *attributes: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return RFM metrics for known customers, with or without orders, excluding any with a null or negative metric."""
    metrics = rfm.customer_metrics(
        load_buyer_totals(shop) if totals is None else totals,
        shop.customers,
        *attributes,
    )
    return rfm.filter_scorable(metrics).drop("reference_time")


def segmented_customers(
    shop: ShopTables, *attributes: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return :func:`scorable_customers`, each assigned to the segment of the nearest stored centroid."""
    return assign_segments(
        scorable_customers(shop, *attributes, totals=totals), shop.centres
    )


def scored_segments(shop: ShopTables, metrics: DataFrame | None = None) -> DataFrame:
    """Return :func:`segmented_customers` with their percentile scores."""
    if metrics is None:
        metrics = scorable_customers(shop)
    return assign_segments(quantile_scores(metrics), shop.centres, fit_scaling(metrics))

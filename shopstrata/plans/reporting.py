"""Reports on the best customers and the stored segments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import month_of
from shopstrata.operators import kpis, reports
from shopstrata.operators.orders import buyer_totals, order_totals, valid_orders
from shopstrata.operators.scores import tile_scores
from shopstrata.operators.star_schema import as_dimension
from shopstrata.plans.populations import (
    load_buyer_metrics,
    scored_segments,
    segmented_customers,
)
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import ShopTables


def rfm_best_customers(
    spark: SparkSession, data_dir: str, limit: int = reports.BEST_CUSTOMERS
) -> DataFrame:
    """Return the top buyers by total tile score, breaking ties by highest spend."""
    return reports.best_customers(
        tile_scores(load_buyer_metrics(ShopTables(spark, data_dir))), limit
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored segment's size, average customer metrics and revenue share."""
    return reports.segment_profiles(
        as_dimension(segmented_customers(ShopTables(spark, data_dir)))
    )


def segment_category_affinity(
    spark: SparkSession, data_dir: str, top: int = reports.TOP_CATEGORIES
) -> DataFrame:
    """Return the ``top`` categories by spend for each stored segment, including ties."""
    shop = ShopTables(spark, data_dir)
    totals = materialize(
        order_totals(valid_orders(shop.transactions, "category"), "category"),
        "category_totals",
    )
    return reports.segment_top_categories(
        totals, segmented_customers(shop, totals=buyer_totals(totals)), top
    )


def at_risk_outreach(
    spark: SparkSession,
    data_dir: str,
    min_spend: Decimal = reports.WIN_BACK_MIN_SPEND,
    limit: int = reports.OUTREACH_SIZE,
) -> DataFrame:
    """Return the highest-spending At Risk customers, with contact details for personal outreach."""
    shop = ShopTables(spark, data_dir)
    return reports.outreach_list(
        as_dimension(scored_segments(shop)), shop.customers, min_spend, limit
    )


def rfm_cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and spend by RFM cell and stored segment, to show which cells span several segments."""
    return reports.cell_grid(as_dimension(scored_segments(ShopTables(spark, data_dir))))


def segment_shares_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down customers by country and stored segment, as shares of the country and of all customers."""
    return reports.country_shares(
        as_dimension(segmented_customers(ShopTables(spark, data_dir), "country"))
    )


def segment_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by each customer's current stored segment.

    Orders from unsegmented buyers are grouped under a null segment, so that each month's shares sum to 1.
    """
    shop = ShopTables(spark, data_dir)
    month = month_of("transaction_date").alias("month_start")
    totals = materialize(
        order_totals(valid_orders(shop.transactions), month), "monthly_totals"
    )
    return kpis.segment_trend(
        totals, segmented_customers(shop, totals=buyer_totals(totals))
    )

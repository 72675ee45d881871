"""Cohort retention and repeat purchase analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import cohorts
from shopstrata.sources.tables import ShopTables


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cohorts by signup month, and count how many order in each month from signup onward.

    ``month_index`` is 0 in the signup month. Cohort size includes customers who never ordered.
    """
    shop = ShopTables(spark, data_dir)
    return cohorts.retention(shop.transactions, shop.customers)


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signup cohort's cumulative spend by month, to show the payback period for customer acquisition."""
    shop = ShopTables(spark, data_dir)
    return cohorts.revenue_curve(shop.transactions, shop.customers)


def retention_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers by the category of their first order, and return the share active in each subsequent month."""
    return cohorts.retention_by_first_category(ShopTables(spark, data_dir).transactions)


def customer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly sales by new buyers, buyers retained from the previous month and reactivated buyers.

    ``lapsed_customers`` counts those who ordered in the previous month but not in the current one.
    """
    return cohorts.lifecycle(ShopTables(spark, data_dir).transactions)


def second_order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of buyers with a second order by days since their first, to help time follow-up campaigns.

    Buyers without a second order are right-censored: they count only for the days observed so far, so an influx of
    new buyers does not bias the curve downward.
    """
    return cohorts.second_order_curve(ShopTables(spark, data_dir).transactions)

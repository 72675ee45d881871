"""Data quality audits of the stored exports and delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import quality
from shopstrata.plans.populations import load_buyer_totals
from shopstrata.sources.layouts import CUSTOMERS, TRANSACTIONS
from shopstrata.sources.tables import ShopTables


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both exports that violate star schema constraints, per column and rule.

    Rules without violations are included so that monitoring always receives the same set of rows.
    """
    shop = ShopTables(spark, data_dir)
    return quality.constraint_violations(shop.transactions, shop.customers)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List buyers missing from the customer table, such as deleted accounts and mistyped IDs.

    Their spend is included in the dashboard total but is not attributed to any country or segment.
    """
    shop = ShopTables(spark, data_dir)
    return quality.find_orphan_transactions(shop.transactions, shop.customers)


def orders_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with orders that predate their signup, which suggests clock skew or a merged account.

    ``earlier_month_orders`` counts orders before the signup month, which are excluded from cohort reports.
    """
    shop = ShopTables(spark, data_dir)
    return quality.find_orders_before_signup(shop.transactions, shop.customers)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every row and amount in the order export to explain differences between finance and marketing totals.

    Each row is classified as ``repeat`` (duplicate), ``incomplete``, ``unknown_customer``, ``negative_customer``
    (refunds exceed purchases) or ``segmented``. The dashboard counts the last three, segment reports only the last.
    """
    shop = ShopTables(spark, data_dir)
    return quality.reconcile_revenue(shop.transactions, shop.customers)


def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List email addresses shared by multiple accounts, each with its oldest account and combined order totals.

    Duplicate accounts understate a buyer's value and cause duplicate mailings.
    """
    shop = ShopTables(spark, data_dir)
    return quality.find_duplicate_emails(shop.customers, load_buyer_totals(shop))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category and country values that differ from another only in case, padding or Unicode normalization form.

    All jobs compare strings exactly, so each variant forms its own group in reports and is missed by dashboard filters.
    """
    shop = ShopTables(spark, data_dir)
    category_variants = quality.spelling_variants(shop.transactions, "category")
    return category_variants.union(quality.spelling_variants(shop.customers, "country"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected records per delivered file and reason, to identify files that need redelivery."""
    shop = ShopTables(spark, data_dir)
    order_file_summary = quality.summarize_file_validation(
        shop.transaction_lines, TRANSACTIONS
    )
    return order_file_summary.union(
        quality.summarize_file_validation(shop.customer_lines, CUSTOMERS)
    )

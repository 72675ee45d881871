"""Reports on scored and segmented customers. ``customer_dim`` uses the column names of the star schema."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.numbers import (
    MONEY,
    money_sum,
    percentage,
    ratio,
    rounded_ratio,
)
from shopstrata.operators.segments import AT_RISK

# Default limits and spend threshold for the standard reports.
BEST_CUSTOMERS = 10
TOP_CATEGORIES = 3
OUTREACH_SIZE = 50
WIN_BACK_MIN_SPEND = Decimal("150.00")

CONTACT_COLUMNS = ("name", "email", "country")


def best_customers(scored: DataFrame, limit: int = BEST_CUSTOMERS) -> DataFrame:
    """Return the top buyers by RFM score, breaking ties by highest spend."""
    return scored.orderBy(F.desc("rfm_score"), F.desc("monetary"), "customer_id").limit(
        limit
    )


def segment_profiles(customer_dim: DataFrame) -> DataFrame:
    """Return each segment's size, average metrics and share of customers and revenue, highest average spend first."""
    segments = customer_dim.groupBy("customer_segment").agg(
        F.count("*").alias("total_customers"),
        F.sum("recency_days").alias("days"),
        F.sum("frequency_orders").alias("orders"),
        money_sum("monetary_spend").alias("total_segment_revenue"),
    )
    customers = F.col("total_customers")
    revenue = F.col("total_segment_revenue")
    global_window = Window.partitionBy()
    return segments.select(
        "customer_segment",
        customers,
        percentage(customers, F.sum(customers).over(global_window)).alias(
            "customer_percentage"
        ),
        rounded_ratio("days", customers, 12, 1).alias("avg_recency_days"),
        rounded_ratio("orders", customers, 12, 1).alias("avg_frequency_orders"),
        rounded_ratio(revenue, customers, 20, 2).alias("avg_spend_per_customer"),
        revenue,
        percentage(revenue, F.sum(revenue).over(global_window)).alias(
            "revenue_contribution_pct"
        ),
    ).orderBy(ratio(revenue, customers).desc(), "customer_segment")


def segment_top_categories(
    category_totals: DataFrame, customer_dim: DataFrame, top_n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return each segment's top categories by revenue, including ties, from order totals per buyer and category."""
    by_revenue = Window.partitionBy("customer_segment").orderBy(F.desc("total_spend"))
    return (
        category_totals.join(
            customer_dim.select("customer_id", "customer_segment"), "customer_id"
        )
        .groupBy("customer_segment", "category")
        .agg(
            money_sum("monetary").alias("total_spend"),
            F.sum("frequency").alias("purchase_count"),
        )
        .withColumn("rev_rank", F.rank().over(by_revenue))
        .where(F.col("rev_rank") <= top_n)
        .orderBy("customer_segment", "rev_rank", "category")
    )


def _win_back_candidates(customer_dim: DataFrame, min_spend: Decimal) -> DataFrame:
    candidates = customer_dim.where(
        (F.col("monetary_spend") >= min_spend) & (F.col("customer_segment") == AT_RISK)
    )
    return candidates.withColumn(
        "historical_lifetime_spend", F.col("monetary_spend").cast(MONEY)
    )


def outreach_list(
    customer_dim: DataFrame,
    contacts: DataFrame,
    min_spend: Decimal = WIN_BACK_MIN_SPEND,
    limit: int = OUTREACH_SIZE,
) -> DataFrame:
    """Return the highest-spending At Risk customers. The limit is applied before joining contact details."""
    priority = (F.desc("historical_lifetime_spend"), "recency_days", "customer_id")
    candidates = _win_back_candidates(customer_dim, min_spend).select(
        "customer_id",
        "recency_days",
        "frequency_orders",
        "historical_lifetime_spend",
        "rfm_cell",
    )
    contact_details = contacts.select("customer_id", *CONTACT_COLUMNS)
    return contact_details.join(
        candidates.orderBy(*priority).limit(limit), "customer_id"
    ).orderBy(*priority)


def win_back_audience(
    customer_dim: DataFrame,
    contacts: DataFrame,
    category_totals: DataFrame,
    min_spend: Decimal = WIN_BACK_MIN_SPEND,
) -> DataFrame:
    """Return all At Risk customers who spent at least ``min_spend``, each with their top category by spend."""
    audience = _win_back_candidates(customer_dim, min_spend).select(
        "customer_id", "recency_days", "historical_lifetime_spend"
    )
    audience_contacts = contacts.select("customer_id", *CONTACT_COLUMNS).join(
        audience, "customer_id"
    )
    category_spend = category_totals.where("category IS NOT NULL").select(
        "customer_id", "category", "monetary"
    )
    spend_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("monetary"), "category")
    )
    return (
        audience_contacts.join(category_spend, "customer_id", "left")
        .withColumn("place", spend_rank)
        .where("place = 1")
        .select(*audience_contacts.columns, F.col("category").alias("offer_category"))
    )


def _segment_totals_by(customer_dim: DataFrame, column: str) -> DataFrame:
    return customer_dim.groupBy(column, "customer_segment").agg(
        F.count("*").alias("customers"),
        money_sum("monetary_spend").alias("total_spend"),
    )


def cell_grid(customer_dim: DataFrame) -> DataFrame:
    """Return customer counts and revenue per RFM cell and segment."""
    cell_size = F.sum("customers").over(Window.partitionBy("rfm_cell"))
    return _segment_totals_by(customer_dim, "rfm_cell").withColumn(
        "share_of_cell", ratio("customers", cell_size)
    )


def country_shares(customer_dim: DataFrame) -> DataFrame:
    """Return customer counts and revenue per country and segment, with shares of the overall and country totals."""
    total_customers, total_revenue = customer_dim.agg(
        F.count("*"), F.sum("monetary_spend")
    ).first()
    by_country = Window.partitionBy("country")
    return _segment_totals_by(customer_dim, "country").withColumns(
        {
            "customer_share": ratio("customers", F.lit(total_customers)),
            "revenue_share": ratio("total_spend", F.lit(total_revenue)),
            "customer_share_in_country": ratio(
                "customers", F.sum("customers").over(by_country)
            ),
            "revenue_share_in_country": ratio(
                "total_spend", F.sum("total_spend").over(by_country)
            ),
        }
    )

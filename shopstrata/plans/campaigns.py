"""Category affinities, and the audiences and offers built from them.

Campaigns use the stored segments, or the saved model if given ``model_dir``, the output directory of an earlier fit.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.concurrency import run_together
from shopstrata.functions.columns import first_matching_label
from shopstrata.operators import baskets, reports
from shopstrata.operators.orders import (
    buyer_totals,
    complete_rows,
    order_totals,
    valid_orders,
)
from shopstrata.operators.segment_models import apply_model
from shopstrata.operators.segments import AT_RISK, LOYALISTS, assign_segments
from shopstrata.operators.star_schema import as_dimension
from shopstrata.plans.populations import scorable_customers
from shopstrata.plans.segmentation import load_or_fit_model
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import OutputFolder, ShopTables

OFFERS = ("offer_1", "offer_2", "offer_3")


def _category_totals(shop: ShopTables) -> DataFrame:
    return order_totals(valid_orders(shop.transactions, "category"), "category")


def _baskets(shop: ShopTables) -> DataFrame:
    return baskets.build_buyer_baskets(complete_rows(shop.transactions))


def _segmented(
    shop: ShopTables, category_totals: DataFrame, model_dir: str | None
) -> DataFrame:
    metrics = scorable_customers(shop, totals=buyer_totals(category_totals))
    if model_dir:
        return as_dimension(
            apply_model(metrics, load_or_fit_model(OutputFolder(shop.spark, model_dir)))
        )
    return as_dimension(assign_segments(metrics, shop.centres))


def _recommendations(
    dimension: DataFrame, category_totals: DataFrame, segment: str
) -> DataFrame:
    members = dimension.where(F.col("customer_segment") == segment)
    member_baskets = baskets.build_buyer_baskets(
        category_totals.join(members, "customer_id", "left_semi")
    )
    return baskets.recommend_new_categories(member_baskets, len(OFFERS))


def customer_category_affinity(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return each buyer's ``top`` categories ranked by spend, for personalizing mailings."""
    return baskets.top_categories_by_spend(
        _category_totals(ShopTables(spark, data_dir)), top
    )


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association metrics for every pair of categories with a buyer in common.

    ``confidence`` is the share of the first category's buyers who also bought the second. A ``lift`` above 1 means that
    this share is higher than it is among all buyers.
    """
    return baskets.compute_pair_affinity(_baskets(ShopTables(spark, data_dir)))


def category_bundles(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find frequent itemsets of two to four categories to bundle, each bought by at least ``min_support`` of buyers."""
    return baskets.find_frequent_bundles(
        _baskets(ShopTables(spark, data_dir)), min_support
    )


def loyalist_recommendations(
    spark: SparkSession,
    data_dir: str,
    segment: str = LOYALISTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend up to three new categories to each member of a segment (Loyalists by default).

    A candidate's score is the sum of its co-purchase counts, within the segment, with the customer's own categories.
    """
    shop = ShopTables(spark, data_dir)
    totals = materialize(_category_totals(shop), "category_totals")
    return _recommendations(_segmented(shop, totals, model_dir), totals, segment)


def welcome_back_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_spend: Decimal = reports.WIN_BACK_MIN_SPEND,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``welcome_back_audience.csv``, the mailing list of all At Risk customers from ``min_spend`` up.

    Each gets an ``offer_category``, the one that they have spent most on.
    """
    shop = ShopTables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    totals = materialize(_category_totals(shop), "category_totals")
    dimension = _segmented(shop, totals, model_dir)
    audience = materialize(
        reports.win_back_audience(dimension, shop.customers, totals, min_spend),
        "audience",
    )
    output.replace_csv("welcome_back_audience", audience)
    return audience


def campaigns_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_spend: Decimal = reports.WIN_BACK_MIN_SPEND,
    model_dir: str | None = None,
) -> DataFrame:
    """Run both campaigns on the learned segments, and return every customer with their campaign and offers, if any.

    Mailing lists are written to ``welcome_back_audience.csv`` and ``bundle_audience.csv``. Without a ``model_dir``, the
    model is fitted on the first run and loaded from the output directory on later runs.
    """
    shop = ShopTables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    totals = materialize(_category_totals(shop), "category_totals")
    metrics = scorable_customers(shop, totals=buyer_totals(totals))
    model = (
        load_or_fit_model(OutputFolder(spark, model_dir))
        if model_dir
        else load_or_fit_model(output, metrics)
    )
    dimension = as_dimension(apply_model(metrics, model)).drop("kmeans_cluster")

    win_back_offers = reports.win_back_audience(
        dimension, shop.customers, totals, min_spend
    )
    ranked_offers = _recommendations(dimension, totals, LOYALISTS).select(
        "customer_id", "slot", "category"
    )
    ranked_offers = ranked_offers.union(
        win_back_offers.select("customer_id", F.lit(1), "offer_category")
    ).groupBy("customer_id")
    pivot_exprs = (
        F.max(F.when(F.col("slot") == slot, F.col("category")))
        for slot in range(1, len(OFFERS) + 1)
    )
    offers = ranked_offers.agg(*pivot_exprs).toDF("customer_id", *OFFERS)
    segment = F.col("customer_segment")
    audience_filters = {
        "welcome_back": (segment == AT_RISK) & (F.col("monetary_spend") >= min_spend),
        "bundle": segment == LOYALISTS,
    }
    assignments = dimension.withColumn(
        "campaign", first_matching_label(audience_filters.items())
    )
    customer_campaigns = materialize(
        assignments.join(offers, "customer_id", "left"), "campaigns"
    )

    def export_audience(campaign: str) -> None:
        contacts = shop.customers.select("customer_id", *reports.CONTACT_COLUMNS)
        members = customer_campaigns.where(F.col("campaign") == campaign).select(
            "customer_id", *OFFERS
        )
        output.replace_csv(
            f"{campaign}_audience", contacts.join(members, "customer_id")
        )

    run_together(
        spark, *(partial(export_audience, campaign) for campaign in audience_filters)
    )
    return customer_campaigns

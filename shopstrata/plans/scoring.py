"""RFM metrics and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstrata.concurrency import run_together
from shopstrata.operators import distributions, features, gaps, rfm, scores
from shopstrata.plans.populations import (
    load_buyer_metrics,
    scorable_customers,
    load_buyer_totals,
)
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import OutputFolder, ShopTables


def rfm_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value for every known customer, without filtering.

    For customers with no orders, recency is measured from signup, so it can be null or, for the newest accounts,
    negative.
    """
    shop = ShopTables(spark, data_dir)
    return rfm.customer_metrics(load_buyer_totals(shop), shop.customers)


def rfm_tile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on each metric using the tile method: five equal-sized buckets."""
    return scores.tile_scores(load_buyer_metrics(ShopTables(spark, data_dir)))


def rfm_quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every scorable customer from 1 to 5 on each metric using the segmentation job's percentile method."""
    return scores.quantile_scores(scorable_customers(ShopTables(spark, data_dir)))


def rfm_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tile scores for known buyers within each country, so that large markets do not dominate the top scores."""
    shop = ShopTables(spark, data_dir)
    metrics = rfm.customer_metrics(load_buyer_totals(shop), shop.customers, "country")
    known_buyers = metrics.where("frequency > 0").select(
        "customer_id", "country", *rfm.METRICS
    )
    return scores.tile_scores(known_buyers, ["country"]).drop(*rfm.METRICS)


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every buyer against single-pass approximate quintile edges, saved as ``score_edges`` for future buyers."""
    metrics = load_buyer_metrics(ShopTables(spark, data_dir))
    edges = OutputFolder(spark, output_dir).replace(
        "score_edges", scores.approximate_edges(metrics)
    )
    return scores.scores_from_edges(metrics, edges)


def rfm_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by tile score and percentile score, to explain discrepancies between reports.

    The methods also cover different populations: a null score means only the other method scores that customer.
    """
    shop = ShopTables(spark, data_dir)
    totals = materialize(load_buyer_totals(shop), "buyers")
    tile_scores, quantile_scores = run_together(
        spark,
        lambda: scores.tile_scores(rfm.with_recency(totals).drop("last_order")),
        lambda: scores.quantile_scores(scorable_customers(shop, totals=totals)),
    )
    return scores.compare_scores(tile_scores, quantile_scores)


def rfm_scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute clustering features for scorable customers and save the scaling parameters as ``feature_scaling``."""
    metrics = scorable_customers(ShopTables(spark, data_dir))
    scaling = OutputFolder(spark, output_dir).replace(
        "feature_scaling", features.fit_scaling(metrics)
    )
    return features.with_features(metrics, scaling).select(
        "customer_id", *features.LOGS, *features.FEATURES
    )


def rfm_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metric before and after the log transform, to check that the result is suitable for clustering."""
    return distributions.skew_profile(scorable_customers(ShopTables(spark, data_dir)))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration as the cumulative spend of the top 1, 2, ... 100 percent of buyers."""
    return distributions.spend_concentration(
        load_buyer_totals(ShopTables(spark, data_dir))
    )


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repeat buyer's mean, median and maximum time between orders.

    A recency far above these values indicates churn risk.
    """
    return gaps.purchase_gaps(ShopTables(spark, data_dir).transactions)

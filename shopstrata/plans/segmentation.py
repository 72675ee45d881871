"""Customer segmentation using a fitted k-means model or the stored centroids."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopstrata.concurrency import run_together
from shopstrata.errors import MissingInputError
from shopstrata.operators import rfm, segment_models, segments, stability
from shopstrata.operators.features import SCALING_COLUMNS, with_features
from shopstrata.operators.kmeans import SEED, NUM_INITS
from shopstrata.operators.orders import order_totals, valid_orders
from shopstrata.operators.scores import quantile_scores
from shopstrata.operators.segment_rules import learn_rules
from shopstrata.operators.star_schema import with_attributes
from shopstrata.plans.populations import scorable_customers, segmented_customers
from shopstrata.sources import files
from shopstrata.sources.layouts import SEGMENTED_CUSTOMERS
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import OutputFolder, ShopTables, local_table

log = logging.getLogger(__name__)

MODEL_TABLE = "segment_model"


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starts: int = NUM_INITS,
    seed: int = SEED,
) -> DataFrame:
    """Run the main job: score customers, fit four named segments and write the segmented customer file."""
    shop = ShopTables(spark, data_dir)
    totals = order_totals(valid_orders(shop.transactions))
    return write_segmentation(
        totals, shop.customers, OutputFolder(spark, output_dir), starts, seed
    )


def write_segmentation(
    totals: DataFrame,
    customers: DataFrame,
    output: OutputFolder,
    starts: int = NUM_INITS,
    seed: int = SEED,
) -> DataFrame:
    """Segment customers by their order totals, overwriting the job's outputs only if the model fit succeeds.

    Writes ``segmented_customers`` as Parquet and CSV, along with ``segment_model``, ``segment_summary`` and
    ``dropped_customers``, which includes the reason each customer was excluded.
    """
    all_metrics = rfm.customer_metrics(totals, customers)
    metrics = rfm.filter_scorable(all_metrics).drop("reference_time")
    model, scored = run_together(
        output.spark,
        lambda: segment_models.fit_segments(metrics, starts=starts, seed=seed),
        lambda: quantile_scores(metrics),
    )

    def write_customers() -> DataFrame:
        segmented = with_attributes(
            segment_models.apply_model(scored, model), customers
        )
        stored = output.replace(SEGMENTED_CUSTOMERS.name, segmented)
        output.replace_csv(SEGMENTED_CUSTOMERS.name, stored, SEGMENTED_CUSTOMERS.titles)
        return stored

    def write_auxiliary_tables() -> None:
        output.replace("dropped_customers", rfm.filter_unscorable(all_metrics))
        output.replace(MODEL_TABLE, model)
        output.replace("segment_summary", _summarize_segments(all_metrics, model))

    result, _ = run_together(output.spark, write_customers, write_auxiliary_tables)
    return result


def _summarize_segments(all_metrics: DataFrame, model: DataFrame) -> DataFrame:
    """Log the recency reference date and each segment's size, and return both as a DataFrame."""
    reference_date = all_metrics.selectExpr("date(reference_time)").first()[0]
    rows = [
        (reference_date, row.cluster_id, row.customer_segment, row.customers)
        for row in model.collect()
    ]
    for row in rows:
        log.info("As of %s, cluster %d is %s, with %d customers", *row)
    ddl = "reference_date date, kmeans_cluster int, customer_segment string, customers bigint"
    return local_table(model.sparkSession, rows, ddl)


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starts: int = NUM_INITS,
    seed: int = SEED,
) -> DataFrame:
    """Fit four clusters from ``starts`` initializations, save the best as ``segment_model`` and return its centroids."""
    model = segment_models.fit_segments(
        scorable_customers(ShopTables(spark, data_dir)), starts=starts, seed=seed
    )
    return (
        OutputFolder(spark, output_dir)
        .replace(MODEL_TABLE, model)
        .select(*segment_models.CLUSTER_COLUMNS)
    )


def segment_by_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment current customers with the model in the output folder, which is fitted on the first run and then reused.

    Between refits, a customer changes segment only if their own metrics change.
    """
    metrics = scorable_customers(ShopTables(spark, data_dir))
    return segment_models.apply_model(
        metrics, load_or_fit_model(OutputFolder(spark, output_dir), metrics)
    )


def load_or_fit_model(
    folder: OutputFolder, metrics: DataFrame | None = None
) -> DataFrame:
    """Load the model saved in ``folder``. If there is none, first fit and save one from ``metrics``, if provided."""
    if not files.list_sizes(folder.spark, folder.path(MODEL_TABLE)):
        if metrics is None:
            raise MissingInputError(f"There is no {MODEL_TABLE} in {folder.folder}.")
        folder.replace(MODEL_TABLE, segment_models.fit_segments(metrics))
    return folder.spark.read.parquet(folder.path(MODEL_TABLE))


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on current customers, starting from the stored centroids. Unlike a fresh fit, this cannot swap labels."""
    shop = ShopTables(spark, data_dir)
    return segment_models.refine_centres(scorable_customers(shop), shop.centres)


def kmeans_choose_k(
    spark: SparkSession, data_dir: str, cluster_counts: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Fit one model per cluster count and compare their sums of squares, to choose k by the elbow method."""
    return segment_models.compare_cluster_counts(
        scorable_customers(ShopTables(spark, data_dir)), cluster_counts
    )


def kmeans_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each country with its own model and feature scaling, for markets with different prices and habits.

    Countries with fewer than four distinct customers are excluded.
    """
    metrics = scorable_customers(ShopTables(spark, data_dir), "country")
    models = segment_models.fit_segments(metrics, ["country"])
    return segment_models.apply_model(metrics, models, ["country"]).drop(
        "kmeans_cluster"
    )


def kmeans_stability(
    spark: SparkSession, data_dir: str, trials: int = 10, seed: int = SEED
) -> DataFrame:
    """Refit on ``trials`` bootstrap samples and measure how often each customer stays in the same segment.

    Campaigns should not treat customers with low ``stability`` as representative of their segment.
    """
    return stability.compute_bootstrap_stability(
        scorable_customers(ShopTables(spark, data_dir)), trials, seed=seed
    )


def segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stored and newly fitted segments, to show how replacing the centroids would reassign customers."""
    shop = ShopTables(spark, data_dir)
    metrics = scorable_customers(shop)
    return stability.compare_with_stored_centres(
        metrics, segment_models.fit_segments(metrics), shop.centres
    )


def segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scorable customer to the segment of the nearest stored centroid, and report the second nearest."""
    shop = ShopTables(spark, data_dir)
    return segments.two_nearest_centres(scorable_customers(shop), shop.centres)


def _segment_with_features(shop: ShopTables) -> DataFrame:
    return segments.with_nearest_centre(
        with_features(scorable_customers(shop)), shop.centres
    )


def cluster_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and label the stored segments as if newly fitted. A label mismatch indicates a stale centroid."""
    profiles = segments.profile_clusters(
        _segment_with_features(ShopTables(spark, data_dir)), "customer_segment"
    )
    return segments.rank_profiles(profiles, "customer_segment").drop(*SCALING_COLUMNS)


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored segment's silhouette score, from -1 to 1. Higher means more compact and better separated."""
    return segments.silhouettes(_segment_with_features(ShopTables(spark, data_dir)))


def segment_rules(spark: SparkSession, data_dir: str, depth: int = 4) -> DataFrame:
    """Approximate the stored segments with a few threshold rules on the RFM metrics that can be applied manually."""
    return learn_rules(
        materialize(
            segmented_customers(ShopTables(spark, data_dir)).drop("customer_id"),
            "examples",
        ),
        depth,
    )

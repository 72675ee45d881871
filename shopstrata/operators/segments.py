"""Assign customers to segments by nearest centre, label clusters and evaluate clustering quality."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shopstrata.functions.columns import nested_literal
from shopstrata.operators.features import (
    FEATURES,
    SCALING_COLUMNS,
    coordinates_sql,
    scaled_value_sql,
    squared_distance_sql,
    with_features,
)
from shopstrata.operators.joins import join_group_summary
from shopstrata.operators.rfm import IS_SCORABLE, METRICS
from shopstrata.sources.scratch import materialize

# The segment names, from the least to the most valuable.
SEGMENTS = ("Lost Customers", "At Risk Customers", "Loyalists", "Champions")
LOST, AT_RISK, LOYALISTS, CHAMPIONS = SEGMENTS

# Stored centres are inlined as literals to avoid a join with every customer. Each pass handles at most this many.
CENTRES_PER_PASS = 32

# Structs compare field by field, so the smallest candidate is the nearest, with ties broken by lowest cluster id.
_CANDIDATE = "struct<distance: double, cluster: int, segment: string>"


def candidate_struct(
    coordinates: Sequence[str], cluster_id: int, segment: Column
) -> Column:
    """Build a candidate centre's struct: its squared ``distance`` from the row, ``cluster`` id and ``segment``."""
    return F.struct(
        F.expr(squared_distance_sql(coordinates)), F.lit(cluster_id), segment
    ).cast(_CANDIDATE)


def centre_batches(centres: DataFrame) -> Iterator[list[Row]]:
    """Yield the stored centres in batches, sorted by segment name. This order determines their cluster ids."""
    remaining = centres
    while batch := remaining.orderBy("customer_segment").take(CENTRES_PER_PASS):
        yield batch
        if len(batch) < CENTRES_PER_PASS:
            return
        remaining = centres.where(
            F.col("customer_segment") > batch[-1].customer_segment
        )


def _with_nearest(
    df: DataFrame, centres: DataFrame, initial: Column, merge: Callable[..., Column]
) -> DataFrame:
    """Add ``nearest``, starting from ``initial`` and combining it with each batch's candidates using ``merge``."""
    df = df.withColumn("nearest", initial)
    for batch_index, batch in enumerate(centre_batches(centres)):
        indexed = enumerate(batch, start=batch_index * CENTRES_PER_PASS)
        candidates = (
            candidate_struct(
                _centre_features_sql(centre), i, F.lit(centre.customer_segment)
            )
            for i, centre in indexed
        )
        df = materialize(df, "nearest") if batch_index else df
        df = df.withColumn("nearest", merge(F.col("nearest"), *candidates))
    return df


def _centre_features_sql(centre: Row) -> list[str]:
    return [scaled_value_sql(str(centre[f"centre_{name}"]), name) for name in METRICS]


def with_nearest_centre(features: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the nearest centre's ``customer_segment`` and ``kmeans_cluster``, or nulls for rows that cannot be scaled."""
    df = _with_nearest(features, centres, F.lit(None).cast(_CANDIDATE), F.least)
    nearest = F.when(F.expr(IS_SCORABLE) & F.isnotnull("z_recency"), F.col("nearest"))
    segment_columns = {
        "kmeans_cluster": F.col("nearest.cluster"),
        "customer_segment": F.col("nearest.segment"),
    }
    return (
        df.withColumn("nearest", nearest).withColumns(segment_columns).drop("nearest")
    )


def assign_segments(
    metrics: DataFrame,
    centres: DataFrame,
    scaling: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Scale raw metrics, apply :func:`with_nearest_centre` and drop the feature columns."""
    segmented = with_nearest_centre(with_features(metrics, scaling, by), centres)
    return segmented.select(*metrics.columns, "kmeans_cluster", "customer_segment")


def _keep_nearest_two(so_far: Column, *choices: Column) -> Column:
    return F.slice(F.sort_array(F.concat(so_far, F.array(*choices))), 1, 2)


def two_nearest_centres(metrics: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each customer's two nearest segments and distances. Similar distances indicate a borderline customer."""
    ranked = _with_nearest(
        with_features(metrics),
        centres,
        F.array().cast(f"array<{_CANDIDATE}>"),
        _keep_nearest_two,
    )
    nearest = F.get("nearest", 0)
    runner_up = F.get("nearest", 1)
    return ranked.select(
        "customer_id",
        *METRICS,
        nearest["segment"].alias("customer_segment"),
        F.sqrt(nearest["distance"]).alias("distance"),
        runner_up["segment"].alias("runner_up_segment"),
        F.sqrt(runner_up["distance"]).alias("runner_up_distance"),
    )


def profile_clusters(features: DataFrame, cluster_column: str) -> DataFrame:
    """Return each cluster's size, unscaled metric means and scaling parameters."""
    return features.groupBy(cluster_column).agg(
        F.count("*").alias("customers"),
        *(
            (F.sum(name).cast("double") / F.count("*")).alias(f"mean_{name}")
            for name in METRICS
        ),
        *(F.first(name).alias(name) for name in SCALING_COLUMNS),
    )


def rank_profiles(
    profiles: DataFrame, cluster_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the clusters of each ``by`` group by customer value. ``profiles`` has one row per cluster.

    Cluster means are scaled the same way as customer metrics, then scored as frequency + monetary - recency. Segment
    names are assigned in rank order, but only in groups with exactly four clusters.
    """
    recency, frequency, monetary = (
        F.expr(scaled_value_sql(f"mean_{name}", name)) for name in METRICS
    )
    by_group = Window.partitionBy(*by)
    label = F.element_at(
        nested_literal(list(SEGMENTS), "array<string>"), F.col("score_rank")
    )
    return (
        profiles.withColumn("cluster_score", frequency + monetary - recency)
        .withColumn(
            "score_rank",
            F.row_number().over(by_group.orderBy("cluster_score", cluster_column)),
        )
        .withColumn(
            "ranked_label", F.when(F.count("*").over(by_group) == len(SEGMENTS), label)
        )
    )


def silhouettes(segmented: DataFrame) -> DataFrame:
    """Compute each segment's exact mean silhouette score using squared Euclidean distance.

    The mean squared distance to a segment's members is the squared distance to their mean plus their variance, so no
    pairwise distances between customers are needed.
    """
    cluster_stats = segmented.groupBy("kmeans_cluster").agg(
        F.count("*").alias("size"),
        F.array(*(F.avg(feature) for feature in FEATURES)).alias("mean"),
        sum(F.var_pop(feature) for feature in FEATURES).alias("variance"),
    )
    mean_sq_dist = f"({squared_distance_sql(coordinates_sql('s.mean'))} + s.variance)"
    is_member = "s.kmeans_cluster = kmeans_cluster"
    distances = join_group_summary(
        segmented, cluster_stats.selectExpr("collect_list(struct(*)) AS shapes")
    ).selectExpr(
        "customer_segment",
        f"array_min(transform(shapes, s -> if({is_member}, try_divide({mean_sq_dist} * s.size, s.size - 1), NULL))) AS own",
        f"array_min(transform(shapes, s -> if({is_member}, NULL, {mean_sq_dist}))) AS other",
    )
    return distances.groupBy("customer_segment").agg(
        F.count("*").alias("customers"),
        F.expr("avg(coalesce(try_divide(other - own, greatest(own, other)), 0))").alias(
            "mean_silhouette"
        ),
    )

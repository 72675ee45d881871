"""Market basket analysis of product categories.

A basket is the set of categories that a buyer has ever ordered from, so its size is bounded by the catalogue and not by
the buyer's order count. Identical baskets are deduplicated and weighted by buyer count before combinations are
generated, and combinations are partially aggregated in the task that generates them.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.numbers import ratio
from shopstrata.operators.joins import broadcast_if_small, lookup
from shopstrata.sources.scratch import materialize


def top_categories_by_spend(category_totals: DataFrame, top: int = 3) -> DataFrame:
    """Return each buyer's top categories by spend, including ties, from order totals per buyer and category."""
    buyer_window = Window.partitionBy("customer_id")
    ranked = category_totals.where("category IS NOT NULL").select(
        "customer_id",
        "category",
        F.col("monetary").alias("total_spend"),
        F.col("frequency").alias("purchase_count"),
        F.rank().over(buyer_window.orderBy(F.desc("monetary"))).alias("rev_rank"),
        ratio("monetary", F.sum("monetary").over(buyer_window)).alias("spend_share"),
    )
    return ranked.where(F.col("rev_rank") <= top)


def build_buyer_baskets(purchases: DataFrame) -> DataFrame:
    """Collect each buyer's distinct categories into a sorted ``basket``, with a ``buyers`` count of 1."""
    per_buyer = purchases.where("category IS NOT NULL").groupBy("customer_id")
    return per_buyer.agg(
        F.sort_array(F.collect_set("category")).alias("basket"),
        F.lit(1).alias("buyers"),
    )


def _repartition_baskets(baskets: DataFrame, key: str) -> DataFrame:
    """Repartition baskets across all cores regardless of size, since the table is small but grows when exploded."""
    return baskets.repartition(
        baskets.sparkSession.sparkContext.defaultParallelism, key
    )


def _deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per distinct basket, with a ``basket_id`` and its total ``buyers``."""
    counts = baskets.groupBy("basket").agg(F.sum("buyers").alias("buyers"))
    return materialize(
        _repartition_baskets(counts, "basket").withColumn(
            "basket_id", F.monotonically_increasing_id()
        ),
        "baskets",
    )


def _count_buyers(distinct_baskets: DataFrame) -> int:
    return distinct_baskets.agg(F.sum("buyers")).first()[0] or 0


def _category_columns(size: int) -> list[str]:
    return [f"category_{position}" for position in range(1, size + 1)]


def _extend_bundles(bundles: DataFrame, size: int) -> DataFrame:
    """Extend each bundle to ``size`` with one category from ``rest``, the basket's categories after the bundle's last."""
    extended = bundles.select(
        "*", F.posexplode("rest").alias("taken", f"category_{size}")
    )
    return extended.select(
        "buyers",
        *_category_columns(size),
        F.slice("rest", F.col("taken") + 2, F.size("rest")).alias("rest"),
    )


def _singleton_bundles(distinct_baskets: DataFrame) -> DataFrame:
    return _extend_bundles(distinct_baskets.withColumnRenamed("basket", "rest"), 1)


def _count(bundles: DataFrame, size: int, min_buyers: int = 1) -> DataFrame:
    counts = bundles.groupBy(*_category_columns(size)).agg(
        F.sum("buyers").alias("buyers")
    )
    return materialize(counts.where(F.col("buyers") >= min_buyers), "bundles")


def _drop_rare_categories(distinct_baskets: DataFrame, min_buyers: int) -> DataFrame:
    """Drop categories too rare for any frequent bundle, since a guest account's basket can hold the whole catalogue."""
    frequent_categories = _count(
        _singleton_bundles(distinct_baskets), 1, min_buyers
    ).drop("buyers")
    return (
        distinct_baskets.withColumn("category_1", F.explode("basket"))
        .join(broadcast_if_small(frequent_categories), "category_1", "left_semi")
        .groupBy("basket_id", "buyers")
        .agg(F.sort_array(F.collect_list("category_1")).alias("basket"))
    )


def find_frequent_bundles(
    baskets: DataFrame, min_support: float = 0.01, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` categories bought by at least ``min_support`` of all buyers.

    As in the Apriori algorithm, only frequent bundles are extended, which limits the combinatorial explosion.
    """
    distinct_baskets = _deduplicate_baskets(baskets)
    total_buyers = _count_buyers(distinct_baskets)
    min_buyers = math.ceil(Fraction(str(min_support)) * total_buyers)
    candidates = _singleton_bundles(
        _deduplicate_baskets(_drop_rare_categories(distinct_baskets, min_buyers))
    )
    levels = []
    for size in range(2, max_size + 1):
        if levels:
            candidates = candidates.join(
                broadcast_if_small(levels[-1].drop("buyers")),
                _category_columns(size - 1),
                "left_semi",
            )
        candidates = _extend_bundles(candidates, size)
        levels.append(_count(candidates, size, min_buyers))
    bundles = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), levels
    )
    return bundles.select(
        *_category_columns(max_size),
        "buyers",
        ratio("buyers", F.lit(total_buyers)).alias("support"),
    )


def _count_common_buyers(distinct_baskets: DataFrame) -> DataFrame:
    """Count ``buyers_both`` for each co-occurring ``category`` and ``other_category``, in both directions."""
    return _count(
        _extend_bundles(_singleton_bundles(distinct_baskets), 2), 2
    ).selectExpr(
        "stack(2, category_1, category_2, category_2, category_1) AS (category, other_category)",
        "buyers AS buyers_both",
    )


def compute_pair_affinity(baskets: DataFrame) -> DataFrame:
    """Compute confidence and lift for each pair of categories that share a buyer, in both directions."""
    distinct_baskets = _deduplicate_baskets(baskets)
    category_counts = _count(_singleton_bundles(distinct_baskets), 1)
    confidence = F.col("buyers_both") / F.col("buyers")
    return (
        _count_common_buyers(distinct_baskets)
        .join(category_counts.toDF("category", "buyers"), "category")
        .join(category_counts.toDF("other_category", "other_buyers"), "other_category")
        .select(
            "category",
            "other_category",
            "buyers_both",
            confidence.alias("confidence"),
            (
                confidence * _count_buyers(distinct_baskets) / F.col("other_buyers")
            ).alias("lift"),
        )
    )


def recommend_new_categories(
    baskets: DataFrame, max_recommendations: int = 3
) -> DataFrame:
    """Recommend categories that each buyer has not purchased, ranked by co-occurrence with those in their basket.

    Scores are computed once per distinct basket, within its partition, and then joined back to its buyers.
    """
    baskets = materialize(baskets, "buyer_baskets")
    distinct_baskets = _deduplicate_baskets(baskets)
    rank = F.row_number().over(
        Window.partitionBy("basket_id").orderBy(F.desc("score"), "category")
    )
    recommendations = (
        _repartition_baskets(distinct_baskets, "basket_id")
        .withColumn("category", F.explode("basket"))
        .join(broadcast_if_small(_count_common_buyers(distinct_baskets)), "category")
        .where("NOT array_contains(basket, other_category)")
        .groupBy("basket_id", F.col("other_category").alias("category"))
        .agg(F.sum("buyers_both").alias("score"))
        .withColumn("slot", rank)
        .where(F.col("slot") <= max_recommendations)
        .groupBy("basket_id")
        .agg(F.collect_list(F.struct("slot", "category", "score")).alias("picks"))
    )
    by_basket = recommendations.join(distinct_baskets, "basket_id").select(
        "basket", "picks"
    )
    return lookup(baskets, by_basket, "basket", "customer_id", "inner").select(
        "customer_id", F.inline("picks")
    )

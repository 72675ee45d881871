"""Predict the categories of each buyer's next order.

Buyers mostly reorder from categories they have already purchased, so those rank first, by order count. Category
affinity breaks ties and fills the remaining slots. Affinity is the number of buyers with the same favourite category
who also purchased a given category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.columns import nested_literal
from shopstrata.operators.joins import join_group_summary, broadcast_if_small
from shopstrata.sources.scratch import materialize

NUM_PREDICTIONS = 3


def hold_out_last_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into training and holdout sets.

    The training set counts ``orders`` per buyer and category. The holdout set has the ``actual_category`` of each
    repeat buyer's latest order.
    """
    counts = (
        orders.where("category IS NOT NULL")
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("orders"),
            F.max(F.struct("transaction_date", "transaction_id")).alias("latest"),
        )
    )
    by_buyer = Window.partitionBy("customer_id")
    is_held_out = (F.col("latest") == F.max("latest").over(by_buyer)) & (
        F.sum("orders").over(by_buyer) > 1
    )
    flagged = materialize(
        counts.withColumn("held_out", is_held_out).drop("latest"), "category_counts"
    )
    training = flagged.selectExpr(
        "customer_id", "category", "orders - int(held_out) AS orders"
    ).where("orders > 0")
    return training, flagged.where("held_out").selectExpr(
        "customer_id", "category AS actual_category"
    )


def predict_categories(training: DataFrame) -> DataFrame:
    """Return each buyer's top categories as ``pick_1`` to ``pick_3``, falling back to best sellers for empty slots."""
    by_orders = Window.partitionBy("customer_id").orderBy(F.desc("orders"), "category")
    history = training.withColumn("favourite", F.first("category").over(by_orders))
    pairs = history.groupBy("favourite", "category").agg(
        F.count("*").alias("buyers"), F.sum("orders").alias("sold")
    )
    affinity = materialize(pairs, "affinity")
    weighted = history.join(broadcast_if_small(affinity), ["favourite", "category"])
    purchased = _collect_top_categories(
        weighted,
        ["customer_id", "favourite"],
        [F.desc("orders"), F.desc("buyers")],
        "own",
    )
    related = _collect_top_categories(
        affinity, ["favourite"], [F.desc("buyers")], "related"
    )
    return (
        join_group_summary(purchased, related, ["favourite"])
        .withColumn(
            "picks",
            F.array_distinct(F.concat("own", "related", _best_sellers(affinity))),
        )
        .select(
            "customer_id",
            *(
                F.get("picks", index).alias(f"pick_{index + 1}")
                for index in range(NUM_PREDICTIONS)
            ),
        )
    )


def _collect_top_categories(
    df: DataFrame, keys: list[str], order_by: list[Column], output_column: str
) -> DataFrame:
    """Collect each group's top ``NUM_PREDICTIONS`` categories into an array sorted by ``order_by``."""
    ranked = df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by, "category")),
    )
    sorted_categories = F.sort_array(F.collect_list(F.struct("place", "category")))[
        "category"
    ]
    return (
        ranked.where(F.col("place") <= NUM_PREDICTIONS)
        .groupBy(*keys)
        .agg(sorted_categories.alias(output_column))
    )


def _best_sellers(affinity: DataFrame) -> Column:
    sales = (
        affinity.groupBy("category")
        .agg(F.sum("sold").alias("sold"))
        .orderBy(F.desc("sold"), "category")
    )
    return nested_literal(
        [row.category for row in sales.take(NUM_PREDICTIONS)], "array<string>"
    )

"""Data skew tests: with a third of all orders on one key, results stay correct and the key is split across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.catalog import JOBS
from shopstrata.operators import joins
from shopstrata.operators.orders import order_totals, valid_orders
from shopstrata.plans import retention, scoring
from shopstrata.sources.tables import ShopTables
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    get_physical_plan,
)

ORDERS = 60_000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> ShopTables:
    """Write skewed orders: half of GUEST's share one timestamp, and a sixth of all rows have a null customer ID."""
    data_dir = tmp_path_factory.mktemp("skewed")
    orders_df = spark.range(ORDERS).selectExpr(
        "concat('T', id) AS transaction_id",
        "CASE WHEN id % 3 = 0 THEN 'GUEST' WHEN id % 6 != 1 THEN concat('C', id % 7001) END AS customer_id",
        "TIMESTAMP_NTZ '2024-06-01' + make_dt_interval(0, 0, 0, id % 2 * hash(id) % 20000000) AS transaction_date",
        "CAST(id % 997 AS DECIMAL(10, 2)) AS order_value",
        "1 AS items_count",
        "concat('Kind ', id % 5) AS category",
    )
    orders_df.union(orders_df.where("order_value < 10")).write.parquet(
        str(data_dir / "raw_transactions.parquet")
    )
    return ShopTables(spark, str(data_dir))


def max_partition_size(df: DataFrame) -> int:
    return (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_salts_hot_keys_and_matches_unsalted_join(skewed, configure, how):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    fact_df = skewed.transactions.select("customer_id", "transaction_id")
    dim_df = fact_df.where("customer_id != 'C5'").groupBy("customer_id").count()
    unsalted_df = fact_df.join(dim_df, "customer_id", how)
    salted_df = joins.lookup(fact_df, dim_df, "customer_id", "transaction_id", how)
    assert_same_rows(salted_df.collect(), unsalted_df.collect())
    assert (
        max_partition_size(salted_df.where("count IS NULL OR count > 0")) < ORDERS / 4
    )
    assert (
        max_partition_size(unsalted_df.where("count IS NULL OR count > 0")) > ORDERS / 3
    )


def test_hot_key_purchase_gaps_are_exact_across_partitions(skewed):
    assert (
        joins.find_hot_keys(valid_orders(skewed.transactions), "customer_id").count()
        == 1
    )
    result_df = scoring.customer_purchase_gaps(skewed.spark, skewed.data_dir)
    assert_matches_definition(result_df, "customer_purchase_gaps", skewed.data_dir)


def test_splits_any_number_of_hot_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE_RATE", 1.0)
    monkeypatch.setattr(joins, "PIECES_PER_PARTITION", 200)
    spark.range(10_000).selectExpr(
        "concat('T', id) AS transaction_id",
        "IF(id < 9000, concat('HOT', id % 300), concat('C', id % 400)) AS customer_id",
        "TIMESTAMP_NTZ '2024-06-01' + make_dt_interval(0, 0, 0, hash(id) % 20000000) AS transaction_date",
        "CAST(1 AS DECIMAL(10, 2)) AS order_value",
        "1 AS items_count",
        "'Toys' AS category",
    ).write.parquet(str(tmp_path / "raw_transactions.parquet"))
    df = ShopTables(spark, str(tmp_path)).transactions
    split_df = joins.with_pieces(
        df, "customer_id", joins.find_hot_keys(df, "customer_id")
    ).where("pieces > 1")
    assert {row.customer_id for row in split_df.collect()} == {
        f"HOT{i}" for i in range(300)
    }
    counts_df = df.groupBy("customer_id").count()
    joined_df = joins.lookup(df, counts_df, "customer_id", "transaction_id")
    assert_same_rows(joined_df.collect(), df.join(counts_df, "customer_id").collect())
    assert_matches_definition(
        scoring.customer_purchase_gaps(spark, str(tmp_path)),
        "customer_purchase_gaps",
        tmp_path,
    )


@pytest.mark.parametrize(
    ("values", "pushed"),
    [("= 100", "In(transaction_id"), ("< 20", "GreaterThanOrEqual(transa")],
)
def test_semi_join_pushes_down_key_filter_without_shuffle(
    skewed, configure, values, pushed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    expected_df = skewed.transactions.where(f"order_value {values}")
    result_df = joins.among(skewed.transactions, expected_df, ["transaction_id"])
    assert_same_rows(result_df.collect(), expected_df.collect())
    assert pushed in get_physical_plan(
        result_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(result_df)


def test_semi_join_is_salted_when_keys_exceed_broadcast_limit(
    skewed, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    expected_df = skewed.transactions.where("customer_id != 'C5'")
    result_df = joins.among(skewed.transactions, expected_df, ["customer_id"])
    assert_same_rows(result_df.collect(), expected_df.collect())
    assert max_partition_size(result_df) < ORDERS / 4


def test_fits_broadcast_uses_measured_size(skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    categories_df = skewed.transactions.select("category").distinct()
    assert joins.fits_broadcast(categories_df)
    assert not joins.fits_broadcast(categories_df, copies=10)
    assert not joins.fits_broadcast(categories_df.select(F.repeat("category", 100)))


def test_order_totals_uses_column_pruning_and_partial_aggregation(skewed, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(order_totals(valid_orders(skewed.transactions)))
    assert (
        "PushedFilters: [IsNotNull(customer_id), IsNotNull(transaction_date), IsNotNull(order_value)]"
        in plan
    )
    assert "category" not in plan and "items_count" not in plan
    assert (plan.count("Exchange"), plan.count("HashAggregate")) == (2, 4)


def test_first_two_orders_are_selected_before_shuffle(skewed):
    plan = get_physical_plan(
        retention.second_order_curve(skewed.spark, skewed.data_dir)
    )
    assert "row_number(), 2, Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        "category_bundles",
        "dashboard_order_measures",
        "loyalist_recommendations",
        "segment_history",
        "upsert_transactions",
    ],
)
def test_job_matches_sql_definition_with_broadcast_disabled(
    spark, odd_shop, configure, monkeypatch, job
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_definition(JOBS[job](spark, odd_shop), job, odd_shop)

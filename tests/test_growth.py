"""Scalability tests: query plan size, rows per task and shuffle count stay bounded as the data grows."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shopstrata.catalog import JOBS
from shopstrata.operators import (
    breakdowns,
    cluster_sums,
    customer_versions,
    joins,
    kmeans,
    partitions,
    snapshots,
)
from shopstrata.operators.measures import Filters, evaluate
from shopstrata.plans import end_to_end
from shopstrata.sources.layouts import CUSTOMER_DIMENSION, CUSTOMERS, TRANSACTIONS
from shopstrata.sources.tables import ShopTables, local_table
from tests import brute_force, shops
from tests.comparison import assert_matches_definition, get_physical_plan
from tests.failures import stopped_at


class CapturedWrite(NamedTuple):
    path: str
    columns: list[str]
    plan: str


@pytest.fixture
def writes(monkeypatch, configure) -> list[CapturedWrite]:
    """Capture the path, columns and physical plan of every Parquet write during the test."""

    def parquet_spy(writer, path, *args, **kwargs) -> None:
        captured_writes.append(
            CapturedWrite(path, writer._df.columns, get_physical_plan(writer._df))
        )
        original_parquet(writer, path, *args, **kwargs)

    configure({"spark.sql.maxMetadataStringLength": "100000"})
    captured_writes = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured_writes


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> ShopTables:
    """Create a shop with 100 customers, 600 orders plus 10 duplicates, and a batch of 200 updates and 100 inserts."""
    existing = [
        shops.make_order(f"T{i}", f"C{i % 100}", f"2024-0{1 + i % 3}-05", f"{i}")
        for i in range(600)
    ]
    incoming = [
        shops.make_order(f"T{i}", f"C{i % 7}", "2025-01-05", "9")
        for i in range(400, 700)
    ]
    tables = {
        "raw_transactions": existing + existing[-10:],
        "dim_customers": [shops.customer(f"C{i}") for i in range(100)],
        "transaction_csv_lines": shops.make_delivery(
            "new.csv", "2025-01-06", TRANSACTIONS, incoming
        ),
    }
    return ShopTables(
        spark, shops.write_shop(tmp_path_factory.mktemp("shop"), **tables)
    )


def make_collinear_points(spark, num_points: int, groups: int = 1):
    columns = (f"double(id) AS {name}" for name in (*kmeans.METRICS, *kmeans.FEATURES))
    return spark.range(0, num_points, 1, 1).selectExpr(
        f"id % {groups} AS group", "1 AS weight", "id AS identity", *columns
    )


def test_kmeans_plan_size_does_not_grow_with_k(spark, monkeypatch):
    def collect_spy(df) -> list:
        plan_lengths.append(len(get_physical_plan(df)))
        return original_collect(df)

    def get_max_plan_length(k: int) -> int:
        plan_lengths.clear()
        kmeans.fit_best_clusterings(points_df, [k], starts=1)
        return max(plan_lengths)

    points_df = make_collinear_points(spark, 8)
    plan_lengths = []
    original_collect = type(points_df).collect
    monkeypatch.setattr(type(points_df), "collect", collect_spy)
    assert get_max_plan_length(8) < 1.3 * get_max_plan_length(2)


def test_bounding_boxes_assign_most_points_and_match_brute_force_sums():
    rng = np.random.default_rng(0)
    points = rng.random((50_000, 3)).round(2)
    weights = rng.integers(1, 5, 50_000).astype(float)
    points = points[np.lexsort(np.floor(points / cluster_sums.CELL_SIZE).T)]
    centroids = np.array(
        [[0.25, 0.5, 0.5], [0.75, 0.5, 0.5], [0.9, 0.9, 0.1], [9.0, 9.0, 9.0]]
    )
    boxes = cluster_sums.BoundingBoxes(weights, points.T, axes=3)
    assert boxes.counts[boxes.nearest(centroids)[1]].sum() > len(points) / 2
    distances = brute_force.squared_distances(points, centroids)
    weighted_stats = (
        np.column_stack([np.ones(len(points)), distances.min(axis=1), points])
        * weights[:, None]
    )
    expected = [
        weighted_stats[distances.argmin(axis=1) == cluster].sum(axis=0)
        for cluster in range(len(centroids))
    ]
    np.testing.assert_allclose(boxes.sums(centroids), expected, rtol=1e-10)


def test_large_semi_join_uses_single_range_filter_and_no_sort(
    shop, configure, monkeypatch
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "100000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    subset_df = shop.transactions.where("order_value >= 200")
    matched_df = joins.among(
        shop.transactions, subset_df, ["customer_id", "transaction_id"]
    )
    plan = get_physical_plan(matched_df)
    assert (
        "GreaterThanOrEqual(customer_id" in plan
        and "Or(" not in plan
        and "Sort" not in plan
    )
    assert sorted(matched_df.collect()) == sorted(subset_df.collect())
    assert joins.among(
        shop.transactions, subset_df.where("false"), ["customer_id", "transaction_id"]
    ).isEmpty()


def test_stream_scoring_does_not_recompute_segments_in_filter(shop, writes):
    job = "stream_segment_scoring"
    assert_matches_definition(JOBS[job](shop.spark, shop.data_dir), job, shop.data_dir)
    assert not any(re.search("Filter .*LOG1P", write.plan) for write in writes)


def test_upsert_deduplicates_and_sorts_in_one_shuffle(shop, writes):
    job = "upsert_transactions"
    assert_matches_definition(JOBS[job](shop.spark, shop.data_dir), job, shop.data_dir)
    assert writes[0].plan.count("Exchange") == 1


def test_large_batch_avoids_chained_range_filters(shop, writes, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    job = "daily_kpi_incremental_refresh"
    assert_matches_definition(JOBS[job](shop.spark, shop.data_dir), job, shop.data_dir)
    assert not any("Or(And(" in write.plan for write in writes)


def test_distinct_customer_count_avoids_per_customer_aggregates(shop):
    empty_customers_df = local_table(shop.spark, [], CUSTOMER_DIMENSION.schema)
    result = breakdowns.compute_measures_by_column(
        shop.transactions.distinct(), empty_customers_df, ["category"], Filters()
    )
    assert not re.search(
        r"keys=\[[^]]*customer_id[^]]*\], functions=\[\w", get_physical_plan(result)
    )
    assert [row[1:5] for row in result.collect()] == [
        ("Books", sum(range(600)), 600, 100)
    ]


def test_kmeans_iteration_reads_one_block_per_unconverged_group(spark):
    blocks_df = kmeans.pack_blocks(
        make_collinear_points(spark, 3000, groups=3).sortWithinPartitions("group")
    )
    assert [row.group for row in blocks_df.collect()] == [0, 1, 2]
    (result,) = kmeans.compute_cluster_stats(
        blocks_df, [kmeans.Initialization(1, np.array([[0.0] * 3, [2000.0] * 3]))]
    )
    assert list(result.sizes) == [334, 666]


def test_pipeline_writes_transactions_sorted_by_customer(shop, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    with stopped_at(end_to_end, "write_segmentation"):
        end_to_end.segment_and_report(shop.spark, shop.data_dir, str(tmp_path))
    files = sorted(tmp_path.glob("transactions/part-*"))
    customer_ids = [
        customer_id
        for file in files
        for customer_id in pq.read_table(file)["customer_id"].to_pylist()
    ]
    assert (len(files), len(customer_ids)) == (4, 600) and customer_ids == sorted(
        customer_ids
    )


def test_customer_month_aggregates_omit_unused_columns(shop, writes):
    scores = (1, 6, None, 1, 1, 1, "111", 3, 0, "Loyalists")
    rows = [(*shops.customer(f"C{i}"), *scores) for i in range(100)]
    dimension_df = local_table(shop.spark, rows, CUSTOMER_DIMENSION.schema)
    result = breakdowns.aggregate_by_segment_and_month(
        shop.transactions.distinct(), dimension_df
    )
    assert [row[2:5] for row in result.where("month_start IS NULL").collect()] == [
        (sum(range(600)), 600, 100)
    ] * 2
    assert not any("last_order" in write.columns for write in writes)


def test_current_and_previous_periods_share_one_deduplication(
    shop, writes, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    measure_names = ["total_orders", "mom_growth"]
    result = evaluate(
        shop.transactions,
        shop.customers,
        measure_names,
        ["country", "month_start"],
        has_repeats=True,
    )
    plans = "\n".join([get_physical_plan(result), *(write.plan for write in writes)])
    assert len(re.findall(r"Exchange \w+partitioning\(.*transaction_id", plans)) == 1
    assert [row.total_orders for row in result.collect()] == [200] * 3


def test_sort_partition_count_scales_with_snapshot_count(shop, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 30)
    periods_df = snapshots.segment_periods(
        shop.transactions, shop.customers, shop.centres
    )
    assert periods_df.rdd.getNumPartitions() == 100 * 3 / 30
    assert_matches_definition(periods_df, "segment_history", shop.data_dir)


def assert_forecast_uses_small_partitions(
    job: str, shop: ShopTables, writes: list[CapturedWrite], monkeypatch
) -> None:
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 61)
    assert JOBS[job](shop.spark, shop.data_dir, horizon_days=30).count() == 100
    assert re.search(
        r"rangepartitioning\(customer_id.*transaction_id.*, 10\)", writes[0].plan
    )


def test_buyer_outlook_uses_small_partitions(shop, writes, monkeypatch):
    assert_forecast_uses_small_partitions("buyer_outlook", shop, writes, monkeypatch)


def test_churn_prediction_uses_small_partitions(shop, writes, monkeypatch):
    assert_forecast_uses_small_partitions("churn_prediction", shop, writes, monkeypatch)


def test_spend_prediction_uses_small_partitions(shop, writes, monkeypatch):
    assert_forecast_uses_small_partitions(
        "future_spend_prediction", shop, writes, monkeypatch
    )


def test_version_lookup_joins_by_day_only_for_changed_customers(spark, monkeypatch):
    def lookup_spy(facts_df, dimension_df, join_key, *args):
        if join_key == "customer_day":
            ids_joined_by_day.extend(row.customer_id for row in facts_df.collect())
        return joins.lookup(facts_df, dimension_df, join_key, *args)

    ids_joined_by_day = []
    monkeypatch.setattr(customer_versions, "lookup", lookup_spy)
    version_rows = [
        ("A", 1, None),
        ("B", 1, None),
        ("B", 2, shops.parse_timestamp("2024-02-01")),
    ]
    versions_df = local_table(
        spark, version_rows, "customer_id string, version int, valid_from timestamp_ntz"
    )
    orders = [
        shops.make_order(f"{buyer}{month}", buyer, f"2024-0{month}-01", "5")
        for buyer in "ABC"
        for month in (1, 2)
    ]
    versioned_df = customer_versions.with_version(
        local_table(spark, orders, TRANSACTIONS.schema), versions_df
    )
    assert [row.version for row in sorted(versioned_df.collect())] == [
        1,
        1,
        1,
        2,
        None,
        None,
    ]
    assert ids_joined_by_day == ["B", "B"]

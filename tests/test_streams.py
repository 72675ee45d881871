"""Check that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
import time

import pytest
from shopstrata.incremental.releases import RELEASED, WAITING
from shopstrata.sources.files import Journal
from shopstrata.sources.layouts import CUSTOMERS, TRANSACTIONS
from shopstrata.streaming import delivery_streams, order_streams
from tests import shops
from tests.comparison import assert_matches_definition

STREAMED_TABLES = ("raw_transactions", "transaction_csv_lines", "customer_csv_lines")


@pytest.fixture(scope="module")
def scattered_shop(tmp_path_factory) -> str:
    """Write the edge-case dataset with each streamed table's rows split randomly across three files."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for table, rows in {
        **shops.make_edge_case_tables(),
        "segment_centres": shops.CENTRES,
    }.items():
        random.Random(2).shuffle(rows)
        num_files = 3 if table in STREAMED_TABLES else 1
        for file_index in range(num_files):
            shops.append_rows(data_dir, table, rows[file_index::num_files])
    return str(data_dir)


def test_late_order_retracts_alert_and_emits_new_one(spark, tmp_path):
    def ingest_and_get_alerts(*orders: tuple[str, str]) -> list:
        shops.append_rows(
            tmp_path,
            "raw_transactions",
            [shops.make_order(txn_id, "A", day, "5") for txn_id, day in orders],
        )
        alerts_df = order_streams.stream_comeback_alerts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return alerts_df.select("transaction_id", "silent_days").collect()

    assert ingest_and_get_alerts(("FIRST", "2023-01-01"), ("BACK", "2024-01-01")) == [
        ("BACK", 365)
    ]
    assert ingest_and_get_alerts(("LATE", "2023-12-01")) == [("LATE", 334)]
    assert ingest_and_get_alerts(("LATER", "2023-06-15")) == []


def test_feature_scaling_is_frozen_on_first_run(spark, odd_shop, tmp_path):
    tables = shops.make_edge_case_tables()
    lines = tables.pop("transaction_csv_lines")
    data_dir = shops.write_shop(tmp_path / "shop", **tables)
    output_dir = str(tmp_path / "output")
    delivery_streams.stream_segment_scoring(spark, data_dir, output_dir)

    shops.append_rows(
        data_dir, "dim_customers", [shops.customer(f"IDLE{i}") for i in range(5000)]
    )
    shops.append_rows(data_dir, "transaction_csv_lines", lines)
    result_df = delivery_streams.stream_segment_scoring(spark, data_dir, output_dir)
    assert_matches_definition(result_df, "stream_segment_scoring", odd_shop)

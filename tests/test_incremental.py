"""Incremental loads produce the same tables when batches are split, reordered, replayed or interrupted."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from shopstrata.plans import history, ingestion
from shopstrata.sources.files import Journal
from shopstrata.sources.layouts import TRANSACTIONS
from tests import shops
from tests.comparison import assert_matches_definition
from tests.failures import stopped_at

LINE_TABLES = ("transaction_csv_lines", "customer_csv_lines")
MERGE_JOBS = (
    "upsert_transactions",
    "upsert_customers",
    "rfm_incremental_refresh",
    "daily_kpi_incremental_refresh",
)


def test_correction_removes_customer_and_day_left_without_orders(spark, tmp_path):
    data_dir = shops.write_shop(
        tmp_path,
        raw_transactions=[
            shops.make_order("T1", "A", "2024-03-01", "10"),
            shops.make_order("T2", "B", "2024-01-10", "5"),
        ],
        transaction_csv_lines=shops.make_delivery(
            "fix.csv",
            "2024-04-01",
            TRANSACTIONS,
            [shops.make_order("T1", "B", "2024-01-10", "1")],
        ),
    )
    rfm_df = ingestion.rfm_incremental_refresh(spark, data_dir)
    assert rfm_df.collect() == [
        ("B", shops.parse_timestamp("2024-01-10"), 1, 2, Decimal(6))
    ]
    daily_kpis_df = ingestion.daily_kpi_incremental_refresh(spark, data_dir)
    assert daily_kpis_df.collect() == [
        (date(2024, 1, 10), "Books", Decimal(6), 2, 1, 2)
    ]


def test_backfill_writes_only_missing_months_and_overwrites_only_requested_month(
    spark, odd_shop, tmp_path
):
    def list_files_by_month() -> dict[str, set]:
        return {
            path.name[-10:-3]: set(path.iterdir())
            for path in tmp_path.glob("rfm_snapshots/snapshot_date=*")
        }

    with stopped_at(history.snapshots, "scored_snapshots", call=2):
        history.rfm_monthly_backfill(spark, odd_shop, str(tmp_path), months_per_pass=5)
    partial_files = list_files_by_month()
    assert sorted(partial_files) == [
        "2023-04",
        "2023-05",
        "2023-06",
        "2023-07",
        "2023-08",
    ]

    history.rfm_monthly_backfill(spark, odd_shop, str(tmp_path))
    complete_files = list_files_by_month()
    assert len(complete_files) == 16 and all(
        complete_files[month] == files for month, files in partial_files.items()
    )

    replaced_df = history.rfm_monthly_backfill(
        spark, odd_shop, str(tmp_path), "2024-02", "2024-02", replace=True
    )
    assert replaced_df.select("snapshot_date").distinct().collect() == [
        (date(2024, 2, 1),)
    ]
    assert [
        month
        for month, files in list_files_by_month().items()
        if files != complete_files[month]
    ] == ["2024-02"]
    all_snapshots_df = history.rfm_monthly_backfill(spark, odd_shop, str(tmp_path))
    assert_matches_definition(all_snapshots_df, "rfm_monthly_backfill", odd_shop)


def test_backfill_recomputes_snapshot_of_incomplete_month(spark, tmp_path):
    def append_orders_and_get_frequencies(*days: str) -> list:
        shops.append_rows(
            tmp_path,
            "raw_transactions",
            [shops.make_order(day, "A", day, "5") for day in days],
        )
        result = history.rfm_monthly_backfill(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return [row.frequency for row in sorted(result.collect())]

    assert append_orders_and_get_frequencies("2024-01-10", "2024-02-10") == [1, 2]
    closed_month_files = set(
        tmp_path.glob("output/rfm_snapshots/snapshot_date=2024-02-01/*")
    )
    assert append_orders_and_get_frequencies("2024-02-20", "2024-03-10") == [1, 3, 4]
    assert closed_month_files and all(path.exists() for path in closed_month_files)
    assert append_orders_and_get_frequencies("2024-03-01", "2024-03-02") == [1, 3, 6]

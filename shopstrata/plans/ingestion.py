"""Ingestion of delivered CSV files: parsing, upserts and incremental summary refreshes.

Each job keeps its tables in a :class:`~shopstrata.incremental.store.TableStore` named after it under ``output_dir``.
A rerun with the same directory applies only unprocessed lines. ``runs`` splits a backlog into that many commits by
arrival time, so that an interruption loses less work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopstrata.incremental import deliveries
from shopstrata.incremental.store import TableStore, job_store
from shopstrata.incremental.summaries import BUYER_TOTALS, DAILY_BY_CATEGORY, Summary
from shopstrata.operators.rfm import with_recency
from shopstrata.sources.layouts import CUSTOMERS, TRANSACTIONS, Layout
from shopstrata.sources.tables import ShopTables


def ingest_transactions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw order lines, store them as typed rows or quarantine them, and return each line's outcome."""
    return _ingest(
        ShopTables(spark, data_dir).transaction_lines, TRANSACTIONS, output_dir
    )


def ingest_customers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw customer lines, store them as typed rows or quarantine them, and return each line's outcome."""
    return _ingest(ShopTables(spark, data_dir).customer_lines, CUSTOMERS, output_dir)


def upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 1
) -> DataFrame:
    """Upsert delivered orders into the stored table, which is initialized from the export.

    Returns all orders, each marked ``inserted``, ``updated`` or ``unchanged`` relative to the export.
    """
    shop = ShopTables(spark, data_dir)
    return _upsert(
        shop.transactions,
        shop.transaction_lines,
        TRANSACTIONS,
        output_dir,
        runs,
        has_repeats=True,
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 1
) -> DataFrame:
    """Upsert delivered customer records into the stored table, which is initialized from the export.

    Returns all customers, each marked ``inserted``, ``updated`` or ``unchanged`` relative to the export.
    """
    shop = ShopTables(spark, data_dir)
    return _upsert(shop.customers, shop.customer_lines, CUSTOMERS, output_dir, runs)


def rfm_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Refresh the RFM metrics in the ``buyers`` table, recomputing only buyers with added or removed orders."""
    store = job_store(spark, output_dir, "rfm_incremental_refresh", BUYER_TOTALS.tables)
    return with_recency(
        _refresh(ShopTables(spark, data_dir), BUYER_TOTALS, store, runs)
    )


def daily_kpi_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Refresh sales by day and category in the ``daily_kpis`` table, recomputing only days whose orders changed."""
    store = job_store(
        spark, output_dir, "daily_kpi_incremental_refresh", DAILY_BY_CATEGORY.tables
    )
    return _refresh(ShopTables(spark, data_dir), DAILY_BY_CATEGORY, store, runs)


def _commit_in_batches(
    store: TableStore, lines: DataFrame, runs: int, apply: Callable[[DataFrame], object]
) -> None:
    for batch in deliveries.split_by_arrival(lines, runs):
        with store.transaction():
            apply(batch)


def _ingest(lines: DataFrame, layout: Layout, output_dir: str | None) -> DataFrame:
    store = job_store(
        lines.sparkSession,
        output_dir,
        f"ingest_{layout.name}_csv",
        deliveries.intake_tables(layout),
    )
    with store.transaction():
        deliveries.take_in(store, lines, layout)
    return deliveries.line_outcomes(store, layout)


def _upsert(
    export: DataFrame,
    lines: DataFrame,
    layout: Layout,
    output_dir: str | None,
    runs: int,
    has_repeats: bool = False,
) -> DataFrame:
    store = job_store(
        lines.sparkSession,
        output_dir,
        f"upsert_{layout.name}",
        deliveries.merge_tables(layout),
    )
    if store.is_new:
        with store.transaction():
            deliveries.load_export(store, export, layout, has_repeats)
    _commit_in_batches(
        store, lines, runs, lambda batch: deliveries.merge_lines(store, batch, layout)
    )
    return deliveries.describe_changes(
        store.read(layout.name), export, layout, has_repeats
    )


def _refresh(
    shop: ShopTables, summary: Summary, store: TableStore, runs: int
) -> DataFrame:
    if store.is_new:
        with store.transaction():
            summary.build(store, shop.transactions)
    _commit_in_batches(
        store, shop.transaction_lines, runs, lambda batch: summary.apply(store, batch)
    )
    return store.read(summary.name)

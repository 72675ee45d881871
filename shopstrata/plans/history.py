"""Customer, score and segment history. Each point-in-time snapshot uses only the orders placed before it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.operators import customer_versions, movements, parsing, snapshots
from shopstrata.operators.orders import ORDER_COLUMNS, complete_rows
from shopstrata.sources import files
from shopstrata.sources.layouts import CUSTOMERS, RFM_SNAPSHOTS, TRANSACTIONS
from shopstrata.sources.scratch import scratch_scope, materialize
from shopstrata.sources.tables import OutputFolder, ShopTables


def rfm_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
    replace: bool = False,
    months_per_pass: int = 36,
) -> DataFrame:
    """Backfill each buyer's metrics and tile scores as of the first day of every past month.

    ``rfm_snapshots`` has one partition per month. From ``first_month`` to ``last_month`` (``yyyy-MM``), a run writes
    the months that are missing, still open, or were open when last written. ``replace`` rewrites the whole range, which
    also picks up late-arriving orders. Each pass reads the orders once for all of its months, and an interrupted run
    loses at most one pass.
    """
    transactions = ShopTables(spark, data_dir).transactions
    output = OutputFolder(spark, output_dir)
    cutoffs = snapshots.snapshot_dates(transactions)
    requested = [
        day for day in cutoffs if _is_in_month_range(day, first_month, last_month)
    ]
    journal = files.Journal(
        spark, files.join_path(output.path(RFM_SNAPSHOTS.name), "_written")
    )
    written = _completed_snapshots(output, journal)
    closed = {
        day
        for day, cutoff in cutoffs.items()
        if cutoff.date() == day and written.get(str(day)) == str(cutoff)
    }
    pending = [day for day in requested if replace or day not in closed]
    for day in pending:
        written.pop(str(day), None)
    journal.record(written)
    for start in range(0, len(pending), months_per_pass):
        months = pending[start : start + months_per_pass]
        with scratch_scope(spark):
            output.replace_partitions(
                RFM_SNAPSHOTS, snapshots.scored_snapshots(transactions, months)
            )
        written |= {str(day): str(cutoffs[day]) for day in months}
        journal.record(written)
    return output.read(RFM_SNAPSHOTS).where(F.col("snapshot_date").isin(requested))


def _completed_snapshots(
    output: OutputFolder, journal: files.Journal
) -> dict[str, str]:
    """Map each completed snapshot whose partition still exists to its order cutoff at write time."""
    partitions = files.list_sizes(output.spark, output.path(RFM_SNAPSHOTS.name))
    return {
        day: cutoff
        for day, cutoff in journal.latest().items()
        if f"snapshot_date={day}" in partitions
    }


def _is_in_month_range(
    day: date, first_month: str | None, last_month: str | None
) -> bool:
    first, last = (
        date.fromisoformat(f"{month}-01") if month else day
        for month in (first_month, last_month)
    )
    return first <= day <= last


def segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``segment_history``: each customer's stored segment at the start of every past month.

    Each row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for current rows.
    """
    shop = ShopTables(spark, data_dir)
    periods = snapshots.segment_periods(shop.transactions, shop.customers, shop.centres)
    return OutputFolder(spark, output_dir).replace("segment_history", periods)


def customer_attribute_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``customer_history``: every delivered version of each customer, with order totals for its validity period.

    ``orders_with_version`` links each order to the version valid at order time, so that a change of country does not
    restate historical revenue by country.
    """
    shop = ShopTables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    records = parsing.accepted_lines(shop.customer_lines, CUSTOMERS)
    versions = materialize(
        customer_versions.build_customer_versions(shop.customers, records), "versions"
    )
    order_lines = parsing.as_versions(
        parsing.accepted_lines(shop.transaction_lines, TRANSACTIONS), TRANSACTIONS
    )
    delivered = materialize(
        parsing.latest_versions(order_lines, TRANSACTIONS).select(*ORDER_COLUMNS),
        "delivered",
    )
    exported = complete_rows(shop.transactions).select(*ORDER_COLUMNS)
    orders = materialize(
        exported.join(delivered, "transaction_id", "left_anti")
        .distinct()
        .union(delivered),
        "orders",
    )
    orders_with_version = output.replace(
        "orders_with_version", customer_versions.with_version(orders, versions)
    )
    return output.replace(
        "customer_history", customer_versions.with_totals(versions, orders_with_version)
    )


def segment_migration(
    spark: SparkSession, data_dir: str, days_back: int = 90
) -> DataFrame:
    """Count customers by their stored segment ``days_back`` days ago and today, to show migration between segments.

    A null segment means the customer could not be scored at that time, usually because they were not yet a customer.
    """
    shop = ShopTables(spark, data_dir)
    return movements.count_segment_migrations(
        movements.compare_metric_snapshots(
            shop.transactions, shop.customers, days_back
        ),
        shop.centres,
    )


def segment_outcomes(
    spark: SparkSession, data_dir: str, days_back: int = 90
) -> DataFrame:
    """Summarize the subsequent orders of the customers who were in each stored segment ``days_back`` days ago.

    This shows whether the segments are predictive and provides a baseline for campaigns that target them.
    """
    shop = ShopTables(spark, data_dir)
    return movements.summarize_segment_outcomes(
        movements.compare_metric_snapshots(
            shop.transactions, shop.customers, days_back
        ),
        shop.centres,
    )


def rfm_feature_drift(
    spark: SparkSession, data_dir: str, days_back: int = 90
) -> DataFrame:
    """Compare each metric's current distribution with its distribution ``days_back`` days ago, using five bins.

    A metric's ``drift`` values sum to its population stability index (PSI). Refit the segments if it exceeds 0.2.
    """
    shop = ShopTables(spark, data_dir)
    return movements.compute_psi_terms(
        movements.compare_metric_snapshots(shop.transactions, shop.customers, days_back)
    )

"""Streaming jobs over delivered CSV lines, where a later line can correct an earlier one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.dates import days, wall_clock, elapsed_days
from shopstrata.incremental import deliveries, releases
from shopstrata.incremental.store import Table, job_store
from shopstrata.incremental.summaries import BUYER_TOTALS
from shopstrata.operators.features import SCALING_COLUMNS, fit_scaling
from shopstrata.operators.rfm import METRICS, with_recency
from shopstrata.operators.segments import assign_segments
from shopstrata.plans.populations import scorable_customers
from shopstrata.sources.layouts import CUSTOMERS, SEGMENT_CENTRES, TRANSACTIONS
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import ShopTables
from shopstrata.streaming import runner


def stream_transactions_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the last received version of each order into ``transactions`` and quarantine invalid lines."""
    store = job_store(
        spark,
        output_dir,
        "stream_transactions_ingest",
        deliveries.merge_tables(TRANSACTIONS),
    )
    lines = runner.read_stream(ShopTables(spark, data_dir), "transaction_csv_lines")

    def process_batch(batch: DataFrame) -> None:
        deliveries.merge_lines(
            store, runner.to_delivered_lines(batch, lines), TRANSACTIONS
        )

    runner.run(lines, store, process_batch, interval)
    return store.read(TRANSACTIONS.name)


def stream_segment_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update ``segments`` as orders are added and corrected, using the feature scaling fitted on the first run.

    Each batch writes only the buyers it affects, plus those whose segment changes because the batch shifts the latest
    order time and therefore their recency. Recency is computed at read time.
    """
    shop = ShopTables(spark, data_dir)
    tables = {
        **BUYER_TOTALS.tables,
        "scaling": Table(", ".join(f"{name} double" for name in SCALING_COLUMNS)),
        "centres": Table(SEGMENT_CENTRES.ddl),
        "segments": Table(
            f"{BUYER_TOTALS.tables[BUYER_TOTALS.name].ddl}, customer_segment string",
            ["customer_id"],
        ),
    }
    store = job_store(spark, output_dir, "stream_segment_scoring", tables)
    lines = runner.read_stream(shop, "transaction_csv_lines")

    def get_latest_order_time() -> datetime | None:
        return store.read(BUYER_TOTALS.name).agg(F.max("last_order")).first()[0]

    def segment_buyers(buyers: DataFrame, latest_ts: datetime | None) -> DataFrame:
        rfm_df = buyers.withColumn(
            "recency", elapsed_days("last_order", wall_clock(latest_ts) + days(1))
        )
        return assign_segments(rfm_df, store.read("centres"), store.read("scaling"))

    def process_batch(batch: DataFrame) -> None:
        previous_ts = get_latest_order_time()
        affected_ids = BUYER_TOTALS.apply(
            store, runner.to_delivered_lines(batch, lines)
        ).either.select("customer_id")
        latest_ts = get_latest_order_time()
        store.replace(
            "segments",
            segment_buyers(store.find(BUYER_TOTALS.name, affected_ids), latest_ts),
            affected_ids,
        )
        if latest_ts != previous_ts:
            rescored = segment_buyers(
                store.read("segments").withColumnRenamed("customer_segment", "so_far"),
                latest_ts,
            )
            # explode() blocks predicate pushdown so that each buyer's segment is computed once. A plain filter would
            # re-evaluate the scaling for every reference to a feature.
            assignments = rescored.withColumn(
                "customer_segment", F.explode(F.array("customer_segment"))
            )
            store.replace(
                "segments",
                materialize(
                    assignments.where("NOT customer_segment <=> so_far"), "moved"
                ),
            )

    if store.is_new:
        with store.transaction():
            BUYER_TOTALS.build(store, shop.transactions)
            store.append(
                "scaling",
                fit_scaling(
                    scorable_customers(shop, totals=store.read(BUYER_TOTALS.name))
                ),
            )
            store.append("centres", shop.centres)
            store.append(
                "segments",
                segment_buyers(store.read(BUYER_TOTALS.name), get_latest_order_time()),
            )
    runner.run(lines, store, process_batch, interval)
    return with_recency(store.read("segments")).select(
        "customer_id", *METRICS, "customer_segment"
    )


def stream_orders_await_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream orders into ``fact_transactions``, buffering them in ``waiting_orders`` until their customer arrives.

    The status is ``immediate`` if the customer record arrived first, ``delayed`` if it arrived after the order, or
    ``waiting`` if it is still missing.
    """
    shop = ShopTables(spark, data_dir)
    tables = {
        **deliveries.intake_tables(TRANSACTIONS),
        **deliveries.intake_tables(CUSTOMERS),
        **releases.TABLES,
    }
    store = job_store(spark, output_dir, "stream_orders_await_customer", tables)
    feeds = {
        TRANSACTIONS: runner.read_stream(shop, "transaction_csv_lines"),
        CUSTOMERS: runner.read_stream(shop, "customer_csv_lines"),
    }

    def process_batch(batch: DataFrame) -> None:
        new_orders, new_customers = (
            deliveries.take_in(
                store,
                runner.to_delivered_lines(
                    batch.where(F.col("feed") == layout.name), lines
                ),
                layout,
            )
            for layout, lines in feeds.items()
        )
        releases.apply(store, new_orders, new_customers)

    if store.is_new:
        with store.transaction():
            releases.load_known_customers(store, shop.customers)
    order_lines, customer_lines = (
        lines.withColumn("feed", F.lit(layout.name)) for layout, lines in feeds.items()
    )
    runner.run(
        order_lines.unionByName(customer_lines, allowMissingColumns=True),
        store,
        process_batch,
        interval,
    )
    all_orders = store.read(releases.RELEASED).unionByName(store.read(releases.WAITING))
    return all_orders.select(
        "transaction_id", "customer_id", "order_value", "released_at", "status"
    )

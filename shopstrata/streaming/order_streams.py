"""Streaming jobs over the order export, where repeated orders are exact duplicates.

Sums and counts are updated incrementally from each batch's previously unseen orders. Distinct buyer counts are
updated from previously unseen (buyer, period) pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.dates import day_of
from shopstrata.incremental.store import Table, TableStore, job_store
from shopstrata.operators import cohorts, comebacks
from shopstrata.operators.joins import among
from shopstrata.operators.kpis import with_avg_order_value
from shopstrata.operators.orders import ORDER_COLUMNS, complete_rows, order_totals
from shopstrata.operators.periods import in_same_periods
from shopstrata.operators.rfm import with_recency
from shopstrata.plans.populations import segmented_customers
from shopstrata.sources.tables import ShopTables
from shopstrata.streaming import runner

_ORDER_DDL = "transaction_id string, customer_id string, transaction_date timestamp_ntz, order_value decimal(10,2)"
_SEEN_ORDERS = {
    "orders": Table(
        f"{_ORDER_DDL}, order_day date", order=["order_day", "transaction_id"]
    )
}
_SALES_DDL = "total_spend decimal(20,2), total_orders bigint"


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily sales metrics in ``daily_kpis``. Distinct buyer counts are exact."""
    tables = {
        **_SEEN_ORDERS,
        "visits": Table(
            "customer_id string, order_day date", order=["order_day", "customer_id"]
        ),
        "daily_kpis": Table(
            f"order_day date, {_SALES_DDL}, active_customers bigint, avg_order_value double",
            ["order_day"],
        ),
    }
    store = job_store(spark, output_dir, "stream_daily_kpis", tables)
    sum_by_key = _make_sum_by_key(
        ["order_day"], ["total_spend", "total_orders", "active_customers"]
    )

    def process_batch(batch: DataFrame) -> None:
        orders = _store_new_orders(store, batch)
        visits = _insert_new_rows(
            store,
            "visits",
            orders.select("customer_id", "order_day"),
            "customer_id",
            "order_day",
        )
        sales = orders.selectExpr(
            "order_day", "order_value AS total_spend", "1 AS total_orders"
        )
        buyers = visits.selectExpr("order_day", "1 AS active_customers")
        increments = sales.unionByName(buyers, allowMissingColumns=True)
        store.merge(
            "daily_kpis",
            sum_by_key(increments),
            lambda df: with_avg_order_value(sum_by_key(df)),
        )

    runner.run(
        _order_stream(ShopTables(spark, data_dir)), store, process_batch, interval
    )
    return store.read("daily_kpis")


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each buyer's order totals in ``buyers``. Recency is computed at read time."""
    ddl = "customer_id string, first_order timestamp_ntz, last_order timestamp_ntz, frequency bigint"
    tables = {
        **_SEEN_ORDERS,
        "buyers": Table(f"{ddl}, monetary decimal(20,2)", ["customer_id"]),
    }
    store = job_store(spark, output_dir, "stream_customer_rfm", tables)

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
            F.sum("frequency").alias("frequency"),
            F.sum("monetary").alias("monetary"),
        )

    def process_batch(batch: DataFrame) -> None:
        increments = _store_new_orders(store, batch).selectExpr(
            "customer_id",
            "transaction_date AS first_order",
            "transaction_date AS last_order",
            "1 AS frequency",
            "order_value AS monetary",
        )
        store.merge("buyers", aggregate_by_customer(increments), aggregate_by_customer)

    runner.run(
        _order_stream(ShopTables(spark, data_dir)), store, process_batch, interval
    )
    return with_recency(store.read("buyers"))


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain cohort retention in ``retention`` for the customers known at the job's first run."""
    shop = ShopTables(spark, data_dir)
    tables = {
        "members": Table("customer_id string, cohort_month date", ["customer_id"]),
        "sizes": Table("cohort_month date, total_signup_size bigint"),
        "active_months": Table(
            "customer_id string, month_start date", order=["month_start", "customer_id"]
        ),
        "retention": Table(
            "cohort string, total_signup_size bigint, month_index int, active_customers bigint,"
            " retention_rate_pct decimal(5,2)",
            ["cohort"],
        ),
    }
    store = job_store(spark, output_dir, "stream_cohort_retention", tables)
    if store.is_new:
        with store.transaction():
            store.append(
                "sizes",
                cohorts.cohort_sizes(
                    store.append("members", cohorts.cohort_members(shop.customers))
                ),
            )
    sum_by_key = _make_sum_by_key(
        ["cohort", "total_signup_size", "month_index"], ["active_customers"]
    )

    def process_batch(batch: DataFrame) -> None:
        months = _insert_new_rows(
            store,
            "active_months",
            cohorts.order_months(batch),
            "customer_id",
            "month_start",
        )
        members = store.find("members", months.select("customer_id"))
        increments = cohorts.cohort_activity(months, members, store.read("sizes"))
        store.merge(
            "retention",
            increments,
            lambda df: cohorts.with_retention_rate(sum_by_key(df)),
        )

    runner.run(_order_stream(shop), store, process_batch, interval)
    return store.read("retention")


def stream_segment_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily sales per segment in ``segment_spend``, using the segment assignments from the first run."""
    shop = ShopTables(spark, data_dir)
    tables = {
        **_SEEN_ORDERS,
        "segments": Table(
            "customer_id string, customer_segment string", ["customer_id"]
        ),
        "segment_spend": Table(
            f"order_day date, customer_segment string, {_SALES_DDL}", ["order_day"]
        ),
    }
    store = job_store(spark, output_dir, "stream_segment_spend", tables)
    if store.is_new:
        with store.transaction():
            store.append("segments", segmented_customers(shop))
    sum_by_key = _make_sum_by_key(
        ["order_day", "customer_segment"], ["total_spend", "total_orders"]
    )

    def process_batch(batch: DataFrame) -> None:
        orders = _store_new_orders(store, batch)
        segments = store.find("segments", orders.select("customer_id"))
        segmented_totals = order_totals(orders, "order_day").join(
            segments, "customer_id", "left"
        )
        increments = segmented_totals.withColumnsRenamed(
            {"monetary": "total_spend", "frequency": "total_orders"}
        )
        store.merge("segment_spend", sum_by_key(increments), sum_by_key)

    runner.run(_order_stream(shop), store, process_batch, interval)
    return store.read("segment_spend")


def stream_comeback_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``alerts`` for orders placed after more than 200 days of inactivity, used to cancel win-back mailings.

    Alerts are recomputed for every buyer in a batch, because a late-arriving order can shorten an inactivity gap.
    """
    tables = {
        "stretches": Table(f"{_ORDER_DDL}, last_order timestamp_ntz", ["customer_id"]),
        "alerts": Table(
            f"{_ORDER_DDL}, previous_order timestamp_ntz, silent_days int",
            ["customer_id"],
        ),
    }
    store = job_store(spark, output_dir, "stream_comeback_alerts", tables)

    def process_batch(batch: DataFrame) -> None:
        periods = store.merge(
            "stretches",
            comebacks.build_activity_periods(batch),
            comebacks.combine_stretches,
        )
        store.replace("alerts", comebacks.detect_reactivations(periods), keys=periods)

    runner.run(
        _order_stream(ShopTables(spark, data_dir)), store, process_batch, interval
    )
    return store.read("alerts")


def _order_stream(shop: ShopTables) -> DataFrame:
    return complete_rows(runner.read_stream(shop, "raw_transactions")).select(
        *ORDER_COLUMNS
    )


def _insert_new_rows(
    store: TableStore, table: str, df: DataFrame, key: str, period: str
) -> DataFrame:
    """Append and return the distinct rows that are not already in the table.

    A duplicate has the same period as its original, so only the periods present in ``df`` are scanned.
    """
    new_df = df.distinct()
    if store.batches(table):
        new_df = new_df.join(
            among(in_same_periods(store.read(table), df, period), df, [key]),
            [key, period],
            "left_anti",
        )
    return store.append(table, new_df)


def _store_new_orders(store: TableStore, batch: DataFrame) -> DataFrame:
    orders = batch.withColumn("order_day", day_of("transaction_date"))
    return _insert_new_rows(store, "orders", orders, "transaction_id", "order_day")


def _make_sum_by_key(
    keys: Sequence[str], measures: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that sums ``measures`` by ``keys`` over stored totals, increments or both."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )

"""Buffer orders with late-arriving customers so that the fact table's foreign key is always valid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.dates import wall_clock
from shopstrata.incremental.deliveries import VERSION_DDL
from shopstrata.incremental.store import Table, TableStore
from shopstrata.operators.joins import lookup
from shopstrata.operators.parsing import as_versions, latest_versions
from shopstrata.sources.layouts import TRANSACTION_FACTS, TRANSACTIONS
from shopstrata.sources.scratch import materialize

RELEASED = TRANSACTION_FACTS.name
WAITING = "waiting_orders"
ARRIVALS = "customer_arrivals"

_ORDERS = Table(
    f"{TRANSACTIONS.ddl}, {VERSION_DDL}, released_at timestamp_ntz, status string",
    ["transaction_id"],
)
_ARRIVALS = Table("customer_id string, arrived_at timestamp_ntz", ["customer_id"])
TABLES = {RELEASED: _ORDERS, WAITING: _ORDERS, ARRIVALS: _ARRIVALS}


def load_known_customers(store: TableStore, customers: DataFrame) -> None:
    """Seed the arrivals table with customers that predate all orders. Their arrival time is null."""
    store.append(ARRIVALS, customers.withColumn("arrived_at", wall_clock(None)))


def apply(store: TableStore, order_lines: DataFrame, customer_lines: DataFrame) -> None:
    """Recompute the release status of orders that have a new accepted line or whose customer's arrival time changed."""
    incoming = as_versions(order_lines, TRANSACTIONS)
    changed_arrivals = _upsert_arrivals(store, customer_lines)
    # Only previously known customers can have released orders, so the large fact table is rarely queried by customer.
    lookups = (
        (WAITING, changed_arrivals),
        (RELEASED, changed_arrivals.where("known_since IS NOT NULL")),
    )
    affected = [
        store.find(table, customers.select("customer_id"))
        for table, customers in lookups
    ]
    ids = materialize(
        reduce(
            DataFrame.union,
            (df.select("transaction_id") for df in (incoming, *affected)),
        ),
        "ids",
    )
    existing = (
        store.find(table, ids).select(*incoming.columns)
        for table in (RELEASED, WAITING)
    )
    orders = materialize(
        latest_versions(reduce(DataFrame.union, existing, incoming), TRANSACTIONS),
        "reopened",
    )
    updates = materialize(
        _assign_release_status(
            orders, store.find(ARRIVALS, orders.select("customer_id"))
        ),
        "decided",
    )
    store.replace(RELEASED, updates.where("released_at IS NOT NULL"), ids)
    store.replace(WAITING, updates.where("released_at IS NULL"), ids)


def _upsert_arrivals(store: TableStore, customer_lines: DataFrame) -> DataFrame:
    """Upsert each customer's earliest arrival time. Return arrivals that are new or earlier than ``known_since``."""
    earliest = customer_lines.groupBy("customer_id").agg(
        F.min("received_at").alias("arrived_at")
    )
    existing = store.find(ARRIVALS, customer_lines.select("customer_id")).toDF(
        "known_id", "known_since"
    )
    joined = earliest.join(existing, F.expr("customer_id = known_id"), "left")
    changed_arrivals = materialize(
        joined.where("known_id IS NULL OR arrived_at < known_since"), "arrivals"
    )
    store.replace(ARRIVALS, changed_arrivals)
    return changed_arrivals


def _assign_release_status(orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    customers = arrivals.withColumn("is_known", F.lit(True))
    released_at = F.when(F.col("is_known"), F.greatest("received_at", "arrived_at"))
    status = F.when(released_at.isNull(), "waiting").when(
        released_at > F.col("received_at"), "delayed"
    )
    return lookup(orders, customers, "customer_id", "transaction_id").select(
        *orders.columns,
        released_at.alias("released_at"),
        status.otherwise("immediate").alias("status"),
    )

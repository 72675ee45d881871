"""Filter and deduplicate the order export, and aggregate orders per buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.columns import ColumnOrName
from shopstrata.functions.numbers import from_cents, money_sum, to_cents
from shopstrata.operators.partitions import repartition_by_range

ORDER_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "order_value")
IS_COMPLETE = "customer_id IS NOT NULL AND transaction_date IS NOT NULL AND order_value IS NOT NULL"


def complete_rows(transactions: DataFrame) -> DataFrame:
    """Return rows with a non-null customer id, transaction date and order value.

    This is sufficient for aggregates that duplicates do not affect, such as a maximum.
    """
    return transactions.where(IS_COMPLETE)


def valid_orders(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return complete, deduplicated orders.

    Rows that share a transaction id are exact duplicates, so only the columns that the caller needs are shuffled. The
    shuffle is keyed by order, which avoids skew from large accounts.
    """
    return complete_rows(transactions).select(*ORDER_COLUMNS, *extra_columns).distinct()


def repartition_by_buyer(transactions: DataFrame) -> DataFrame:
    """Co-locate each buyer's rows in partitions of bounded size, splitting large accounts by transaction id.

    Deduplication then needs no further shuffle, and most per-buyer aggregation happens within each partition.
    """
    return repartition_by_range(transactions, "customer_id", "transaction_id")


def deduplicate_with_counts(transactions: DataFrame) -> DataFrame:
    """Deduplicate all rows, including incomplete ones, and count each row's occurrences in ``copies``."""
    return transactions.groupBy(*transactions.columns).agg(F.count("*").alias("copies"))


def order_totals(orders: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Compute ``last_order``, ``frequency`` and ``monetary`` per buyer and ``by`` group.

    Jobs pre-aggregate orders this way before joining on the customer to avoid skew: a guest account with a third of
    all orders is reduced to a few rows. Values are summed as integer cents, which is as exact as decimals and faster.
    """
    return orders.groupBy("customer_id", *by).agg(
        F.max("transaction_date").alias("last_order"),
        F.count("*").alias("frequency"),
        from_cents(F.sum(to_cents("order_value"))).alias("monetary"),
    )


def buyer_totals(totals: DataFrame) -> DataFrame:
    """Roll up finer-grained :func:`order_totals` to one row per buyer without rescanning the orders."""
    return totals.groupBy("customer_id").agg(
        F.max("last_order").alias("last_order"),
        F.sum("frequency").alias("frequency"),
        money_sum("monetary").alias("monetary"),
    )

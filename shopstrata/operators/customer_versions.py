"""SCD Type 2 history of customer attributes, and the point-in-time join of orders to customer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import day_of, wall_clock
from shopstrata.functions.numbers import zero_if_null
from shopstrata.operators.joins import among, lookup
from shopstrata.operators.orders import order_totals
from shopstrata.sources.layouts import CUSTOMERS
from shopstrata.sources.scratch import materialize


def build_customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per customer and ``version`` from the export, followed by the accepted updates in arrival order.

    A record starts a version if it differs from the previous one. Updates that arrive together are deduplicated to
    the last line before any sorting. Version 1 covers all earlier time, so its ``valid_from`` is null.
    """
    attributes = F.struct(*CUSTOMERS.columns[1:])
    deduplicated = updates.groupBy("customer_id", "received_at").agg(
        F.max_by(attributes, "line_id").alias("values")
    )
    records = deduplicated.union(
        customers.select("customer_id", wall_clock(None), attributes)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("received_at")
    changes = records.withColumn(
        "earlier", F.lag("values").over(customer_window)
    ).where("NOT values <=> earlier")
    return changes.select(
        "customer_id",
        F.row_number().over(customer_window).alias("version"),
        "values.*",
        F.when(F.isnotnull("earlier"), F.col("received_at")).alias("valid_from"),
        F.lead("received_at").over(customer_window).alias("valid_to"),
    )


def with_version(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the customer ``version`` valid at the time of each order; null if the customer is unknown.

    Only customers with multiple versions need an as-of join. Other orders are joined on the customer ID alone.
    """
    latest = materialize(
        versions.groupBy("customer_id").agg(F.max("version").alias("version")),
        "latest_versions",
    )
    resolved_orders = lookup(orders, latest, "customer_id", "transaction_id").where(
        "version IS NULL OR version = 1"
    )
    multi_version_orders = materialize(
        among(orders, latest.where("version > 1"), ["customer_id"]), "orders_of_changed"
    )
    histories = among(versions, latest.where("version > 1"), ["customer_id"])
    return _join_version_as_of(multi_version_orders, histories).unionByName(
        resolved_orders
    )


def _join_version_as_of(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Look up the version valid at order time without joining each order to all of its customer's versions.

    A running count over each customer's days gives the version at the start of each day, so an order is compared only
    with changes made on the same day.
    """
    keyed_orders = orders.withColumn(
        "customer_day", F.struct("customer_id", day_of("transaction_date").alias("day"))
    )
    starts = versions.select(
        "customer_id", day_of("valid_from").alias("day"), "valid_from", "version"
    )
    days = starts.unionByName(
        keyed_orders.select("customer_day.*"), allowMissingColumns=True
    ).groupBy("customer_id", "day")
    days = days.agg(
        F.count("version").alias("started"),
        F.collect_list("valid_from").alias("changes"),
    )
    start_version = F.sum("started").over(
        Window.partitionBy("customer_id").orderBy("day")
    ) - F.col("started")
    days = days.select(
        F.struct("customer_id", "day").alias("customer_day"),
        start_version.alias("opening"),
        "changes",
    )
    version = F.expr(
        "int(nullifzero(opening + size(filter(changes, change -> change <= transaction_date))))"
    )
    return lookup(keyed_orders, days, "customer_day", "transaction_id").select(
        *orders.columns, version.alias("version")
    )


def with_totals(versions: DataFrame, versioned_orders: DataFrame) -> DataFrame:
    totals = (
        zero_if_null("frequency").alias("total_orders"),
        zero_if_null("monetary").alias("total_spend"),
    )
    joined = versions.join(
        order_totals(versioned_orders, "version"), ["customer_id", "version"], "left"
    )
    return joined.select(*versions.columns, *totals)

"""Compute recency, frequency and monetary (RFM) metrics: days since the last order, order count and total spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.columns import first_matching_label
from shopstrata.functions.dates import days, wall_clock, elapsed_days
from shopstrata.functions.numbers import zero_if_null, to_cents
from shopstrata.sources.scratch import materialize

METRICS = ("recency", "frequency", "monetary")
IS_SCORABLE = "recency >= 0 AND monetary >= 0"


def reference_time(df: DataFrame, timestamp_column: str = "last_order") -> Column:
    """Return the recency reference time as a constant: 24 hours after the latest order, or null if there is none."""
    return wall_clock(df.agg(F.max(timestamp_column)).first()[0]) + days(1)


def with_recency(totals: DataFrame) -> DataFrame:
    """Add ``recency`` to stored per-buyer totals.

    Recency is computed on read because each new order moves the reference time for all buyers.
    """
    non_metric_columns = [name for name in totals.columns if name not in METRICS]
    recency = elapsed_days("last_order", reference_time(totals))
    return totals.select(
        *non_metric_columns, recency.alias("recency"), "frequency", "monetary"
    )


def buyer_metrics(totals: DataFrame) -> DataFrame:
    """Return RFM metrics for all buyers, including those missing from the customer table."""
    return with_recency(materialize(totals, "buyers")).drop("last_order")


def customer_metrics(
    totals: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Return each customer's ``attributes``, ``reference_time`` and RFM metrics.

    For customers without orders, recency is measured from signup. Buyers missing from the customer table are
    excluded, but their orders still count towards the reference time.
    """
    known = customers.select(
        *dict.fromkeys(["customer_id", "signup_date", *attributes]),
        F.lit(True).alias("is_known"),
    )
    joined = materialize(known.join(totals, "customer_id", "full"), "customers")
    as_of = reference_time(joined)
    return joined.where("is_known").select(
        "customer_id",
        *attributes,
        as_of.alias("reference_time"),
        elapsed_days(F.coalesce("last_order", "signup_date"), as_of).alias("recency"),
        zero_if_null("frequency").alias("frequency"),
        zero_if_null("monetary").alias("monetary"),
    )


def filter_scorable(metrics: DataFrame) -> DataFrame:
    """Return customers with non-null, non-negative metrics, as required by the log transform used for clustering."""
    return metrics.where(IS_SCORABLE)


def filter_unscorable(metrics: DataFrame) -> DataFrame:
    """Return the customers excluded by :func:`filter_scorable`, each with a ``reason``."""
    reason = first_matching_label(
        [
            ("unknown_recency", F.isnull("recency")),
            ("negative_recency", F.col("recency") < 0),
            ("negative_monetary", F.col("monetary") < 0),
        ]
    )
    return metrics.withColumn("reason", reason).where("reason IS NOT NULL")


def unpivot_metrics(metrics: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per customer and ``metric``, with an integer ``value``. Monetary values are in cents."""
    return metrics.withColumn("monetary", to_cents("monetary")).unpivot(
        list(id_columns), list(METRICS), "metric", "value"
    )

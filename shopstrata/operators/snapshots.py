"""Point-in-time customer snapshots at the start of each historical month.

Orders are read once, regardless of the number of snapshots. They are aggregated into *states*: a customer's running
totals, valid from one month with orders to the next. Only the last step explodes each state into one row per snapshot.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import month_of, calendar_months_between, ceil_to_day
from shopstrata.functions.numbers import MONEY
from shopstrata.operators.features import fit_scaling
from shopstrata.operators.orders import (
    repartition_by_buyer,
    complete_rows,
    order_totals,
    valid_orders,
)
from shopstrata.operators.partitions import choose_partition_count
from shopstrata.operators.rfm import METRICS, filter_scorable
from shopstrata.operators.scores import SCORES, tile_scores
from shopstrata.operators.segments import assign_segments
from shopstrata.operators.selection import KEY_RANGE, with_key_ranges
from shopstrata.sources.scratch import materialize


def snapshot_dates(transactions: DataFrame) -> dict[date, datetime]:
    """Return each month start, from the month after the earliest order through the month after the latest order.

    Each date maps to its as-of timestamp, capped at the latest order, so the last one falls in the preceding month.
    """
    earliest = F.min("transaction_date")
    latest = F.max("transaction_date")
    months = F.sequence(
        _first_snapshot_after(earliest),
        _first_snapshot_after(latest),
        F.expr("INTERVAL 1 MONTH"),
    )
    dates, latest_order = complete_rows(transactions).agg(months, latest).first()
    return {
        day: min(datetime.combine(day, time.min), latest_order) for day in dates or []
    }


def scored_snapshots(transactions: DataFrame, dates: list[date]) -> DataFrame:
    """Compute each buyer's metrics and tile scores as of midnight at the start of each given month."""
    first, last = _snapshot_date_range(dates)
    states = _accumulate_states(_monthly_changes(transactions, first, last), last)
    buyers = _explode_snapshots(
        with_key_ranges(states, "customer_id"), KEY_RANGE
    ).where(F.col("snapshot_date").isin(dates))
    return tile_scores(buyers, ["snapshot_date"]).select(
        "snapshot_date", "customer_id", *METRICS, *SCORES
    )


def segment_periods(
    transactions: DataFrame, customers: DataFrame, centres: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history: one row per customer and run of consecutive monthly snapshots in the same segment.

    Scaling is fitted per snapshot. A month in which the customer cannot be scored closes a period without opening one.
    """
    states = materialize(
        _customer_states(
            transactions, customers, *_snapshot_date_range(snapshot_dates(transactions))
        ),
        "states",
    )
    scaling = fit_scaling(
        filter_scorable(_explode_snapshots(states)), ["snapshot_date"]
    )
    # Repartition by customer before exploding to avoid shuffling the much larger set of snapshot rows. Tasks still
    # sort the exploded rows, so the partition count is based on the snapshot row count.
    num_partitions = choose_partition_count(
        states.sparkSession, states.agg(F.sum("months")).first()[0] or 0
    )
    snapshots = _explode_snapshots(states.repartition(num_partitions, "customer_id"))
    segmented = assign_segments(snapshots, centres, scaling, ["snapshot_date"])
    history_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    return (
        segmented.withColumn(
            "previous_segment", F.lag("customer_segment").over(history_window)
        )
        .where("customer_segment IS DISTINCT FROM previous_segment")
        .withColumn("valid_to", F.lead("snapshot_date").over(history_window))
        .where("customer_segment IS NOT NULL")
        .select(
            "customer_id",
            F.col("snapshot_date").alias("valid_from"),
            "valid_to",
            "customer_segment",
        )
    )


def _first_snapshot_after(timestamp: Column) -> Column:
    return F.add_months(month_of(timestamp), 1)


def _snapshot_date_range(dates: Collection[date]) -> tuple[Column, Column]:
    return F.lit(min(dates, default=None)).cast("date"), F.lit(
        max(dates, default=None)
    ).cast("date")


def _monthly_changes(transactions: DataFrame, first: Column, last: Column) -> DataFrame:
    """Aggregate orders by buyer and the earliest snapshot that includes them. Older history rolls up into ``first``."""
    before_cutoff = transactions.where(
        F.col("transaction_date") < last.cast("timestamp_ntz")
    )
    snapshot_date = F.greatest(_first_snapshot_after(F.col("transaction_date")), first)
    return order_totals(
        valid_orders(repartition_by_buyer(before_cutoff)),
        snapshot_date.alias("state_from"),
    )


def _accumulate_states(changes: DataFrame, last: Column) -> DataFrame:
    """Accumulate each customer's changes into running-total states, each valid for ``months`` snapshots."""
    history_window = Window.partitionBy("customer_id").orderBy(
        "state_from", "frequency"
    )
    state_until = F.coalesce(
        F.lead("state_from").over(history_window), F.add_months(last, 1)
    )
    state_columns = {
        "months": calendar_months_between("state_from", state_until),
        "frequency": F.sum("frequency").over(history_window),
        "monetary": F.sum("monetary").over(history_window).cast(MONEY),
        "idle_since": ceil_to_day("last_order"),
    }
    return changes.withColumns(state_columns).where("months > 0").drop("last_order")


def _customer_states(
    transactions: DataFrame, customers: DataFrame, first: Column, last: Column
) -> DataFrame:
    """Build states for known customers. Each history starts with a zero-order signup row, which unknown buyers lack."""
    signups = customers.select(
        "customer_id",
        first.alias("state_from"),
        F.col("signup_date").alias("last_order"),
        F.lit(0).alias("frequency"),
        F.lit(0).alias("monetary"),
    )
    changes = _monthly_changes(transactions, first, last).unionByName(signups)
    max_rows = transactions.count() + customers.count()
    changes = changes.repartition(
        choose_partition_count(changes.sparkSession, max_rows), "customer_id"
    )
    has_signup = F.min("frequency").over(Window.partitionBy("customer_id")) == 0
    known_customer_changes = (
        changes.withColumn("has_signup", has_signup)
        .where("has_signup")
        .drop("has_signup")
    )
    return _drop_pre_signup_months(_accumulate_states(known_customer_changes, last))


def _drop_pre_signup_months(states: DataFrame) -> DataFrame:
    """Drop the months in which a customer had neither signed up nor ordered, about half of all snapshot rows."""
    skipped_months = F.greatest(
        calendar_months_between("state_from", "idle_since"), F.lit(0)
    )
    trimmed = states.withColumns(
        {
            "state_from": F.add_months("state_from", skipped_months),
            "months": F.col("months") - skipped_months,
        }
    )
    return trimmed.where("months > 0 AND idle_since IS NOT NULL")


def _explode_snapshots(states: DataFrame, *keep: str) -> DataFrame:
    """Explode each state into one row per snapshot it covers. Only recency changes between orders."""
    snapshot_date = F.add_months("state_from", "step")
    return states.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    ).select(
        snapshot_date.alias("snapshot_date"),
        "customer_id",
        F.datediff(snapshot_date, "idle_since").alias("recency"),
        "frequency",
        "monetary",
        *keep,
    )

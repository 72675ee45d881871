"""Segment migration and metric drift between two customer snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import days, elapsed_days
from shopstrata.functions.numbers import money_sum, zero_if_null, ratio
from shopstrata.operators.features import fit_scaling
from shopstrata.operators.orders import complete_rows, valid_orders
from shopstrata.operators.rfm import unpivot_metrics, reference_time, filter_scorable
from shopstrata.operators.segments import assign_segments
from shopstrata.operators.selection import values_at_positions
from shopstrata.sources.scratch import materialize

NUM_BINS = 5


def compare_metric_snapshots(
    transactions: DataFrame, customers: DataFrame, lookback_days: int
) -> DataFrame:
    """Return per-customer RFM structs: ``now`` at the reference time and ``before`` as of ``lookback_days`` earlier."""
    now = reference_time(complete_rows(transactions), "transaction_date")
    aggregates, metrics = [], []
    for snapshot, as_of in {"before": now - days(lookback_days), "now": now}.items():
        in_snapshot = F.col("transaction_date") < as_of
        aggregates += [
            F.max(F.when(in_snapshot, F.col("transaction_date"))).alias(
                f"last_order_{snapshot}"
            ),
            F.count_if(in_snapshot).alias(f"frequency_{snapshot}"),
            money_sum(F.when(in_snapshot, F.col("order_value"))).alias(
                f"monetary_{snapshot}"
            ),
        ]
        metrics.append(
            F.struct(
                elapsed_days(
                    F.coalesce(f"last_order_{snapshot}", "signup_date"), as_of
                ).alias("recency"),
                zero_if_null(f"frequency_{snapshot}").alias("frequency"),
                zero_if_null(f"monetary_{snapshot}").alias("monetary"),
            ).alias(snapshot)
        )
    buyer_totals = valid_orders(transactions).groupBy("customer_id").agg(*aggregates)
    return materialize(
        customers.join(buyer_totals, "customer_id", "left").select(*metrics),
        "before_and_now",
    )


def count_segment_migrations(snapshots: DataFrame, centres: DataFrame) -> DataFrame:
    """Count customers per segment transition in :func:`compare_metric_snapshots`, scaling each snapshot separately."""
    migrations = snapshots
    for snapshot, segment_col in (("before", "from_segment"), ("now", "to_segment")):
        scaling = fit_scaling(filter_scorable(snapshots.select(f"{snapshot}.*")))
        segmented = assign_segments(
            migrations.select("*", f"{snapshot}.*"), centres, scaling
        )
        migrations = segmented.select(
            *migrations.columns, F.col("customer_segment").alias(segment_col)
        )
    return (
        migrations.groupBy("from_segment", "to_segment")
        .agg(F.count(F.coalesce("from_segment", "to_segment")).alias("customers"))
        .where("customers > 0")
        .withColumn(
            "share_of_from",
            ratio(
                "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
            ),
        )
    )


def summarize_segment_outcomes(snapshots: DataFrame, centres: DataFrame) -> DataFrame:
    """Summarize orders placed between the snapshots from :func:`compare_metric_snapshots`, by baseline segment."""
    baseline = snapshots.select("before.*", "now")
    new_orders, new_spend = (
        F.col(f"now.{name}") - F.col(name) for name in ("frequency", "monetary")
    )
    return (
        assign_segments(filter_scorable(baseline), centres)
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(new_orders > 0).alias("active_customers"),
            F.sum(new_orders).alias("total_orders"),
            money_sum(new_spend).alias("total_spend"),
        )
        .withColumn("active_share", ratio("active_customers", "customers"))
        .withColumn("spend_per_customer", ratio("total_spend", "customers"))
    )


def compute_psi_terms(snapshots: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) terms for each metric, binned by baseline quintile."""
    baseline, current = (
        unpivot_metrics(filter_scorable(snapshots.select(f"{snapshot}.*")))
        for snapshot in ("before", "now")
    )
    values = baseline.withColumn("is_now", F.lit(False)).unionByName(
        current.withColumn("is_now", F.lit(True))
    )
    bin_aggs = (
        F.struct(
            F.lit(bin_id).alias("bin"),
            F.count_if((F.col("bin") == bin_id) & ~F.col("is_now")).alias(
                "customers_before"
            ),
            F.count_if((F.col("bin") == bin_id) & F.col("is_now")).alias(
                "customers_now"
            ),
        )
        for bin_id in range(1, NUM_BINS + 1)
    )
    counts = (
        _with_bin(values, baseline)
        .groupBy("metric")
        .agg(F.array(*bin_aggs).alias("bins"))
    )
    baseline_share, current_share = (
        F.try_divide(
            F.nullifzero(count_col), F.sum(count_col).over(Window.partitionBy("metric"))
        )
        for count_col in ("customers_before", "customers_now")
    )
    psi_term = (current_share - baseline_share) * F.ln(current_share / baseline_share)
    return counts.select("metric", F.inline("bins")).withColumn("drift", psi_term)


def _with_bin(values: DataFrame, baseline: DataFrame) -> DataFrame:
    """Bin each value by its metric's quintiles in ``baseline``. The edges (one row per metric) are broadcast."""
    positions_sql = ", ".join(
        f"({bin_id} * population + {NUM_BINS - 1}) div {NUM_BINS}"
        for bin_id in range(1, NUM_BINS)
    )
    quantiles = values_at_positions(
        baseline, ["metric"], f"array({positions_sql})", few_groups=True
    )
    edges = quantiles.groupBy("metric").agg(F.collect_list("value").alias("edges"))
    edges_exceeded = sum(
        (F.col("value") > F.col("edges")[i]).cast("int") for i in range(NUM_BINS - 1)
    )
    return values.join(F.broadcast(edges), "metric").withColumn(
        "bin", 1 + edges_exceeded
    )

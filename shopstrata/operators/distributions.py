"""Exact distribution statistics for the customer base: metric skewness and revenue concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.numbers import from_cents, ratio, to_cents
from shopstrata.operators.rfm import unpivot_metrics
from shopstrata.operators.selection import middle_values, values_at_positions
from shopstrata.sources.scratch import materialize


def skew_profile(metrics: DataFrame) -> DataFrame:
    """Compute the count, range, median and first three moments of each metric, raw and as ``ln(1 + metric)``."""
    values = unpivot_metrics(metrics)
    median_bounds = middle_values(values, ["metric"], few_groups=True)
    medians = (
        _unpivot_raw_and_log(
            median_bounds.selectExpr(
                "metric", "explode(array(lower_middle, upper_middle)) AS value"
            )
        )
        .groupBy("metric", "form")
        .agg(F.avg("value").alias("median_value"))
    )
    moments = (
        _unpivot_raw_and_log(values)
        .groupBy("metric", "form")
        .agg(
            F.count("*").alias("customers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            F.when(F.min("value") < F.max("value"), F.skewness("value")).alias(
                "skewness_value"
            ),
        )
    )
    statistics = (
        f"{name}_value" for name in ("min", "median", "max", "mean", "std", "skewness")
    )
    return moments.join(medians, ["metric", "form"]).select(
        "metric", "form", "customers", *statistics
    )


def _unpivot_raw_and_log(values: DataFrame) -> DataFrame:
    raw_values = values.selectExpr(
        "metric", "value / if(metric = 'monetary', 100, 1) AS raw"
    )
    return raw_values.withColumn("log", F.log1p("raw")).unpivot(
        "metric", ["raw", "log"], "form", "value"
    )


def spend_concentration(totals: DataFrame) -> DataFrame:
    """Compute the cumulative and minimum spend of the top 1 to 100 percent of buyers."""
    negated_cents = materialize(
        totals.select((-to_cents("monetary")).alias("value")), "spend"
    )
    positions_sql = (
        "transform(sequence(1, 100), top -> (top * population + 99) div 100)"
    )
    spend = from_cents(F.expr("-(sum_before + (position - rows_before) * value)"))
    return values_at_positions(
        negated_cents, [], positions_sql, few_groups=True
    ).select(
        (F.col("slot") + 1).alias("top_percent"),
        F.col("position").alias("customers"),
        spend.alias("cumulative_spend"),
        from_cents(-F.col("value")).alias("min_monetary"),
        ratio(spend, from_cents(-F.col("grand_total"))).alias("revenue_share"),
    )

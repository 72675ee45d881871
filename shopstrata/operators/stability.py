"""Validation of learned segments: bootstrap stability and agreement with the stored segments."""

from __future__ import annotations

import math
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.numbers import money_sum, ratio, uniform_hash
from shopstrata.operators.kmeans import SEED, NUM_INITS
from shopstrata.operators.partitions import choose_partition_count
from shopstrata.operators.rfm import METRICS
from shopstrata.operators.segment_models import apply_model, fit_segments
from shopstrata.operators.segments import SEGMENTS, assign_segments


def _bootstrap_weight(seed: int) -> Column:
    """Return a Poisson(1) bootstrap weight per customer and trial, hash-based so that task retries are deterministic.

    The CDF table is truncated once the next probability is too small to change it in double precision.
    """
    uniform_draw = uniform_hash("customer_id", "trial", seed=seed)
    pmf = takewhile(
        lambda p: 1 - p < 1, (math.exp(-1) / math.factorial(k) for k in count())
    )
    cdf = list(accumulate(pmf))
    return F.coalesce(
        *(F.when(uniform_draw < bound, k) for k, bound in enumerate(cdf)),
        F.lit(len(cdf)),
    )


def compute_bootstrap_stability(
    metrics: DataFrame, trials: int, starts: int = NUM_INITS, seed: int = SEED
) -> DataFrame:
    """Measure how often each customer keeps their learned segment when the model is refitted on bootstrap samples.

    Each trial samples customers with replacement and has its own scaling and initializations. Trial 0 is the baseline,
    fitted on all customers in the same passes. Every trial's model then assigns a segment to every customer, and
    ``alternative_segment`` is their most frequent assignment other than the baseline segment.
    """
    # Each customer is replicated once per trial, so the partition count is based on the exploded row count.
    num_partitions = choose_partition_count(
        metrics.sparkSession, metrics.count() * (trials + 1)
    )
    customers = metrics.select("customer_id", *METRICS).repartition(
        num_partitions, "customer_id"
    )
    per_trial = customers.withColumn(
        "trial", F.explode(F.sequence(F.lit(0), F.lit(trials)))
    )
    weight = F.when(F.col("trial") == 0, 1).otherwise(_bootstrap_weight(seed))
    resampled = per_trial.select(
        *METRICS, F.explode(F.array_repeat("trial", weight)).alias("trial")
    )
    assignments = apply_model(
        per_trial, fit_segments(resampled, ["trial"], starts, seed), ["trial"]
    )
    segment_names = F.lit(list(SEGMENTS))
    votes = (
        assignments.withColumn(
            "place",
            F.array_position(segment_names, F.col("customer_segment")).cast("int") - 1,
        )
        .groupBy("customer_id")
        .agg(
            F.expr("max(if(trial = 0, place, NULL)) AS own"),
            F.expr("count_if(trial > 0) AS trials"),
            F.array(
                *(
                    F.expr(f"count_if(trial > 0 AND place = {i})")
                    for i in range(len(SEGMENTS))
                )
            ).alias("votes"),
        )
    )
    alternatives = F.transform(
        "votes",
        lambda n, i: F.when(
            (i != F.col("own")) & (n > 0), F.struct(n, i.alias("place"))
        ),
    )
    return votes.select(
        "customer_id",
        F.get(segment_names, F.col("own")).alias("customer_segment"),
        "trials",
        F.expr("votes[own] AS trials_agreeing"),
        F.expr("try_divide(votes[own], trials) AS stability"),
        F.get(segment_names, F.array_max(alternatives)["place"]).alias(
            "alternative_segment"
        ),
    )


def compare_with_stored_centres(
    metrics: DataFrame, model: DataFrame, centres: DataFrame
) -> DataFrame:
    """Cross-tabulate customers and spend by stored and learned segment, with each pair's share of the stored one."""
    stored_assignments = assign_segments(metrics, centres).select(
        *METRICS, F.col("customer_segment").alias("stored_segment")
    )
    stored_segment_size = F.sum("customers").over(Window.partitionBy("stored_segment"))
    return (
        apply_model(stored_assignments, model)
        .groupBy("stored_segment", F.col("customer_segment").alias("learned_segment"))
        .agg(
            F.count("*").alias("customers"), money_sum("monetary").alias("total_spend")
        )
        .withColumn("share_of_stored", ratio("customers", stored_segment_size))
    )

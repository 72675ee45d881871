"""Mix data sources so that each contributes its target share of the training words.

A source whose target exceeds its size is repeated for full epochs. The remainder of the target is filled by weighted
sampling without replacement (Efraimidis and Spirakis): each document gets an exponential key divided by its quality
weight, and documents are selected in key order until their cumulative size reaches the remainder.

To avoid sorting a whole source in one task, keys are binned. A cumulative sum over the bins finds the cutoff bin, and
only that bin is sorted. For a source with n documents, both steps process about sqrt(n) rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.errors import SettingsError
from shopstrata.functions.columns import ColumnOrName, as_column
from shopstrata.llm.frames import pack, unpack, sanitize_text
from shopstrata.operators.joins import join_null_safe, lookup_stored
from shopstrata.sources.scratch import keeps_only_result, materialize
from shopstrata.sources.tables import local_table

SourceWeights = Mapping[str | None, float] | Sequence[float]
_LEAST_QUALITY, _MOST_QUALITY = 1e-30, 1e30


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def prose_share(text: ColumnOrName = "text") -> Column:
    """Return the fraction of a text's bytes that are not ASCII digits or punctuation, as a heuristic quality weight."""
    prose = F.regexp_replace(sanitize_text(text), r"[!-@\[-`{-~]+", "")
    return F.try_divide(F.octet_length(prose), F.octet_length(sanitize_text(text)))


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    *,
    size: ColumnOrName,
    quality: ColumnOrName,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, ``source_size``, source ``target``, number of ``copies`` and sampled size (``taken``).

    ``weights`` is either a mapping from source to weight, where missing sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The ``budget`` is split across sources and defaults to
    the sum of all sizes. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources by weight. Each source ends up within half a document of its target. Results are deterministic
    regardless of partitioning.

    Null is treated as a separate source. Rows with a null, zero or negative size get no copies. Rows with a null, NaN
    or non-positive quality are sampled last. Rows with the same ``doc_id``, size and quality get the same key and are
    selected or skipped together as one document. Other columns pass through unless an output column has the same name.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or max_epochs < 1
        or (budget or 0) < 0
    ):
        raise SettingsError(
            "Mixing needs weights and a budget of zero or more, and at least one epoch."
        )
    doc_size = F.greatest(as_column(size).cast("bigint"), F.lit(0))
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    rows = pack(
        documents,
        origin=source_key,
        id=F.col("doc_id"),
        size=doc_size,
        quality=as_column(quality).cast("double"),
    )
    rows = rows.withColumn("key", _exponential_key(seed))
    plan = _plan_sources(
        rows.select("origin", "id", "size", "key"), weights, budget, max_epochs
    )
    is_sampled_in_last_bin = (_key_bin() == F.col("last_bin")) & (
        F.col("key") < F.col("first_left_out")
    )
    is_sampled = (_key_bin() < F.col("last_bin")) | is_sampled_in_last_bin
    copies = (
        F.when(F.col("size") > 0, F.col("epochs") + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    mixed = lookup_stored(rows, plan, "origin", "id").withColumn("copies", copies)
    output_columns = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack(mixed, {**output_columns, "taken": F.col("copies") * F.col("size")})


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a 1-based ``epoch`` column."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return mixed.withColumn("epoch", F.explode(epochs))


def _exponential_key(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 12) + 0.5
    ) / 2.0**52
    weight = F.least(
        F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(_LEAST_QUALITY)),
        F.lit(_MOST_QUALITY),
    )
    return -F.log(uniform) / weight


def _key_bin() -> Column:
    return F.floor(F.log2("key") * F.col("bins_per_doubling"))


@keeps_only_result
def _plan_sources(
    rows: DataFrame, weights: SourceWeights, budget: int | None, max_epochs: int
) -> DataFrame:
    """Return one row per source with its target size, number of full epochs and sampling key cutoff."""
    rows = materialize(rows, "sizes")
    sources = rows.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sqrt(F.count("*")) / 8).alias("bins_per_doubling"),
    )
    targets = _with_targets(_with_weights(sources, weights), budget, max_epochs)
    targets = targets.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    targets = materialize(
        targets.withColumn("rest", F.expr("target - epochs * source_size")), "targets"
    )

    binned = lookup_stored(rows.where("size > 0"), targets, "origin", "id").withColumn(
        "last_bin", _key_bin()
    )
    bins = _with_remaining_budget(binned, "last_bin").where("rest >= 0 AND rest < size")
    last_bins = materialize(
        bins.select("origin", "last_bin", "bins_per_doubling", "rest"), "last_bins"
    )
    last_bin_rows = lookup_stored(rows, last_bins, "origin", "id", "inner").where(
        _key_bin() == F.col("last_bin")
    )
    excluded_keys = _with_remaining_budget(last_bin_rows, "key").where(
        "rest < size / 2"
    )
    cutoffs = excluded_keys.groupBy("origin").agg(F.min("key").alias("first_left_out"))
    plan = targets.drop("rest").join(
        last_bins.select("origin", "last_bin"), "origin", "left"
    )
    return plan.join(cutoffs, "origin", "left").fillna(
        {"first_left_out": float("inf"), "last_bin": -(2**62)}
    )


def _with_remaining_budget(rows: DataFrame, order_column: str) -> DataFrame:
    """Sum sizes by source and ``order_column``, then subtract the size of all preceding groups from ``rest``."""
    group_sizes = rows.groupBy("origin", "bins_per_doubling", "rest", order_column).agg(
        F.sum("size").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("origin")
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return group_sizes.withColumn(
        "rest", F.col("rest") - (running_total - F.col("size"))
    )


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = local_table(
            sources.sparkSession, entries, "source string, weight double"
        )
        weighted_sources = join_null_safe(
            sources.select("*", "origin.source"), weights_df, ["source"], "left"
        )
        return weighted_sources.drop("source").fillna({"weight": 0.0})
    source_index = (
        F.row_number().over(Window.orderBy(F.col("origin.source").asc_nulls_last())) - 1
    )
    return sources.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[source_index % len(weights)],
    )


def _with_targets(sources: DataFrame, budget: int | None, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, up to each source's limit. The unpartitioned windows only see one row per source.

    Sources reach their limits in ascending order of limit / weight. For each source, assuming that all preceding ones
    are capped gives a candidate size per unit of weight for the rest. The actual value is the largest candidate.
    """
    limit = F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0)
    sort_keys = (F.try_divide(limit, "weight"), F.col("origin"))
    prefix_window = Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    suffix_window = Window.orderBy(
        *(column.desc() for column in sort_keys)
    ).rowsBetween(Window.unboundedPreceding, 0)
    global_window = Window.partitionBy()
    total = (
        F.sum("source_size").over(global_window) if budget is None else F.lit(budget)
    )
    per_weight = F.try_divide(
        total - (F.sum(limit).over(prefix_window) - limit),
        F.sum("weight").over(suffix_window),
    )
    target = F.least(
        limit.cast("double"), F.col("weight") * F.max("per_weight").over(global_window)
    )
    return (
        sources.withColumn("per_weight", per_weight)
        .withColumn("target", target)
        .drop("per_weight")
    )

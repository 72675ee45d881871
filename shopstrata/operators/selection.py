"""Exact order statistics without a global sort.

Quintiles, medians and top percentages only need the rows at a few positions in the sort order. Those rows are located
with two histograms: row counts per value band, then row counts per value within the few bands that contain a target
position. Each step is a scan with map-side aggregation. Rows outside the target cells (histogram buckets) are never
shuffled, and heavily skewed values add no extra cost.

All functions order each ``by`` group by the integer column ``value``. ``positions`` is an SQL array of 1-based
positions in terms of ``population``, the group's row count. ``few_groups`` indicates that one row per group and
position is known to be small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.columns import nested_literal
from shopstrata.operators.joins import join_null_safe
from shopstrata.sources.scratch import materialize

KEY_RANGE = "key_range"
_SAMPLED_KEYS_PER_RANGE = 8

# Banding by square root keeps both the number of bands and the distinct values per band near the cube root of the
# sum of all absolute values: at most a few million for 64-bit sums, regardless of the row count.
_BAND = "CAST(signum(value) * sqrt(abs(value)) AS BIGINT) AS band"
_CELL_TOTALS = ("count(*) AS cell_rows", "sum(value) AS cell_sum")
_GROUP_POSITION_COLUMNS = ("rows_before", "sum_before", "population", "grand_total")


def with_key_ranges(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition by ``columns`` and add the partition ID as ``key_range``, non-decreasing in that order.

    Range boundaries are sampled, so the result is materialized to keep them consistent across downstream reads.
    """
    return materialize(
        df.repartitionByRange(*columns).withColumn(KEY_RANGE, F.spark_partition_id()),
        "ranges",
    )


def key_range_expr(stored_df: DataFrame, key: str) -> Column:
    """Build a ``key_range`` expression over the unique ``key`` of a stored table, without shuffling or rewriting it.

    The expression binary-searches sampled boundary keys, about one per shuffle partition regardless of table size.
    """
    num_ranges = int(stored_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_interval = max(
        stored_df.count() // (_SAMPLED_KEYS_PER_RANGE * num_ranges), 1
    )
    sampled = stored_df.where(F.xxhash64(key) % sample_interval == 0).agg(
        F.sort_array(F.collect_set(key))
    )
    boundary_keys = sampled.first()[0][_SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE]
    bounds = nested_literal(boundary_keys, sampled.dtypes[0][1])
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(boundary_keys).bit_length()))],
        "array<int>",
    )

    def advance_search(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, offset + step - 1) <= F.col(key), offset + step
        ).otherwise(offset)

    return F.aggregate(steps, F.lit(0), advance_search).alias(KEY_RANGE)


def values_at_positions(
    df: DataFrame, by: Sequence[str], positions: str, *, few_groups: bool
) -> DataFrame:
    """Return the ``position`` and its ``value`` for each group and ``slot`` (index into ``positions``).

    Each row also includes the count and sum of all smaller values (``rows_before``, ``sum_before``) and of the whole
    group (``population``, ``grand_total``).
    """
    cells = _find_target_cells(df, by, ["value"], positions, few_groups)
    slots = cells.selectExpr("*", f"posexplode({positions}) AS (slot, position)")
    return slots.where("position - rows_before BETWEEN 1 AND cell_rows").drop(
        "cell_rows"
    )


def rows_at_positions(
    df: DataFrame, by: Sequence[str], positions: str, key: str, *, few_groups: bool
) -> DataFrame:
    """Return the ``value`` and ``key`` for each group and ``slot``, breaking ties by the unique ``key``.

    ``df`` must have a ``key_range`` over the key. However many rows share a value, only one key range is sorted.
    """
    cell_keys = [*by, "value", KEY_RANGE]
    candidates = _members(
        df,
        _find_target_cells(df, by, ["value", KEY_RANGE], positions, few_groups),
        cell_keys,
        few_groups,
    )
    rank = F.col("rows_before") + F.row_number().over(
        Window.partitionBy(*cell_keys).orderBy(key)
    )
    slots = candidates.withColumn("place", rank).selectExpr(
        "*", f"posexplode({positions}) AS (slot, position)"
    )
    return slots.where("place = position").select(*by, "slot", "value", key)


def middle_values(df: DataFrame, by: Sequence[str], *, few_groups: bool) -> DataFrame:
    """Return each group's ``lower_middle`` and ``upper_middle`` values, whose mean is the exact median."""
    middle_rows = values_at_positions(
        df,
        by,
        "array((population + 1) div 2, population div 2 + 1)",
        few_groups=few_groups,
    )
    return middle_rows.groupBy(*by).agg(
        F.min("value").alias("lower_middle"), F.max("value").alias("upper_middle")
    )


def _find_target_cells(
    df: DataFrame,
    by: Sequence[str],
    cell_keys: list[str],
    positions: str,
    few_groups: bool,
) -> DataFrame:
    """Return the cells, identified by ``cell_keys``, that contain a target position."""
    banded = df.selectExpr("*", _BAND)
    group_window = Window.partitionBy(*by)
    bands = banded.groupBy(*by, "band").agg(*map(F.expr, _CELL_TOTALS))
    bands = bands.withColumns(
        {
            "rows_before": F.lit(0),
            "sum_before": F.lit(0),
            "population": F.sum("cell_rows").over(group_window),
            "grand_total": F.sum("cell_sum").over(group_window),
        }
    )
    target_bands = _filter_target_cells(bands, by, ["band"], positions)
    candidates = _members(banded, target_bands, [*by, "band"], few_groups)
    band_stats = (F.max(name).alias(name) for name in _GROUP_POSITION_COLUMNS)
    cells = candidates.groupBy(*by, "band", *cell_keys).agg(
        *map(F.expr, _CELL_TOTALS), *band_stats
    )
    return _filter_target_cells(cells, [*by, "band"], cell_keys, positions).drop("band")


def _filter_target_cells(
    cells: DataFrame, parent_keys: Sequence[str], order_by: list[str], positions: str
) -> DataFrame:
    """Add each cell's cumulative offsets to those of its parent, and keep the cells containing a target position."""
    running_window = Window.partitionBy(*parent_keys).orderBy(*order_by)
    with_offsets = cells.withColumns(
        {
            "rows_before": F.expr("rows_before - cell_rows")
            + F.sum("cell_rows").over(running_window),
            "sum_before": F.expr("sum_before - cell_sum")
            + F.sum("cell_sum").over(running_window),
        }
    )
    return with_offsets.where(
        f"exists({positions}, p -> p > rows_before AND p <= rows_before + cell_rows)"
    ).drop("cell_sum")


def _members(
    df: DataFrame, cells: DataFrame, join_keys: list[str], few_groups: bool
) -> DataFrame:
    return join_null_safe(
        df, F.broadcast(cells) if few_groups else cells, join_keys
    ).drop("cell_rows")

"""Compute all ten dashboard measures over a loaded star schema for many groupings at once.

:func:`shopstrata.operators.measures.evaluate` would rescan the facts for each grouping. Here they are pre-aggregated
by buyer. A buyer has one value for each customer attribute, so even distinct buyer counts become additive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.errors import SettingsError
from shopstrata.functions.dates import day_of, month_of
from shopstrata.functions.numbers import money_sum
from shopstrata.operators.joins import among, join_group_summary, join_null_safe
from shopstrata.operators.measures import (
    MEASURES,
    Filters,
    AggregateScope,
    group_aggregates_by_scope,
    with_formulas,
    resolve_measures,
)
from shopstrata.operators.orders import order_totals
from shopstrata.operators.periods import fill_gaps
from shopstrata.sources.scratch import materialize

DESCRIPTIVE_COLUMNS = (
    *("signup_date", "country", "recency_days", "frequency_orders"),
    *("r_score", "f_score", "m_score", "rfm_cell", "rfm_score", "customer_segment"),
    *("transaction_date", "items_count", "category"),
)
_SLICE_COLUMNS = ["slice_column", "slice_value"]
_ALL_MEASURES = resolve_measures(tuple(MEASURES))


def aggregate_by_segment_and_month(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one row per segment and month in the facts' date range. A null segment or month marks a rollup total."""
    aggregates = group_aggregates_by_scope(_ALL_MEASURES)
    segment = "customer_segment"
    members = dimension.withColumn(segment, F.explode(F.array(segment, F.lit(None))))
    overall_stats = dimension.agg(
        F.lit(None).alias(segment), *aggregates[AggregateScope.CUSTOMERS]
    )
    customer_stats = materialize(
        dimension.groupBy(segment)
        .agg(*aggregates[AggregateScope.CUSTOMERS])
        .union(overall_stats),
        "people",
    )

    monthly = order_totals(facts, month_of("transaction_date").alias("month_start"))
    monthly = materialize(monthly.drop("last_order"), "buyer_months")
    total_exprs = (
        F.sum("frequency").alias("frequency"),
        money_sum("monetary").alias("monetary"),
    )
    buyer_totals = monthly.unionByName(
        monthly.groupBy("customer_id").agg(*total_exprs), allowMissingColumns=True
    )
    month_range = monthly.agg(F.min("month_start"), F.max("month_start")).first()
    # Add placeholder rows so that segments without facts still appear in the output.
    placeholders = customer_stats.select(
        segment,
        F.explode(F.lit([*month_range, None]).cast("array<date>")).alias("month_start"),
    )
    buyer_totals = buyer_totals.join(
        members.select("customer_id", segment), "customer_id"
    ).unionByName(placeholders, True)
    sales = materialize(
        buyer_totals.groupBy(segment, "month_start").agg(*_sales_aggregates()), "sales"
    )

    monthly_sales = fill_gaps(
        sales.where("month_start IS NOT NULL"), "month_start", "month", [segment]
    )
    previous_spend = F.lag("total_spend").over(
        Window.partitionBy(segment).orderBy("month_start")
    )
    result = monthly_sales.withColumn("previous_spend", previous_spend).unionByName(
        sales.where("month_start IS NULL"), True
    )
    result = join_group_summary(
        join_null_safe(result, customer_stats, [segment]),
        dimension.agg(*aggregates[AggregateScope.ALL_CUSTOMERS]),
    )
    growth = F.when(F.isnotnull("month_start"), F.col("mom_growth"))
    return (
        with_formulas(result, _ALL_MEASURES)
        .withColumn("mom_growth", growth)
        .select(segment, "month_start", *MEASURES)
    )


def compute_measures_by_column(
    facts: DataFrame, dimension: DataFrame, columns: Sequence[str], filters: Filters
) -> DataFrame:
    """Return one row per ``slice_column`` and ``slice_value``, cast to string. Timestamps are grouped by day.

    A dimension column slices both customers and their facts, while a fact column slices only facts. Daily growth is
    relative to the same day a month earlier. All other slices report growth for the latest month in the facts.
    """
    if not columns or {*columns, *filters.values} - {
        *facts.columns,
        *dimension.columns,
    }:
        raise SettingsError(
            f"Choose columns from {', '.join(dict.fromkeys(dimension.columns + facts.columns))}."
        )
    aggregates = group_aggregates_by_scope(_ALL_MEASURES)
    latest_month = F.lit(
        facts.agg(month_of(F.max("transaction_date"))).first()[0]
    ).cast("date")
    customers = filters.on(
        dimension.withColumn("signup_date", day_of("signup_date")), dimension.columns
    )
    facts = filters.on(facts, set(facts.columns) - {"transaction_date"})
    if filters.values.keys() & set(dimension.columns):
        facts = among(facts, customers, ["customer_id"])
    facts = facts.withColumn("transaction_date", day_of("transaction_date"))

    slices = []
    if group_columns := [name for name in columns if name in dimension.columns]:
        buyers = customers.join(
            _aggregate_by_buyer(facts, filters, latest_month), "customer_id", "left"
        )
        total_exprs = (
            *_sales_aggregates(),
            *_spend_comparison_aggregates(),
            *aggregates[AggregateScope.CUSTOMERS],
        )
        slices.append(
            _unpivot_slices(buyers, group_columns)
            .groupBy(*_SLICE_COLUMNS)
            .agg(*total_exprs)
        )
    if group_columns := [name for name in columns if name not in dimension.columns]:
        sales = reduce(
            DataFrame.union,
            (
                _aggregate_by_value(facts, name, filters, latest_month)
                for name in dict.fromkeys(group_columns)
            ),
        )
        slices.append(
            join_group_summary(
                _with_prior_month_daily_spend(sales, facts),
                customers.agg(*aggregates[AggregateScope.CUSTOMERS]),
            )
        )
    result = join_group_summary(
        reduce(DataFrame.unionByName, slices),
        dimension.agg(*aggregates[AggregateScope.ALL_CUSTOMERS]),
    )
    growth = MEASURES["mom_growth"].build(
        F.col("current_spend"), F.col("previous_spend")
    )
    return (
        with_formulas(result, _ALL_MEASURES)
        .withColumn("mom_growth", growth)
        .select(*_SLICE_COLUMNS, *MEASURES)
    )


def _sales_aggregates() -> list[Column]:
    return [
        money_sum("monetary").alias("total_spend"),
        F.nullifzero(F.sum("frequency")).alias("total_orders"),
        F.nullifzero(F.count("monetary")).alias("active_customers"),
    ]


def _spend_comparison_aggregates() -> list[Column]:
    return [money_sum(name).alias(name) for name in ("current_spend", "previous_spend")]


def _unpivot_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{name}', string({name})" for name in dict.fromkeys(columns))
    return df.selectExpr(
        "*", f"stack({len(set(columns))}, {pairs}) AS ({', '.join(_SLICE_COLUMNS)})"
    )


def _sums(filters: Filters, latest_month: Column) -> list[Column]:
    """Build the fact aggregates. The date filter applies to sales, but not to the two months compared for growth."""
    value = F.col("order_value")
    month = month_of("transaction_date")
    filtered_value = F.when(filters.allows("transaction_date"), value)
    return [
        F.sum(filtered_value).alias("monetary"),
        F.count(filtered_value).alias("frequency"),
        F.sum(F.when(month == latest_month, value)).alias("current_spend"),
        F.sum(F.when(month == F.add_months(latest_month, -1), value)).alias(
            "previous_spend"
        ),
    ]


def _aggregate_by_buyer(
    facts: DataFrame, filters: Filters, latest_month: Column
) -> DataFrame:
    return facts.groupBy("customer_id").agg(*_sums(filters, latest_month))


def _aggregate_by_value(
    facts: DataFrame, column: str, filters: Filters, latest_month: Column
) -> DataFrame:
    """Aggregate facts by ``column``. Amounts are summed map-side; buyer counts shuffle only (value, buyer) pairs."""
    sums = facts.groupBy(column).agg(*_sums(filters, latest_month))
    filtered_facts = facts.where(
        filters.allows("transaction_date") & F.isnotnull("order_value")
    )
    buyer_counts = (
        filtered_facts.select(column, "customer_id").distinct().groupBy(column).count()
    )
    grouped = _unpivot_slices(
        sums.unionByName(buyer_counts, allowMissingColumns=True), [column]
    ).groupBy(*_SLICE_COLUMNS)
    return grouped.agg(
        money_sum("monetary").alias("total_spend"),
        F.sum("frequency").alias("total_orders"),
        F.sum("count").alias("active_customers"),
        *_spend_comparison_aggregates(),
    ).where("total_orders > 0")


def _with_prior_month_daily_spend(sales: DataFrame, facts: DataFrame) -> DataFrame:
    daily_spend = facts.groupBy(F.col("transaction_date").alias("day")).agg(
        money_sum("order_value").alias("day_spend")
    )
    is_date_slice = F.col("slice_column") == "transaction_date"
    joined = sales.join(
        daily_spend,
        F.add_months(F.col("slice_value").try_cast("date"), -1) == F.col("day"),
        "left",
    )
    daily_columns = {"current_spend": "total_spend", "previous_spend": "day_spend"}
    overrides = {
        name: F.when(is_date_slice, F.col(source)).otherwise(F.col(name))
        for name, source in daily_columns.items()
    }
    return joined.withColumns(overrides).drop("day", "day_spend")

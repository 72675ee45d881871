"""Evaluate the dashboard's ten measures with arbitrary groupings and filters.

Filters and groupings propagate as in a star schema: a customer attribute applies to both customers and their orders,
while an order attribute or date applies only to orders. Timestamps are grouped and filtered at day granularity.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time
from enum import Enum, auto
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.errors import SettingsError
from shopstrata.functions.dates import day_of, wall_clock
from shopstrata.functions.numbers import MONEY, ratio
from shopstrata.operators.joins import join_group_summary, broadcast_if_small, lookup
from shopstrata.operators.kpis import growth
from shopstrata.operators.orders import repartition_by_buyer
from shopstrata.sources.scratch import materialize


class AggregateScope(Enum):
    """The set of rows an aggregate is computed over."""

    ORDERS = auto()
    ORDERS_A_MONTH_EARLIER = auto()
    CUSTOMERS = auto()
    ALL_CUSTOMERS = auto()


@dataclass(frozen=True)
class Aggregate:
    """A measure defined by a single SQL aggregate expression."""

    over: AggregateScope
    sql: str


@dataclass(frozen=True)
class Formula:
    """A measure computed from other measures, which ``build`` receives as columns."""

    build: Callable[..., Column]
    inputs: tuple[str, ...]


Measure = Aggregate | Formula

MEASURES: dict[str, Measure] = {
    "total_spend": Aggregate(
        AggregateScope.ORDERS, f"CAST(sum(order_value) AS {MONEY})"
    ),
    "total_orders": Aggregate(
        AggregateScope.ORDERS, "nullifzero(count(transaction_id))"
    ),
    "active_customers": Aggregate(
        AggregateScope.ORDERS, "nullifzero(count(DISTINCT customer_id))"
    ),
    "avg_order_value": Formula(ratio, ("total_spend", "total_orders")),
    "avg_recency_days": Aggregate(AggregateScope.CUSTOMERS, "avg(recency_days)"),
    "avg_frequency": Aggregate(AggregateScope.CUSTOMERS, "avg(frequency_orders)"),
    "avg_customer_spend": Aggregate(
        AggregateScope.CUSTOMERS, "try_divide(double(sum(monetary_spend)), count(*))"
    ),
    "revenue_share": Formula(ratio, ("customer_spend", "all_customer_spend")),
    "customer_share": Formula(ratio, ("customers", "all_customers")),
    "mom_growth": Formula(growth, ("total_spend", "previous_spend")),
}

HELPER_MEASURES: dict[str, Measure] = {
    "previous_spend": Aggregate(
        AggregateScope.ORDERS_A_MONTH_EARLIER, f"CAST(sum(order_value) AS {MONEY})"
    ),
    "customers": Aggregate(AggregateScope.CUSTOMERS, "nullifzero(count(*))"),
    "customer_spend": Aggregate(
        AggregateScope.CUSTOMERS, f"CAST(sum(monetary_spend) AS {MONEY})"
    ),
    "all_customers": Aggregate(AggregateScope.ALL_CUSTOMERS, "nullifzero(count(*))"),
    "all_customer_spend": Aggregate(
        AggregateScope.ALL_CUSTOMERS, f"CAST(sum(monetary_spend) AS {MONEY})"
    ),
}

DATE_ATTRIBUTES = {
    "order_day": "order_day",
    "transaction_date": "order_day",
    "month_start": "trunc(order_day, 'month')",
    "month_label": "date_format(order_day, 'yyyy-MM')",
    "month_number": "month(order_day)",
    "year_number": "year(order_day)",
}


@dataclass(frozen=True)
class Filters:
    """Allowed ``values`` per attribute (a scalar or a list; None matches null) and an inclusive order date range."""

    values: Mapping[str, object] = field(default_factory=dict)
    date_from: date | str | None = None
    date_to: date | str | None = None

    def allows(self, name: str) -> Column:
        """Return the filter predicate for an attribute, or a true literal if it has no filter."""
        if name not in self.values:
            return F.lit(True)
        allowed = (
            list(raw)
            if isinstance(raw := self.values[name], (list, tuple, set))
            else [raw]
        )
        matches = F.col(name).isin([value for value in allowed if value is not None])
        return matches | F.isnull(name) if None in allowed else matches

    def on(self, df: DataFrame, attributes: Collection[str]) -> DataFrame:
        """Apply the filters on ``attributes`` to ``df``."""
        for name in self.values:
            if name in attributes:
                df = df.where(self.allows(name))
        if self.date_from and "order_day" in attributes:
            df = df.where(F.col("order_day") >= F.lit(self.date_from).cast("date"))
        if self.date_to and "order_day" in attributes:
            df = df.where(F.col("order_day") <= F.lit(self.date_to).cast("date"))
        return df


def evaluate(
    orders: DataFrame,
    dimension: DataFrame,
    names: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = (),
    filters: Filters | None = None,
    custom: Mapping[str, Measure] | None = None,
    has_repeats: bool = False,
) -> DataFrame:
    """Compute the named measures, with one row per non-empty group. ``custom`` defines additional measures.

    ``by`` and ``filters`` may name any column of ``dimension`` or ``orders`` and any of ``DATE_ATTRIBUTES``. Orders
    with no match in the dimension have null customer attributes. The date spine ends with the latest order's month.
    If ``has_repeats`` is set, exact duplicate orders are dropped after the filters have narrowed the scan.
    """
    filters = filters or Filters()
    referenced = {*by, *filters.values}
    if unknown := referenced - {*orders.columns, *dimension.columns, *DATE_ATTRIBUTES}:
        raise SettingsError(
            f"Cannot group or filter by {', '.join(sorted(unknown))}: no such attribute."
        )
    measures = resolve_measures(names, custom)
    aggregates = group_aggregates_by_scope(measures)
    timestamp_cols = [
        name
        for name, dtype in dimension.dtypes
        if name in referenced and dtype.startswith("timestamp")
    ]
    dimension = dimension.withColumns({name: day_of(name) for name in timestamp_cols})

    customer_keys = [name for name in by if name in dimension.columns]
    has_order_keys = len(customer_keys) < len(by)
    same_grain, coarser_grain = [], []
    if (
        aggregates[AggregateScope.ORDERS]
        or aggregates[AggregateScope.ORDERS_A_MONTH_EARLIER]
        or has_order_keys
    ):
        same_grain += _order_aggregates(
            orders, has_repeats, dimension, by, filters, aggregates
        )
    if aggregates[AggregateScope.CUSTOMERS]:
        customers = (
            filters.on(dimension, dimension.columns)
            .groupBy(*customer_keys)
            .agg(*aggregates[AggregateScope.CUSTOMERS])
        )
        if has_order_keys:
            coarser_grain.append((customers, customer_keys))
        else:
            same_grain.append(customers)
    if aggregates[AggregateScope.ALL_CUSTOMERS]:
        coarser_grain.append(
            (dimension.agg(*aggregates[AggregateScope.ALL_CUSTOMERS]), [])
        )

    result = _merge_group_results(
        same_grain or [filters.on(dimension, dimension.columns).groupBy(*by).count()],
        by,
    )
    for summary, keys in coarser_grain:
        result = join_group_summary(result, summary, keys)
    return with_formulas(result, measures).select(*by, *names)


def resolve_measures(
    names: Sequence[str], custom: Mapping[str, Measure] | None = None
) -> dict[str, Measure]:
    """Return the named measures and their transitive dependencies in topological order."""
    return _resolve_dependencies(
        names, {**HELPER_MEASURES, **MEASURES, **(custom or {})}
    )


def group_aggregates_by_scope(
    measures: Mapping[str, Measure],
) -> dict[AggregateScope, list[Column]]:
    """Return the column expressions of the aggregate measures, grouped by scope."""
    aggregates = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Aggregate)
    }
    return {
        scope: [
            F.expr(agg.sql).alias(name)
            for name, agg in aggregates.items()
            if agg.over is scope
        ]
        for scope in AggregateScope
    }


def with_formulas(aggregated: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    for name, measure in measures.items():
        if isinstance(measure, Formula):
            aggregated = aggregated.withColumn(
                name, measure.build(*map(F.col, measure.inputs))
            )
    return aggregated


def _resolve_dependencies(
    names: Sequence[str], registry: Mapping[str, Measure], path: tuple[str, ...] = ()
) -> dict[str, Measure]:
    ordered = {}
    for name in names:
        if name not in registry:
            raise SettingsError(
                f"There is no measure {name}. Choose from {', '.join(registry)}."
            )
        if name in path:
            raise SettingsError(f"The measure {name} is defined in terms of itself.")
        if isinstance(registry[name], Formula):
            ordered |= _resolve_dependencies(
                registry[name].inputs, registry, (*path, name)
            )
        ordered[name] = registry[name]
    return ordered


def _order_aggregates(
    orders: DataFrame,
    has_repeats: bool,
    dimension: DataFrame,
    by: Sequence[str],
    filters: Filters,
    aggregates: dict[AggregateScope, list[Column]],
) -> list[DataFrame]:
    referenced = {*by, *filters.values}
    attributes = [
        name
        for name in dimension.columns
        if name in referenced and name not in orders.columns
    ]
    has_date_filter = bool(
        filters.date_from
        or filters.date_to
        or DATE_ATTRIBUTES.keys() & filters.values.keys()
    )
    prior_month_aggs = aggregates[AggregateScope.ORDERS_A_MONTH_EARLIER]
    filtered = filters.on(orders, set(orders.columns) - DATE_ATTRIBUTES.keys())
    if has_repeats and attributes and not has_date_filter:
        # Deduplicate once up front, since both periods and their hot key detection read the same orders.
        deduplicated = (
            repartition_by_buyer(filtered)
            .distinct()
            .sortWithinPartitions("customer_id", "transaction_id")
        )
        filtered, has_repeats = materialize(deduplicated, "orders"), False

    def prepare_facts(days: DataFrame | None, day_col: str) -> DataFrame:
        facts = (
            filtered.where(_date_range_predicate(days, day_col))
            if has_date_filter
            else filtered
        )
        if has_repeats:
            facts = facts.distinct()
        if attributes:
            enriched = lookup(
                facts,
                dimension.select("customer_id", *attributes),
                "customer_id",
                "transaction_id",
            )
            facts = filters.on(enriched, attributes)
        return facts.withColumn(day_col, day_of("transaction_date"))

    selected_days = (
        materialize(_selected_days(_date_spine(orders), referenced, filters), "days")
        if has_date_filter or prior_month_aggs
        else None
    )
    current_facts = _selected_days(
        prepare_facts(selected_days, "order_day"), referenced, filters
    )
    results = [
        current_facts.groupBy(*by).agg(
            F.count("*").alias("order_rows"), *aggregates[AggregateScope.ORDERS]
        )
    ]
    if prior_month_aggs:
        keys = [name for name in by if name in DATE_ATTRIBUTES]
        prior_days = materialize(_prior_month_days(selected_days, keys), "earlier_days")
        prior_facts = (
            prepare_facts(prior_days, "earlier_day")
            .drop(*keys)
            .join(broadcast_if_small(prior_days), "earlier_day")
        )
        results.append(prior_facts.groupBy(*by).agg(*prior_month_aggs))
    return results


def _date_spine(orders: DataFrame) -> DataFrame:
    """Generate every ``order_day`` from the start of the first order's month to the end of the last order's month."""
    day = day_of("transaction_date")
    date_range = orders.agg(
        F.sequence(F.trunc(F.min(day), "month"), F.last_day(F.max(day))).alias("days")
    )
    return date_range.select(F.explode("days").alias("order_day"))


def _selected_days(
    df: DataFrame, referenced: Collection[str], filters: Filters
) -> DataFrame:
    attributes = {
        name: F.expr(sql) for name, sql in DATE_ATTRIBUTES.items() if name in referenced
    }
    return filters.on(df.withColumns(attributes), DATE_ATTRIBUTES)


def _date_range_predicate(days: DataFrame, day_col: str) -> Column:
    """Build a pushdown-friendly predicate for orders between the first and last date in ``days``, inclusive."""
    first, last = days.agg(F.min(day_col), F.max(day_col)).first()
    bounds = (
        first and datetime.combine(first, time.min),
        last and datetime.combine(last, time.max),
    )
    return F.col("transaction_date").between(*map(wall_clock, bounds))


def _prior_month_days(selected_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shift each group's days back one month. A fully selected month maps to the entire previous month."""
    prior_day = F.add_months("order_day", -1)
    month_end = F.last_day("order_day")
    is_whole_month = F.count("*").over(
        Window.partitionBy(*keys, month_end)
    ) == F.dayofmonth(month_end)
    range_end = F.when(
        is_whole_month & (F.col("order_day") == month_end), F.last_day(prior_day)
    ).otherwise(prior_day)
    earlier_day = F.explode(F.sequence(prior_day, "until")).alias("earlier_day")
    return (
        selected_days.withColumn("until", range_end)
        .select(*keys, earlier_day)
        .distinct()
    )


def _merge_group_results(results: list[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge DataFrames that each have one row per group. Missing groups get nulls, as in a full outer join."""
    if len(results) == 1:
        return results[0]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), results
    )
    return unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in by)
    )

"""Measures, trend lines and helper tables for the dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import breakdowns, dashboard, kpis, periods, sketches
from shopstrata.operators.measures import (
    MEASURES,
    Filters,
    AggregateScope,
    group_aggregates_by_scope,
    evaluate,
    resolve_measures,
)
from shopstrata.operators.orders import complete_rows, valid_orders
from shopstrata.operators.scores import SCORES
from shopstrata.operators.segments import assign_segments
from shopstrata.operators.star_schema import as_dimension
from shopstrata.plans.populations import (
    scorable_customers,
    scored_segments,
    segmented_customers,
)
from shopstrata.plans.warehouse import load_star_schema
from shopstrata.sources.layouts import (
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    SEGMENTED_CUSTOMERS,
    TRANSACTION_FACTS,
)
from shopstrata.sources.tables import OutputFolder, ShopTables, local_table


def dashboard_order_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``order_measures``, the sales measures for every saved dashboard view.

    A view without orders has an average order value of 0 and nulls for the other measures. Unsegmented buyers are
    included unless the view filters on country or segment.
    """
    shop = ShopTables(spark, data_dir)
    totals = dashboard.totals_per_order_filter(
        valid_orders(shop.transactions, "category"), shop.views
    )
    customers = segmented_customers(
        shop, "country", totals=dashboard.unfiltered_totals(totals)
    )
    return OutputFolder(spark, output_dir).replace(
        "order_measures", dashboard.order_measures(totals, customers, shop.views)
    )


def dashboard_customer_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``customer_measures``, the average customer metrics and shares for every saved view.

    Only a view's country and segment filters apply, and shares are always relative to the whole customer base.
    """
    shop = ShopTables(spark, data_dir)
    measures = dashboard.customer_measures(
        as_dimension(segmented_customers(shop, "country")), shop.views
    )
    return OutputFolder(spark, output_dir).replace("customer_measures", measures)


def measures_by_any_slice(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("country", "customer_segment", "month_start"),
    where: Mapping[str, object] | None = None,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
) -> DataFrame:
    """Run an ad hoc dashboard query for the given ``measures``, grouped ``by`` attributes, with optional filters.

    ``where`` maps attributes to the value or values to keep, as in ``{"country": ["Arland"], "year_number": 2024}``.
    Every star schema column is an attribute, and :mod:`shopstrata.operators.measures` adds date attributes.
    Customers are segmented or scored only if the query requires it.
    """
    shop = ShopTables(spark, data_dir)
    filters = Filters(where or {}, date_from, date_to)
    attributes = {*by, *filters.values} & set(SEGMENTED_CUSTOMERS.columns[1:])
    aggregates = group_aggregates_by_scope(resolve_measures(measures))
    if (
        attributes
        or aggregates[AggregateScope.CUSTOMERS]
        or aggregates[AggregateScope.ALL_CUSTOMERS]
    ):
        metrics = scorable_customers(
            shop, *(name for name in CUSTOMERS.columns if name in attributes)
        )
        needs_scores = attributes & {*SCORES, "rfm_cell", "rfm_score"}
        dimension = (
            scored_segments(shop, metrics)
            if needs_scores
            else assign_segments(metrics, shop.centres)
        )
    else:
        dimension = local_table(spark, [], "customer_id string")
    return evaluate(
        complete_rows(shop.transactions),
        as_dimension(dimension),
        measures,
        by,
        filters,
        has_repeats=True,
    )


def dashboard_from_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures_only: bool = False,
) -> DataFrame:
    """Fit the segments, load the star schema, and write ``segment_measures``: all ten measures by segment and month.

    A null segment or month marks a total across all values. ``measures_only`` reuses the output directory's star schema.
    """
    output = OutputFolder(spark, output_dir)
    if not measures_only:
        load_star_schema(ShopTables(spark, data_dir), output, learn_segments=True)
    measures = breakdowns.aggregate_by_segment_and_month(
        output.read(TRANSACTION_FACTS), output.read(CUSTOMER_DIMENSION)
    )
    return output.replace("segment_measures", measures)


def measures_by_model_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = breakdowns.DESCRIPTIVE_COLUMNS,
    where: Mapping[str, object] | None = None,
    measures_only: bool = False,
) -> DataFrame:
    """Load the star schema and write ``column_measures``: all ten measures per distinct value in each of ``columns``.

    ``where`` maps any star schema column to the value or values to keep. ``measures_only`` reuses the star schema in
    the output directory, whether its segments are stored or learned.
    """
    output = OutputFolder(spark, output_dir)
    if not measures_only:
        load_star_schema(ShopTables(spark, data_dir), output, learn_segments=False)
    facts = output.read(TRANSACTION_FACTS)
    dimension = output.read(CUSTOMER_DIMENSION)
    return output.replace(
        "column_measures",
        breakdowns.compute_measures_by_column(
            facts, dimension, columns, Filters(where or {})
        ),
    )


def mom_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend and its month-over-month growth as a fraction.

    Months without orders are included with a growth of -1. Growth is 0 when there is no baseline to compare against.
    """
    return kpis.monthly_growth(valid_orders(ShopTables(spark, data_dir).transactions))


def mom_growth_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend and growth by country and category, to show what drove a change in the total."""
    shop = ShopTables(spark, data_dir)
    return kpis.sliced_monthly_growth(
        valid_orders(shop.transactions, "category"), shop.customers
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs by month, country and category with all subtotals, for dashboard drill-downs.

    Distinct buyer counts are not additive, so every subtotal has its own row. The ``by_`` flags distinguish a subtotal
    from a group whose key is null.
    """
    shop = ShopTables(spark, data_dir)
    return kpis.cube(valid_orders(shop.transactions, "category"), shop.customers)


def rolling_kpi_trend(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Compute sales KPIs over the trailing ``window_days`` ending on each day, to smooth day-of-week seasonality."""
    return kpis.rolling_trend(ShopTables(spark, data_dir).transactions, window_days)


def calendar_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``calendar``, a date dimension covering full years, for previous-month comparisons in BI tools."""
    calendar = periods.calendar(complete_rows(ShopTables(spark, data_dir).transactions))
    return OutputFolder(spark, output_dir).replace("calendar", calendar)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per day, month, year and overall, with an error of about 1%.

    The job writes ``daily_buyer_sketches``, which can be merged for any other date range without rescanning orders.
    """
    daily_sketches = sketches.daily_buyer_sketches(
        complete_rows(ShopTables(spark, data_dir).transactions)
    )
    return sketches.active_customer_estimates(
        OutputFolder(spark, output_dir).replace("daily_buyer_sketches", daily_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of order value per month and category.

    These are robust to outliers, whereas a few bulk orders can double the mean.
    """
    return sketches.order_value_quantiles(
        valid_orders(ShopTables(spark, data_dir).transactions, "category")
    )

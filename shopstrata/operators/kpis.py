"""Precomputed KPI tables and trends for the dashboard.

Distinct customer counts are always exact. For overlapping groups, they are rewritten as additive measures so that
orders are not duplicated for each subtotal or trailing window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.columns import ColumnOrName, as_column
from shopstrata.functions.dates import day_of, month_of
from shopstrata.functions.numbers import (
    MONEY,
    from_cents,
    money_sum,
    zero_if_null,
    ratio,
    to_cents,
)
from shopstrata.operators.orders import complete_rows, order_totals, valid_orders
from shopstrata.operators.periods import fill_gaps
from shopstrata.sources.scratch import materialize


def growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change: -1 for a period without orders, and 0 if there is no baseline."""
    return ratio(zero_if_null(current) - as_column(previous), previous)


def with_avg_order_value(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_order_value", ratio("total_spend", "total_orders"))


def _with_growth(monthly_spend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    previous = F.lag("total_spend").over(Window.partitionBy(*by).orderBy("month_start"))
    return monthly_spend.withColumn("previous_spend", previous).withColumn(
        "mom_growth", growth("total_spend", "previous_spend")
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute spend and month-over-month growth for every month from the first order to the last."""
    months = orders.groupBy(month_of("transaction_date").alias("month_start"))
    return _with_growth(
        fill_gaps(
            months.agg(money_sum("order_value").alias("total_spend")),
            "month_start",
            "month",
        )
    )


def _buyer_slice_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders per buyer, month and category, and add the buyer's country."""
    totals = order_totals(
        orders, month_of("transaction_date").alias("month_start"), "category"
    )
    return totals.join(
        customers.select("customer_id", "country"), "customer_id", "left"
    )


def sliced_monthly_growth(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute :func:`monthly_growth` per country and category over a shared range of months."""
    by = ["country", "category"]
    spend = (
        _buyer_slice_totals(orders, customers)
        .groupBy(*by, "month_start")
        .agg(money_sum("monetary").alias("total_spend"))
    )
    spend = materialize(spend, "monthly_spend")
    first, last = (
        F.lit(month).cast("date")
        for month in spend.agg(F.min("month_start"), F.max("month_start")).first()
    )
    return _with_growth(fill_gaps(spend, "month_start", "month", by, first, last), by)


def cube(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the four order measures for every combination of month, country and category, with all subtotals.

    Each buyer has one country, so flagging one of their rows per month, per category and overall lets each subtotal
    count distinct buyers by summing flags. Only the small pre-aggregated table is then cubed.
    """
    month_window = Window.partitionBy("customer_id").orderBy("month_start")
    category_window = Window.partitionBy("customer_id", "category").orderBy(
        "month_start"
    )
    previous_month = F.lag("month_start").over(month_window)
    flagged = _buyer_slice_totals(orders, customers).withColumns(
        {
            "once_per_cell": F.lit(True),
            "once_per_month": ~previous_month.eqNullSafe(F.col("month_start")),
            "once_per_category": F.row_number().over(category_window) == 1,
            "once": previous_month.isNull(),
        }
    )
    dimensions = {
        "by_month": "month_start",
        "by_country": "country",
        "by_category": "category",
    }
    flag_cols = ("once_per_cell", "once_per_month", "once_per_category", "once")
    preaggregated = flagged.groupBy(*dimensions.values()).agg(
        money_sum("monetary").alias("monetary"),
        F.sum("frequency").alias("frequency"),
        *(F.count_if(name).alias(name) for name in flag_cols),
    )
    subtotals = preaggregated.cube(*dimensions.values()).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
        money_sum("monetary").alias("total_spend"),
        F.sum("frequency").alias("total_orders"),
        *(F.sum(name).alias(name) for name in flag_cols),
    )
    active = F.expr(
        "CASE WHEN by_month AND by_category THEN once_per_cell WHEN by_month THEN once_per_month"
        " WHEN by_category THEN once_per_category ELSE once END AS active_customers"
    )
    return with_avg_order_value(
        subtotals.select(
            *dimensions, *dimensions.values(), "total_spend", "total_orders", active
        )
    )


def _activity_changes(transactions: DataFrame, window_days: int) -> DataFrame:
    """Emit +1 on the day a buyer becomes active in the trailing window and -1 on the day they become inactive.

    Activity cannot lapse within a bucket of ``window_days`` days, so only its first and last order dates are shuffled.
    """
    day = day_of("transaction_date")
    buckets = complete_rows(transactions).groupBy(
        "customer_id", F.floor(F.unix_date(day) / window_days)
    )
    intervals = buckets.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    next_start = F.lead("first_day").over(
        Window.partitionBy("customer_id").orderBy("first_day")
    )
    bounded = intervals.withColumn(
        "end_day", F.least(F.date_add("last_day", window_days), next_start)
    )
    return bounded.selectExpr(
        "stack(2, first_day, 1, end_day, -1) AS (order_day, change)"
    )


def rolling_trend(transactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute order measures over the trailing ``window_days`` days for each day from the first order to the last."""
    sales = valid_orders(transactions).select(
        day_of("transaction_date").alias("order_day"), "order_value"
    )
    daily = (
        sales.unionByName(
            _activity_changes(transactions, window_days), allowMissingColumns=True
        )
        .groupBy("order_day")
        .agg(
            money_sum("order_value").alias("spend"),
            F.count("order_value").alias("orders"),
            F.sum("change").alias("change"),
        )
    )
    cumulative_window = Window.orderBy("order_day")
    trailing_window = cumulative_window.rowsBetween(1 - window_days, Window.currentRow)
    spend_col = f"spend_{window_days}d"
    orders_col = f"orders_{window_days}d"
    trend = fill_gaps(daily, "order_day", "day").select(
        "order_day",
        zero_if_null("spend").alias("day_spend"),
        F.sum(zero_if_null("spend")).over(trailing_window).cast(MONEY).alias(spend_col),
        F.sum(zero_if_null("orders")).over(trailing_window).alias(orders_col),
        F.sum("change")
        .over(cumulative_window)
        .alias(f"active_customers_{window_days}d"),
        F.sum("orders")
        .over(Window.orderBy(F.desc("order_day")))
        .alias("orders_to_come"),
    )
    within_history = trend.where("orders_to_come > 0").drop("orders_to_come")
    return within_history.withColumn(
        f"avg_order_value_{window_days}d", ratio(spend_col, orders_col)
    )


def segment_trend(monthly_totals: DataFrame, segmented: DataFrame) -> DataFrame:
    """Compute order measures per current segment and month from order totals per buyer and ``month_start``."""
    trend = (
        monthly_totals.join(
            segmented.select("customer_id", "customer_segment"), "customer_id", "left"
        )
        .groupBy("customer_segment", "month_start")
        .agg(
            money_sum("monetary").alias("total_spend"),
            F.sum("frequency").alias("total_orders"),
            F.count("*").alias("active_customers"),
        )
    )
    month_spend = F.sum("total_spend").over(Window.partitionBy("month_start"))
    return with_avg_order_value(trend).withColumn(
        "share_of_month", ratio("total_spend", month_spend)
    )


def daily_by_category(
    orders: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate spend, orders, distinct buyers and items per day and category.

    The distinct count keeps state for nearly every order in a task, so large inputs need a higher ``num_partitions``.
    """
    day = day_of("transaction_date").alias("order_day")
    cents = to_cents("order_value").alias("cents")
    sales = orders.select(day, "category", "customer_id", cents, "items_count")
    if num_partitions:
        sales = sales.repartition(
            num_partitions, "order_day", "category", "customer_id"
        )
    return sales.groupBy("order_day", "category").agg(
        from_cents(F.sum("cents")).alias("total_spend"),
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum(zero_if_null("items_count")).alias("total_items"),
    )

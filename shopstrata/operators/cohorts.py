"""Cohort and retention analysis. Orders are pre-aggregated to one row per buyer and month, which removes any skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import (
    month_label,
    month_of,
    calendar_months_between,
    wall_clock,
    elapsed_days,
)
from shopstrata.functions.numbers import (
    MONEY,
    money_sum,
    zero_if_null,
    percentage,
    ratio,
)
from shopstrata.operators.orders import complete_rows, order_totals, valid_orders
from shopstrata.operators.periods import fill_gaps


def _order_month() -> Column:
    return month_of("transaction_date").alias("month_start")


def _latest_order_time(transactions: DataFrame) -> Column:
    return wall_clock(
        complete_rows(transactions).agg(F.max("transaction_date")).first()[0]
    )


def cohort_members(customers: DataFrame) -> DataFrame:
    """Return each customer's signup month as ``cohort_month``."""
    with_signup_date = customers.where("signup_date IS NOT NULL")
    return with_signup_date.select(
        "customer_id", month_of("signup_date").alias("cohort_month")
    )


def cohort_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("cohort_month").agg(F.count("*").alias("total_signup_size"))


def order_months(transactions: DataFrame) -> DataFrame:
    """Return the customer ID and month of each order."""
    return complete_rows(transactions).select("customer_id", _order_month())


def cohort_activity(
    active_months: DataFrame, members: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Count distinct :func:`order_months` per cohort and month, starting from the signup month."""
    since_signup = active_months.join(members, "customer_id").where(
        "month_start >= cohort_month"
    )
    counts = since_signup.groupBy("cohort_month", "month_start").agg(
        F.count("*").alias("active_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        month_label("cohort_month").alias("cohort"),
        "total_signup_size",
        calendar_months_between("cohort_month", "month_start").alias("month_index"),
        "active_customers",
    )


def with_retention_rate(activity: DataFrame) -> DataFrame:
    return activity.withColumn(
        "retention_rate_pct", percentage("active_customers", "total_signup_size")
    )


def retention(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the monthly retention rate of each signup cohort. Months without orders are omitted."""
    members = cohort_members(customers)
    activity = cohort_activity(
        order_months(transactions).distinct(), members, cohort_sizes(members)
    )
    return with_retention_rate(activity).orderBy("cohort", "month_index")


def revenue_curve(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each cohort's monthly and cumulative spend, for every month from its signup to the latest order."""
    members = cohort_members(customers)
    last_month = month_of(_latest_order_time(transactions))
    spend = order_totals(valid_orders(transactions), _order_month()).join(
        members, "customer_id"
    )
    signups = cohort_sizes(members).withColumn("month_start", F.col("cohort_month"))
    monthly = (
        spend.select("cohort_month", "month_start", "monetary")
        .unionByName(signups, allowMissingColumns=True)
        .where(F.col("month_start").between(F.col("cohort_month"), last_month))
        .groupBy("cohort_month", "month_start")
        .agg(
            money_sum("monetary").alias("month_spend"),
            F.max("total_signup_size").alias("signups"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_start")
    curve = fill_gaps(
        monthly, "month_start", "month", ["cohort_month"], last=last_month
    ).select(
        month_label("cohort_month").alias("cohort"),
        calendar_months_between("cohort_month", "month_start").alias("month_index"),
        F.max("signups").over(cohort_window).alias("total_signup_size"),
        zero_if_null("month_spend").alias("month_spend"),
        F.sum(zero_if_null("month_spend"))
        .over(cohort_window)
        .cast(MONEY)
        .alias("cumulative_spend"),
    )
    return curve.withColumn(
        "cumulative_per_customer", ratio("cumulative_spend", "total_signup_size")
    )


def retention_by_first_category(transactions: DataFrame) -> DataFrame:
    """Compute retention by first-order category and number of months since the first order.

    A buyer is only eligible for the months that have begun since their first order.
    """
    first_category = F.min(F.struct("transaction_date", "transaction_id", "category"))[
        "category"
    ]
    months = (
        complete_rows(transactions)
        .groupBy("customer_id", _order_month())
        .agg(first_category.alias("opener"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    activity = (
        months.select(
            F.first("opener").over(customer_window).alias("first_category"),
            F.first("month_start").over(customer_window).alias("first_month"),
            "month_start",
        )
        .groupBy(
            "first_category",
            "first_month",
            calendar_months_between("first_month", "month_start").alias("active_index"),
        )
        .agg(F.count("*").alias("buyers"))
    )
    # Every buyer is active at index 0, so those rows also give the eligible count at each later index.
    horizon = calendar_months_between("first_month", _latest_order_time(transactions))
    last_index = F.when(F.col("active_index") == 0, horizon).otherwise(
        F.col("active_index")
    )
    return (
        activity.withColumn(
            "month_index", F.explode(F.sequence("active_index", last_index))
        )
        .groupBy("first_category", "month_index")
        .agg(
            F.expr("sum(if(active_index = 0, buyers, 0)) AS eligible_customers"),
            F.expr(
                "sum(if(active_index = month_index, buyers, 0)) AS active_customers"
            ),
        )
        .withColumn("retention_rate", ratio("active_customers", "eligible_customers"))
    )


def lifecycle(transactions: DataFrame) -> DataFrame:
    """Count each month's new, retained, returned and lapsed buyers, and sum the spend of the first three stages."""
    stages = ("new", "retained", "returned")
    prev_month = F.lag("month_start").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    stage = F.when(prev_month.isNull(), "new").when(
        prev_month == F.add_months("month_start", -1), "retained"
    )
    monthly = (
        order_totals(valid_orders(transactions), _order_month())
        .withColumn("kind", stage.otherwise("returned"))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("active"),
            *(
                F.expr(f"count_if(kind = '{name}') AS {name}_customers")
                for name in stages
            ),
            *(
                money_sum(F.expr(f"if(kind = '{name}', monetary, NULL)")).alias(
                    f"{name}_spend"
                )
                for name in stages
            ),
        )
    )
    prev_active = zero_if_null(F.lag("active").over(Window.orderBy("month_start")))
    return fill_gaps(monthly, "month_start", "month").select(
        "month_start",
        *(
            zero_if_null(f"{name}_customers").alias(f"{name}_customers")
            for name in stages
        ),
        (prev_active - zero_if_null("retained_customers")).alias("lapsed_customers"),
        *(zero_if_null(f"{name}_spend").alias(f"{name}_spend") for name in stages),
    )


def second_order_curve(transactions: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the repeat purchase rate by days since the first order."""
    # Spark also applies the top-2 limit before the shuffle, so a hot key shuffles only two rows per task.
    order_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("transaction_date")
    )
    buyers = (
        valid_orders(transactions)
        .select("customer_id", "transaction_date", order_rank.alias("place"))
        .where("place <= 2")
        .groupBy("customer_id")
        .agg(
            F.min("transaction_date").alias("first"),
            F.expr("max(if(place = 2, transaction_date, NULL)) AS second"),
        )
    )
    duration = elapsed_days(
        "first", F.coalesce("second", _latest_order_time(transactions))
    )
    per_day = buyers.groupBy(duration.alias("day_index")).agg(
        F.count("*").alias("buyers"), F.count("second").alias("repeat_customers")
    )
    survival = F.product(F.expr("1 - repeat_customers / waiting_customers")).over(
        Window.orderBy("day_index")
    )
    return (
        per_day.withColumn(
            "waiting_customers",
            F.sum("buyers").over(Window.orderBy(F.desc("day_index"))),
        )
        .where("repeat_customers > 0")
        .select(
            "day_index",
            "waiting_customers",
            "repeat_customers",
            (1 - survival).alias("share_repeated"),
        )
    )

"""Data quality checks for exports and delivered files: star schema constraint violations and their revenue impact."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import month_of, elapsed_days
from shopstrata.functions.numbers import money_sum, zero_if_null, ratio
from shopstrata.operators.joins import among, lookup
from shopstrata.operators.orders import (
    IS_COMPLETE,
    ORDER_COLUMNS,
    complete_rows,
    valid_orders,
    deduplicate_with_counts,
)
from shopstrata.operators.parsing import OK, REASONS, parse_lines
from shopstrata.operators.star_schema import column_rules
from shopstrata.sources.layouts import CUSTOMERS, TRANSACTIONS, Layout
from shopstrata.sources.scratch import materialize


def constraint_violations(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the rows violating each not-null, length, primary key and foreign key constraint, including duplicates."""
    return (
        _table_violations("dim_customers", customers, CUSTOMERS)
        .union(_table_violations("raw_transactions", transactions, TRANSACTIONS))
        .union(_foreign_key_violations(transactions, customers))
    )


def _table_violations(table_name: str, df: DataFrame, layout: Layout) -> DataFrame:
    """Count column and primary key violations. The key is checked separately to avoid shuffling other columns."""
    column_checks = {
        (column, rule): F.count_if(is_violation)
        for column, rule, is_violation in column_rules(layout)
    }
    key_checks = {
        (layout.key, "primary_key"): F.count(layout.key) - F.count_distinct(layout.key)
    }
    return _count_rule_violations(table_name, df, column_checks).union(
        _count_rule_violations(table_name, df, key_checks)
    )


def _foreign_key_violations(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    buyer_counts = _with_is_known(
        transactions.groupBy("customer_id").count(), customers
    )
    is_orphan = F.isnotnull("customer_id") & ~F.col("is_known")
    violations = {
        ("customer_id", "foreign_key"): zero_if_null(
            F.sum(F.when(is_orphan, F.col("count")))
        )
    }
    return _count_rule_violations(
        "raw_transactions",
        buyer_counts,
        violations,
        row_count="coalesce(sum(count), 0)",
    )


def _count_rule_violations(
    table_name: str,
    df: DataFrame,
    violations: dict[tuple[str, str], Column],
    row_count: str = "count(*)",
) -> DataFrame:
    """Evaluate all violation counts in a single pass and return one row per column and rule."""
    entries = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            count.alias("violations"),
        )
        for (column, rule), count in violations.items()
    )
    counts = df.agg(
        F.array(*entries).alias("entries"), F.expr(row_count).alias("rows_checked")
    )
    return counts.select(
        F.lit(table_name).alias("table_name"), F.inline("entries"), "rows_checked"
    )


def _with_is_known(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.select("customer_id", F.lit(True).alias("is_known"))
    return buyers.join(known, "customer_id", "left").fillna({"is_known": False})


def find_orphan_transactions(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize transactions, including incomplete ones, for each customer id missing from the customer table."""
    deduplicated = (
        transactions.where("customer_id IS NOT NULL").select(*ORDER_COLUMNS).distinct()
    )
    totals = deduplicated.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        money_sum("order_value").alias("total_spend"),
        F.min("transaction_date").alias("first_order"),
        F.max("transaction_date").alias("last_order"),
    )
    return totals.join(customers, "customer_id", "left_anti")


def find_orders_before_signup(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize each customer's pre-signup orders. Only buyers whose first order predates signup are checked."""
    orders = complete_rows(transactions)
    first_orders = orders.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_order")
    )
    signups = first_orders.join(
        customers.select("customer_id", "signup_date"), "customer_id"
    )
    early_buyers = materialize(
        signups.where("first_order < signup_date").drop("first_order"), "early_buyers"
    )
    candidates = materialize(
        valid_orders(among(orders, early_buyers, ["customer_id"])), "their_orders"
    )
    early_orders = lookup(
        candidates, early_buyers, "customer_id", "transaction_id"
    ).where("transaction_date < signup_date")
    return early_orders.groupBy("customer_id", "signup_date").agg(
        F.count("*").alias("early_orders"),
        money_sum("order_value").alias("early_spend"),
        F.count_if(month_of("transaction_date") < month_of("signup_date")).alias(
            "earlier_month_orders"
        ),
        elapsed_days(F.min("transaction_date"), "signup_date").alias("max_days_early"),
    )


def reconcile_revenue(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile raw row counts and revenue with the segmented total, with one bucket for each exclusion step."""
    value = F.col("order_value")
    is_complete = F.expr(IS_COMPLETE)
    duplicate_count = F.col("copies") - 1
    buyers = (
        deduplicate_with_counts(transactions.select(*ORDER_COLUMNS))
        .groupBy("customer_id")
        .agg(
            F.sum(duplicate_count).alias("repeat_rows"),
            F.sum(F.when(duplicate_count > 0, duplicate_count * value)).alias(
                "repeat_amount"
            ),
            F.count_if(~is_complete).alias("incomplete_rows"),
            F.sum(F.when(~is_complete, value)).alias("incomplete_amount"),
            F.count_if(is_complete).alias("order_rows"),
            F.sum(F.when(is_complete, value)).alias("order_amount"),
        )
    )
    # Map each bucket to the prefix of the columns to sum and a filter on buyers.
    all_buyers = F.lit(True)
    is_known = F.col("is_known")
    is_negative = F.col("order_amount") < 0
    buckets = {
        "repeat": ("repeat", all_buyers),
        "incomplete": ("incomplete", all_buyers),
        "unknown_customer": ("order", ~is_known),
        "negative_customer": ("order", is_known & is_negative),
        "segmented": ("order", is_known & ~is_negative),
    }
    totals = (
        F.struct(
            F.lit(bucket).alias("bucket"),
            zero_if_null(F.sum(F.when(condition, F.col(f"{prefix}_rows")))).alias(
                "row_count"
            ),
            zero_if_null(money_sum(F.when(condition, F.col(f"{prefix}_amount")))).alias(
                "amount"
            ),
        )
        for bucket, (prefix, condition) in buckets.items()
    )
    return (
        _with_is_known(buyers, customers)
        .agg(F.array(*totals).alias("buckets"))
        .select(F.inline("buckets"))
    )


def find_duplicate_emails(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Return emails shared by multiple accounts, with their order totals. Ignores ASCII case and surrounding spaces."""
    email_key = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    oldest_account = F.min(
        F.struct(F.isnull("signup_date"), "signup_date", "customer_id")
    )
    return (
        customers.withColumn("email_key", email_key)
        .where("email_key != ''")
        .join(totals, "customer_id", "left")
        .groupBy("email_key")
        .agg(
            F.count("*").alias("accounts"),
            oldest_account["customer_id"].alias("first_customer_id"),
            zero_if_null(F.sum("frequency")).alias("total_orders"),
            zero_if_null(money_sum("monetary")).alias("total_spend"),
        )
        .where("accounts > 1")
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values of ``column`` that differ from a more frequent value only in case, padding or Unicode form."""
    spellings = df.groupBy(F.col(column).alias("spelling")).agg(
        F.count("*").alias("row_count")
    )
    window = Window.partitionBy(F.collate(F.trim("spelling"), "UNICODE_CI")).orderBy(
        F.desc("row_count"), "spelling"
    )
    return spellings.select(
        F.lit(column).alias("column_name"),
        "spelling",
        "row_count",
        F.first("spelling").over(window).alias("usual_spelling"),
        F.first("row_count").over(window).alias("usual_row_count"),
    ).where("spelling != usual_spelling")


def summarize_file_validation(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return each delivered file's arrival times, valid record count and rejected record counts by reason."""
    return (
        parse_lines(lines, layout)
        .groupBy(F.lit(layout.name).alias("feed"), "file_name")
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count("*").alias("records"),
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in (OK, *REASONS)
            ),
        )
        .withColumn("rejected_share", ratio(F.col("records") - F.col(OK), "records"))
    )

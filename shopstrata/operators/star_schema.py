"""Star schema constraints. Parquet enforces none, so rows are validated on load and failures get a rejection reason."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.columns import first_matching_label
from shopstrata.functions.numbers import money_sum, zero_if_null
from shopstrata.operators.joins import lookup_stored
from shopstrata.operators.orders import complete_rows, order_totals
from shopstrata.sources.layouts import (
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    SEGMENTED_CUSTOMERS,
    TRANSACTION_FACTS,
    Layout,
)
from shopstrata.sources.scratch import materialize

DIMENSION_NAMES = {
    "recency": "recency_days",
    "frequency": "frequency_orders",
    "monetary": "monetary_spend",
}


def as_dimension(metrics: DataFrame) -> DataFrame:
    """Rename the three RFM metric columns to match the customer dimension."""
    return metrics.withColumnsRenamed(DIMENSION_NAMES)


def with_attributes(segmented: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the segmented customer file's rows. Names and addresses are joined last to keep upstream rows narrow."""
    results = as_dimension(segmented).drop(*CUSTOMERS.columns[1:])
    return (
        customers.select(*CUSTOMERS.columns)
        .join(results, "customer_id")
        .select(*SEGMENTED_CUSTOMERS.columns)
    )


def column_rules(layout: Layout) -> Iterator[tuple[str, str, Column]]:
    """Yield the column, rule name and violation condition for each ``not_null`` and ``max_length`` rule of a table."""
    for field in layout.fields:
        yield field.name, "not_null", F.isnull(field.name)
        if field.max_length:
            yield field.name, "max_length", F.length(field.name) > field.max_length


def _first_violation(layout: Layout, *extra_rules: tuple[str, Column]) -> Column:
    return first_matching_label(
        [
            *(
                (f"{rule}:{column}", is_violated)
                for column, rule, is_violated in column_rules(layout)
            ),
            *extra_rules,
        ]
    )


def _overflows(source_column: str, layout: Layout, target_column: str) -> Column:
    return F.col(source_column).try_cast(layout.schema[target_column].dataType).isNull()


def validate_dimension(segmented: DataFrame) -> DataFrame:
    """Validate segmented customers for the dimension, adding a rejection ``reason`` that is null for valid rows."""
    total_columns = ("frequency_orders", "monetary_spend")
    range_rules = (
        (f"out_of_range:{name}", _overflows(name, CUSTOMER_DIMENSION, name))
        for name in total_columns
    )
    return segmented.withColumn(
        "reason", _first_violation(CUSTOMER_DIMENSION, *range_rules)
    )


def find_rejected_buyers(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the IDs of buyers that a dimension load would exclude, without running scoring or segmentation."""
    valid_customers = customers.where(_first_violation(CUSTOMERS).isNull()).select(
        "customer_id", F.lit(True).alias("is_sound")
    )
    out_of_range = (F.col("monetary") < 0) | _overflows(
        "monetary", CUSTOMER_DIMENSION, "monetary_spend"
    )
    return (
        totals.join(valid_customers, "customer_id", "left")
        .where(F.isnull("is_sound") | out_of_range)
        .select("customer_id")
    )


def validate_facts(transactions: DataFrame, rejected_buyers: DataFrame) -> DataFrame:
    """Validate stored transactions for the fact table, adding a rejection ``reason`` that is null for valid rows.

    The foreign key is checked against ``rejected_buyers``, which is usually small enough to avoid shuffling the
    transactions.
    """
    rejected_buyers = materialize(rejected_buyers, "refused_buyers").withColumn(
        "is_refused", F.lit(True)
    )
    flagged = lookup_stored(
        transactions, rejected_buyers, "customer_id", "transaction_id"
    )
    reason = _first_violation(
        TRANSACTION_FACTS, ("foreign_key:customer_id", F.col("is_refused"))
    )
    return flagged.select(*transactions.columns, reason.alias("reason"))


def reconcile_load(
    segmented: DataFrame, dimension: DataFrame, facts: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Reconcile the segmented, dimension and fact tables by reporting customers, orders and spend per ``part``.

    Each segmented customer is either loaded or quarantined, as is each of their orders.
    """
    quarantined_totals = as_dimension(order_totals(complete_rows(quarantined)))
    parts = {
        "segmented_customers": segmented,
        "loaded_customers": dimension,
        "quarantined_customers": validate_dimension(segmented).where(
            "reason IS NOT NULL"
        ),
        "loaded_orders": as_dimension(order_totals(facts)),
        "quarantined_orders": quarantined_totals.join(
            segmented, "customer_id", "left_semi"
        ),
    }
    sums = {"orders": F.sum("frequency_orders"), "spend": money_sum("monetary_spend")}
    aggregates = [
        F.count("*").alias("customers"),
        *(zero_if_null(total).alias(name) for name, total in sums.items()),
    ]
    return reduce(
        DataFrame.union,
        (df.agg(F.lit(part).alias("part"), *aggregates) for part, df in parts.items()),
    )

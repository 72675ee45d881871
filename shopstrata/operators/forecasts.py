"""Per-buyer churn and spend forecasts for the horizon after a cutoff.

The models are trained on the period ending at the cutoff, using features as of its start, and then score buyers using
features as of the cutoff. Orders from the cutoff onward are used only as ground truth, so a cutoff in the past serves
as a backtest of today's forecast.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.dates import days, elapsed_days
from shopstrata.functions.numbers import money_sum, zero_if_null
from shopstrata.operators.orders import (
    repartition_by_buyer,
    complete_rows,
    valid_orders,
)
from shopstrata.operators.rfm import reference_time
from shopstrata.sources.scratch import materialize

HORIZON_DAYS = 90
RIDGE_PENALTY = 1e-3

# Orders per day while the buyer was active, smoothed with extra days so one or two orders do not imply a high rate.
_ORDER_RATE = "frequency / (tenure - recency + 60)"
PREDICTORS = {
    "log_recency": "log1p(recency)",
    "log_frequency": "log1p(frequency)",
    "log_tenure": "log1p(tenure)",
    "log_orders_last_quarter": "log1p(orders_last_quarter)",
    "log_orders_last_year": "log1p(orders_last_year)",
    "log_order_rate": f"ln({_ORDER_RATE})",
    "log_orders_overdue": f"log1p(recency * {_ORDER_RATE})",
    "ordered_once": "double(frequency = 1)",
    "log_order_value": "log_value_sum / frequency",
}


def latest_cutoff(transactions: DataFrame, horizon_days: int = HORIZON_DAYS) -> Column:
    """Return the latest cutoff that is followed by a fully observed horizon."""
    return reference_time(complete_rows(transactions), "transaction_date") - days(
        horizon_days
    )


def _history_and_targets(as_of: Column, horizon_days: int) -> Column:
    """Aggregate a buyer's history before ``as_of`` and their targets in the following horizon into one struct."""
    time = F.col("transaction_date")
    value = F.col("order_value")
    is_past = time < as_of
    in_horizon = ~is_past & (time < as_of + days(horizon_days))
    return F.struct(
        elapsed_days(F.max(F.when(is_past, time)), as_of).alias("recency"),
        elapsed_days(F.min(time), as_of).alias("tenure"),
        F.count_if(is_past).alias("frequency"),
        F.count_if(is_past & (time >= as_of - days(90))).alias("orders_last_quarter"),
        F.count_if(is_past & (time >= as_of - days(365))).alias("orders_last_year"),
        (F.sum(F.when(is_past, F.col("log_value_millionths"))) / 1e6).alias(
            "log_value_sum"
        ),
        money_sum(F.when(is_past, value)).alias("past_spend"),
        F.count_if(in_horizon).alias("orders_ahead"),
        zero_if_null(money_sum(F.when(in_horizon, value))).alias("spend_ahead"),
    )


def _build_training_and_scoring_sets(
    transactions: DataFrame, cutoff: Column, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build the training set (one horizon before the cutoff) and the scoring set (at the cutoff) in a single pass."""
    # Integer sums do not depend on summation order, so reruns are deterministic.
    log_value = F.expr("bigint(log1p(greatest(order_value, 0)) * 1e6)")
    # The aggregation buffer per buyer is wide, so repartition first to limit the number of buyers in each task.
    orders = valid_orders(repartition_by_buyer(transactions)).withColumn(
        "log_value_millionths", log_value
    )
    snapshots = orders.groupBy("customer_id").agg(
        _history_and_targets(cutoff - days(horizon_days), horizon_days).alias(
            "earlier"
        ),
        _history_and_targets(cutoff, horizon_days).alias("current"),
    )
    snapshots = materialize(snapshots, "outlooks")
    predictors = [f"{sql} AS {name}" for name, sql in PREDICTORS.items()]
    training_set, scoring_set = (
        snapshots.select("customer_id", f"{snapshot}.*")
        .where("frequency > 0")
        .selectExpr("*", *predictors)
        for snapshot in ("earlier", "current")
    )
    return training_set, scoring_set


def _fit_glm(
    training_set: DataFrame, target: str, family: str, without_history: float
) -> Column:
    """Fit a generalized linear model and return its prediction as a column. A constant target is returned as is."""
    labelled = training_set.selectExpr(f"double({target}) AS label", *PREDICTORS)
    min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(without_history if min_label is None else min_label)
    vectors = VectorAssembler(
        inputCols=list(PREDICTORS), outputCol="features"
    ).transform(labelled)
    model = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-4
    ).fit(vectors)
    # Round the coefficients to remove floating-point noise caused by the order of distributed sums.
    terms = (
        f"{weight:.6f}D * {name}"
        for weight, name in zip(model.coefficients, PREDICTORS)
    )
    linear_predictor = F.expr(" + ".join([f"{model.intercept:.6f}D", *terms]))
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )


def _predict_order_probability(training_set: DataFrame) -> Column:
    return _fit_glm(training_set, "orders_ahead > 0", "binomial", without_history=0.5)


def _predict_spend(training_set: DataFrame, order_probability: Column) -> Column:
    """Multiply the order probability by the expected log spend given an order, then invert the log transform.

    The log keeps a few resellers from dominating the fit. The result is a typical spend and does not sum to revenue.
    """
    log_spend = _fit_glm(
        training_set.where("orders_ahead > 0"),
        "log1p(greatest(spend_ahead, 0))",
        "gaussian",
        0.0,
    )
    return F.expm1(order_probability * F.greatest(log_spend, F.lit(0.0)))


def churn(
    transactions: DataFrame, cutoff: Column, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each buyer's probability of not ordering in the horizon after the cutoff, and the actual outcome."""
    training_set, scoring_set = _build_training_and_scoring_sets(
        transactions, cutoff, horizon_days
    )
    return scoring_set.select(
        "customer_id",
        "recency",
        (F.col("orders_ahead") == 0).alias("churned"),
        (1 - _predict_order_probability(training_set)).alias("churn_probability"),
    )


def future_spend(
    transactions: DataFrame, cutoff: Column, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each buyer's predicted and actual spend in the horizon after the cutoff."""
    training_set, scoring_set = _build_training_and_scoring_sets(
        transactions, cutoff, horizon_days
    )
    return scoring_set.select(
        "customer_id",
        "past_spend",
        F.col("spend_ahead").alias("actual_spend"),
        _predict_spend(training_set, _predict_order_probability(training_set)).alias(
            "predicted_spend"
        ),
    )


def forecast_from_reference_time(
    transactions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast churn and spend for the horizon that starts at the reference time."""
    training_set, scoring_set = _build_training_and_scoring_sets(
        transactions, latest_cutoff(transactions, horizon_days=0), horizon_days
    )
    order_probability = _predict_order_probability(training_set)
    return scoring_set.select(
        "customer_id",
        "recency",
        "past_spend",
        (1 - order_probability).alias("churn_probability"),
        _predict_spend(training_set, order_probability).alias("predicted_spend"),
    )

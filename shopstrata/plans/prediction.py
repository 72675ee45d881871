"""Per-buyer predictions: forecasts, and backtests on held-out history to evaluate their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import forecasts, next_category
from shopstrata.operators.forecasts import HORIZON_DAYS
from shopstrata.operators.orders import valid_orders
from shopstrata.sources.tables import ShopTables


def buyer_outlook(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each buyer's churn and spend over the next ``horizon_days``, to prioritize outreach.

    ``predicted_spend`` is a typical value for similar buyers, not their mean. It is suitable for ranking buyers, but
    its sum greatly underestimates revenue.
    """
    return forecasts.forecast_from_reference_time(
        ShopTables(spark, data_dir).transactions, horizon_days
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each buyer's predicted churn probability and actual outcome for the last ``horizon_days``."""
    transactions = ShopTables(spark, data_dir).transactions
    return forecasts.churn(
        transactions, forecasts.latest_cutoff(transactions, horizon_days), horizon_days
    )


def future_spend_prediction(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each buyer's predicted and actual spend for the last ``horizon_days``.

    The prediction is a typical value for similar buyers, not their mean, so it must not be summed to forecast revenue.
    """
    transactions = ShopTables(spark, data_dir).transactions
    return forecasts.future_spend(
        transactions, forecasts.latest_cutoff(transactions, horizon_days), horizon_days
    )


def next_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three predicted categories and the actual category for each repeat buyer's latest order.

    The latest orders are held out, and all other orders are used for training.
    """
    orders = valid_orders(ShopTables(spark, data_dir).transactions, "category")
    training, held_out = next_category.hold_out_last_orders(orders)
    return held_out.join(next_category.predict_categories(training), "customer_id")

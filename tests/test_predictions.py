from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstrata.catalog import discover_jobs
from shopstrata.functions.dates import wall_clock
from shopstrata.operators import forecasts
from shopstrata.plans import prediction
from shopstrata.sources.tables import ShopTables
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition


def load_order_histories(data_dir: str) -> dict[str, list[tuple]]:
    """Return each buyer's orders as ``(timestamp, transaction id, value, category)`` tuples, oldest first."""
    columns = "customer_id, transaction_date, transaction_id, order_value, category"
    orders_by_buyer = defaultdict(list)
    for buyer, *fields in sorted(
        run_sql_definition("valid_orders", data_dir).select(columns).fetchall()
    ):
        orders_by_buyer[buyer].append(tuple(fields))
    return orders_by_buyer


def split_at_cutoff(data_dir: str) -> tuple[datetime, dict[str, tuple[list, list]]]:
    orders_by_buyer = load_order_histories(data_dir)
    cutoff = max(history[-1][0] for history in orders_by_buyer.values()) - timedelta(
        days=89
    )
    return cutoff, {
        buyer: (
            [order for order in history if order[0] < cutoff],
            [order for order in history if order[0] >= cutoff],
        )
        for buyer, history in orders_by_buyer.items()
        if history[0][0] < cutoff
    }


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_prediction_reports_recency_and_actual_churn(spark, odd_shop):
    cutoff, splits = split_at_cutoff(odd_shop)
    rows = prediction.churn_prediction(spark, odd_shop).collect()
    expected = [
        (buyer, (cutoff - past[-1][0]).days, not future)
        for buyer, (past, future) in splits.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.churn_probability <= 1 for row in rows)


def test_churn_model_matches_recency_auc_and_beats_constant_baseline(
    spark, larger_shop
):
    result = prediction.churn_prediction(spark, larger_shop).toPandas()
    recency_auc = roc_auc(result.recency, result.churned)
    assert roc_auc(result.churn_probability, result.churned) >= recency_auc - 0.02
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() <= 0.8 * result.churned.var(ddof=0)


def test_spend_prediction_reports_past_and_actual_spend(spark, odd_shop):
    _, splits = split_at_cutoff(odd_shop)
    rows = prediction.future_spend_prediction(spark, odd_shop).collect()
    expected = {
        buyer: tuple(sum(order[2] for order in orders) for orders in split)
        for buyer, split in splits.items()
    }
    assert {
        row.customer_id: (row.past_spend, row.actual_spend) for row in rows
    } == expected
    assert all(0 <= row.predicted_spend < np.inf for row in rows)


def test_spend_model_beats_constant_baseline(spark, larger_shop):
    result = prediction.future_spend_prediction(spark, larger_shop).toPandas()
    log_spend = np.log1p(result.actual_spend.astype(float).clip(lower=0))
    assert np.sqrt(
        ((np.log1p(result.predicted_spend) - log_spend) ** 2).mean()
    ) <= 0.85 * log_spend.std(ddof=0)


@pytest.mark.parametrize("forecast", [forecasts.churn, forecasts.future_spend])
def test_orders_after_cutoff_do_not_leak_into_model(spark, sample_shop, forecast):
    transactions_df = ShopTables(spark, sample_shop).transactions
    cutoff = wall_clock(datetime(2025, 1, 1))
    pre_cutoff_df = transactions_df.where(
        F.col("transaction_date") < cutoff
    ).repartition(3)
    full_result, pre_cutoff_result = (
        forecast(df, cutoff).collect() for df in (transactions_df, pre_cutoff_df)
    )
    assert_same_rows(
        [(row[0], row[-1]) for row in full_result],
        [(row[0], row[-1]) for row in pre_cutoff_result],
    )


def test_buyer_outlook_beats_constant_baseline_in_backtest(
    spark, larger_shop, tmp_path
):
    cutoff, splits = split_at_cutoff(larger_shop)
    past_orders = [
        row[:6]
        for row in run_sql_definition("valid_orders", larger_shop).fetchall()
        if row[2] < cutoff
    ]

    result = prediction.buyer_outlook(
        spark, shops.write_shop(tmp_path, raw_transactions=past_orders)
    ).toPandas()

    assert sorted(result.customer_id) == sorted(splits)
    future_orders = [splits[buyer][1] for buyer in result.customer_id]
    churned = np.array([not orders for orders in future_orders])
    assert ((result.churn_probability - churned) ** 2).mean() <= 0.8 * churned.var()
    log_spend = np.log1p(
        [max(0.0, float(sum(order[2] for order in orders))) for orders in future_orders]
    )
    assert (
        np.sqrt(((np.log1p(result.predicted_spend) - log_spend) ** 2).mean())
        <= 0.85 * log_spend.std()
    )


def test_insufficient_training_history_returns_default_predictions(spark, tmp_path):
    orders = [
        shops.make_order("T1", "A", "2024-01-01", "5.00"),
        shops.make_order("T2", "B", "2024-04-15", "5.00"),
    ]
    data_dir = shops.write_shop(tmp_path, raw_transactions=orders)
    assert prediction.churn_prediction(spark, data_dir).collect() == [
        ("A", 16, True, 0.5)
    ]
    assert prediction.future_spend_prediction(spark, data_dir).collect() == [
        ("A", 5, 0, 0.0)
    ]


@pytest.mark.parametrize("job", discover_jobs(prediction).values())
def test_prediction_jobs_return_no_rows_without_orders(spark, shop_without_orders, job):
    assert job(spark, shop_without_orders).collect() == []


def hold_out_last_category(data_dir: str) -> tuple[dict[str, str], Counter]:
    """Return each repeat buyer's held-out last category and the category counts of the remaining orders."""
    held_out, training_counts = {}, Counter()
    for buyer, history in load_order_histories(data_dir).items():
        categories = [order[3] for order in history if order[3] is not None]
        if len(categories) > 1:
            held_out[buyer] = categories.pop()
        training_counts.update(categories)
    return held_out, training_counts


def test_predicts_three_distinct_training_categories_per_repeat_buyer(spark, odd_shop):
    held_out, training_counts = hold_out_last_category(odd_shop)
    rows = prediction.next_category_prediction(spark, odd_shop).collect()
    assert sorted(row[:2] for row in rows) == sorted(held_out.items())
    assert all(len(set(row[2:]) & set(training_counts)) == 3 for row in rows)


def test_category_model_beats_popularity_baseline(spark, larger_shop):
    held_out, training_counts = hold_out_last_category(larger_shop)
    top_categories = dict(training_counts.most_common(3))
    rows = prediction.next_category_prediction(spark, larger_shop).collect()
    hit_rate = np.mean([row.actual_category in row[2:] for row in rows])
    assert (
        hit_rate
        >= np.mean([category in top_categories for category in held_out.values()])
        + 0.05
    )


def test_category_seen_only_in_holdout_is_never_predicted(spark, tmp_path):
    orders = [
        shops.make_order("T1", "A", "2024-01-01", "5.00", "Books"),
        shops.make_order("T2", "A", "2024-01-01", "5.00", "Surprise"),
        shops.make_order("T3", "B", "2024-01-01", "5.00", "Toys"),
    ]
    result = prediction.next_category_prediction(
        spark, shops.write_shop(tmp_path, raw_transactions=orders)
    )
    assert result.collect() == [("A", "Surprise", "Books", "Toys", None)]

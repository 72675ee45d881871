"""Verify that approximate metrics are within their documented error bounds of the exact values."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shopstrata.operators.rfm import METRICS
from shopstrata.operators.sketches import active_customer_estimates
from shopstrata.plans import dashboards, scoring
from tests.comparison import assert_same_rows, run_sql_definition


@pytest.fixture(params=["odd_shop", "larger_shop", "shop_without_orders"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_approx_quantile(estimate, values: list, quantile: float) -> bool:
    below = sum(x < estimate for x in values)
    at_or_below = sum(x <= estimate for x in values)
    return (
        below / len(values) <= quantile + 0.005
        and at_or_below / len(values) >= quantile - 0.005
    )


def test_active_customers_are_estimated_from_stored_sketches(spark, data_dir, tmp_path):
    customers_by_period = defaultdict(set)
    for customer_id, day in (
        run_sql_definition("valid_orders", data_dir)
        .select("customer_id, order_day")
        .fetchall()
    ):
        period_starts = {
            "day": day,
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
            "all": None,
        }
        for period in period_starts.items():
            customers_by_period[period].add(customer_id)

    rows = dashboards.approx_active_customers(spark, data_dir, str(tmp_path)).collect()

    assert_same_rows([row[:2] for row in rows], list(customers_by_period))
    assert all(
        row.active_customers
        == pytest.approx(len(customers_by_period[row[:2]]), rel=0.05, abs=2)
        for row in rows
    )
    sketches_df = spark.read.parquet(str(tmp_path / "daily_buyer_sketches"))
    assert_same_rows(active_customer_estimates(sketches_df).collect(), rows)
    assert sketches_df.where("length(buyers) > 17000").isEmpty()


def test_order_value_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for *key, value in (
        run_sql_definition("valid_orders", data_dir)
        .select("month_start, category, order_value")
        .fetchall()
    ):
        groups[tuple(key)].append(value)

    rows = dashboards.approx_order_value_quantiles(spark, data_dir).collect()

    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        assert row.p50 <= row.p90 <= row.p99 and set(row[3:]) <= set(groups[row[:2]])
        assert all(
            is_approx_quantile(value, groups[row[:2]], q)
            for value, q in zip(row[3:], (0.5, 0.9, 0.99))
        )


def test_approx_rfm_scores_match_saved_bin_edges(spark, data_dir, tmp_path):
    rows = scoring.approx_rfm_scores(spark, data_dir, str(tmp_path)).collect()

    assert_same_rows(
        [row[:4] for row in rows],
        run_sql_definition("buyer_metrics", data_dir).fetchall(),
    )
    (saved_edges,) = spark.read.parquet(str(tmp_path / "score_edges")).collect()
    for name, edges in zip(METRICS, saved_edges):
        values = [row[name] for row in rows]
        assert all(
            is_approx_quantile(edge, values, quintile / 5)
            for quintile, edge in enumerate(edges or [], start=1)
        )
    for row in rows:
        recency, frequency, monetary = (
            sum(row[name] > edge for edge in edges)
            for name, edges in zip(METRICS, saved_edges)
        )
        assert row[4:] == (5 - recency, 1 + frequency, 1 + monetary)

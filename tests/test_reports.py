"""Edge case tests for reports, with manually calculated expected values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shopstrata.operators.segments import AT_RISK
from shopstrata.plans import (
    audits,
    campaigns,
    dashboards,
    reporting,
    retention,
    scoring,
)
from tests.comparison import get_physical_plan
from tests.shops import customer, make_order, write_shop

AT_RISK_ONLY_CENTRES = [(AT_RISK, 1, 1, Decimal(1))]


def test_recency_counts_whole_24_hour_days(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        dim_customers=[
            customer("BUYER"),
            customer("IDLE", "2026-03-01"),
            customer("NEW", "2026-03-06 01:00"),
        ],
        raw_transactions=[
            make_order("T1", "BUYER", "2025-01-01 12:00", "5"),
            make_order("T2", "UNKNOWN", "2026-03-04", "5"),
        ],
    )
    result = scoring.rfm_customer_metrics(spark, data_dir).drop("reference_time")
    assert sorted(result.collect()) == [
        ("BUYER", 427, 1, 5),
        ("IDLE", 4, 0, 0),
        ("NEW", -2, 0, 0),
    ]


def test_category_affinity_keeps_ties_at_rank_three(spark, tmp_path):
    spend = {"A": "50", "B": "40", "C": "30", "D": "30", "E": "29.99"}
    orders = [
        make_order(category, "C1", "2024-01-01", value, category)
        for category, value in spend.items()
    ]
    data_dir = write_shop(
        tmp_path, dim_customers=[customer("C1")], raw_transactions=orders
    )
    result = reporting.segment_category_affinity(spark, data_dir)
    assert result.select("category", "rev_rank").collect() == [
        ("A", 1),
        ("B", 2),
        ("C", 3),
        ("D", 3),
    ]


def test_win_back_minimum_spend_is_inclusive(spark, tmp_path):
    spend = {"ABOVE": "150.01", "AT": "150.00", "BELOW": "149.99"}
    data_dir = write_shop(
        tmp_path,
        dim_customers=list(map(customer, spend)),
        raw_transactions=[
            make_order(buyer, buyer, "2024-01-01", value)
            for buyer, value in spend.items()
        ],
        segment_centres=AT_RISK_ONLY_CENTRES,
    )
    outreach_df = reporting.at_risk_outreach(spark, data_dir)
    assert [row.customer_id for row in outreach_df.collect()] == ["ABOVE", "AT"]
    assert "TakeOrderedAndProject" in get_physical_plan(outreach_df)
    assert {
        row.customer_id
        for row in campaigns.welcome_back_campaign(spark, data_dir).collect()
    } == {"ABOVE", "AT"}


def test_retention_and_audit_handle_orders_at_signup_boundary(spark, tmp_path):
    order_times = {
        "MONTH_AGO": "2024-01-31 23:59:59",
        "DAYS_AGO": "2024-02-01",
        "AT_SIGNUP": "2024-02-10",
    }
    orders = [
        make_order(buyer, buyer, timestamp, "5")
        for buyer, timestamp in order_times.items()
    ]
    data_dir = write_shop(
        tmp_path,
        dim_customers=[customer(buyer, "2024-02-10") for buyer in order_times],
        raw_transactions=[*orders, make_order("AGAIN", "DAYS_AGO", "2024-02-10", "7")],
    )
    assert retention.cohort_retention(spark, data_dir).collect() == [
        ("2024-02", 3, 0, 2, Decimal("66.67"))
    ]
    pre_signup_df = audits.orders_before_signup(spark, data_dir).drop("signup_date")
    assert sorted(pre_signup_df.collect()) == [
        ("DAYS_AGO", 1, 5, 0, 9),
        ("MONTH_AGO", 1, 5, 1, 9),
    ]


def test_second_order_curve_right_censors_one_time_buyers(spark, tmp_path):
    days = {"FAST": (1, 3), "SLOW": (1, 21), "NEVER": (1,), "RECENT": (16,)}
    orders = [
        make_order(f"{buyer}{day}", buyer, f"2024-01-{day:02d}", "5")
        for buyer in days
        for day in days[buyer]
    ]
    curve = sorted(
        retention.second_order_curve(
            spark, write_shop(tmp_path, raw_transactions=orders)
        ).collect()
    )
    assert curve == [(2, 4, 1, 0.25), (20, 2, 1, 0.625)]


def test_rolling_active_count_excludes_buyers_outside_window(spark, tmp_path):
    days = {"A": (1, 2, 6), "B": (7,)}
    orders = [
        make_order(f"{buyer}{day}", buyer, f"2024-01-0{day}", "5")
        for buyer in days
        for day in days[buyer]
    ]
    trend_df = dashboards.rolling_kpi_trend(
        spark, write_shop(tmp_path, raw_transactions=orders), window_days=3
    )
    assert [row.active_customers_3d for row in sorted(trend_df.collect())] == [
        1,
        1,
        1,
        1,
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("other_buyers", "bundles"), [(93, [("A", "B", None, None, 7, 0.07)]), (94, [])]
)
def test_bundle_minimum_support_is_inclusive(spark, tmp_path, other_buyers, bundles):
    baskets = enumerate(["AB"] * 7 + ["A"] * other_buyers)
    orders = [
        make_order(f"{i}{category}", str(i), "2024-01-01", "5", category)
        for i, basket in baskets
        for category in basket
    ]
    data_dir = write_shop(tmp_path, raw_transactions=orders)
    assert (
        campaigns.category_bundles(spark, data_dir, min_support=0.07).collect()
        == bundles
    )

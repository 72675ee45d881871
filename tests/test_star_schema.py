"""Tests for jobs that depend on the loaded star schema and fitted segments."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import duckdb
import pytest

from shopstrata.errors import MissingInputError
from shopstrata.operators import breakdowns
from shopstrata.plans import campaigns, end_to_end, history, segmentation
from shopstrata.sources.files import Journal
from shopstrata.sources.layouts import CUSTOMERS, TRANSACTIONS
from shopstrata.sources.tables import local_table
from tests import brute_force, shops
from tests.comparison import assert_same_rows, run_sql_definition


def test_aggregates_all_measures_by_segment_and_month(spark):
    orders = [
        ("T1", "A", "2024-01-05", "10"),
        ("T2", "A", "2024-03-31", "30"),
        ("T3", "B", "2024-01-09", "60"),
    ]
    customers = [
        ("A", "Top", 1, 2, Decimal(40)),
        ("B", "Top", 83, 1, Decimal(60)),
        ("C", "Idle", 9, 0, Decimal(0)),
    ]
    ddl = "customer_id string, customer_segment string, recency_days int, frequency_orders int, monetary_spend decimal"
    fact_df = local_table(
        spark, [shops.make_order(*order) for order in orders], TRANSACTIONS.schema
    )

    result_df = breakdowns.aggregate_by_segment_and_month(
        fact_df, local_table(spark, customers, ddl)
    )

    measures = {row[:2]: row[2:] for row in result_df.collect()}
    months = [None, *(date(2024, month, 1) for month in (1, 2, 3))]
    assert set(measures) == {
        (segment, month) for segment in ("Top", "Idle", None) for month in months
    }
    assert measures["Top", months[1]] == (70, 2, 2, 35, 42, 1.5, 50, 1, 2 / 3, 0)
    assert measures["Top", months[2]] == (
        None,
        None,
        None,
        0,
        42,
        1.5,
        50,
        1,
        2 / 3,
        -1,
    )
    assert measures["Idle", months[3]] == (None, None, None, 0, 9, 0, 0, 0, 1 / 3, 0)
    assert measures[None, None] == (100, 3, 2, 100 / 3, 31, 1, 100 / 3, 1, 1, None)


def test_end_to_end_run_profiles_all_segmented_customers_and_reconciles_totals(
    spark, odd_shop, tmp_path
):
    profiles = end_to_end.segment_and_report(spark, odd_shop, str(tmp_path)).collect()
    summary_df = spark.read.parquet(str(tmp_path / "segment_summary")).select(
        "customer_segment", "customers"
    )
    assert {row.customer_segment: row.total_customers for row in profiles} == dict(
        summary_df.collect()
    )

    reconciliation = {
        row.part: row
        for row in spark.read.parquet(str(tmp_path / "load_reconciliation")).collect()
    }
    totals = reconciliation["segmented_customers"]
    assert totals.spend == sum(row.total_segment_revenue for row in profiles)
    for entity in ("customers", "orders"):
        loaded = reconciliation[f"loaded_{entity}"]
        quarantined = reconciliation[f"quarantined_{entity}"]
        assert (
            quarantined[entity] > 0
            and loaded[entity] + quarantined[entity] == totals[entity]
        )
        assert loaded.spend + quarantined.spend == totals.spend


def test_campaigns_use_saved_model(spark, odd_shop, tmp_path):
    output_dir = str(tmp_path)
    rows = campaigns.campaigns_from_saved_model(
        spark, odd_shop, output_dir, min_spend=Decimal(20)
    ).collect()
    brute_force.assert_valid_segments(
        [row[1:4] for row in rows], [row.customer_segment for row in rows], 0.05
    )

    spend_by_customer = {row.customer_id: {} for row in rows}
    orders = run_sql_definition("valid_orders", odd_shop).filter("category IS NOT NULL")
    for customer_id, category, amount in orders.aggregate(
        "customer_id, category, sum(order_value)"
    ).fetchall():
        spend_by_customer.get(customer_id, {})[category] = amount
    loyalist_baskets = [
        spend_by_customer[row.customer_id].keys()
        for row in rows
        if row.customer_segment == "Loyalists"
    ]
    for row in rows:
        spend, campaign, scores = spend_by_customer[row.customer_id], None, {}
        if row.customer_segment == "Loyalists":
            candidates = {
                category
                for basket in loyalist_baskets
                if basket & spend.keys()
                for category in basket - spend.keys()
            }
            scores = {
                category: sum(
                    len(basket & spend.keys())
                    for basket in loyalist_baskets
                    if category in basket
                )
                for category in candidates
            }
            campaign = "bundle"
        elif row.customer_segment == "At Risk Customers" and row.monetary_spend >= 20:
            campaign, scores = "welcome_back", spend
        offers = sorted(scores, key=lambda category: (-scores[category], category))[
            : 3 if campaign == "bundle" else 1
        ]
        assert row[5:] == (campaign, *offers, *[None] * (3 - len(offers)))

    for campaign in ("welcome_back", "bundle"):
        exported = duckdb.read_csv(
            f"{output_dir}/{campaign}_audience.csv/*.csv", header=True, all_varchar=True
        )
        assert len(exported) == sum(row.campaign == campaign for row in rows) > 0
    top_offers_df = campaigns.loyalist_recommendations(
        spark, odd_shop, model_dir=output_dir
    ).where("slot = 1")
    expected = {
        row.customer_id: row.offer_1
        for row in rows
        if row.campaign == "bundle" and row.offer_1 is not None
    }
    assert dict(top_offers_df.select("customer_id", "category").collect()) == expected


def test_model_dir_requires_saved_model_and_does_not_refit(
    spark, sample_shop, odd_shop, tmp_path
):
    with pytest.raises(MissingInputError, match="no segment_model"):
        campaigns.welcome_back_campaign(spark, odd_shop, model_dir=str(tmp_path))
    segmentation.kmeans_fit(spark, sample_shop, str(tmp_path), starts=1)
    segments_df = segmentation.segment_by_saved_model(spark, odd_shop, str(tmp_path))
    expected_df = segments_df.where(
        "customer_segment = 'At Risk Customers' AND monetary >= 150"
    ).select("customer_id")
    audience_df = campaigns.welcome_back_campaign(
        spark, odd_shop, model_dir=str(tmp_path)
    )
    assert_same_rows(audience_df.select("customer_id").collect(), expected_df.collect())


def test_orders_join_to_customer_version_valid_at_order_time(spark, tmp_path):
    country_updates = {
        "2024-02-01 12:00": "Borvia",
        "2024-02-01 15:00": "Borvia",
        "2024-02-01 18:00": "Arland",
    }
    timestamps = [
        "2020-01-01",
        "2024-02-01 11:59:59",
        "2024-02-01 12:00",
        "2024-02-01 18:00",
        "2024-05-01",
    ]
    data_dir = shops.write_shop(
        tmp_path,
        dim_customers=[shops.customer("A")],
        raw_transactions=[
            shops.make_order("T9", "B", timestamps[0], "1"),
            *(shops.make_order(ts, "A", ts, "1") for ts in timestamps),
        ],
        customer_csv_lines=[
            line
            for i, (ts, country) in enumerate(country_updates.items())
            for line in shops.make_delivery(
                ts, ts, CUSTOMERS, [shops.customer("A", country=country)], 10 * i
            )
        ],
    )
    result_df = history.customer_attribute_history(
        spark, data_dir, str(tmp_path / "output")
    )
    versions = sorted(result_df.select("version", "country", "total_orders").collect())
    assert versions == [(1, "Arland", 2), (2, "Borvia", 1), (3, "Arland", 2)]
    orders_df = spark.read.parquet(
        str(tmp_path / "output" / "orders_with_version")
    ).select("transaction_id", "version")
    assert dict(orders_df.collect()) == {
        "T9": None,
        **dict(zip(timestamps, [1, 1, 2, 3, 3])),
    }

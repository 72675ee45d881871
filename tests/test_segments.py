from __future__ import annotations

import csv
import itertools
import logging
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from shopstrata.catalog import JOBS
from shopstrata.errors import MissingInputError, SegmentationError
from shopstrata.operators import segments
from shopstrata.operators.rfm import METRICS
from shopstrata.plans import campaigns, segmentation
from shopstrata.sources.layouts import SEGMENTED_CUSTOMERS
from tests import brute_force, shops
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
)


def read_csv_records(csv_dir: Path) -> list[dict[str, str]]:
    records = []
    for part_path in csv_dir.glob("part-*"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture(scope="module")
def main_job(spark, odd_shop, tmp_path_factory) -> tuple[list, Path]:
    output_dir = tmp_path_factory.mktemp("segments")
    return (
        segmentation.segment_customers(spark, odd_shop, str(output_dir)).collect(),
        output_dir,
    )


def test_main_job_preserves_attributes_and_computes_quantile_scores(main_job, odd_shop):
    rows, _ = main_job
    attributes = run_sql_definition("scorable_customers", odd_shop).select(
        "customer_id, name, email, signup_date, country"
    )
    assert_same_rows([row[:5] for row in rows], attributes.fetchall())
    assert_same_rows(
        [(row[0], *row[5:13]) for row in rows],
        run_sql_definition("rfm_quantile_scores", odd_shop).fetchall(),
    )


def test_main_job_fits_four_ranked_segments(main_job):
    rows, _ = main_job
    brute_force.assert_valid_segments(
        [row[5:8] for row in rows], [row.customer_segment for row in rows], 0.05
    )
    assert sorted(cluster for cluster, _ in {row[13:] for row in rows}) == [0, 1, 2, 3]


def test_main_job_records_reasons_for_dropped_customers(spark, main_job):
    _, output_dir = main_job
    reasons = dict(
        spark.read.parquet(str(output_dir / "dropped_customers"))
        .select("customer_id", "reason")
        .collect()
    )
    assert reasons == {
        "UNDATED": "unknown_recency",
        "NEWCOMER": "negative_recency",
        "REFUNDED": "negative_monetary",
    }


def test_rerun_overwrites_csv_and_reports_same_segments(
    spark, main_job, odd_shop, caplog
):
    rows, output_dir = main_job
    with caplog.at_level(logging.INFO, "shopstrata"):
        assert_same_rows(
            segmentation.segment_customers(spark, odd_shop, str(output_dir)).collect(),
            rows,
        )

    records = read_csv_records(output_dir / "segmented_customers.csv")
    assert list(records[0]) == SEGMENTED_CUSTOMERS.titles
    written_rows = [
        (record["CustomerID"], record["Name"], record["Customer_Segment"])
        for record in records
    ]
    assert sorted(written_rows) == sorted(
        (row.customer_id, row.name or "", row.customer_segment) for row in rows
    )
    summary = spark.read.parquet(str(output_dir / "segment_summary")).collect()
    assert {row.customer_segment: row.customers for row in summary} == Counter(
        row.customer_segment for row in rows
    )
    assert {row.reference_date for row in summary} == {date(2024, 7, 1)}
    assert caplog.text.count("As of 2024-07-01") == 4


def test_missing_input_error_includes_table_name(spark, tmp_path):
    shops.append_rows(tmp_path, "raw_transactions", [])
    with pytest.raises(MissingInputError, match="dim_customers"):
        segmentation.segment_customers(spark, str(tmp_path))


def test_failed_fit_writes_nothing(spark, shop_without_orders, tmp_path):
    with pytest.raises(SegmentationError):
        segmentation.segment_customers(spark, shop_without_orders, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_centroid_distance_ties_are_broken_by_name(spark, tmp_path):
    tied_centroids = [(name, *shops.CENTRES[0][1:]) for name in ("b", "a", "C")]
    data_dir = shops.write_shop(
        tmp_path, **shops.make_edge_case_tables(), segment_centres=tied_centroids
    )
    result_df = segmentation.segment_assign(spark, data_dir).select(
        "customer_segment", "runner_up_segment"
    )
    assert result_df.distinct().collect() == [("C", "a")]


@pytest.mark.parametrize(
    "job", ["segment_assign", "cluster_ranking", "segment_silhouette"]
)
def test_handles_single_centroid_and_identical_customers(spark, tmp_path, job):
    data_dir = shops.write_shop(
        tmp_path,
        dim_customers=[shops.customer(name) for name in "AB"],
        raw_transactions=[
            shops.make_order(name, name, "2024-01-01", "9.99") for name in "AB"
        ],
        segment_centres=shops.CENTRES[:1],
    )
    assert_matches_definition(JOBS[job](spark, data_dir), job, data_dir)


def test_silhouette_matches_pairwise_computation(spark, odd_shop):
    customers = run_sql_definition("segment_assign", odd_shop).fetchall()
    features = np.array([row[1:4] for row in customers], float)
    labels = np.array([row[4] for row in customers])
    scaled_features = brute_force.log_standardize(features, features)
    scores = []
    for label, distances in zip(
        labels, brute_force.squared_distances(scaled_features, scaled_features)
    ):
        intra_dist = distances[labels == label].sum() / ((labels == label).sum() - 1)
        inter_dist = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append((inter_dist - intra_dist) / max(intra_dist, inter_dist))

    result = {
        row[0]: row.mean_silhouette
        for row in segmentation.segment_silhouette(spark, odd_shop).collect()
    }

    assert result == pytest.approx(
        {label: np.array(scores)[labels == label].mean() for label in set(labels)}
    )


def find_matching_rules(rules: list, rfm: tuple) -> list:
    def in_bounds(rule, metric: str, value: float) -> bool:
        low = rule[f"{metric}_low"]
        high = rule[f"{metric}_high"]
        return (low is None or value > low) and (high is None or value <= high)

    return [
        rule
        for rule in rules
        if all(
            in_bounds(rule, metric, float(value)) for metric, value in zip(METRICS, rfm)
        )
    ]


@pytest.mark.parametrize("shop", ["odd_shop", "larger_shop"])
def test_rules_match_each_customer_once_and_predict_segments(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    rules = segmentation.segment_rules(spark, data_dir).collect()
    assert (
        sorted(rule.rule_id for rule in rules) == list(range(1, len(rules) + 1))
        and len(rules) <= 16
    )
    thresholds = [
        {-1.0, 1e15, *(rule[f"{metric}_high"] or 0.0 for rule in rules)}
        for metric in METRICS
    ]
    assert all(
        len(find_matching_rules(rules, grid_point)) == 1
        for grid_point in itertools.product(*thresholds)
    )

    matched, correct = Counter(), Counter()
    for customer in run_sql_definition("segment_assign", data_dir).fetchall():
        (rule,) = find_matching_rules(rules, customer[1:4])
        matched[rule.rule_id] += 1
        correct[rule.rule_id] += rule.customer_segment == customer[4]
    assert all(
        (rule.customers, rule.correct) == (matched[rule.rule_id], correct[rule.rule_id])
        for rule in rules
    )
    assert correct.total() >= 0.9 * matched.total()


def test_welcome_back_audience_export_is_idempotent(spark, odd_shop, tmp_path):
    campaigns.welcome_back_campaign(spark, odd_shop, str(tmp_path))
    audience_df = campaigns.welcome_back_campaign(spark, odd_shop, str(tmp_path))
    records = read_csv_records(tmp_path / "welcome_back_audience.csv")
    assert list(records[0]) == audience_df.columns
    assert sorted(record["customer_id"] for record in records) == sorted(
        row[0] for row in audience_df.collect()
    )

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from shopstrata.errors import SegmentationError
from shopstrata.operators import kmeans, segment_models
from shopstrata.operators.segments import SEGMENTS
from shopstrata.operators.stability import compute_bootstrap_stability
from shopstrata.plans import segmentation
from shopstrata.sources.tables import local_table
from tests import brute_force, shops
from tests.comparison import run_sql_definition

METRICS_DDL = (
    "customer_id string, recency int, frequency bigint, monetary decimal(20,2)"
)


def create_metrics_df(spark, rfm_values):
    rows = [
        (f"C{i}", recency, frequency, Decimal(spend))
        for i, (recency, frequency, spend) in enumerate(rfm_values)
    ]
    return local_table(spark, rows, METRICS_DDL)


def assert_near_optimal_clusters(
    clusters: list, points: np.ndarray, tolerance: float
) -> None:
    clusters = sorted(clusters, key=lambda row: row.cluster_id)
    assert [row.cluster_id for row in clusters] == list(range(len(clusters)))
    centroids = np.array(
        [(row.centre_r, row.centre_f, row.centre_m) for row in clusters]
    )
    distances = brute_force.squared_distances(points, centroids)
    for row, centroid in zip(clusters, centroids):
        member_mask = distances.argmin(axis=1) == row.cluster_id
        assert row.customers == member_mask.sum() > 0
        assert row.sum_squares == pytest.approx(
            distances[member_mask, row.cluster_id].sum(), abs=1e-6
        )
        assert np.linalg.norm(points[member_mask].mean(axis=0) - centroid) <= 0.02
    best_cost = brute_force.best_sum_of_squares(points, len(clusters))
    assert sum(row.sum_squares for row in clusters) <= (1 + tolerance) * best_cost


@pytest.mark.parametrize("shop", ["odd_shop", "larger_shop"])
def test_fit_is_close_to_optimal(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    raw_metrics = brute_force.compute_raw_metrics(data_dir)
    assert_near_optimal_clusters(
        segmentation.kmeans_fit(spark, data_dir).collect(),
        brute_force.log_standardize(raw_metrics, raw_metrics),
        0.05,
    )


def test_fit_converges_ten_initializations_on_full_data_and_selects_lowest_cost(
    spark, monkeypatch
):
    def converge_spy(*args, **kwargs) -> list:
        results.extend(original_converge(*args, **kwargs))
        return results

    results, original_converge = [], kmeans.converge
    monkeypatch.setattr(kmeans, "converge", converge_spy)
    customers_df = spark.range(20_000).selectExpr(
        "pmod(hash(id), 700) AS recency",
        "1 + pmod(hash(id, 1), 9) AS frequency",
        "id / 7 AS monetary",
    )
    model = segment_models.fit_segments(customers_df).collect()
    assert sorted(result.number for result in results) == list(range(10))
    assert all(
        result.sizes.sum() == 20_000 and result.movement <= kmeans.TOLERANCE
        for result in results
    )
    assert sum(row.sum_squares for row in model) == pytest.approx(
        min(result.cost for result in results)
    )


def test_per_country_models_are_independent(spark, monkeypatch):
    def fit_cale_model(countries_sql: str) -> list:
        metrics = (
            "pmod(hash(id), 700) AS recency",
            "id % 9 AS frequency",
            "id AS monetary",
        )
        customers_df = spark.range(60).selectExpr(
            f"explode(array({countries_sql})) AS country", *metrics
        )
        model_df = segment_models.fit_segments(customers_df, ["country"]).where(
            "country = 'Cale'"
        )
        return sorted(
            model_df.select(
                "customer_segment", *segment_models.CLUSTER_COLUMNS[:-1]
            ).collect()
        )

    single_country_model = fit_cale_model("'Cale'")
    monkeypatch.setattr(segment_models, "GROUPS_PER_BATCH", 2)
    assert fit_cale_model("'Arland', 'Borvia', 'Cale'") == single_country_model


def test_empty_cluster_is_reinitialized(spark):
    columns = (f"double(id) AS {name}" for name in (*kmeans.METRICS, *kmeans.FEATURES))
    points_df = spark.range(6).selectExpr(
        "0 AS group", "1 AS weight", "id AS identity", *columns
    )
    (result,) = kmeans.converge(
        points_df,
        [kmeans.Initialization(0, np.array([[1.0] * 3, [99.0] * 3]))],
        refill_seed=1,
    )
    assert result.sizes.all() and result.sizes.sum() == 6


def test_centroids_do_not_depend_on_partitioning(spark, sample_shop, configure):
    def fit_centroids() -> list:
        return sorted(
            segmentation.kmeans_fit(spark, sample_shop).drop("sum_squares").collect()
        )

    baseline = fit_centroids()
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert fit_centroids() == baseline


def test_fit_is_close_to_optimal_for_every_k(spark, sample_shop):
    raw_metrics = brute_force.compute_raw_metrics(sample_shop)
    clusters = segmentation.kmeans_choose_k(spark, sample_shop).collect()
    assert Counter(row.k for row in clusters) == {k: k for k in range(2, 9)}
    for k in range(2, 9):
        assert_near_optimal_clusters(
            [row for row in clusters if row.k == k],
            brute_force.log_standardize(raw_metrics, raw_metrics),
            0.10,
        )


def test_skips_k_greater_than_distinct_point_count(spark):
    metrics_df = create_metrics_df(
        spark, [(1, 1, 10)] * 500 + [(90, 2, 10), (5, 9, 10)]
    )
    clusters = segment_models.compare_cluster_counts(metrics_df, range(2, 9)).collect()
    assert {row.k for row in clusters} == {2, 3}
    assert sorted(row.customers for row in clusters if row.k == 3) == [1, 1, 500]


@pytest.mark.parametrize(
    "triples", [[], [(1, 1, 10), (1, 1, 10), (90, 2, 10), (5, 9, 10)]]
)
def test_fit_raises_with_fewer_than_four_distinct_points(spark, triples):
    with pytest.raises(SegmentationError, match="four non-empty clusters"):
        segment_models.fit_segments(create_metrics_df(spark, triples))


@pytest.mark.parametrize(
    "job",
    ["kmeans_choose_k", "kmeans_by_country", "kmeans_warm_start", "kmeans_stability"],
)
def test_exploratory_jobs_return_no_rows_without_orders(
    spark, shop_without_orders, job
):
    assert getattr(segmentation, job)(spark, shop_without_orders).collect() == []


@pytest.mark.parametrize(
    ("shop", "groups_per_batch"), [("odd_shop", 2), ("larger_shop", 256)]
)
def test_fits_segments_per_country(spark, request, monkeypatch, shop, groups_per_batch):
    monkeypatch.setattr(segment_models, "GROUPS_PER_BATCH", groups_per_batch)
    data_dir = request.getfixturevalue(shop)
    result = segmentation.kmeans_by_country(spark, data_dir).collect()
    columns = "customer_id, country, recency, frequency, monetary"
    customers = (
        run_sql_definition("scorable_customers", data_dir).select(columns).fetchall()
    )
    for country in {row[1] for row in customers}:
        expected = {row for row in customers if row[1] == country}
        rows = [row for row in result if row.country == country]
        if len({row[2:] for row in expected}) < 4:
            assert rows == []
        else:
            assert {row[:5] for row in rows} == expected
            brute_force.assert_valid_segments(
                [row[2:5] for row in rows], [row.customer_segment for row in rows], 0.10
            )


def test_warm_start_matches_lloyds_algorithm_and_keeps_empty_cluster_centroid(
    spark, tmp_path
):
    stored_centroids = sorted(
        [*shops.CENTRES, ("Nobody", 2_000_000_000, 2_000_000_000, Decimal(0))]
    )
    data_dir = shops.write_shop(
        tmp_path, **shops.make_edge_case_tables(), segment_centres=stored_centroids
    )
    raw_metrics = brute_force.compute_raw_metrics(data_dir)
    points = brute_force.log_standardize(raw_metrics, raw_metrics)
    initial_centroids = brute_force.log_standardize(
        np.array([row[1:] for row in stored_centroids], float), raw_metrics
    )
    centroids, iterations = brute_force.run_lloyd(points, initial_centroids)
    distances = brute_force.squared_distances(points, centroids)

    result = sorted(segmentation.kmeans_warm_start(spark, data_dir).collect())

    assert [(row.customer_segment, row.rounds) for row in result] == [
        (row[0], iterations) for row in stored_centroids
    ]
    np.testing.assert_allclose([row[1:4] for row in result], centroids, atol=1e-8)
    assert [row.customers for row in result] == list(
        np.bincount(distances.argmin(axis=1), minlength=5)
    )
    assert result[-1].customers == 0
    assert sum(row.sum_squares for row in result) == pytest.approx(
        distances.min(axis=1).sum()
    )


def test_saved_model_reproduces_assignments_and_is_reused_for_new_customers(
    spark, sample_shop, odd_shop, tmp_path
):
    clusters = segmentation.kmeans_fit(spark, sample_shop, str(tmp_path)).collect()
    assignments = segmentation.segment_by_saved_model(
        spark, sample_shop, str(tmp_path)
    ).collect()
    assert Counter(row.kmeans_cluster for row in assignments) == {
        row.cluster_id: row.customers for row in clusters
    }

    new_assignments = segmentation.segment_by_saved_model(
        spark, odd_shop, str(tmp_path)
    ).collect()
    points = brute_force.log_standardize(
        np.array([row[1:4] for row in new_assignments], float),
        brute_force.compute_raw_metrics(sample_shop),
    )
    nearest = brute_force.squared_distances(
        points, np.array([row[1:4] for row in sorted(clusters)])
    ).argmin(axis=1)
    assert [row.kmeans_cluster for row in new_assignments] == list(nearest)


def test_agreement_cross_tabulates_stored_and_learned_segments(spark, odd_shop):
    learned_rows = segmentation.segment_by_saved_model(spark, odd_shop).collect()
    stored_segments = dict(
        run_sql_definition("segment_assign", odd_shop)
        .select("customer_id, customer_segment")
        .fetchall()
    )
    result = segmentation.segment_agreement(spark, odd_shop).collect()
    expected = Counter(
        (stored_segments[row.customer_id], row.customer_segment) for row in learned_rows
    )
    assert {row[:2]: row.customers for row in result} == expected
    assert sum(row.total_spend for row in result) == sum(
        row.monetary for row in learned_rows
    )
    assert all(
        row.share_of_stored
        == row.customers / Counter(stored_segments.values())[row.stored_segment]
        for row in result
    )


def test_only_borderline_customers_are_unstable(spark):
    centroids = [(700, 1, 20), (300, 4, 400), (30, 10, 2000), (2, 60, 30000)]
    core_points = [
        (recency, frequency, spend + offset)
        for recency, frequency, spend in centroids
        for offset in range(5)
    ] * 15
    borderline_points = [
        (int(300 * 0.1 ** (i / 40)), 6, int(400 * 5 ** (i / 40))) for i in range(10, 31)
    ]

    result = compute_bootstrap_stability(
        create_metrics_df(spark, core_points + borderline_points), trials=8
    ).collect()

    result.sort(key=lambda row: int(row.customer_id[1:]))
    assert [row.trials for row in result] == [8] * len(core_points + borderline_points)
    assert [row.customer_segment for row in result[:20:5]] == list(SEGMENTS)
    assert {
        (row.stability, row.alternative_segment) for row in result[: len(core_points)]
    } == {(1.0, None)}
    unstable = [row for row in result if row.stability < 1]
    assert unstable
    assert all(
        {row.customer_segment, row.alternative_segment} == set(SEGMENTS[1:3])
        for row in unstable
    )

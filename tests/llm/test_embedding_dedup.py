from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.llm import jobs, vector_codes
from shopstrata.llm.embedding_dedup import near_duplicate_vectors
from shopstrata.llm.vector_balls import find_balls
from shopstrata.llm.vector_index import VectorIndex
from shopstrata.operators import joins
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    run_reference_sql,
    create_documents_df,
    smallest_reachable,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosines: np.ndarray | float
) -> np.ndarray:
    """Return one random vector per input unit vector, with the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(unit_vectors: np.ndarray) -> list[tuple]:
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = smallest_reachable(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, degree, component_ids[i], component_ids[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.95])
def test_cosine_estimates_are_unbiased_across_rotations(cosine):
    pair = np.array(
        [[1.0] + [0.0] * 19, [cosine, math.sqrt(1 - cosine**2)] + [0.0] * 18]
    )
    encoded_pairs = (vector_codes.encode(pair, seed) for seed in range(1500))
    estimates = [
        vector_codes.estimate_cosines(codes[:1], codes[1:])[0, 0]
        for codes in encoded_pairs
    ]
    assert abs(np.mean(estimates) - cosine) < 4 * np.std(estimates) / math.sqrt(
        len(estimates)
    )


def test_bounds_meet_recall_target_and_prune_unrelated_pairs():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.standard_normal((2000, 64)))
    codes, neighbor_codes = (
        vector_codes.encode(side, 0)
        for side in (vectors, random_vectors_at_cosine(rng, vectors, 0.95))
    )
    candidate_mask = vector_codes.may_reach_threshold(
        codes, neighbor_codes, 0.95, risk=0.01
    )
    assert candidate_mask.diagonal().mean() >= 0.99 and candidate_mask.sum() < 2010


@pytest.mark.parametrize("count", [10, 10**5, 10**10])
def test_miss_probability_stays_bounded_as_table_grows(count):
    index = VectorIndex.fit(
        pa.array([], pa.list_(pa.float32())), count, 0.95, 1e-4, 1024, 0
    )
    assert (
        1 - (1 - math.acos(0.95) / math.pi) ** index.cell_bits
    ) ** index.tables <= 5e-5
    assert count / 2**index.cell_bits <= 512


def random_correlated_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    """Return random vectors with a pairwise cosine similarity of about 0.7."""
    return random_vectors_at_cosine(rng, np.eye(64)[[0] * count], math.sqrt(0.7))


def test_correlated_vectors_do_not_skew_buckets():
    vectors = random_correlated_vectors(np.random.default_rng(2), 100_000)
    fitted_index, baseline_index = (
        VectorIndex.fit(
            pa.array(vectors[:size].tolist(), pa.list_(pa.float64())),
            len(vectors),
            0.95,
            1e-4,
            1024,
            0,
        )
        for size in (2048, 0)
    )

    def compute_weighted_bucket_size(index: VectorIndex) -> float:
        sizes_per_table = (
            np.unique(table, return_counts=True)[1] for table in index.cells(vectors).T
        )
        return np.mean([sizes @ sizes / len(vectors) for sizes in sizes_per_table])

    assert (
        compute_weighted_bucket_size(fitted_index) < 2048
        and compute_weighted_bucket_size(baseline_index) > 8192
    )


def test_finds_all_near_duplicates_among_correlated_vectors(spark):
    rng = np.random.default_rng(3)
    base_vectors = random_correlated_vectors(rng, 500)
    vectors = np.concatenate(
        [
            base_vectors,
            random_vectors_at_cosine(
                rng, base_vectors[:200], rng.uniform(0.94, 0.96, 200)
            ),
        ]
    )
    result_df = near_duplicate_vectors(
        create_documents_df(spark, enumerate(vectors.tolist()), SCHEMA), slice_size=128
    )
    assert sorted(result_df.collect()) == brute_force_dedup(vectors)


@pytest.mark.parametrize("sample_size", [0, 2048])
def test_near_duplicates_match_brute_force(spark, sample_size):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((400, 64)))
    borderline = random_vectors_at_cosine(
        rng, base_vectors, rng.uniform(0.94, 0.96, 400)
    )
    dense_cluster = random_vectors_at_cosine(
        rng, base_vectors[[0] * 400], np.minimum(rng.uniform(0.96, 1.06, 400), 1)
    )
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, borderline, dense_cluster, *[borderline[:20]] * 5]
        )
    )
    embeddings_df = create_documents_df(
        spark,
        enumerate((vectors * rng.choice([1, 0.3, 7], (len(vectors), 1))).tolist()),
        SCHEMA,
    )
    result_df = near_duplicate_vectors(
        embeddings_df, slice_size=64, sample_size=sample_size
    )
    assert sorted(result_df.collect()) == brute_force_dedup(vectors)


def test_dense_cluster_split_across_buckets_forms_one_ball(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    rng = np.random.default_rng(4)
    labels = np.repeat(np.arange(4), 100)
    vectors = random_vectors_at_cosine(
        rng,
        l2_normalize(rng.standard_normal((4, 64)))[labels],
        np.where(labels < 3, 0.992, 0.98),
    )
    buckets = VectorIndex(0.95, 1e-4, seed=0, cell_bits=24).cells(vectors)
    _, bucket_ids, counts = np.unique(
        buckets + (np.arange(buckets.shape[1]) << 24),
        return_inverse=True,
        return_counts=True,
    )
    assignments = [
        (i, int(bucket), int(counts[bucket]))
        for (i, _), bucket in np.ndenumerate(bucket_ids)
        if counts[bucket] > 30
    ]
    assignments = create_documents_df(
        spark, assignments, "vec_id long, place long, count long"
    )

    balls = dict(
        find_balls(
            assignments,
            create_documents_df(spark, enumerate(vectors.tolist()), SCHEMA),
            0.95,
        ).collect()
    )

    assert counts.max() < 100
    assert balls == {i: i // 100 * 100 for i in range(300)}


def test_invalid_vectors_have_no_near_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (11, [1e-300, 1e-300]),
        (12, [1e300, 1e300]),
    ]
    rows += [
        (13, [1.0, 1.0, 0.0]),
        (14, [-1.0, -1.0]),
        (15, [1.0] * 700),
        (16, [2.0] * 700),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_documents_df(spark, rows, SCHEMA), "code", "kept", "cell"
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 13, 14, None)
    ]
    duplicates = [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (15, 1, 15, True),
        (16, 1, 15, False),
    ]
    assert_same_rows(
        near_duplicate_vectors(embeddings_df).collect(), singletons + duplicates
    )
    assert near_duplicate_vectors(embeddings_df.where("false")).collect() == []


def test_job_matches_reference_sql(spark, sample_shop):
    expected = run_reference_sql("embedding_duplicates", sample_shop, "embeddings")
    assert_same_rows(jobs.embedding_duplicates(spark, sample_shop).collect(), expected)

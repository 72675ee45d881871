from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.errors import SettingsError
from shopstrata.llm import jaccard_join, jobs
from shopstrata.llm.components import connected_components
from shopstrata.llm.jaccard_join import drop_near_duplicates, similarity_classes
from shopstrata.llm.shingle_sets import Segments, ShingleSets, Similarity
from shopstrata.operators import joins
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    run_reference_sql,
    create_documents_df,
    smallest_reachable,
    with_conflicting_columns,
    words,
)


def shingles(text: str, width: int) -> set:
    tokens = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_similar_pairs(
    texts: list[str], similarity: Similarity
) -> set[tuple[int, int]]:
    pairs = combinations(
        enumerate(shingles(text, similarity.shingle_words) for text in texts), 2
    )
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= similarity.min_percent * len(a | b)
    }


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters near the similarity threshold and size band boundaries, plus texts sharing a passage."""
    rng, documents = random.Random(seed), []
    common_passage = words(rng, 40)
    for length in (1, 4, 5, 8, 9, 12, 20, 21, 36, 37, 60, 68, 70, 130, 133, 250):
        cluster = [words(rng, length)]
        for _ in range(11):
            variant = list(rng.choice(cluster))
            start = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[start : start + rng.randrange(2 + length // 6)] = words(
                rng, rng.randrange(2 + length // 6)
            )
            cluster.append(variant)
        documents += cluster + [
            common_passage + words(rng, rng.randrange(12)) for _ in range(3)
        ]
    rng.shuffle(documents)
    return [rng.choice([" ", "\n\t"]).join(tokens) for tokens in documents]


def assert_exact_classes(
    spark, texts: list[str], similarity: Similarity, **options
) -> None:
    component_ids = smallest_reachable(
        range(len(texts)), find_similar_pairs(texts, similarity)
    )
    expected = [
        (i, len(shingles(text, similarity.shingle_words)), component_ids[i], 1)
        for i, text in enumerate(texts)
    ]
    assert (
        sorted(
            similarity_classes(
                create_documents_df(spark, enumerate(texts)), similarity, **options
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(1, 50), Similarity(2, 67), Similarity(3, 100)],
)
@pytest.mark.parametrize("seed", range(3))
def test_any_probe_allocation_finds_all_similar_pairs(similarity, seed):
    texts = generate_near_duplicates(seed)
    rng = np.random.default_rng(seed)
    segments = Segments(ShingleSets(pa.array(texts), similarity))
    inverted_index = defaultdict(set)
    for list_id, doc_id in zip(*segments.postings()):
        inverted_index[list_id].add(doc_id)
    probes = segments.cheapest_probes(
        lambda ids: 1 + rng.integers(0, 2, len(ids)) * rng.integers(1, 1000)
    )
    candidates = {
        (query_id, doc_id)
        for list_id, query_id in zip(*probes)
        for doc_id in inverted_index[list_id]
    }
    pairs = find_similar_pairs(texts, similarity)
    assert pairs and all(
        (left, right) in candidates and (right, left) in candidates
        for left, right in pairs
    )


def test_probes_skip_posting_lists_of_common_passage():
    rng = random.Random(1)
    common_passage = words(rng, 150)
    segments = Segments(
        ShingleSets(
            pa.array([" ".join(common_passage + words(rng, 90)) for _ in range(50)]),
            Similarity(),
        )
    )
    list_lengths = Counter(segments.postings()[0].tolist())
    probed_lists, _ = segments.cheapest_probes(
        lambda ids: np.array([list_lengths[list_id] for list_id in ids.tolist()])
    )
    assert max(list_lengths.values()) > 5 and {
        list_lengths[list_id] for list_id in probed_lists.tolist()
    } == {1}


@pytest.mark.parametrize(
    ("similarity", "block"), [(Similarity(), 700), (Similarity(2, 60), 5000)]
)
def test_similarity_classes_match_brute_force(spark, similarity, block):
    assert_exact_classes(
        spark, generate_near_duplicates(7), similarity, shingles_per_block=block
    )


def test_classes_are_exact_without_heuristic_links_or_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard_join._CandidateBlocks,
        "link_likely_partners",
        lambda _: create_documents_df(spark, [], "a long, b long"),
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_exact_classes(
        spark, generate_near_duplicates(8), Similarity(), shingles_per_block=1500
    )


@pytest.fixture
def work(monkeypatch) -> dict:
    """Record the number of blocks and block visits in the most recent join."""

    def record_counts(blocks, assignments_df):
        visits_df = original(blocks, assignments_df)
        counts.update(
            blocks=assignments_df.select("block").distinct().count(),
            visits=visits_df.count(),
        )
        return visits_df

    original = jaccard_join._CandidateBlocks._visits
    counts = {}
    monkeypatch.setattr(jaccard_join._CandidateBlocks, "_visits", record_counts)
    return counts


def test_large_near_duplicate_cluster_needs_no_block_visits(spark, work):
    base_text = " ".join(words(random.Random(2), 80))
    cluster_df = create_documents_df(
        spark, [(i, f"{base_text} copy{i % 1500}") for i in range(3000)]
    )
    assert (
        similarity_classes(cluster_df, shingles_per_block=20_000)
        .where("component_id = 0")
        .count()
        == 3000
    )
    assert work["blocks"] > 10 and work["visits"] == 0


def test_documents_dominated_by_common_passage_share_a_block(spark, work):
    rng = random.Random(4)
    common_passage = " ".join(words(rng, 60))
    texts = [f"{common_passage} own{i} {' '.join(words(rng, 8))}" for i in range(100)]
    texts += [" ".join(words(rng, 300)) for _ in range(1000)] * 2
    classes_df = similarity_classes(
        create_documents_df(spark, enumerate(texts)), shingles_per_block=20_000
    )
    assert classes_df.where("doc_id = component_id").count() == 1100
    assert work["blocks"] > 10 and work["visits"] < 100


def test_job_matches_reference_sql(spark, larger_shop):
    expected = run_reference_sql("near_duplicate_classes", larger_shop, "documents")
    assert_same_rows(
        jobs.near_duplicate_classes(spark, larger_shop).collect(), expected
    )


def test_classifies_and_deduplicates_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two WORDS"),
        (-5, "two\twords"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
    ]
    rows += [
        (9, long_text + " more"),
        (10, "a b c d e f"),
        (10, "a b c d e f"),
        (10, "é"),
        *[(None, "two words")] * 2,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "id", "stays", "component_id", "fingerprint"
    )
    expected = [
        (1, 0, 1, 1),
        (2, 0, 2, 1),
        (3, 0, 3, 1),
        (4, 1, -5, 1),
        (-5, 1, -5, 1),
        (6, 1, 6, 1),
        (7, 1, 7, 1),
    ]
    expected += [
        (8, 299_996, 8, 1),
        (9, 299_997, 8, 1),
        (10, 2, 10, 3),
        *[(None, 1, None, 1)] * 2,
    ]
    assert_same_rows(similarity_classes(documents_df).collect(), expected)

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [rows[i] for i in (0, 1, 2, 4, 5, 6, 7, 9, 12, 13)],
    )


def test_handles_empty_input_and_rejects_threshold_below_50_percent(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(SettingsError):
        Similarity(min_percent=49)


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    rng = random.Random(3)
    path_nodes = rng.sample(range(1000, 2000), 25)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    edges_df = create_documents_df(
        spark, [*rng.sample(edges, len(edges)), (None, 3)], "one long, other long"
    )
    component_ids = smallest_reachable({node for edge in edges for node in edge}, edges)
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert_same_rows(connected_components(edges_df, links_per_task).collect(), expected)

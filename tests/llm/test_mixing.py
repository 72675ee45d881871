from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstrata.errors import SettingsError
from shopstrata.llm import jobs
from shopstrata.llm.mixing import mix_sources, prose_share, repeat_copies, word_count
from shopstrata.operators import joins
from tests.llm.corpora import create_documents_df, with_conflicting_columns

SCHEMA = "doc_id long, source string, words long, weight double"


def allocate_budget(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping each source at 3x its size and redistributing the excess."""
    allocations = {
        source: budget * weights[source] / sum(map(weights.get, sizes))
        for source in sizes
    }
    capped = {
        source: 3 * size
        for source, size in sizes.items()
        if allocations[source] > 3 * size
    }
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped
    }
    return (
        capped | allocate_budget(uncapped_sizes, weights, budget - sum(capped.values()))
        if capped
        else allocations
    )


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 3000
        + ["B"] * 700
        + ["a"] * 200
        + ["\N{WRAPPED PRESENT}"] * 5
        + ["Ａ"] * 330
        + [None] * 300
    )
    rows = [
        (doc_id, source, rng.randint(1, 200), rng.choice([0.1, 1.0]))
        for doc_id, source in enumerate(sources)
    ]
    return create_documents_df(spark, rows, SCHEMA)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_mix_matches_per_source_sort_by_sampling_key(
    skewed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    hashed_df = skewed.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "words"), 12)
    )
    rows = mix_sources(hashed_df, [5, 2, 1], size="words", quality="weight").collect()

    sizes = sum((Counter({row.source: row.words}) for row in rows), Counter())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_budget(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * 2)), sizes.total()
    )
    assert sum(target == 3 * sizes[source] for source, target in targets.items()) >= 2
    remaining = {source: target % sizes[source] for source, target in targets.items()}
    for row in sorted(
        rows, key=lambda row: -math.log((row.draw + 0.5) / 2**52) / row.weight
    ):
        copies = targets[row.source] // sizes[row.source] + (
            remaining[row.source] >= row.words / 2
        )
        remaining[row.source] -= row.words
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (row.copies, row.taken) == (copies, copies * row.words)


def test_sampling_favours_high_quality_and_excludes_unlisted_sources(skewed):
    mixed_df = mix_sources(
        skewed,
        {"hot": 3, None: 1},
        size="words",
        quality="weight",
        budget=80_000,
        seed=5,
    )
    rows = repeat_copies(mixed_df).collect()
    words_by_source = sum((Counter({row.source: row.words}) for row in rows), Counter())
    assert words_by_source == pytest.approx({"hot": 60_000, None: 20_000}, abs=100)
    counts_by_quality = Counter(row.weight for row in rows if row.source == "hot")
    assert 6 < counts_by_quality[1.0] / counts_by_quality[0.1] < 12


def test_mix_sources_handles_edge_cases(spark):
    rows = [
        (None, None, 4, None),
        (1, "a", None, 1.0),
        (2, "a", -3, 1.0),
        (3, "b", 10**12, math.nan),
    ]
    rows += [(4, "b", 5, -1.0), (5, "b", 5, math.inf), *[(6, "c", 7, 1.0)] * 3]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows, SCHEMA), "key", "origin", "Target", "count"
    )
    mixed_df = mix_sources(docs_df, [1], size="words", quality="weight")
    assert {row.doc_id: row.copies for row in mixed_df.collect()} | {4: 0} == {
        None: 3,
        1: 0,
        2: 0,
        3: 1,
        4: 0,
        5: 1,
        6: 3,
    }
    assert mixed_df.where(
        "key = 'own' AND packed = 'own' AND `a.b c` = 'own' AND target >= 0"
    ).count() == len(rows)
    assert sorted(
        row.epoch for row in repeat_copies(mixed_df).where("doc_id IS NULL").collect()
    ) == [1, 2, 3]
    assert (
        mix_sources(
            docs_df.where("false"), [1], size="words", quality="weight"
        ).collect()
        == []
    )
    with pytest.raises(SettingsError):
        mix_sources(docs_df, [], size="words", quality="weight")


def test_words_split_only_on_ascii_whitespace(spark):
    texts = [None, "", " a\tb\r\nc\v\fd ", "a\xa0b\x1cc", "word " * 300_000, "ab!!"]
    metrics_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", word_count(), prose_share()
    )
    expected = [(0, None), (0, None), (4, 1), (1, 1), (300_000, 1), (1, 0.5)]
    assert [row[1:] for row in sorted(metrics_df.collect())] == expected


def test_source_mix_job_meets_targets_within_tolerance(spark, larger_shop):
    mixed_df = jobs.source_mix(spark, larger_shop)
    source_stats = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row.source_size for row in source_stats)
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2
        for *_, target, sampled_size, max_size in source_stats
    )
    assert mixed_df.where("taken > 3 * size").isEmpty()

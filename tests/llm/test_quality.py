from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.llm import jobs
from shopstrata.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    PADDING,
    ByteNetwork,
    chunk_texts,
)
from shopstrata.llm.quality import fit_quality_classifier, score_quality
from shopstrata.llm.training import sample_labelled_documents
from tests.comparison import get_physical_plan
from tests.llm.corpora import create_documents_df, prose, with_conflicting_columns


def junk(chance: random.Random, count: int) -> str:
    return prose(chance, count).upper().replace(" ", "$$ ")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, (junk, prose)[doc_id % 2](rng, 60), doc_id % 2) for doc_id in range(60)
    ]
    return create_documents_df(spark, rows, "doc_id long, text string, quality int")


@pytest.fixture(scope="module")
def network(examples) -> ByteNetwork:
    return fit_quality_classifier(examples, examples, steps=60)


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 3000]
)
def test_chunks_cover_every_filter_window(size):
    text = "".join(random.Random(size).choices("abcdefghijklmnopqrstuvwxyz", k=size))
    chunks, counts = chunk_texts(pa.array([text, "neighbour"]))
    text_chunks = [
        chunk.tobytes().rstrip(bytes([PADDING])).decode()
        for chunk in chunks[: counts[0]]
    ]
    assert all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in text_chunks)
        for start in range(size)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape for name, value in vars(ByteNetwork.untrained(rng)).items()
    }
    network = ByteNetwork(
        **{name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )
    batch = rng.integers(0, 256, (6, CHUNK_BYTES), np.uint8), np.array([0.0, 1.0, 1.0])
    loss, gradients = network.gradients(*batch)
    for name, value in vars(network).items():
        step = 1e-7 * rng.standard_normal(value.shape)
        perturbed_loss, _ = ByteNetwork(
            **vars(network) | {name: value + step}
        ).gradients(*batch)
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3
        )


def test_held_out_recall_meets_threshold_for_each_class(spark, larger_shop):
    scored_df = jobs.document_quality(spark, larger_shop)
    assert "Exchange" not in get_physical_plan(scored_df)
    rows = (
        scored_df.join(jobs.read_table(spark, larger_shop, "labels"), "doc_id")
        .where("held_out")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_long_texts_are_scored_without_truncation(spark, network):
    rng = random.Random(2)
    texts = [
        prose(rng, 2000) + junk(rng, 200_000),
        junk(rng, 2000) + prose(rng, 200_000),
    ]
    assert sorted(
        score_quality(create_documents_df(spark, enumerate(texts)), network)[
            "doc_id", "predicted"
        ].collect()
    ) == [
        (0, 0),
        (1, 1),
    ]


def test_repetition_detection_generalizes_from_few_examples(spark):
    def make_repetitive_text(chance: random.Random, count: int) -> str:
        return "".join(f"{word} " * 20 for word in prose(chance, count // 20).split())

    rng = random.Random(3)
    rows = [
        (i, (prose if i >= 5 else make_repetitive_text)(rng, 100), int(i >= 5))
        for i in range(100)
    ]
    examples = create_documents_df(spark, rows, "doc_id long, text string, quality int")
    network = fit_quality_classifier(examples, examples, steps=100)
    assert (
        network.probabilities(
            pa.array([make_repetitive_text(rng, 100) for _ in range(100)])
        )
        < 0.5
    ).mean() >= 0.98
    assert (
        network.probabilities(pa.array([prose(rng, 100) for _ in range(100)])) > 0.5
    ).all()


def test_scores_all_edge_case_rows(spark, network):
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "é\0\N{WRAPPED PRESENT}"),
            (3, "same"),
            (3, "same"),
        ],
    )
    rows = score_quality(
        with_conflicting_columns(docs_df, "score", "label"), network
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 5 and scores[1] == pytest.approx(scores[2], rel=1e-4)
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.label == "own"
        for row in rows
    )
    assert score_quality(docs_df.where("false"), network).collect() == []


def test_training_does_not_depend_on_partitioning(examples, network):
    retrained = fit_quality_classifier(examples.repartition(5), examples, steps=60)
    assert np.array_equal(retrained.filters, network.filters)


@pytest.mark.parametrize(
    ("kept", "expected"), [("false", 0.5), ("quality = 1", 31 / 32)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(examples, kept, expected):
    network = fit_quality_classifier(examples, examples.where(kept))
    assert network.probabilities(pa.array(["", "any text"])) == pytest.approx(expected)


def test_sample_respects_size_limit_and_skips_invalid_labels(spark):
    docs_df = create_documents_df(
        spark,
        [(None, "x"), (1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (5, "e")],
    )
    labels_df = create_documents_df(
        spark,
        [(None, 1), (1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None)],
        "doc_id long, good int",
    )
    assert sorted(
        sample_labelled_documents(docs_df, labels_df, "good", 10).collect()
    ) == [(1, 1, "b"), (2, 0, "")]
    assert sample_labelled_documents(docs_df, labels_df, "good", 1).count() == 1

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from shopstrata.llm.token_shards import read_token_shards
from shopstrata.sources.scratch import materialize
from tests.llm.corpora import create_documents_df, prose, with_conflicting_columns

CLEAN = range(100)
JUNK = range(100, 130)
COPIES = range(200, 204)
LEAKS = range(300, 302)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = prose(rng, 25)
    texts = {doc_id: prose(rng, 120) for doc_id in CLEAN} | {
        0: None,
        1: "",
        2: prose(rng, 100_000),
    }
    texts |= {doc_id: prose(rng, 80).upper().replace(" ", "!! ") for doc_id in JUNK}
    texts |= {doc_id: texts[doc_id - 190] + " more" * (doc_id % 2) for doc_id in COPIES}
    texts |= {
        doc_id: f"{prose(rng, 90)} {benchmark_text} {prose(rng, 9)}" for doc_id in LEAKS
    }
    rows = [
        (doc_id, text, ("web", "web", "books", None)[doc_id % 4])
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, prose(rng, 120), "web")]
    docs_df = create_documents_df(
        spark, rows, "doc_id long, text string, source string"
    )
    tables = {
        "documents": with_conflicting_columns(
            docs_df, "score", "predicted", "contaminated", "size", "copies", "epoch"
        ),
        "labels": create_documents_df(
            spark,
            [(i, int(i in CLEAN)) for i in (*CLEAN, *JUNK[::2])],
            "doc_id long, quality int",
        ),
        "benchmark": create_documents_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, corpus, tmp_path):
    docs_df = original_df = spark.read.parquet(f"{corpus}/documents.parquet")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus), name)
        assert (
            docs_df.dtypes == original_df.dtypes
            and docs_df.subtract(original_df).isEmpty()
        )
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())
    assert id_counts["quality"] == Counter([None, 5, *CLEAN, *COPIES, *LEAKS])
    assert id_counts["near_duplicates"] == Counter([None, *CLEAN, *LEAKS])
    assert id_counts["decontamination"] == Counter([None, *CLEAN])
    assert max(id_counts["mixing"].values()) == 3 and set(id_counts["mixing"]) < set(
        id_counts["decontamination"]
    )

    output_rows = sorted(
        corpus_pipeline.run(spark, corpus, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    assert Counter(row.doc_id for row in output_rows) == id_counts["mixing"]
    assert [row.start for row in output_rows] == list(
        accumulate((row.n_tokens for row in output_rows[:-1]), initial=0)
    )
    assert read_token_shards(spark, str(tmp_path / "tokens")).count() == len(
        output_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus, name, stage):
    empty_df = materialize(
        spark.read.parquet(f"{corpus}/documents.parquet").where("false"), name
    )
    assert stage(spark, empty_df, corpus).collect() == []

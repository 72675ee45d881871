"""Tests for toxicity scoring. The insults are synthetic test data and are deliberately obfuscated."""

from __future__ import annotations

import random
import sys
from itertools import product

import numpy as np
import pytest

from shopstrata.llm import jobs
from shopstrata.llm.character_model import (
    NUM_CONTEXTS,
    NUM_SYMBOLS,
    fit_character_model,
    symbol_of,
)
from shopstrata.llm.deobfuscation import Deobfuscator, build_lattice
from shopstrata.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    deobfuscate_texts,
    score_toxicity,
)
from tests.llm.corpora import (
    create_documents_df,
    prose,
    with_conflicting_columns,
    words,
)

INSULTS = ["idiot", "stupid", "loser", "moron", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0S3R!!": "loser!!",
    "m o r o n": "moron",
    "i.d.i.o.t": "idiot",
    "i. d. i. o. t": "idiot",
    "m - o - r - 0 - n": "moron",
    "l  o  s  e  r": "loser",
    "s-t-u-p-1-d": "stupid",
    "looooooser": "loser",
    "stuupid": "stupid",
    "w0rthle$$": "worthless",
    "worthlessssss": "worthless",
    "st*pid": "stupid",
    "m\N{CYRILLIC SMALL LETTER O}r\N{ZERO WIDTH SPACE}on": "moron",
    "\N{FULLWIDTH LATIN SMALL LETTER I}diot": "idiot",
    "s t u p i d i d i o t": "stupid idiot",
    "stu-pid": "stupid",
    "id.iot": "idiot",
    "mo ron": "moron",
    "m0 ron": "moron",
    "stu - pid": "stupid",
    "wor th less": "worthless",
    "st_up_id": "stupid",
}


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(400):
        insults = rng.sample(INSULTS, 2) if doc_id % 4 == 0 else []
        parts = [f"{prose(rng, 20)} {insult}" for insult in insults] or [prose(rng, 40)]
        rows.append(
            (doc_id, " ".join([*parts, prose(rng, 20), "in 2024"]), int(bool(insults)))
        )
    return create_documents_df(spark, rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(examples) -> ToxicityModel:
    return fit_toxicity_model(examples, examples)


@pytest.mark.parametrize("written", OBFUSCATIONS)
def test_obfuscated_words_are_restored_and_classified_as_toxic(model, written):
    (restored,) = Deobfuscator(model.character_costs).restore([f"bake {written} limo"])
    assert restored == f"bake {OBFUSCATIONS[written]} limo"
    context = prose(random.Random(1), 20)
    assert (
        model.probabilities([f"{context} {written} {context} {written} {context}"])[0]
        > 0.5
    )


def test_unobfuscated_text_is_unchanged(model):
    texts = [
        prose(random.Random(4), 3000),
        "bake 100 limo, in 2024! $5 (12.5%) worthless",
        "",
        " \n",
    ]
    assert Deobfuscator(model.character_costs).restore(texts) == texts


def test_punctuation_separated_words_are_not_merged(model):
    restored = Deobfuscator(model.character_costs).restore(
        ["bake-idiot", "stupid/loser", "limo.stupid"]
    )
    assert restored == ["bake idiot", "stupid loser", "limo stupid"]
    hyphenated = [
        f"{word}-{insult}-{word}"
        for word in words(random.Random(7), 50)
        for insult in INSULTS
    ]
    restored = Deobfuscator(model.character_costs).restore(hyphenated)
    assert [text.replace(" ", "-") for text in restored] == hyphenated


def test_long_spans_are_fully_decoded_but_not_cached(model):
    decoder = Deobfuscator(model.character_costs)
    obfuscated = ",".join(["1d10t"] * 500)
    initial_refcount = sys.getrefcount(obfuscated)
    assert decoder.decode(obfuscated, 0).count("idiot") == 500
    assert sys.getrefcount(obfuscated) == initial_refcount


def test_decoder_finds_minimum_cost_path(model):
    def compute_cost(path: tuple) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        state = 0
        for character in "".join(text for text, _ in path) + " ":
            state = state % NUM_CONTEXTS * NUM_SYMBOLS + symbol_of(character)
            total += float(model.character_costs[state])
        return total

    rng = random.Random(5)
    decoder = Deobfuscator(model.character_costs)
    for _ in range(100):
        obfuscated = "".join(rng.choices("ooss1l0*.- !t", k=rng.randint(1, 6)))
        paths = sorted(product(*build_lattice(obfuscated)), key=compute_cost)
        best = {
            "".join(text for text, _ in path)
            for path in paths
            if compute_cost(path) < compute_cost(paths[0]) + 1e-6
        }
        assert decoder.decode(obfuscated, 0) in best


def test_character_model_counts_ngrams_without_truncation(spark):
    def compute_quiz_cost(*texts: str) -> float:
        ngram_index = sum(
            symbol_of(letter) * NUM_SYMBOLS**power
            for power, letter in enumerate(reversed("quiz"))
        )
        return fit_character_model(create_documents_df(spark, enumerate(texts)))[
            ngram_index
        ]

    assert (
        compute_quiz_cost("ba " * 500_000 + "quiz " * 200)
        < 0.1
        < 5
        < compute_quiz_cost("ba " * 500_000, None)
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, larger_shop):
    scored_df = jobs.document_toxicity(spark, larger_shop).join(
        jobs.read_table(spark, larger_shop, "labels"), "doc_id"
    )
    rows = scored_df.where("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03


def test_scores_all_edge_case_rows(spark, model):
    long_text = prose(random.Random(6), 200_000) + " idiot moron" * 5000
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "1" * 9999 + "a"),
            (3, "bake"),
            (3, "bake"),
            (4, long_text),
        ],
    )
    rows = (
        score_toxicity(with_conflicting_columns(docs_df, "score", "restored"), model)
        .drop("text")
        .collect()
    )
    assert len(rows) == 6 and [row.doc_id for row in rows if row.predicted] == [4]
    assert all(0 <= row.score <= 1 and row.restored == "own" for row in rows)
    assert (
        deobfuscate_texts(docs_df.where("doc_id = 1"), model.character_costs)
        .first()
        .restored
        == ""
    )


@pytest.mark.parametrize("kept", ["false", "toxic = 0"])
def test_predicts_non_toxic_when_trained_without_toxic_examples(examples, kept):
    model = fit_toxicity_model(examples.where(kept), examples)
    assert score_toxicity(examples, model).where("predicted = 1").isEmpty()
    assert score_toxicity(examples.where("false"), model).collect() == []

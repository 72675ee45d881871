"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from shopstrata.llm import jobs
from shopstrata.llm.decontamination import mark_contamination
from shopstrata.llm.question_templates import NAME, NUMBER, UNIT, WORD, TokenizedTexts
from shopstrata.operators import joins
from tests.llm.corpora import create_documents_df, prose, with_conflicting_columns

QUESTION_TEMPLATE = "{} walks {} to see {}, who then gives {} a lift for {}. How much further did {} travel than {} on that day?"
ITEM = QUESTION_TEMPLATE.format(
    "Mara", "3 km", "Tobin", "Mara", "12.5 km", "Mara", "Tobin"
)
CHINESE_TEXT = "".join(map(chr, range(0x4E10, 0x4E24)))
ITEMS = [
    (7, ITEM),
    (9, ITEM),
    (1, "Which gas do plants give off?"),
    (2, "Yes or no?"),
    (3, None),
    (4, ""),
]
ITEMS += [(5, "12 + 13 * 14 - 15 / 16 + 17 - 18 = 19 ?"), (None, CHINESE_TEXT)]
ITEM_SCHEMA = "item_id long, text string"

# Maps each passage to its expected (item_id, changed_slots), or None if it is not contaminated.
PASSAGES = {
    ITEM: (7, 0),
    ITEM.upper(): (7, 0),
    ITEM.lower().replace(" ", "\n").replace("3", "4"): (7, 1),
    ITEM[20:]: (7, 0),
    ITEM.replace("a lift", "a rather long lift"): (7, 0),
    QUESTION_TEMPLATE.format(
        "Ines", "seven miles", "Ravi", "Ines", "1,200 miles", "Ines", "Ravi"
    ): (7, 9),
    QUESTION_TEMPLATE.format(
        "Ann Lee",
        "twenty-five miles",
        "Jo-Ra",
        "Ann Lee",
        "2 million miles",
        "Ann Lee",
        "Jo-Ra",
    ): (7, 9),
    QUESTION_TEMPLATE.format(
        "Ann Lee", "7 miles", "Bo Lee", "Bo Lee", "2 hours", "Cy Lee", "Ann Lee"
    ): None,
    QUESTION_TEMPLATE.format(
        "Ines", "7 miles", "Ravi", "Ravi", "2 hours", "Olek", "Ines"
    ): None,
    QUESTION_TEMPLATE.format(
        "cats", "far away", "dogs", "cats", "no reason", "cats", "dogs"
    ): None,
    "how much further did Mara travel than Tobin": None,
    "which gas do plants give off": (1, 0),
    "Yes or no?": None,
    "12+13*14-15/16+17-18=19": (5, 0),
    "21 22 23 24 25 26 27 28 29": None,
    CHINESE_TEXT: (None, 0),
}


def test_tokenizer_assigns_token_types():
    token_types = TokenizedTexts(
        ["Ann ran 1,200.5km, TWO Hours for $3 a mile", "km"]
    ).kinds.tolist()
    assert token_types == [
        NAME,
        WORD,
        NUMBER,
        UNIT,
        NUMBER,
        UNIT,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        WORD,
        WORD,
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_flags_only_copies_and_consistent_rewrites(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(1)
    texts = [f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for passage in PASSAGES]
    marked_df = mark_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_documents_df(spark, ITEMS, ITEM_SCHEMA),
    )
    matches = [
        (row.item_id, row.changed_slots) if row.contaminated else None
        for row in sorted(marked_df.collect())
    ]
    assert dict(zip(PASSAGES, matches)) == PASSAGES


def test_salted_join_finds_all_matches_of_skewed_item(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE_RATE", 1.0)
    salted_keys, original = set(), joins.with_pieces
    monkeypatch.setattr(
        joins,
        "with_pieces",
        lambda df, key, hot_keys: salted_keys.add(key) or original(df, key, hot_keys),
    )
    rng = random.Random(3)
    texts = [
        f"{prose(rng, 20)} which gas do plants give off" for _ in range(100)
    ] * 2 + [prose(rng, 20)]

    marked_df = mark_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_documents_df(spark, ITEMS, ITEM_SCHEMA),
    )

    assert [row.item_id for row in sorted(marked_df.collect())] == [1] * 200 + [None]
    assert "window" in salted_keys


def test_matches_item_when_trailing_name_adjoins_next_sentence(spark):
    item = "Which river runs through the middle of Velden"
    benchmark_df = create_documents_df(spark, [(1, item)], ITEM_SCHEMA)
    marked_df = mark_contamination(
        create_documents_df(spark, [(1, f"{item} Nobody knew")]), benchmark_df
    )
    assert marked_df.select("n_items", "coverage", "changed_slots").collect() == [
        (1, 1.0, 0)
    ]


@pytest.mark.parametrize("longer_items", [[], [(9, ITEM)]])
def test_matches_short_items_when_names_and_numbers_change_length(spark, longer_items):
    items = [
        (1, "In what year was Abraham Lincoln born?"),
        (2, "Where was Velden first settled?"),
    ]
    items += [
        (3, "How many legs do twenty-five spiders have?"),
        (4, "Did Ann Lee meet Bo in Velden?"),
    ]
    rewrites = {
        "In what year was Napoleon born?": 1,
        "Where was Upper Marn first settled?": 2,
        "How many legs do 3 spiders have?": 3,
        "In what year was Napoleon crowned?": None,
        "Did Ines meet Ravi in Marn?": None,
    }
    benchmark_df = create_documents_df(spark, items + longer_items, ITEM_SCHEMA)
    marked_df = mark_contamination(
        create_documents_df(spark, enumerate(rewrites)), benchmark_df
    )
    assert [row.item_id for row in sorted(marked_df.collect())] == list(
        rewrites.values()
    )


def test_marks_edge_case_rows_by_text(spark):
    long_text = f"{prose(random.Random(2), 300_000)} {CHINESE_TEXT} {ITEM}"
    rows = [
        (1, None),
        (2, ""),
        (None, ITEM),
        (3, ITEM),
        (3, ITEM),
        (3, "clean"),
        (4, long_text),
    ]
    rows += [(5, "which gas do"), (6, "plants give off")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows).coalesce(1),
        "id",
        "text_hash",
        "window",
        "n_items",
    )
    benchmark_df = with_conflicting_columns(
        create_documents_df(spark, ITEMS, ITEM_SCHEMA), "doc_id", "window"
    )
    actual = (
        mark_contamination(documents_df, benchmark_df)
        .where("window = 'own'")
        .select("doc_id", "n_items")
        .collect()
    )
    assert sorted(actual, key=str) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (3, 1),
        (4, 2),
        (5, 0),
        (6, 0),
        (None, 1),
    ]
    assert mark_contamination(documents_df, benchmark_df.where("false")).where(
        "NOT contaminated"
    ).count() == len(rows)
    assert mark_contamination(documents_df.where("false"), benchmark_df).collect() == []


def test_job_flags_exactly_the_documents_containing_an_item(spark, larger_shop):
    def read_normalized_texts(table: str) -> dict:
        rows = jobs.read_table(spark, larger_shop, table).collect()
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.casefold())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    contaminated_rows = (
        jobs.benchmark_contamination(spark, larger_shop).where("contaminated").collect()
    )
    assert expected and {row.doc_id for row in contaminated_rows} == expected

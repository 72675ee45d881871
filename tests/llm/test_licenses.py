from __future__ import annotations

import random
import re
from pathlib import Path

import pytest

from shopstrata.errors import SettingsError
from shopstrata.llm import jobs
from shopstrata.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from shopstrata.llm.licenses import ScanSettings, find_licenses
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    create_documents_df,
    prose,
    with_conflicting_columns,
    words,
)


def containment(template: str, text: str) -> float:
    template_terms, text_terms = (
        re.findall(r"[^\W_]+", value.lower()) for value in (template, text)
    )
    template_terms, text_terms = (
        set(zip(tokens, tokens[1:], tokens[2:]))
        for tokens in (template_terms, text_terms)
    )
    return len(template_terms & text_terms) / len(template_terms)


def read_license_text(license_id: str) -> str:
    return (Path(__file__).parent / "license_texts" / f"{license_id}.txt").read_text()


def get_license_scores(spark, texts: list[str]) -> list[dict[str, float]]:
    rows = find_licenses(create_documents_df(spark, enumerate(texts))).collect()
    return [
        {row.license: row.containment for row in rows if row.doc_id == i}
        for i in range(len(texts))
    ]


def test_full_license_text_does_not_match_licenses_it_mentions(spark):
    names = ["GPL-2.0", "GPL-3.0"]
    assert get_license_scores(spark, [read_license_text(name) for name in names]) == [
        {name: 1.0} for name in names
    ]


def test_license_texts_are_recognized_without_a_notice(spark):
    apache = read_license_text("Apache-2.0").split("APPENDIX")[0]
    cc0 = read_license_text("CC0-1.0")
    texts = [apache, apache[500:], cc0, cc0[500:], read_license_text("LGPL-3.0")]
    texts += [
        read_license_text(name).split("END OF TERMS")[0]
        for name in ("GPL-2.0", "GPL-3.0")
    ]
    names = [
        "Apache-2.0",
        "Apache-2.0",
        "CC0-1.0",
        "CC0-1.0",
        "LGPL-3.0",
        "GPL-2.0",
        "GPL-3.0",
    ]
    assert get_license_scores(spark, texts) == [{name: 1.0} for name in names]


def test_notices_match_regardless_of_leading_verb(spark):
    # These notices are synthetic.
    notices = {
        "licensed under the terms of the MIT license": {"MIT": 1.0},
        "available under the Apache License, Version 2.0": {"Apache-2.0": 1.0},
        "shared under CC BY-SA 4.0": {"CC-BY-SA-4.0": 1.0},
        "under the terms of the MIT scholarship": {},
    }
    assert get_license_scores(spark, list(notices)) == list(notices.values())


def test_detects_license_of_each_passage_regardless_of_position(spark):
    rng = random.Random(4)
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    bsd2, bsd3 = (
        max(
            (template.text for template in COMMON_LICENSES if template.license == name),
            key=len,
        )
        for name in names
    )
    paired_texts = [
        f" {prose(rng, gap)} ".join(pair)
        for gap in (0, 5, 500)
        for pair in ((bsd2, bsd3), (bsd3, bsd2))
    ]
    shifted_texts = [f"{prose(rng, offset)} {bsd3}" for offset in range(0, 900, 37)]
    expected = [dict.fromkeys(names, 1.0)] * len(paired_texts) + [
        {"BSD-3-Clause": 1.0}
    ] * len(shifted_texts)
    assert get_license_scores(spark, paired_texts + shifted_texts) == expected
    assert (
        sorted(
            row.license
            for row in find_licenses(
                create_documents_df(spark, [(1, bsd2), (1, bsd3)])
            ).collect()
        )
        == names
    )


def test_matching_tolerates_small_insertions_but_not_large_gaps(spark):
    rng = random.Random(5)
    halves = [" ".join(words(rng, 30)) for _ in range(2)]
    documents_df = create_documents_df(
        spark, [(gap, f" {prose(rng, gap)} ".join(halves)) for gap in (0, 10, 60, 1000)]
    )
    matches_df = find_licenses(
        documents_df, [LicenseTemplate("Halves", "made up", " ".join(halves))]
    )
    assert sorted(matches_df.select("doc_id", "containment").collect()) == [
        (0, 1.0),
        (10, 56 / 58),
    ]


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(1)
    indexed_templates = list(enumerate(COMMON_LICENSES))
    texts = [
        f"{prose(rng, i % 13)} {template.text.upper()} {prose(rng, i % 5)}"
        for i, template in indexed_templates
    ]
    expected = [
        (i, template.license, template.category, 1.0)
        for i, template in indexed_templates
    ]
    assert (
        sorted(find_licenses(create_documents_df(spark, enumerate(texts))).collect())
        == expected
    )


def test_detected_licenses_match_brute_force(spark):
    rng, texts = random.Random(2), []
    templates = [
        LicenseTemplate(f"L{size}", "made up", " ".join(words(rng, size)))
        for size in (3, 7, 20, 60, 200)
    ]
    for template in templates * 40:
        mutation_rate = rng.uniform(0, 0.12)
        mutated_words = [
            "other" if rng.random() < mutation_rate else word
            for word in template.text.split()
        ]
        texts.append(
            " ".join(
                [
                    prose(rng, rng.randrange(30)),
                    *mutated_words,
                    prose(rng, rng.randrange(30)),
                ]
            )
        )
    scored_pairs = [
        (i, *candidate[:2], containment(candidate.text, text))
        for i, text in enumerate(texts)
        for candidate in templates
    ]
    expected = [row for row in scored_pairs if row[3] >= 0.8]
    assert len(texts) / 2 < len(expected) < len(texts)
    assert_same_rows(
        find_licenses(
            create_documents_df(spark, enumerate(texts)), templates
        ).collect(),
        expected,
    )


def test_band_size_is_largest_that_meets_min_recall():
    settings = ScanSettings()
    for size in range(1, settings.window - settings.stride + 1):
        probabilities = (
            settings.collision_probability(size, settings.band_size(size) + delta)
            for delta in (0, 1)
        )
        assert next(probabilities) >= settings.min_recall > next(probabilities)
    with pytest.raises(SettingsError, match="too short"):
        ScanSettings(signature_size=8).band_size(1)


def test_handles_edge_case_rows_and_multiple_licenses(spark):
    long_text = f"{prose(random.Random(3), 200_000)} released under the MIT license. All rights reserved"
    rows = [
        (1, None),
        (2, ""),
        (3, "rights"),
        (None, "all rights reserved"),
        *[(4, "All rights reserved." * 5000)] * 2,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (5, long_text)]),
        "license",
        "window",
        "known",
        "band",
    )
    expected_reserved = [(doc_id, "All-Rights-Reserved") for doc_id in (None, 4, 5)]
    assert_same_rows(
        find_licenses(documents_df).select("doc_id", "license").collect(),
        [*expected_reserved, (5, "MIT")],
    )
    assert find_licenses(documents_df.where("false")).collect() == []
    with pytest.raises(SettingsError, match="at least 3 words"):
        find_licenses(documents_df, [LicenseTemplate("Short", "made up", "two words")])


def test_job_finds_all_notices_without_python_udfs(spark, larger_shop):
    matches_df = jobs.document_licenses(spark, larger_shop)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )
    expected_df = jobs.read_table(spark, larger_shop, "documents").where(
        "text RLIKE '(?i)license|rights reserved'"
    )
    assert (
        {row.doc_id for row in matches_df.collect()}
        == {row.doc_id for row in expected_df.collect()}
        != set()
    )

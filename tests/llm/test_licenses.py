"""Tests for license scanning, checked against known notices and a brute-force search for the base phrases."""

import random

import pytest

from footfall.llm.license_rules import BASE_RULES, RULES, Rule
from footfall.llm.licenses import scan_licenses
from footfall.llm.queries import license_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    normalised_words,
    collect_sorted_rows,
    uses_python_udf,
    texts_by_id,
    with_clashing_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit", "mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "the GNU General Public License": ["gpl"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public Licence, version 3": ["agpl-3.0"],
    "GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n"
    " * (at your option) any later version.": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note": [
        "gpl-2.0",
        "linux-syscall-note",
    ],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike License 3.0": ["cc-by-sa-3.0"],
    "https://creativecommons.org/licenses/by-nd/2.5/": ["cc-by-nd-2.5"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that": ["isc"],
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products": ["bsd-3-clause"],
    "the 3-clause BSD license": ["bsd-3-clause"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "GFDL 1.3 and the Mozilla Public License, v. 2.0": ["gfdl-1.3", "mpl-2.0"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "The Apache lived here; the general public may submit license plates. Komm mit.": [],
}


def find_phrase_positions(text):
    words = normalised_words(text)
    phrases = [(rule.pattern.split(), rule.label) for rule in BASE_RULES]
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row["text"]: row["licenses"]
        for row in collect_sorted_rows(
            scan_licenses(make_documents(spark, list(NOTICES)))
        )
    }


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice[:40])
def test_most_specific_rule_takes_precedence(scanned, notice):
    assert [match["label"] for match in scanned[notice]["detections"]] == NOTICES[
        notice
    ]


def test_labels_include_suppressed_base_label(scanned):
    actual = scanned["CC BY-NC-SA 4.0"]
    assert (actual["labels"], actual["score"]) == (["cc-by", "cc-by-nc-sa-4.0"], 0.8)


def test_priority_overrides_length_and_containment_breaks_ties(spark):
    rules = [
        Rule("long", 10, "a b c d"),
        Rule("strong", 20, "c"),
        Rule("outer", 5, "x y z"),
        Rule("inner", 5, "y z"),
    ]
    (row,) = collect_sorted_rows(
        scan_licenses(
            make_documents(spark, ["a b c d x y z w y z"]),
            [*rules, Rule("beside", 5, "z w")],
            [],
        )
    )
    actual = [
        (match["label"], match["first_word"], match["n_words"])
        for match in row["licenses"]["detections"]
    ]
    assert actual == [
        ("strong", 2, 1),
        ("outer", 4, 3),
        ("beside", 6, 2),
        ("inner", 8, 2),
    ]


def test_every_rule_compiles_in_the_jvm(spark):
    keywords = {keyword for rule in RULES for keyword in rule.keywords()}
    assert len(RULES) > 300 and collect_sorted_rows(
        scan_licenses(make_documents(spark, [" x ".join(keywords)]))
    )


def test_base_matches_agree_with_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    words = "GNU general Public license apache MIT cc by nc 3 é".split()
    random_texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", "\n", "-", ", ", ""])
            for _ in range(300)
        )
        for _ in range(20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "gnu general public license, cc by " * 2000,
        (None, "CC-BY"),
        (None, "CC-BY"),
    ]
    actual = collect_sorted_rows(
        scan_licenses(with_clashing_columns(make_documents(spark, texts)))
    )
    assert len(actual) == len(texts)
    for row in actual:
        scan = row["licenses"]
        assert [
            (match["first_word"], match["label"]) for match in scan["base_matches"]
        ] == find_phrase_positions(row["text"])
        assert scan["n_words"] == len(normalised_words(row["text"])) and (
            scan["score"] > 0
        ) == bool(scan["labels"])
    assert_clashing_columns_kept(actual)


def test_handles_empty_input(spark):
    assert collect_sorted_rows(scan_licenses(make_documents(spark, []))) == []


def test_query_matches_brute_force(spark, small_shop):
    result = license_scan(spark, small_shop)
    for row, text in zip(
        collect_sorted_rows(result), texts_by_id(small_shop).values(), strict=True
    ):
        matches = find_phrase_positions(text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        expected = [
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        ]
        assert list(row.values())[1:6] == [len(normalised_words(text)), *expected]
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert not uses_python_udf(result)

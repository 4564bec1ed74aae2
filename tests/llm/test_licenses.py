"""Tests for license rules using hand-written notices and texts generated from the rule patterns."""

import random
import re

import pytest

from schoolmark.llm.license_rules import RULES, LicenseRule
from schoolmark.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows, rows_of
from tests.llm.by_hand import tokenize_normalized
from tests.llm.corpora import corpus, edge_case_rows, generate_prose

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Licensed under the Apache License, Version 2.0": ["apache-2"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "SPDX-License-Identifier: BSD-3-Clause OR MPL-2.0": ["bsd-3-clause", "mpl-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of": [
        "gpl-2"
    ],
    "under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "See the GNU Lesser General Public License.": ["lgpl"],
    "See the GNU Affero General Public License.": ["agpl"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "Copyright © 2020 Someone. Tous droits réservés.": ["copyright", "proprietary"],
    "Licensed under the Homemade Terms.": ["unknown-license"],
    "This is not licensed under the MIT license.": [],
    "It is no longer licensed under the GPL.": [],
    "This isn't released under the BSD license.": [],
    "Running Apache 2.0.63 on port 80": [],
    "Apache 2.0, 2004": ["apache-2"],
    "Sie kam mit dem Zug. The apache flew over a gnu, cc by mistake.": [],
}


def generate_matching_text(pattern, rng):
    """Generate random text that matches a rule's pattern."""

    def expand_group(match):
        min_repeats, max_repeats = (
            (0, 1)
            if match[2] == "?"
            else map(int, re.findall(r"\d", match[2] or "{1,1}"))
        )
        return "".join(
            rng.choices(match[1].split("|"), k=rng.randint(min_repeats, max_repeats))
        )

    text = pattern.replace("@", "").replace(r"\w+", "word").replace(r"\d", "7")
    text = re.sub(
        r"\[.*?\]", lambda match: rng.choice(re.findall(match[0], "0123456789cs")), text
    )
    text = re.sub(r"([^)])\?", r"(\1)?", text)
    while "(" in text:
        text = re.sub(r"\(([^()]*)\)(\?|\{\d,\d\})?", expand_group, text)
    return text


def detect_without_prefilter(text):
    """Detect licenses by brute force: try every rule at every word, then resolve overlaps pairwise."""
    words, matches = tokenize_normalized(text), []
    patterns = [re.compile(f" ({rule.pattern}) ", re.ASCII) for rule in RULES]
    for pos in range(len(words)):
        marked_text = " ".join(
            ["", *words[:pos], f"@{words[pos]}", *words[pos + 1 :], ""]
        )
        for rule_index, pattern in enumerate(patterns):
            if regex_match := pattern.search(marked_text):
                words_before, words_after = (
                    part.count(" ") for part in regex_match[1].split("@")
                )
                matches.append(
                    (set(range(pos - words_before, pos + words_after + 1)), rule_index)
                )

    def takes_precedence(left_span, left_index, right_span, right_index):
        if RULES[left_index].priority == RULES[right_index].priority and (
            left_span < right_span or left_span > right_span
        ):
            return left_span > right_span
        return bool(left_span & right_span) and left_index < right_index

    resolved_matches = [
        match
        for match in matches
        if not any(takes_precedence(*other, *match) for other in matches)
    ]
    return [
        (RULES[i].label, min(span), max(span), RULES[i].confidence, False)
        for span, i in resolved_matches
        if RULES[i].label
    ]


def test_every_rule_detects_its_own_examples(spark):
    rng = random.Random(0)
    examples = [
        (rule_index, generate_matching_text(rule.pattern, rng))
        for rule_index, rule in enumerate(RULES)
        for _ in range(4)
    ]

    actual = rows_of(
        scan_licenses(corpus(spark, examples)), "doc_id", "text", "licenses"
    )

    assert [
        row
        for row in actual
        if row[2] != [label for label in [RULES[row[0]].label] if label]
    ] == []


def test_keyword_prefilter_preserves_all_detections(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            generate_matching_text(rule.pattern, rng)
            for rule in rng.choices(RULES, k=4)
        )
        for _ in range(200)
    ]
    rows = list(enumerate([*texts, *NOTICES]))

    scanned_df = scan_licenses(corpus(spark, rows)).select("doc_id", "detections")

    assert_same_rows(
        scanned_df, [(doc_id, detect_without_prefilter(text)) for doc_id, text in rows]
    )


def test_every_rule_is_well_formed():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    for rule in RULES:
        assert rule.keywords and re.compile(rule.pattern)
    with pytest.raises(ValueError, match="must mark one"):
        LicenseRule("mit", "@licen[sc]e", 1, 1.0).keywords


def test_detects_licenses_in_notices(spark):
    scanned_df = scan_licenses(corpus(spark, enumerate(NOTICES)))

    assert dict(rows_of(scanned_df, "text", "licenses")) == NOTICES


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    rules = [
        LicenseRule("inner", "@b", 1, 0.1),
        LicenseRule("outer", "a @b c", 1, 0.2),
        LicenseRule("later", "@c d", 1, 0.3),
        LicenseRule("urgent", "c @e", 2, 0.4),
        LicenseRule(None, "@not a", 3, 0.0),
    ]
    docs = corpus(
        spark, enumerate(["a b c", "a b c d", "a b c e", "b x c d", "not a b c"])
    )

    scanned_df = scan_licenses(
        docs, rules, pinned=[LicenseRule("always", "@a", 0, 0.05)]
    )

    assert rows_of(scanned_df, "doc_id", "licenses", "license_score") == [
        (0, ["always", "outer"], 0.2),
        (1, ["always", "outer"], 0.2),
        (2, ["always", "urgent"], 0.4),
        (3, ["inner", "later"], 0.3),
        (4, ["always"], 0.05),
    ]


def test_detection_positions_on_edge_cases(spark):
    rows = [
        (1, "écc by nc cc by ncé ＣＣ by nc"),
        *edge_case_rows("CC-BY_NC", generate_prose(1, 30_000) + " cc by nc," * 1000),
    ]
    expected = []
    for doc_id, text in rows:
        words = tokenize_normalized(text)
        starts = [
            pos
            for pos in range(len(words))
            if words[pos : pos + 3] == ["cc", "by", "nc"]
        ]
        expected.append(
            (
                doc_id,
                len(words),
                [("cc-by-nc", pos, pos + 2, 0.9, False) for pos in starts],
            )
        )

    assert_same_rows(
        scan_licenses(corpus(spark, rows)).select("doc_id", "n_words", "detections"),
        expected,
    )


def test_empty_corpus(spark):
    assert rows_of(scan_licenses(corpus(spark, []))) == []

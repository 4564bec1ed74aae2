"""Tests for secret scanning. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest

from schoolmark.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    find_secrets,
    redact_secrets,
    scan_secrets,
    window_entropies,
)
from tests.helpers import assert_same_rows, rows_of
from tests.llm.by_hand import merge_into_spans, find_signature_spans, sliding_windows
from tests.llm.corpora import corpus, edge_case_rows, generate_prose

FAKE_SECRET = "q7Zt2LxV9mKd4RbW8nYc3HfJ"
UUID = "3f2b8c1e-9d47-4a60-b5e3-7c0d1a94f86e"


def entropy(characters):
    probabilities = [count / len(characters) for count in Counter(characters).values()]
    return round(-sum(p * math.log2(p) for p in probabilities), 9)


def test_incremental_entropy_matches_per_window_computation():
    candidate = "".join(random.Random(0).choices("aaabbc01+/", k=500))
    expected = list(map(entropy, sliding_windows(candidate, 20)))

    assert list(window_entropies(candidate, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("alphabet", "length", "least_share"),
    [
        (string.ascii_letters + string.digits + "+/", 40, 0.98),
        (string.ascii_letters + string.digits, 24, 0.98),
        (string.ascii_lowercase + string.digits, 24, 0.9),
        (string.ascii_uppercase + string.digits, 24, 0.9),
        (string.ascii_uppercase + "234567", 32, 0.9),
        (string.digits + "ABCDEF", 40, 0.98),
    ],
)
def test_random_key_detection_meets_minimum_recall(alphabet, length, least_share):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]

    assert (
        sum(bool(find_secrets(f"use {key} here")) for key in keys) >= 500 * least_share
    )


@pytest.mark.parametrize(
    "before",
    ["/v1/keys/", "/v1/samples/", "MY_AUTH=", "SAMPLE_AUTH=", f"{UUID}/", "12345678-"],
)
def test_detects_key_after_benign_prefix(before):
    [(kind, start, end)] = find_secrets(before + FAKE_SECRET)

    assert (
        kind == "entropy" and start <= len(before) and end == len(before + FAKE_SECRET)
    )


def test_entropy_spans_match_brute_force_reference():
    rng = random.Random(0)
    fragments = [
        FAKE_SECRET[:9],
        FAKE_SECRET[9:],
        "MFRG2ZDF",
        "x3k9w7qz",
        "A1B9F0C4",
        UUID,
        "sample",
        "words",
        "z" * 9,
        "/",
        "_",
        " ",
    ]
    n_secrets = 0
    for text in ("".join(rng.choices(fragments, k=14)) for _ in range(400)):
        expected, allowed_positions = find_signature_spans(text), set()
        for characters, window_size, min_entropy in CHARACTER_CLASSES:
            for run_start, run_end in merge_into_spans(
                pos
                for pos, character in enumerate(text)
                if re.match(characters, character)
            ):
                matches = [
                    m
                    for p in ALLOW_LIST
                    for m in re.finditer(p, text[run_start:run_end])
                    if run_end - run_start >= window_size
                ]
                allowed_positions.update(
                    run_start + offset
                    for match in matches
                    for offset in range(*match.span())
                )
                for start, end in merge_into_spans(
                    set(range(run_start, run_end)) - allowed_positions
                ):
                    uncovered_positions = set(range(start, end)).difference(
                        *(range(*span) for _, *span in expected)
                    )
                    if uncovered_positions and any(
                        entropy(window) >= min_entropy
                        for window in sliding_windows(text[start:end], window_size)
                    ):
                        expected.append(("entropy", start, end))
        n_secrets += len(expected)

        assert find_secrets(text) == sorted(expected, key=lambda secret: secret[1])
    assert n_secrets > 200


def test_detects_key_within_low_entropy_padding():
    assert find_secrets(f"{'z' * 200}{FAKE_SECRET}{'z' * 200}") == [("entropy", 0, 424)]


@pytest.mark.parametrize(
    "harmless",
    [
        "TheQuickBrownFoxJumpsOverLazyDogs2024",
        "docs/how-to/fix_jumpy-Keyboard/Windows10",
        "abcdefghijklmnopqrstuvwxyzA1B2C3",
        f"{FAKE_SECRET}EXAMPLE",
        f"sha256-{FAKE_SECRET}p5Ga6TsE",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert find_secrets(harmless, allow_list=[])
    assert find_secrets(f"{harmless} {UUID}") == []


def test_signature_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "PassWd",
        " ",
        "=",
        ": ",
        '"',
        "AKIA",
        "EXAMPLE",
        "deadbeef",
        "0",
        "🦉",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + [
        "token: secret: abcdefghijklmnop"
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(
            "é password='xxxxxxxxxxxx'", generate_prose(1, 400_000) + " " + "0" * 16
        ),
    ]

    scanned_df = scan_secrets(corpus(spark, rows), classes=[])

    assert_same_rows(
        scanned_df.select("doc_id", "secrets"),
        [(doc_id, find_signature_spans(text)) for doc_id, text in rows],
    )


def test_redaction_replaces_overlapping_secrets_once(spark):
    rows = [
        (1, f'🦉 token = "{"0123abcd" * 3}", then {FAKE_SECRET}.', 0),
        (2, "Nothing here.", None),
        (None, None, 7),
    ]
    docs = corpus(spark, rows, "n_chars long")

    redacted_df = redact_secrets(docs)

    assert redacted_df.dtypes == docs.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        [(1, '🦉 [REDACTED]", then [REDACTED].', 31), *rows[1:]],
    )


def test_empty_corpus(spark):
    assert rows_of(scan_secrets(corpus(spark, []))) == []

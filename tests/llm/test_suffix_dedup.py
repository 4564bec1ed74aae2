"""Tests for suffix sorting and substring deduplication against brute-force reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest

from schoolmark.llm import suffix_dedup
from schoolmark.llm.difference_cover import COVER, PERIOD, SuffixSorter
from schoolmark.llm.suffix_dedup import split_into_pieces, remove_repeated_substrings
from tests.helpers import assert_same_rows
from tests.llm.by_hand import find_repeated_spans
from tests.llm.corpora import corpus, edge_case_rows, generate_prose


def assert_matches_reference(spark, rows, min_bytes, **options):
    encoded_texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text_bytes, spans in zip(
        rows, encoded_texts, find_repeated_spans(encoded_texts, min_bytes), strict=True
    ):
        boundaries = [
            0,
            *(offset for span in spans for offset in span),
            len(text_bytes),
        ]
        kept_bytes = b"".join(
            text_bytes[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        expected.append(
            (doc_id, spans, kept_bytes, kept_bytes.decode(errors="replace"), "extra")
        )

    result_df = remove_repeated_substrings(corpus(spark, rows), min_bytes, **options)

    assert_same_rows(
        result_df.select("doc_id", "removed", "kept_bytes", "kept_text", "_digest"),
        expected,
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("depth", [1, 3, 31, 32, 33, 62, 63, 64, 95, 200, 500])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = random.Random(depth)
    phrases = [
        bytes(rng.choices(b"\0a\xff", k=length)) for length in (1, 2, 40, 70, 230)
    ] + [b"a" * 90]
    text = b"".join(rng.choices(phrases, k=60))
    starts = np.arange(len(text) - depth + 1)

    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), depth).buckets(starts, size=300)
    )

    actual = [
        text[start : start + depth] for suffixes, _ in buckets for start in suffixes
    ]
    assert len(buckets) > 2
    assert actual == sorted(text[start : start + depth] for start in starts)
    assert [flag for _, group_start_flags in buckets for flag in group_start_flags] == [
        a != b for a, b in zip([None, *actual], actual)
    ]


def test_pieces_cover_each_suffix_once_and_equal_suffixes_share_anchor(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "STRIDE", 64)
    texts = [
        generate_prose(1).encode(),
        b"",
        b"short",
        b"ab" * 900,
        (generate_prose(2) + generate_prose(1)).encode(),
        b"x" * 40,
    ]

    pieces = split_into_pieces(pa.array(texts), 40, 13)

    positions, anchor_by_suffix = [], {}
    for anchor_key, text_index, start, end, may_have_duplicates in zip(
        *pieces, strict=True
    ):
        suffixes = [
            texts[text_index][offset : offset + 40] for offset in range(start, end - 39)
        ]
        positions += [(text_index, offset) for offset in range(start, end - 39)]
        assert all(
            anchor_by_suffix.setdefault(suffix, anchor_key) == anchor_key
            for suffix in suffixes
        )
        assert may_have_duplicates or len(set(suffixes)) == len(suffixes)
        assert len(suffixes) <= suffix_dedup.MAX_PIECE_SUFFIXES
    assert positions == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 39)
    ]


def test_deduplication_matches_reference_on_edge_cases(spark):
    passage = generate_prose(1)[:200]
    short_passage = generate_prose(2)[:199]
    rows = [
        (1, f"é{passage}ä"),
        (2, f"ĩ{passage}ö and again {short_passage}1"),
        (3, f"<{short_passage}2"),
        (4, "z" * 200),
        (5, "y" * 201),
        (6, passage[:100]),
        (7, passage[100:]),
        (8, generate_prose(3) + "|" + generate_prose(3)),
        *edge_case_rows(generate_prose(4), generate_prose(5, 40_000) + passage),
    ]

    assert_matches_reference(spark, rows, 200)


def test_splitting_oversized_buckets_preserves_result(spark):
    rng = random.Random(0)
    phrases = [generate_prose(seed)[: rng.randint(1, 50)] for seed in range(8)]
    rows = [(doc_id, "".join(rng.choices(phrases, k=12))) for doc_id in range(60)]

    assert_matches_reference(spark, rows, 72, max_bucket_pieces=2)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_corpus_without_suffixes_of_minimum_length(spark, rows):
    assert_matches_reference(spark, rows, 200)

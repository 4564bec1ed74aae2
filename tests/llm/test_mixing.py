"""Tests for source mixing against reference target allocation and hash-ordered sampling."""

import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from schoolmark.llm import frames
from schoolmark.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    build_mixed_corpus,
    named_weights,
)
from tests.helpers import rows_of
from tests.llm.by_hand import compute_mix_targets, split_on_whitespace
from tests.llm.corpora import corpus, edge_case_rows, generate_prose

RECIPE = MixConfig(cyclic_weights([1, 2, 3]))
# Sources are sorted by code point, with the null source last.
WEIGHTS = {"": 1, "Zine": 2, "blank": 3, "hot": 1, "odd": 2, "é": 3, None: 1}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(["hot", "Zine", "é", "", None], [30, 12, 1, 8, 4], k=600)
    regular_rows = [
        (doc_id, "word " * rng.randrange(100), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        (900, " ", "blank"),
        *(
            (*row, "odd")
            for row in edge_case_rows(generate_prose(1), generate_prose(2, 5000))
        ),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return corpus(spark, rows, "source string")


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, RECIPE, [0.25, 1, 5]).collect()


@pytest.mark.parametrize("budget", [0.25, 1, 5])
def test_sampled_source_sizes_match_targets(rows, mix, budget):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_on_whitespace(text))

    for source, target in compute_mix_targets(source_sizes, WEIGHTS, budget).items():
        source_rows = [
            row for row in mix if (row.source, row.budget) == (source, budget)
        ]
        assert len(source_rows) == sum(row[2] == source for row in rows)
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= 3


def test_sampling_threshold_matches_hash_order_cutoff(docs, mix):
    hash_by_doc_id = dict(
        docs.select(
            "doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 1)
        ).collect()
    )
    for budget in (0.25, 1):
        source_rows = [
            row
            for row in mix
            if (row.source, row.budget) == ("hot", budget) and row.size
        ]
        source_rows.sort(key=lambda row: hash_by_doc_id[row.doc_id])
        abs_errors = [
            abs(cumulative_size - source_rows[0].target)
            for cumulative_size in accumulate(
                (row.size for row in source_rows), initial=0
            )
        ]
        cutoff = abs_errors.index(min(abs_errors))

        assert [row.copies for row in source_rows] == [1] * cutoff + [0] * (
            len(source_rows) - cutoff
        )


def test_mixed_corpus_matches_copy_counts_regardless_of_query_plan(
    docs, mix, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)

    mixed_df = build_mixed_corpus(docs, replace(RECIPE, bucket_bits=3))

    assert mixed_df.columns == docs.columns
    assert Counter(rows_of(mixed_df, "doc_id", "epoch", "_key")) == Counter(
        (row.doc_id, epoch + 1, "extra")
        for row in mix
        if row.budget == 1
        for epoch in range(row.copies)
    )


def test_excludes_source_without_weight(spark):
    docs = corpus(
        spark,
        [(1, "a b", "web"), (2, "c", None), (3, "d e f", "spam")],
        "source string",
    )

    mix_df = mix_sources(docs, MixConfig(named_weights({"web": 2, None: 1})))

    assert rows_of(mix_df, "doc_id", "target", "copies") == [
        (1, 4, 2),
        (2, 2, 2),
        (3, 0, 0),
    ]


def test_empty_corpus(spark):
    assert rows_of(mix_sources(corpus(spark, [], "source string"), RECIPE)) == []

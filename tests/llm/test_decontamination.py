"""Test the prefix-filtered join against a brute-force lookup of every window."""

import random

import pytest
from pyspark.sql import functions as F

from schoolmark.llm import decontamination, frames
from schoolmark.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_same_rows, create_df, rows_of
from tests.llm.by_hand import contamination
from tests.llm.corpora import corpus, edge_case_rows, generate_prose


def benchmark(spark, items):
    return create_df(
        spark, "item_id long, text string, words int", [(*item, 0) for item in items]
    )


def assert_matches_reference(spark, rows, items, width=10, **options):
    expected = contamination([text for _, text in rows], items, width)

    result_df = find_contamination(
        corpus(spark, rows), benchmark(spark, items), width, **options
    )

    assert_same_rows(
        result_df.select("doc_id", "n_words", "hits", "item_ids"),
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected, strict=True)],
    )


def test_matches_reference_on_edge_cases(spark):
    words = generate_prose(1).split()
    items = [
        (10, generate_prose(1)),
        (9, generate_prose(1)),
        (9, generate_prose(1)),
        (2, "Short item?"),
        (3, "Ünïcode"),
        (None, "no id"),
    ]
    rows = [
        (1, "before " + " -- ".join(words[5:17]).upper() + " after"),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:18])),
        (4, "short, item short item. no id"),
        (5, "ünïcode short"),
        (6, "item"),
        *edge_case_rows(
            " ".join(words[-10:]), generate_prose(2, 40_000) + generate_prose(1)
        ),
    ]

    assert_matches_reference(spark, rows, [*items, (4, None), (5, ""), (6, "?!")])


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_matches_reference_when_benchmark_is_too_large_to_prefilter_or_broadcast(
    spark, monkeypatch, configure, shingle_words
):
    monkeypatch.setattr(decontamination, "BITMAP_BITS", 64)
    monkeypatch.setattr(decontamination, "PROBES_PER_STRETCH", 4)
    monkeypatch.setattr(decontamination, "PROBES_PER_BATCH", 50)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)

    def generate_rows(n_rows, min_words, max_words):
        return [
            (row_id, " ".join(rng.choices("abc", k=rng.randint(min_words, max_words))))
            for row_id in range(n_rows)
        ]

    assert_matches_reference(
        spark,
        generate_rows(80, 0, 40),
        generate_rows(12, 3, 10),
        6,
        shingle_words=shingle_words,
    )


def test_long_fully_contaminated_document_yields_single_span(spark):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("0 "), 2_000_000).alias("text")
    )
    items = [(item_id, "0 " * 10) for item_id in range(500)]

    result_df = find_contamination(docs_df, benchmark(spark, items))

    assert rows_of(result_df, "n_words", "hits", "item_ids") == [
        (2_000_000, [(0, 2_000_000)], list(range(500)))
    ]


def test_template_windows_share_one_item_list(spark, monkeypatch):
    template = generate_prose(1, 40)
    items = [(item_id, f"{template} question{item_id}") for item_id in range(50)]
    rows = [(doc_id, f"{template} question{doc_id} " * 3) for doc_id in range(40, 60)]
    distinct_windows = decontamination._distinct_windows
    captured_dfs = []
    monkeypatch.setattr(
        decontamination,
        "_distinct_windows",
        lambda df: captured_dfs.extend(distinct_windows(df)) or captured_dfs,
    )

    assert_matches_reference(spark, rows, items)

    windows_df, item_lists_df = captured_dfs
    assert (windows_df.count(), item_lists_df.count()) == (31 + 50, 50 + 50)


def test_window_matches_with_up_to_max_changes_substitutions(spark):
    words = generate_prose(1, 10).split()
    single_edit_rows = [
        (index, " ".join([*words[:index], "changed", *words[index + 1 :]]))
        for index in range(10)
    ]
    docs_df = corpus(
        spark, [*single_edit_rows, (10, " ".join(["changed", *words[1:9], "twice"]))]
    )

    result_df = find_contamination(
        docs_df, benchmark(spark, [(1, generate_prose(1, 10))]), max_changes=1
    )

    assert rows_of(result_df, "doc_id", "hits") == [
        *((index, [(0, 10)]) for index in range(10)),
        (10, []),
    ]


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, generate_prose(2)), (1, generate_prose(2)), (None, None)]
    docs_df = corpus(
        spark, [*clean_rows, (1, generate_prose(1)), (None, generate_prose(1))]
    )

    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, generate_prose(1))]))

    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "an item")]), ([(1, "a text")], []), ([(1, None)], [(1, "")])],
)
def test_handles_empty_or_blank_inputs(spark, rows, items):
    assert_matches_reference(spark, rows, items)

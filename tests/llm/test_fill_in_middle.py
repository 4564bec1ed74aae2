"""Test fill-in-the-middle (FIM) against a slicing reference, and the underlying byte search over 64-bit words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schoolmark.llm import byte_marks
from schoolmark.llm.fill_in_middle import FimConfig, apply_fim, invert_fim
from tests.helpers import assert_same_rows, rows_of
from tests.llm import by_hand
from tests.llm.corpora import corpus, edge_case_rows, generate_prose

RESULT_COLUMNS = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output")


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from(b"\n\n\x00\x09\x0b\x8a\x7f\x80\xbf\xc0\xff"), max_size=40)
)
def test_rank_and_select_match_bytewise_scan(byte_values):
    data = np.array(byte_values, np.uint8)
    is_char_start = (np.append(data, 0) & 0xC0) != 0x80
    for mark_fn, expected_mask in [
        (byte_marks.mark_line_ends, data == ord("\n")),
        (byte_marks.mark_character_starts, is_char_start[:-1]),
        (byte_marks.mark_character_ends, is_char_start[1:]),
    ]:
        index = byte_marks.MarkIndex(mark_fn(byte_marks.to_uint64_words(data)))

        assert index.rank(np.arange(len(data) + 1)).tolist() == [
            0,
            *np.cumsum(expected_mask),
        ]
        assert (
            index.select(np.arange(expected_mask.sum())).tolist()
            == np.flatnonzero(expected_mask).tolist()
        )


def test_marks_all_byte_pairs_without_carry_between_bytes():
    data = np.arange(1 << 16, dtype="<u2").view(np.uint8)
    is_space = np.isin(np.append(data, 0), list(b" \t\n\v\f\r"))
    for mark_fn, expected_mask in [
        (byte_marks.mark_line_ends, data == 10),
        (byte_marks.mark_whitespace_ends, is_space[:-1] & ~is_space[1:]),
    ]:
        assert (
            mark_fn(byte_marks.to_uint64_words(data)).view(np.uint8)[: len(data)]
            == 128 * expected_mask
        ).all()


@pytest.mark.parametrize(
    ("unit", "percent"),
    [("line", 100), ("word", 100), ("character", 100), ("line", 50)],
)
def test_fim_matches_reference_and_round_trips(spark, unit, percent):
    rng = random.Random(0)
    fragments = ["a", "é", "🦉", "\n", "\n", "\r", " ", "<", "P>", "<M", "\x00"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(-50, 400)
    ]
    rows += [
        *edge_case_rows(generate_prose(1), "é\n" * 1_500_000),
        (907, "\n" * 70),
        (908, "x" * 70),
        (909, "a\n<S>\nb"),
    ]
    config = FimConfig(unit, seed=3, percent=percent)

    result_df = apply_fim(corpus(spark, rows), config).select(
        *RESULT_COLUMNS, invert_fim(F.col("output"), F.col("form"), config)
    )

    assert_same_rows(
        result_df,
        [
            (
                doc_id,
                *by_hand.apply_fill_in_middle(doc_id, text, unit, 3, percent),
                text or "",
            )
            for doc_id, text in rows
        ],
    )


def test_supports_custom_sentinels_and_preserves_extra_columns(spark):
    config = FimConfig(percent=100, sentinels=("<|pre|>", "<|suffix|>", "<|m|>"))
    docs_df = corpus(
        spark, [(doc_id, "<P>\n" + generate_prose(doc_id)) for doc_id in range(20)]
    )

    result_df = apply_fim(docs_df, config)

    assert result_df.columns == [*docs_df.columns, "middle_chars"]
    assert set(rows_of(result_df, "form", "size")) == {
        ("psm", "extra"),
        ("spm", "extra"),
    }
    assert (
        result_df.where(
            invert_fim(F.col("output"), F.col("form"), config) == F.col("text")
        ).count()
        == 20
    )


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, cast(X'61FF0A62' AS string) AS text")

    result_df = apply_fim(docs_df, FimConfig(percent=100)).select(
        "n_units", invert_fim(F.col("output"), F.col("form"))
    )

    assert rows_of(result_df) == [(2, "a�\nb")]


def test_handles_empty_corpus(spark):
    assert rows_of(apply_fim(corpus(spark, [])), *RESULT_COLUMNS) == []


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("|P|", "<S>", "<M>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinel"):
        FimConfig(sentinels=sentinels)

"""Round-trip tests for the separator scan: write documents of known token lengths and read them back."""

import os
import random

import numpy as np
import pytest

from schoolmark.llm.queries import MULTILINGUAL_VOCABULARY, token_count_report
from schoolmark.llm.token_counts import count_tokens, list_token_files
from schoolmark.llm.token_files import SPLIT_PATTERN, Vocabulary, build_tokenizer
from tests.helpers import assert_same_rows, create_df, rows_of
from tests.llm.corpora import corpus, edge_case_rows, generate_prose

SEPARATOR_TOKEN_ID = 0x0102


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCABULARY)
    )


@pytest.fixture(scope="module")
def encode(vocabulary):
    """Return tiktoken's encode function for use as the reference tokenizer."""
    encoding_cls = pytest.importorskip("tiktoken").Encoding
    return encoding_cls(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.mark.parametrize(
    ("token_type", "block_tokens"),
    [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 1 << 20)],
)
def test_lengths_round_trip_regardless_of_block_size(
    spark, tmp_path, token_type, block_tokens
):
    rng, expected = random.Random(0), []
    for filename, n_trailing_tokens in [("whole", 0), ("cut off", 30)]:
        tokens = []
        for index, length in enumerate(
            [0, 0, 6, 500, *rng.choices(range(20), k=30), 0]
        ):
            expected.append(
                (f"file:{tmp_path / filename}", index, len(tokens), length, True)
            )
            # Adjacent token IDs can form the separator's byte sequence, but not aligned to a token boundary.
            tokens += [
                *rng.choices([0x0200, 0x0001, 0x0201], k=length),
                SEPARATOR_TOKEN_ID,
            ]
        expected += [
            (
                f"file:{tmp_path / filename}",
                index + 1,
                len(tokens),
                n_trailing_tokens,
                False,
            )
        ] * bool(n_trailing_tokens)
        (tmp_path / filename).write_bytes(
            np.array(tokens + [5] * n_trailing_tokens, token_type).tobytes() + b"\2"
        )

    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)),
        SEPARATOR_TOKEN_ID,
        token_type,
        block_tokens,
    )

    assert_same_rows(counts_df, expected)


def test_skips_duplicate_null_and_empty_file_entries(spark, tmp_path):
    np.array([7, 8, 9], "<u2").tofile(tmp_path / "open")
    path = f"file:{tmp_path}/open"
    file_rows = [
        (path, 6, 0),
        (path, 6, 1),
        (None, 6, 2),
        (f"{path}-unsized", None, 3),
        (f"{path}-empty", 0, 4),
    ]
    files_df = create_df(spark, "path string, length long, first int", file_rows)

    assert rows_of(count_tokens(files_df, SEPARATOR_TOKEN_ID)) == [
        (path, 0, 0, 3, False)
    ]
    assert rows_of(count_tokens(files_df.limit(0), SEPARATOR_TOKEN_ID)) == []


@pytest.mark.parametrize(
    "unit",
    ["information\n", "international,", "unbroken", " it's  12\x1c\x85é🦉 \t\n\n"],
)
def test_long_text_tokenization_matches_tiktoken(vocabulary, encode, unit):
    assert build_tokenizer(vocabulary)(unit * 30_000).tolist() == encode(unit * 30_000)


def test_unsplittable_whitespace_run_round_trips(vocabulary):
    text = "a" + " " * 1_500_000 + "b"
    bytes_by_token_id = {rank: token for token, rank in vocabulary.ranks.items()}

    assert (
        b"".join(
            bytes_by_token_id[token_id]
            for token_id in build_tokenizer(vocabulary)(text)
        ).decode()
        == text
    )


@pytest.mark.parametrize(
    "rows",
    [
        [
            (1, "<|endoftext|>"),
            *edge_case_rows(generate_prose(1), "information\n" * 30_000),
        ],
        [],
    ],
)
def test_report_handles_edge_cases_and_empty_input(spark, tmp_path, encode, rows):
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    counts_df = token_count_report(spark, str(tmp_path))

    assert_same_rows(
        counts_df, [(doc_id, len(encode(text or "")), True) for doc_id, text in rows]
    )


def test_report_matches_tiktoken_on_sample_corpus(spark, medium, encode):
    docs = rows_of(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id", "text")

    assert_same_rows(
        token_count_report(spark, medium),
        [(doc_id, len(encode(text)), True) for doc_id, text in docs],
    )

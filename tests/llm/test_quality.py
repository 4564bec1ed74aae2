"""Tests for line rules, quality filtering and metrics, using hand-written texts and reference implementations."""

import random

from pyspark.sql import functions as F

from schoolmark.llm.quality import (
    METRIC_COLUMNS,
    assess_quality,
    first_failed_rule,
    filter_quality,
)
from tests.helpers import assert_same_rows, create_df, rows_of
from tests.llm.by_hand import first_failed_line_rule, compute_quality_metrics
from tests.llm.corpora import corpus, edge_case_rows, generate_prose


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "a\t", "é| ", "\n", "\r\n", "<#> "]
    texts = [
        "".join(rng.choices(fragments, [9, 5, 2, 1, 1, 1, 1, 1], k=rng.randrange(80)))
        for _ in range(200)
    ]
    rows = [
        *enumerate([*texts, "a " * 8, "a " * 9]),
        *edge_case_rows(
            generate_prose(1),
            generate_prose(2, 30_000) + "\n" + generate_prose(2, 30_000),
        ),
    ]

    assessed_df = assess_quality(corpus(spark, rows))

    assert_same_rows(
        assessed_df.select(
            "doc_id",
            *METRIC_COLUMNS,
            "base_failed",
            F.col("base_failed") & F.col("kept"),
        ),
        [(doc_id, *compute_quality_metrics(text), False) for doc_id, text in rows],
    )


def test_line_rules(spark):
    expected_rule_by_line = {
        "The river rose overnight, and the ferry stayed in port.": None,
        "She asked, “Will it fall again?”": None,
        "It costs $5 & is worth 100% of that, said the owner of the stall.": None,
        "A sentence. Then the line is wrapped in the": None,
        "今日は晴れです。": None,
        "  ": None,
        "Our privacy policy changed. " + generate_prose(1).replace("\n", " "): None,
        "The firm did well in terms of user growth last year.": None,
        "The hotel leads in terms of service.": None,
        "The dough spreads because cookies need butter.": None,
        "Нажмите клавишу Home.": None,
        "画面の Search を押してください。": None,
        "Home | News | Sport | Weather.": "navigation",
        "Shop » Garden » Tools": "navigation",
        "Read more...": "navigation",
        "© Someone. All Rights Reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "garden tools cheap garden tools buy": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### now***.": "punctuation",
        "Buy seeds seeds seeds seeds seeds here.": "stutter",
        "It was very very very cold.": None,
    }

    result_df = create_df(spark, "line string", zip(expected_rule_by_line)).select(
        "line", first_failed_rule(F.col("line"))
    )

    assert dict(rows_of(result_df)) == expected_rule_by_line


def test_filtering_matches_line_by_line_reference(spark):
    rng = random.Random(0)
    fragments = [
        "Home",
        "log in",
        " | ",
        "$#",
        "!!",
        ".",
        " ",
        "Privacy Policy",
        "é",
        " so so so so ",
        "word",
        "\r",
    ]

    def generate_line():
        return generate_prose(rng.random(), 10) * (rng.random() < 0.7) + "".join(
            rng.choices(fragments, k=rng.randrange(5))
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(300)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        line_results = [
            (line, first_failed_line_rule(line)) for line in text.split("\n")
        ]
        lost_chars = sum(len(line) for line, rule in line_results if rule)
        removed_lines = [
            (line_index, rule)
            for line_index, (_, rule) in enumerate(line_results)
            if rule
        ]
        is_kept = not compute_quality_metrics(text)[-1] and 10 * lost_chars <= 3 * len(
            text
        )
        expected.append(
            (
                doc_id,
                "\n".join(line for line, rule in line_results if not rule),
                removed_lines,
                lost_chars,
                is_kept,
            )
        )
    docs = corpus(spark, enumerate(texts))

    assessed_df = assess_quality(docs).select(
        "doc_id", "clean_text", "removed_lines", "lost_chars", "kept"
    )

    assert len({rule for row in expected for _, rule in row[2]}) == 4
    assert_same_rows(assessed_df, expected)
    assert_same_rows(
        filter_quality(docs).select("doc_id", "text"),
        [row[:2] for row in expected if row[-1]],
    )


def test_keeps_documents_with_at_most_30_percent_removed(spark):
    body = generate_prose(1)[:138] + "."
    texts = [
        body + "\n" + "x" * 60,
        body + "\n" + "x" * 61,
        generate_prose(2, 20),
        generate_prose(2, 19),
        None,
    ]
    docs = corpus(
        spark, [(doc_id, text, -1) for doc_id, text in enumerate(texts)], "n_chars long"
    )

    assert rows_of(
        assess_quality(docs), "doc_id", "removed_lines", "lost_chars", "kept"
    ) == [
        (0, [(body.count("\n") + 1, "punctuation")], 60, True),
        (1, [(body.count("\n") + 1, "punctuation")], 61, False),
        (2, [], 0, True),
        (3, [], 0, False),
        (4, [], 0, False),
    ]
    assert filter_quality(docs).dtypes == docs.dtypes
    assert rows_of(filter_quality(docs), "doc_id", "text", "n_chars") == [
        (0, body, 139),
        (2, generate_prose(2, 20), -1),
    ]


def test_empty_corpus(spark):
    assert rows_of(assess_quality(corpus(spark, []))) == []

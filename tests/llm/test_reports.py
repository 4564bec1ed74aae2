"""Tests for the reports and the pipeline on the sample corpus."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from schoolmark.llm import queries
from tests.helpers import assert_same_rows, create_df, rows_of
from tests.llm import by_hand
from tests.llm.corpora import corpus, edge_case_rows, generate_prose


@pytest.fixture(scope="module")
def sample(medium):
    def read_as_dict(table, *columns):
        rows = pq.read_table(
            f"{medium}/{table}.parquet", columns=list(columns)
        ).to_pylist()
        return dict(tuple(row.values()) for row in rows)

    return read_as_dict


@pytest.fixture(scope="module")
def texts(sample):
    return sample("documents", "doc_id", "text")


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_secret_report(spark, medium, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = [
            ":".join(map(str, span)) for span in by_hand.find_signature_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc_id, *counts, sha256(spans), ",".join(spans), 0))

    assert_same_rows(queries.secret_report(spark, medium), expected)


def test_license_report(spark, medium, texts):
    base_phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    extra_notices = {
        "General Public License, version 3": "gpl-3",
        "All rights reserved": "proprietary",
    }
    expected = []
    for doc_id, text in texts.items():
        words = by_hand.tokenize_normalized(text)
        ngrams = [
            (pos, " ".join(words[pos : pos + length]))
            for pos in range(len(words))
            for length in (3, 4)
        ]
        label_by_pos = {
            pos: base_phrases[ngram] for pos, ngram in ngrams if ngram in base_phrases
        }
        base_labels = set(label_by_pos.values())
        labels = base_labels | {
            label for notice, label in extra_notices.items() if notice in text
        }
        pos_bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(label_by_pos),
                *pos_bounds,
                ",".join(sorted(base_labels)),
                ",".join(sorted(labels)),
            )
        )

    assert_same_rows(queries.license_report(spark, medium).drop("score"), expected)


def test_source_mix_report(spark, medium, sample, texts):
    sources = sample("documents", "doc_id", "source")
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text in texts.items():
        source_sizes[sources[doc_id]] += len(by_hand.split_on_whitespace(text))
    targets = by_hand.compute_mix_targets(
        source_sizes,
        {source: i % 3 + 1 for i, source in enumerate(sorted(source_sizes))},
    )

    for row in queries.source_mix_report(spark, medium).collect():
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_sizes[sources[row.doc_id]] += row.taken

    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.15)


def test_repeat_report(spark, medium, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, text_bytes, spans in zip(
        texts,
        encoded_texts,
        by_hand.find_repeated_spans(encoded_texts, 200),
        strict=True,
    ):
        kept_bytes = bytearray(text_bytes)
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        expected.append(
            (
                doc_id,
                len(text_bytes),
                len(text_bytes) - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )

    assert_same_rows(queries.repeat_report(spark, medium), expected)


def test_toxicity_report(spark, medium, sample, texts):
    report = queries.toxicity_report(spark, medium).collect()
    labels = sample("labels", "doc_id", "toxic")

    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in report
        if row.held_out and row.doc_id in labels
    )
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: assign_fold(doc_id, 3) == 1 for doc_id in texts
    }
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    assert len({row.score for row in report}) > 0.8 * len(report)


def test_quality_report(spark, medium, sample, texts):
    report = rows_of(queries.quality_report(spark, medium))
    labels = sample("labels", "doc_id", "quality")

    assert [row[:7] for row in report] == [
        (doc_id, *by_hand.compute_quality_metrics(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert all(
        is_kept == labels.get(doc_id, is_kept)
        for doc_id, *_, base_failed, is_kept, _, _ in report
        if not base_failed
    )


def test_language_report(spark, medium, sample):
    report = queries.language_report(spark, medium).collect()
    languages = sample("documents", "doc_id", "lang")

    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in report if row.held_out
    ]
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in languages
    }
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_near_duplicate_report(spark, medium, texts):
    component_rows = by_hand.compute_similarity_components(list(texts.items()), 3, 0.9)
    expected = [
        (doc_id, size, component) for doc_id, size, _, component in component_rows
    ]

    assert_same_rows(queries.near_duplicate_report(spark, medium), expected)


def test_contamination_report(spark, medium, sample, texts):
    reference_results = by_hand.contamination(
        texts.values(), sample("benchmark", "item_id", "text").items(), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            len(item_ids),
            sha256(sorted(map(str, item_ids))),
            bool(spans),
        )
        for doc_id, (n_words, spans, item_ids) in zip(
            texts, reference_results, strict=True
        )
    ]

    assert_same_rows(queries.contamination_report(spark, medium), expected)


def test_whitening_report(spark, sample, tmp_path):
    vectors = sample("embeddings", "vec_id", "embedding")
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([0.0] * 63 + [value] for value in (None, float("nan"), float("-inf"), 3e38)),
    ]
    rows = [*vectors.items(), *((-1, vector) for vector in invalid_vectors)]
    create_df(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    quantized = (
        np.floor(64 * np.array([vectors[vec_id] for vec_id in sorted(vectors)])).astype(
            int
        )
        + 1_000_000
    )
    variances, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(quantized.T, bias=True))
    )
    whitened = (
        (quantized - quantized.mean(axis=0))
        @ components[:, :32]
        / np.sqrt(variances[:32])
    )

    report = (
        queries.whitening_report(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )

    actual = {
        name: report[name].to_numpy().reshape(len(quantized), 32)
        for name in report.column_names
    }
    assert (actual["vec_id"].T == sorted(vectors)).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert (actual["n"] == len(quantized)).all() and (
        actual["identity_error"] < 1e-12
    ).all()
    assert (
        actual["deviation"].T
        == np.square(len(quantized) * quantized - quantized.sum(axis=0)).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * whitened[0]),
        whitened,
        rtol=0,
        atol=1e-9,
    )
    assert np.allclose(
        actual["explained"], variances[:32] / variances.sum(), rtol=1e-12, atol=0
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_whitening_report_is_empty_for_degenerate_input(spark, tmp_path, rows):
    create_df(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    assert queries.whitening_report(spark, str(tmp_path)).collect() == []


def test_seen_passage_report(spark, medium, texts):
    reference_results = zip(
        sorted(texts),
        by_hand.find_seen_passages((texts[doc_id] for doc_id in sorted(texts)), 20),
        strict=True,
    )
    word_counts = {
        doc_id: len(by_hand.split_on_whitespace(text)) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(kept_words),
            sha256([" ".join(kept_words)]),
        )
        for doc_id, (_, kept_words) in reference_results
    ]

    assert_same_rows(queries.seen_passage_report(spark, medium), expected)


def test_infilling_report(spark, medium, texts):
    expected = []
    for doc_id, text in texts.items():
        *metrics, output = by_hand.apply_fill_in_middle(
            doc_id, text, "line", seed=7, percent=100
        )
        expected.append((doc_id, *metrics, sha256([output]), sha256([text])))

    assert_same_rows(queries.infilling_report(spark, medium), expected)


@pytest.mark.parametrize(
    ("report", "python_steps"),
    [
        (queries.quality_report, 0),
        (queries.license_report, 0),
        (queries.secret_report, 1),
        (queries.infilling_report, 1),
    ],
)
def test_row_wise_reports_scan_two_columns_once_without_shuffle(
    spark, small, capsys, report, python_steps
):
    report(spark, small).explain()

    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan")
        == plan.count("ReadSchema: struct<doc_id:bigint,text:string>")
        == 1
    )
    assert "Exchange" not in plan
    assert len(re.findall("EvalPython|MapIn", plan)) == python_steps


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, medium, sample, texts
):
    mixed_df = corpus_pipeline.run(spark, medium)

    output_dir = Path(mixed_df.inputFiles()[0].removeprefix("file:")).parents[1]
    stages = [pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES]
    cleaned, deduplicated, decontaminated, redacted, final = (
        {row["doc_id"]: row["text"] for row in stage.to_pylist()} for stage in stages
    )
    assert all(
        stage.column_names == pq.read_schema(f"{medium}/documents.parquet").names
        for stage in stages[:-1]
    )
    assert (
        len(texts)
        > len(cleaned)
        > len(deduplicated)
        > len(decontaminated)
        == len(redacted)
    )

    assert not any(
        by_hand.compute_quality_metrics(texts[doc_id])[-1] for doc_id in cleaned
    )
    assert deduplicated == {
        canonical_id: cleaned[canonical_id]
        for *_, canonical_id in by_hand.compute_similarity_components(
            list(cleaned.items()), 5, 0.8
        )
    }
    contamination_results = by_hand.contamination(
        deduplicated.values(), sample("benchmark", "item_id", "text").items(), 10
    )
    assert decontaminated == {
        doc_id: deduplicated[doc_id]
        for doc_id, (_, spans, _) in zip(
            deduplicated, contamination_results, strict=True
        )
        if not spans
    }
    assert all(
        (redacted[doc_id] != text) == bool(by_hand.find_signature_spans(text))
        for doc_id, text in decontaminated.items()
    )
    assert not any(map(by_hand.find_signature_spans, redacted.values()))
    assert final.items() < redacted.items()
    assert set(Counter(stages[-1]["doc_id"].to_pylist()).values()) == {1, 2, 3}


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        (
            edge_case_rows(generate_prose(1), generate_prose(2, 30_000)),
            [(905, 1), (906, 1)],
        ),
        ([], []),
    ],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, kept):
    docs = corpus(
        spark,
        [(*row, None, None, None) for row in rows],
        "lang string, source string, n_chars long",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.sql("SELECT 1L AS item_id, 'some item' AS text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert mixed_df.columns == docs.columns
    assert rows_of(mixed_df, "doc_id", "epoch") == kept


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("jaccard_join", [5, 6]),
        ("benchmark_decontamination", [9]),
        ("secret_scan", []),
        ("source_mix", []),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_cases(
    spark, tmp_path, stage, dropped
):
    rows = edge_case_rows(generate_prose(1), generate_prose(2, 30_000) + " some item")
    docs = corpus(spark, [(*row, None) for row in rows], "source string")
    spark.sql("SELECT 1L AS item_id, 'some item' AS text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))

    assert result_df.columns == docs.columns
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [row for i, row in enumerate(rows) if i not in dropped],
    )

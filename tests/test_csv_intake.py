"""Tests that CSV ingestion stores or quarantines every record, using synthetic malformed exports."""

import random
import re

import pytest

from schoolmark.jobs.csv_intake import load_export
from schoolmark.sources.csv_files import validate_csv
from schoolmark.sources.warehouse import Store, WarehouseError
from tests.helpers import assert_same_rows, rows_of
from tests.test_csv_files import EDGE_CASE_STRINGS

SCHEMA = "id long, text string, file_name string, score int"
HEADER = "id,text,file_name,score\n"


def line(fields):
    texts = ["" if field is None else str(field) for field in fields]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if re.search('[,"\r\n]', text) else text
        for text in texts
    )


def test_malformed_records_are_classified_without_affecting_valid_records(
    warehouse, tmp_path
):
    rng = random.Random(0)
    export_dir = tmp_path / "export"
    expected = []
    expected_quarantine = []
    export_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        lines = []
        for _ in range(600):
            record_id, *values = fields = [
                len(expected),
                *(text or None for text in rng.choices(EDGE_CASE_STRINGS, k=2)),
                rng.choice([1, None]),
            ]
            status, fields = rng.choice(
                [
                    ("ok", fields),
                    ("too_few_fields", fields[: rng.randint(1, 3)]),
                    (
                        "too_many_fields",
                        [
                            *fields[:3],
                            rng.choice([1, "bad too"]),
                            *rng.choices(EDGE_CASE_STRINGS, k=rng.randint(1, 2)),
                        ],
                    ),
                    (
                        "bad_value",
                        [*fields[:3], rng.choice(["yes", "1,0", 1.5, 2**31])],
                    ),
                ]
            )
            lines.append(line(fields))
            expected.append(
                (
                    record_id,
                    status,
                    *(value if status == "ok" else None for value in values),
                )
            )
            expected_quarantine += [] if status == "ok" else [(name, status, lines[-1])]
        (export_dir / name).write_text(HEADER + "\n".join(lines), newline="")

    result_df = load_export(str(export_dir), SCHEMA, warehouse, "scores")

    assert_same_rows(result_df, expected)
    assert_same_rows(
        warehouse.quarantine.read("scores").select(
            "file_name", "record_status", "record_text"
        ),
        expected_quarantine,
    )


def test_record_status_is_unaffected_by_column_pruning(spark, tmp_path):
    lines = [
        "x,a,b,1",
        "2,a,b,x",
        '3,5" wide,b',
        "4" + ",x" * 30_000,
        ",,,",
        "",
        "6,a,b,1",
    ]
    (tmp_path / "a.csv").write_text(HEADER + "\n".join(lines))
    (tmp_path / "only a header.csv").write_text(HEADER)
    (tmp_path / "empty.csv").touch()

    status_counts_df = (
        validate_csv(spark, str(tmp_path), SCHEMA).groupBy("record_status").count()
    )

    assert rows_of(status_counts_df) == [
        ("bad_value", 2),
        ("ok", 2),
        ("too_few_fields", 1),
        ("too_many_fields", 1),
    ]


def test_load_fails_when_record_counts_do_not_reconcile(
    warehouse, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(HEADER + "1,a,b,1\n2,a,b,1\n3\n")
    original_replace = Store.replace
    monkeypatch.setattr(
        Store,
        "replace",
        lambda store, name, df: original_replace(store, name, df.limit(1)),
    )

    with pytest.raises(
        WarehouseError, match="3 records, but 1 were stored and 1 quarantined"
    ):
        load_export(str(tmp_path / "a.csv"), SCHEMA, warehouse, "scores")

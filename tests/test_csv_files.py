"""Tests for CSV export round trips and compatibility with other CSV readers."""

import csv

from hypothesis import example, given
from hypothesis import strategies as st

from schoolmark.queries.reports import csv_inferred_scan, csv_round_trip
from schoolmark.sources import csv_files
from schoolmark.sources.csv_files import write_csv, read_csv
from tests.helpers import assert_same_rows, create_df, rows_of

EDGE_CASE_STRINGS = [
    "007",
    " padded\t",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "K\\8",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
]
EDGE_CASE_STRINGS += [
    "NA",
    "null",
    "#1",
    " ",
    "",
    None,
    "École 学园 🦉",
    "x" * 50_000,
    "a\0b",
    chr(0xFEFF) + "mark",
]


def read_with_python(folder):
    """Return a (header, records) pair for each CSV file in an export, parsed with the csv module."""
    parts = []
    for file in sorted(folder.glob("*.csv")):
        with file.open(encoding="utf-8", newline="") as handle:
            header, *records = csv.reader(handle, strict=True)
        parts.append((header, records))
    return parts


@given(
    st.lists(
        st.none() | st.text('ab ,"\\\r\n\t#é', max_size=5), min_size=100, max_size=100
    )
)
@example(EDGE_CASE_STRINGS)
def test_round_trip_preserves_text(spark, tmp_path, texts):
    rows = [(text, position, text) for position, text in enumerate(texts)]
    df = create_df(spark, "first string, position int, last string", rows)

    write_csv(df, str(tmp_path), mode="overwrite")

    assert_same_rows(
        read_csv(spark, str(tmp_path), df.schema),
        [(a or None, n, b or None) for a, n, b in rows],
    )
    records = [record for _, part in read_with_python(tmp_path) for record in part]
    assert_same_rows(records, [(a or "", str(n), b or "") for a, n, b in rows])


def test_nulls_and_empty_strings_are_written_as_empty_fields(spark, tmp_path):
    write_csv(
        create_df(spark, "a string, b string, c double", [(None, "", 0.1 + 0.2)]),
        str(tmp_path),
        mode="overwrite",
    )

    assert [file.read_bytes() for file in tmp_path.glob("*.csv")] == [
        b"a,b,c\n,,0.30000000000000004\n"
    ]


def test_each_file_has_header_and_overwrite_replaces_export(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 2)

    write_csv(spark.range(3, numPartitions=1), str(tmp_path), mode="overwrite")
    assert read_with_python(tmp_path) == [(["id"], [["0"], ["1"]]), (["id"], [["2"]])]

    write_csv(spark.range(0), str(tmp_path), mode="overwrite")
    assert read_with_python(tmp_path) == [(["id"], [])]


def test_schema_inference_keeps_codes_as_strings(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        "code,count,big,pct.2024,flag,blank,long_code\n"
        "0070,1,1,1,true,,1\n"
        "70,,12345678901,1.0E-4,false,,1234567890123456789012\n"
    )

    df = read_csv(spark, str(tmp_path))

    assert list(dict(df.dtypes).values()) == [
        "string",
        "int",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert rows_of(df) == [
        ("0070", 1, 1, 1.0, True, None, "1"),
        ("70", None, 12345678901, 0.0001, False, None, "1234567890123456789012"),
    ]


def test_inferred_and_explicit_schemas_return_same_rows(spark, medium):
    assert_same_rows(csv_inferred_scan(spark, medium), csv_round_trip(spark, medium))

"""Tests for the XLSX reader, using generated workbooks and a single-machine reference implementation."""

import io
import random
import re
import zipfile
from collections import defaultdict
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from schoolmark import DEFAULT_RULES
from schoolmark.functions.cells import CELL_SCHEMA
from schoolmark.jobs.intake import stage_workbooks
from schoolmark.queries import workbooks as queries
from schoolmark.queries.support import sql_definition
from schoolmark.sources import layouts, xlsx
from schoolmark.sources.workbooks import Inbox, scan_cells
from tests.helpers import assert_same_rows, rows_of, sheet, write_inputs
from tests.workbook_builder import build_inbox_rows, build_workbook, zip_parts

SHEETS = layouts.sheet_layouts(DEFAULT_RULES)
SCHOOLS = "SPF Ratings 2019-2024"
DISTRICTS = "DPF Ratings 2019-2024"
CODES = ["DISTRICT_NUMBER", "SCHOOL_NUMBER"]


@pytest.fixture
def cells_of(spark):
    return lambda content: scan_cells(
        sheet(spark, layouts.WORKBOOK_FILES, build_inbox_rows(content))
    )


def build_detail_workbook(*rows):
    headers = SHEETS[layouts.DETAIL].required_headers
    defaults = {"DIST_NUMBER": 7, "INDICATOR": "ACH", "SUBCATEGORY": "All Students"}
    values = [[(defaults | row).get(header) for header in headers] for row in rows]
    return build_workbook({"INDICATOR_DETAIL": [headers, *values]})


def test_maps_column_names_to_headers():
    columns = ["pct_frl_2024", "y2023_final_rating", "pwr_grad_rate_4yr"]
    assert list(map(layouts.column_to_header, columns)) == [
        "PCT_FRL.2024",
        "2023_FINAL_RATING",
        "PWR_GRAD_RATE_4YR",
    ]


def test_validates_every_file_and_quarantines_rejected_files(spark, warehouse):
    valid_workbook = build_workbook(
        {
            "Notes": [["hello"]],
            SCHOOLS: [CODES, [1, 2], [None, ""], [None, None, "no header"], ["x"]],
        }
    )
    # The corrupt files are synthetic.
    archive = zipfile.ZipFile(io.BytesIO(valid_workbook))
    no_content_types = zip_parts(
        {
            name: archive.read(name)
            for name in archive.namelist()
            if name != "[Content_Types].xml"
        }
    )
    cases = [
        (valid_workbook, "ok", 2),
        (
            build_workbook(
                {SCHOOLS: [CODES], DISTRICTS: [["title"], ["DISTRICT_NUMBER"], [1]]}
            ),
            "ok",
            1,
        ),
        (build_workbook({SCHOOLS: [CODES]}), "ok", 0),
        (b"", "unreadable", None),
        (b"<html></html>", "unreadable", None),
        (valid_workbook[:-30], "unreadable", None),
        (valid_workbook[:60] + bytes(20) + valid_workbook[80:], "unreadable", None),
        (zip_parts({"readme.txt": "no workbook"}), "unreadable", None),
        (build_workbook({SCHOOLS: [CODES], "Notes": "<row>"}), "unreadable", None),
        (
            build_workbook({SCHOOLS: '<row><c t="s"><v>4</v></c></row>'}),
            "unreadable",
            None,
        ),
        (
            build_workbook(
                {SCHOOLS: '<row><c t="s"><v>-1</v></c></row>'}, "<si><t>last</t></si>"
            ),
            "unreadable",
            None,
        ),
        (
            build_workbook({SCHOOLS: '<row r="1"/><row r="2"/><row r="2"/>'}),
            "unreadable",
            None,
        ),
        (no_content_types, "unreadable", None),
        (build_workbook({SCHOOLS.lower(): [CODES]}), "no_known_sheet", None),
        (build_workbook({SCHOOLS: []}), "missing_column", None),
        (
            build_workbook(
                {SCHOOLS: [CODES, [1, 2]], DISTRICTS: [["DISTRICT_NUMBER"], [1]]}
            ),
            "missing_column",
            None,
        ),
    ]

    staged = stage_workbooks(
        sheet(
            spark,
            layouts.WORKBOOK_FILES,
            build_inbox_rows(*[case[0] for case in cases]),
        ),
        warehouse,
    )

    validation_results = rows_of(
        staged.verdicts(), "file_id", "file_status", "data_rows"
    )
    assert [result[1:] for result in validation_results] == [case[1:] for case in cases]
    quarantined_df = warehouse.quarantine.read(layouts.WORKBOOK_FILES).select(
        "file_bytes", "file_status"
    )
    assert_same_rows(quarantined_df, [case[:2] for case in cases[3:]])
    assert rows_of(staged.school_ratings, "row_order.*", "district_number") == [
        (1, 2, "1"),
        (1, 5, "x"),
    ]


def test_inbox_includes_files_regardless_of_name_or_size(spark, warehouse, tmp_path):
    inbox = tmp_path / "_inbox"
    names = [
        "a 100%.xlsx",
        "_revised.xlsx",
        ".hidden.xlsx",
        "_late/b.xlsx",
        "_year=2024/c.xlsx",
        "d.xlsx._COPYING_",
    ]
    for name in names:
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(build_workbook({SCHOOLS: [CODES, [1, name]]}))
    (inbox / "empty.xlsx").touch()

    staged = stage_workbooks(Inbox(spark, str(inbox)), warehouse)

    assert_same_rows(
        staged.school_ratings.select("school_number"), [(name,) for name in names]
    )
    assert rows_of(staged.verdicts(), "file_id") == [
        (file_id,) for file_id in range(1, 8)
    ]
    quarantined_df = warehouse.quarantine.read(layouts.WORKBOOK_FILES)
    assert rows_of(quarantined_df, "file_path", "file_status") == [
        (f"file:{inbox}/empty.xlsx", "unreadable")
    ]


def test_large_sheet_is_streamed_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(xlsx, "ROWS_PER_CHUNK", 100)
    monkeypatch.setattr(xlsx, "BYTES_PER_BATCH", 1)

    def measure_peak_memory(row_count):
        files = pa.record_batch(
            {
                "file_bytes": [
                    build_workbook(
                        {SCHOOLS: [CODES, *([1, n] for n in range(row_count))]}
                    )
                ]
            }
        )
        baseline_bytes = pa.total_allocated_bytes()
        rows_read = 0
        peak_bytes = 0
        # Skip the first record, which holds the zipped file itself.
        for batch in islice(
            xlsx.unpack_batches([files], {SCHOOLS: 1}, [SCHOOLS]), 1, None
        ):
            rows_read = rows_read + len(batch["rows"].flatten())
            peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        assert rows_read == row_count
        return peak_bytes

    assert measure_peak_memory(20_000) <= 1.1 * measure_peak_memory(1_000)


def test_corrupt_files_do_not_raise():
    # Simulate corruption by overwriting random bytes in the archive or in the XML inside it.
    rng = random.Random(0)
    valid_workbook = build_workbook(
        {SCHOOLS: [CODES, [1, "x"], [2.5, None]], "Notes": [["hello"]]}
    )
    archive = zipfile.ZipFile(io.BytesIO(valid_workbook))

    def corrupt_bytes(content, replacements):
        corrupted = bytearray(content)
        for _ in range(rng.randrange(3)):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(replacements)
        return bytes(corrupted)

    files = [
        corrupt_bytes(valid_workbook, [0, 1, 12, 14, 127, 255]) for _ in range(3000)
    ]
    for target_part in archive.namelist() * 400:
        parts = {name: archive.read(name) for name in archive.namelist()}
        files.append(
            zip_parts(
                parts | {target_part: corrupt_bytes(parts[target_part], b'-09Aes"<')}
            )
        )

    batches = xlsx.unpack_batches(
        [pa.record_batch({"file_bytes": files})], {SCHOOLS: 1}, [SCHOOLS]
    )

    assert sum(batch["sheet_name"].null_count for batch in batches) == len(files)


def test_parses_all_cell_encodings(cells_of):
    shared_strings = "".join(f"<si><t>{text}</t></si>" for text in CODES) + (
        '<si><r><t xml:space="preserve">two </t></r><r><rPr><i/></rPr><t>runs</t></r><rPh><t>guide</t></rPh></si>'
        "<si><t>a_x000D_b_x005F_x0041_</t></si><si><t/></si>"
    )
    expected_by_xml = {
        '<c t="s"><v>2</v></c>': ("two runs", None, "text"),
        '<c t="s"><v>3</v></c>': ("a\rb_x0041_", None, "text"),
        '<c t="inlineStr"><is><t>0070</t></is></c>': ("0070", None, "text"),
        '<c t="str"><f>A1</f><v>result</v></c>': ("result", None, "text"),
        '<c s="3"><f>1/4</f><v>2.5E-1</v></c>': (None, 0.25, "float"),
        '<c t="b"><v>1</v></c>': (None, 1, "int"),
        "<c><v>0</v></c>": (None, 0, "int"),
    }
    blank_cells = [
        '<c t="e"><v>#N/A</v></c>',
        '<c t="s"><v>4</v></c>',
        '<c s="1"/>',
        "<c><f>A1</f><v/></c>",
    ]
    header = '<c t="s"><v>0</v></c><c t="s"><v>1</v></c>'
    content = build_workbook(
        {
            SCHOOLS: "".join(
                f"<row>{cells}</row>"
                for cells in [header, *expected_by_xml, *blank_cells]
            )
        },
        shared_strings,
    )

    actual = rows_of(
        cells_of(content), "sheet_row", "cell_text", "cell_number", "cell_kind"
    )

    assert actual == [
        (row_number, *cell)
        for row_number, cell in enumerate(expected_by_xml.values(), start=2)
    ]


def test_numeric_column_with_fraction_or_null_is_inferred_as_float(cells_of):
    rows = [
        [*CODES, "fraction", "gap", "mixed", "gap"],
        [1, 1, 1, 1, 1, 5],
        [],
        [2, None, 0.5, None, "-", 5],
    ]

    cells_df = cells_of(build_workbook({SCHOOLS: rows})).where("sheet_row = 2")

    assert dict(rows_of(cells_df, "header", "cell_kind")) == {
        "DISTRICT_NUMBER": "int",
        "SCHOOL_NUMBER": "float",
        "fraction": "float",
        "gap": "float",
        "mixed": "int",
    }


def test_infers_column_types_across_chunks(cells_of):
    rows = [[1, number] for number in range(2 * xlsx.ROWS_PER_CHUNK)]

    cells_df = cells_of(build_workbook({SCHOOLS: [CODES, *rows, [0.5, 1]]}))

    assert rows_of(cells_df.groupBy("header", "cell_kind").count()) == [
        ("DISTRICT_NUMBER", "float", len(rows) + 1),
        ("SCHOOL_NUMBER", "int", len(rows) + 1),
    ]


def test_scans_sheet_with_custom_layout(spark):
    files_df = sheet(
        spark,
        layouts.WORKBOOK_FILES,
        build_inbox_rows(build_workbook({"Staff": [[], [], ["TEACHERS"], [12]]})),
    )

    cells_df = scan_cells(
        files_df, {"staff": layouts.SheetLayout({}, sheet_name="Staff", header_row=3)}
    )

    assert rows_of(cells_df) == [(1, "Staff", 4, "TEACHERS", None, 12, "int")]


def test_reports_missing_columns_and_duplicate_files(spark, tmp_path):
    valid_workbook = build_workbook({SCHOOLS: [CODES]})
    incomplete_workbook = build_workbook({SCHOOLS: [CODES[:1]], DISTRICTS: []})
    input_dir = write_inputs(
        tmp_path,
        workbook_files=build_inbox_rows(
            valid_workbook, incomplete_workbook, valid_workbook, b"", valid_workbook
        ),
    )

    assert rows_of(queries.workbook_missing_columns(spark, input_dir)) == [
        (2, "inbox/2.xlsx", DISTRICTS, "DISTRICT_NUMBER"),
        (2, "inbox/2.xlsx", SCHOOLS, "SCHOOL_NUMBER"),
    ]
    assert rows_of(
        queries.workbook_copies(spark, input_dir), "file_id", "original_id"
    ) == [(3, 1), (5, 1)]


def test_detects_district_rating_columns_per_file(spark, tmp_path):
    headers = [
        "DISTRICT_NUMBER",
        "2020_FINAL_RATING (carried)",
        "2024_PRELIMINARY_RATING",
    ]
    first_workbook = build_workbook(
        {DISTRICTS: [["title"], headers, [70, "-", "x"], [None, "y"]]}
    )
    headers = [
        "2018_FINAL_RATING",
        "2019_final_rating",
        "DISTRICT_NAME",
        "DISTRICT_NUMBER",
    ]
    second_workbook = build_workbook({DISTRICTS: [[], headers, [3, "x", "Elm", "007"]]})
    input_dir = write_inputs(
        tmp_path, workbook_files=build_inbox_rows(first_workbook, second_workbook)
    )

    assert rows_of(queries.workbook_district_history(spark, input_dir)) == [
        (1, 3, "2020_FINAL_RATING (carried)", 2020, "70", None, "-"),
        (2, 3, "2018_FINAL_RATING", 2018, "007", "Elm", "3"),
    ]


def read_reference_sheets(content):
    """Parse a sample workbook's known sheets into {table: (headers, {row number: {header: value}})}."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    parsers = {
        "s": lambda text: shared_strings[int(text)],
        "inlineStr": str,
        None: float,
    }
    sheet_ids = {
        entry.get("name"): entry.get("sheetId")
        for entry in parts["xl/workbook.xml"].iterfind(".//{*}sheet")
    }
    sheets = {}
    for table, layout in SHEETS.items():
        if layout.sheet_name in sheet_ids:
            grid = defaultdict(dict)
            for cell in parts[
                f"xl/worksheets/sheet{sheet_ids[layout.sheet_name]}.xml"
            ].iterfind(".//{*}c"):
                column, row = re.fullmatch(r"(\D+)(\d+)", cell.get("r")).groups()
                if (value := parsers[cell.get("t")]("".join(cell.itertext()))) != "":
                    grid[int(row)][column] = value
            headers = grid[layout.header_row]
            data_row_numbers = [
                row_number for row_number in grid if row_number > layout.header_row
            ]
            rows = {
                row_number: {
                    headers[col]: value for col, value in grid[row_number].items()
                }
                for row_number in data_row_numbers
            }
            sheets[table] = set(headers.values()), rows
    return sheets


@pytest.fixture(scope="module")
def sample_inbox(medium):
    """Return the sample workbooks' expected validation results and cells, computed with the reference reader."""
    validation_results, cells = [], []
    for file in (
        pq.read_table(f"{medium}/workbook_files.parquet").sort_by("file_id").to_pylist()
    ):
        sheets = (
            read_reference_sheets(file["file_bytes"])
            if zipfile.is_zipfile(io.BytesIO(file["file_bytes"]))
            else None
        )
        if not sheets:
            validation_results.append(
                (
                    file["file_id"],
                    "unreadable" if sheets is None else "no_known_sheet",
                    None,
                )
            )
        elif any(
            not headers.issuperset(SHEETS[table].required_headers)
            for table, (headers, _) in sheets.items()
        ):
            validation_results.append((file["file_id"], "missing_column", None))
        else:
            validation_results.append(
                (file["file_id"], "ok", sum(len(rows) for _, rows in sheets.values()))
            )
            for table, (headers, rows) in sheets.items():
                for header in headers:
                    cells += [
                        (file["file_id"], table, *cell)
                        for cell in iter_column_cells(rows, header)
                    ]
    return validation_results, cells


def iter_column_cells(rows, header):
    values = [row.get(header) for row in rows.values()]
    is_float_column = not any(isinstance(v, str) for v in values) and any(
        v is None or v % 1 for v in values
    )
    for row_number, value in zip(rows, values, strict=True):
        if isinstance(value, str):
            yield row_number, header, value, None, "text"
        elif value is not None:
            yield row_number, header, None, value, (
                "float" if is_float_column or value % 1 else "int"
            )


def test_sample_validation_results_match_reference(spark, medium, sample_inbox):
    assert_same_rows(
        queries.workbook_validation(spark, medium).drop("file_path"), sample_inbox[0]
    )


def test_sample_cells_match_reference(spark, medium, sample_inbox):
    expected = [
        (file_id, SHEETS[table].sheet_name, *cell)
        for file_id, table, *cell in sample_inbox[1]
    ]

    assert_same_rows(queries.workbook_scan(spark, medium), expected)

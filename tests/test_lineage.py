"""Tests for the workbook data source and row-level lineage, using synthetic files."""

import json

import pytest

from schoolmark.jobs.lineage import load_inbox, trace
from schoolmark.sources.files import Folder
from schoolmark.sources.workbook_source import (
    InboxFile,
    WorkbookSource,
    bin_pack_files,
    list_files,
    assign_file_ids,
)
from schoolmark.sources.workbooks import Inbox, scan_cells
from tests.helpers import rows_of
from tests.test_workbooks import CODES, SCHOOLS
from tests.workbook_builder import build_workbook


def write_inbox(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def test_source_prunes_columns_without_shuffle(spark, tmp_path, plan_of):
    rows = [[*CODES, "2024_FINAL_RATING", "REMARK"], [7, 1, "a", "b"]]
    inbox = write_inbox(
        tmp_path / "inbox",
        {f"{file_id}.xlsx": build_workbook({SCHOOLS: rows}) for file_id in range(3)},
    )

    cells_df = scan_cells(Inbox(spark, inbox), headers=["SCHOOL_NUMBER", "20??_*"])

    assert set(rows_of(cells_df, "header")) == {
        ("SCHOOL_NUMBER",),
        ("2024_FINAL_RATING",),
    }
    assert "Exchange" not in plan_of(cells_df)
    options = {
        "sheets": json.dumps({SCHOOLS: 1}),
        "columns": '["REMARK"]',
        "bytes_per_task": 1,
    }
    records_df = spark.read.load(
        f"file:{inbox}", WorkbookSource.name(), **options
    ).where("rows IS NOT NULL")
    result_df = records_df.selectExpr("spark_partition_id()", "map_keys(rows[0].cells)")
    assert rows_of(result_df) == [
        (partition_id, ["REMARK"]) for partition_id in range(3)
    ]


def test_empty_inbox_returns_no_cells(spark, tmp_path):
    assert scan_cells(Inbox(spark, str(tmp_path))).collect() == []


def test_list_files_excludes_only_checksum_sidecars_of_existing_files(spark, tmp_path):
    Folder(spark, str(tmp_path)).write_note("a", {})
    (tmp_path / ".b.crc").touch()

    assert (tmp_path / ".a.json.crc").exists()
    assert sorted(file.name for file in list_files(f"file:{tmp_path}")) == [
        ".b.crc",
        "a.json",
    ]
    with pytest.raises(ValueError, match="names no file system"):
        list_files(str(tmp_path))


def test_assigns_unique_file_ids():
    names = [
        "notes.txt",
        "2024/report-12.xlsx",
        "_-3.xlsx",
        "12.xlsx",
        "v2 of 007 (final).xlsx",
        f"{2**63}.xlsx",
    ]
    files = [InboxFile(name, 0, mtime) for mtime, name in enumerate(names)]

    def get_file_ids(order):
        return [
            file_id
            for file_id, _ in sorted(
                assign_file_ids(files[::-1], order).items(),
                key=lambda item: item[1].modified,
            )
        ]

    assert get_file_ids("name") == [13, 12, -3, 14, 7, 15]
    assert get_file_ids("modified") == [1, 2, 3, 4, 5, 6]


def test_bin_packing_groups_small_files_and_isolates_large_file():
    files = {
        file_id: InboxFile("", 10**9 if file_id == 50 else 1000, 0)
        for file_id in range(10_000)
    }

    first_task, *other_tasks = bin_pack_files(
        files, min_tasks=2, bytes_per_task=1 << 20
    )

    assert list(first_task) == [50] and 40 < len(other_tasks) < 60
    assert sorted(
        file_id for task in (first_task, *other_tasks) for file_id in task
    ) == list(files)

"""End-to-end tests for the CLI."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from schoolmark import Rules
from schoolmark.cli import main
from schoolmark.sources import layouts
from schoolmark.sources.csv_files import read_csv
from tests.helpers import build_input_table, rows_of, write_inputs


def test_load_csv_reports_counts_by_status(spark, warehouse, tmp_path):
    (tmp_path / "scores.csv").write_text("code,score\n01,5\n02\n")
    path_args = [
        f"--export={tmp_path}/scores.csv",
        f"--target={warehouse.folder}",
        f"--output={tmp_path}/counts",
    ]

    main(["load-csv", "scores", "--schema=code string, score int", *path_args])

    assert rows_of(read_csv(spark, str(tmp_path / "counts"))) == [
        ("ok", 1),
        ("too_few_fields", 1),
    ]


def test_stream_processes_inbox_in_micro_batches(spark, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for row_order in range(2):
        row = {
            "row_order": row_order,
            "dist_number": "d",
            "sch_number": "ALL",
            "subindicator": "TOTAL",
        }
        table = build_input_table(
            layouts.TOTALS, [row | {"pts_earn_weighted": "21.25"}]
        )
        pq.write_table(table, inbox / f"{row_order}.parquet")

    main(
        [
            "stream",
            "district-totals",
            f"--inbox={inbox}",
            f"--target={tmp_path}/job",
            "--files-per-batch=1",
        ]
    )

    assert "42.5" in capsys.readouterr().out
    assert (tmp_path / "job" / "district_totals" / "batch=1").exists()


def test_named_query_accepts_year_override(spark, tmp_path):
    school = {
        "school_number": "s",
        "district_number": "d",
        "y2025_final_rating": "Turnaround Plan",
    }
    source = write_inputs(
        tmp_path / "source", Rules(year=2025), school_ratings_wide=[school]
    )

    main(
        [
            "query",
            "concern_streaks",
            "--source",
            source,
            "--year=2025",
            "--output",
            str(tmp_path / "streaks"),
        ]
    )

    assert rows_of(
        read_csv(spark, str(tmp_path / "streaks")), "last_year", "is_current"
    ) == [(2025, 1)]


def test_query_fails_if_output_directory_exists(spark, small, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["query", "dim_district", "--source", small, "--output", str(tmp_path)])


def test_rebuild_reports_pause_at_max_outputs(warehouse, small):
    with pytest.raises(SystemExit, match="Paused before"):
        main(
            [
                "rebuild",
                "--source",
                small,
                "--target",
                warehouse.folder,
                "--max-outputs",
                "1",
            ]
        )


def test_analyze_requires_completed_ingest(warehouse):
    with pytest.raises(SystemExit, match="no finished ingest"):
        main(["analyze", "--target", warehouse.folder])

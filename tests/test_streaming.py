"""Tests for streaming jobs with late data, corrections, restarts and replayed micro-batches."""

import itertools
import os
import re
import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.queries.streams import (
    stream_achievement_changes,
    stream_tier_distribution,
    stream_workbook_intake,
)
from schoolmark.queries.workbooks import workbook_validation
from schoolmark.streaming.history import AchievementChangeStream, TierDistributionStream
from schoolmark.streaming.indicators import (
    DistrictTotalsStream,
    EquityAlertStream,
    PerformanceStream,
)
from schoolmark.streaming.intake import WorkbookIntakeStream
from schoolmark.streaming.live_table import LiveTable
from tests.helpers import (
    assert_same_rows,
    cell,
    run_sql_definition,
    create_df,
    build_input_table,
    rows_of,
    sheet,
)
from tests.workbook_builder import build_workbook


@pytest.fixture
def follow(spark, tmp_path):
    """Provide a factory for a streaming job and a function that feeds it a batch and returns its result.

    Each input file's modification time is a month earlier than the previous one's. Every micro-batch runs twice:
    its commit log entry is deleted to simulate a crash just before the commit.
    """

    def create_job(job_type):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        job = job_type(spark, str(input_dir), str(tmp_path / "job"))
        batch_ids = itertools.count()

        def run_batch(*rows):
            batch_id = next(batch_ids)
            pq.write_table(
                build_input_table(job.source, rows), input_dir / f"{batch_id}.parquet"
            )
            mtime = time.time() - timedelta(days=30 * batch_id).total_seconds()
            os.utime(input_dir / f"{batch_id}.parquet", (mtime, mtime))
            job.start().awaitTermination()
            for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
                Path(job.path("checkpoint"), "commits", commit_file).unlink()
            replay_query = job.start()
            replay_query.awaitTermination()
            assert replay_query.lastProgress.batchId == batch_id
            return rows_of(job.result())

        return job, run_batch

    return create_job


def detail(
    row_order, indicator="ACH", group=labels.ALL_STUDENTS, score=None, **overrides
):
    key_fields = {
        "row_order": row_order,
        "sch_number": "s",
        "indicator": indicator,
        "subcategory": group,
    }
    return key_fields | {"pct_pts_earn": cell(score)} | overrides


def test_performance_stream_uses_row_order_not_arrival_order(follow):
    _, run_batch = follow(PerformanceStream)

    assert run_batch(detail(1, "GRO", gro_median_sgp="48")) == []
    assert run_batch(detail(5, score=60, ach_n_valid="30")) == [
        ("s", 2024, None, 60, 30, 48, None, 0)
    ]
    assert run_batch(detail(3, score=10)) == [("s", 2024, None, 60, 30, 48, None, 0)]
    assert run_batch(detail(6)) == [("s", 2024, None, None, None, 48, None, 1)]


def test_backfill_writes_each_row_once_without_sort_or_shuffle(spark, tmp_path):
    job = PerformanceStream(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    df = sheet(
        spark,
        job.source,
        [detail(row_order, score=row_order) for row_order in range(1, 61)],
    )

    assert rows_of(job.backfill(df), "school_code", "ach_pct_pts_earned") == [("s", 60)]
    assert sorted(os.listdir(job.inbox)) == ["delivery=0", "delivery=1", "delivery=2"]
    assert_same_rows(
        spark.read.parquet(job.inbox).select(*job.columns), df.select(*job.columns)
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(40)
    )
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    backfill_plans = [plan for plan in plans if job.path("backfill") in plan]
    assert backfill_plans and not re.search(
        r"\bSort\b|Exchange", "".join(backfill_plans)
    )


def test_backfill_skips_empty_batches_and_rejects_reruns(spark, tmp_path):
    job = PerformanceStream(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    df = sheet(spark, job.source, [detail(1, score=60)])

    assert rows_of(job.backfill(df), "ach_pct_pts_earned") == [(60,)]
    assert len(os.listdir(job.inbox)) == 1
    with pytest.raises(FileExistsError):
        job.backfill(df)


def test_district_totals_count_each_row_exactly_once(follow):
    _, run_batch = follow(DistrictTotalsStream)
    row = {
        "dist_number": "d",
        "sch_number": "ALL",
        "subindicator": "TOTAL",
        "pts_earn_weighted": "2",
    }

    assert run_batch(row | {"row_order": 5, "pct_pts_earn_weighted": cell(60)}) == [
        ("d", 1, 60, 2, 0)
    ]
    assert run_batch(row | {"row_order": 1}) == [("d", 2, 60, 4, 0)]
    assert run_batch(row | {"row_order": 2, "pct_pts_earn_weighted": cell("-")}) == [
        ("d", 3, None, 6, 0)
    ]


def test_late_row_retracts_equity_alert(follow):
    _, run_batch = follow(EquityAlertStream)

    assert (
        run_batch(
            detail(5, group=labels.LOW_INCOME, score=40),
            detail(6, group=labels.DISABILITIES, score=45),
        )
        == []
    )
    assert run_batch(detail(7, score=70)) == [("s", labels.LOW_INCOME, 70, 40, 30)]
    assert run_batch(detail(2, score=60)) == []


def test_late_rating_replaces_previously_counted_rating(follow):
    job, run_batch = follow(TierDistributionStream)

    def make_row(row_order, rating):
        return {
            "row_order": row_order,
            "school_number": "s",
            "district_number": "d",
            "y2024_final_rating": rating,
        }

    assert run_batch(make_row(5, "Turnaround"), make_row(6, "Turnaround")) == [
        (2024, "Turnaround", 1)
    ]
    assert run_batch(make_row(9, "Improvement"), make_row(1, None)) == [
        (2024, "Turnaround", 1)
    ]
    assert run_batch(make_row(2, "Performance")) == [(2024, "Performance", 1)]
    assert rows_of(job.revisions.read()) == [
        ("s", "d", 2024, "Turnaround", "Performance")
    ]
    assert run_batch(make_row(0, "Improvement"), make_row(-1, "Turnaround Plan")) == [
        (2024, "Turnaround", 1)
    ]
    assert rows_of(job.revisions.read()) == []
    assert run_batch(make_row(-2, "-")) == [(2024, "Other/Insufficient", 1)]


@pytest.mark.parametrize("job_type", [TierDistributionStream, AchievementChangeStream])
def test_state_uses_native_operators_and_is_bounded_per_key(
    spark, tmp_path, capsys, job_type
):
    job = job_type(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    rating_row = {
        "school_number": "s",
        "district_number": "d",
        "y2024_final_rating": "Turnaround",
    }
    out_of_range_row = {"school_code": "s", "district_code": "d", "academic_year": 1990}
    Path(job.inbox).mkdir()
    rows = [
        rating_row if job_type is TierDistributionStream else out_of_range_row
    ] * 10_000
    pq.write_table(build_input_table(job.source, rows), Path(job.inbox, "rows.parquet"))

    query = job.start()
    query.awaitTermination()
    query.explain()

    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search("Python|Pandas|Arrow", plan)
    assert (
        len(str(spark.read.format("statestore").load(job.path("checkpoint")).collect()))
        < 2000
    )


def test_late_year_updates_achievement_change_of_next_year(follow):
    job, run_batch = follow(AchievementChangeStream)

    def make_row(row_order, year, points):
        school = {"row_order": row_order, "school_code": "s", "district_code": "d"}
        return school | {"academic_year": year, "achievement_pts": points}

    first_row = ("s", 2019, 50, None, None)
    assert run_batch(make_row(5, 2019, 50), make_row(6, 2024, 70)) == [
        first_row,
        ("s", 2024, 70, 2019, 20),
    ]
    updated_result = run_batch(make_row(7, 2021, 65), make_row(1, 2019, 0))
    assert updated_result == [
        first_row,
        ("s", 2021, 65, 2019, 15),
        ("s", 2024, 70, 2021, 5),
    ]
    assert run_batch(make_row(8, 2021, float("nan"))) == [
        first_row,
        ("s", 2021, None, 2019, None),
        ("s", 2024, 70, 2021, None),
    ]
    assert rows_of(
        job.spark.read.parquet(job.path("changes/batch=1")), "academic_year"
    ) == [(2021,), (2024,)]
    out_of_range_result = run_batch(make_row(10, 1990, 20), make_row(9, 1990, 0))
    assert out_of_range_result[:2] == [
        ("s", 1990, 20, None, None),
        ("s", 2019, 50, 1990, 30),
    ]


def test_micro_batches_do_not_read_full_per_school_tables(spark, small, monkeypatch):
    original_log, tables_read = LiveTable._log, {}

    def track_log_reads(table, batch_id):
        tables_read[Path(table._folder).name] = table
        return original_log(table, batch_id)

    monkeypatch.setattr(LiveTable, "_log", track_log_reads)
    monkeypatch.setattr(AchievementChangeStream, "result", lambda job: None)
    stream_tier_distribution(spark, small)
    stream_achievement_changes(spark, small)

    n_ratings = len(run_sql_definition(small, "school_history"))
    assert tables_read.keys() == {"counts", "revisions", "strays"}
    assert (
        tables_read["strays"].read().isEmpty()
        and original_log(tables_read["revisions"], 2).count() < 0.05 * n_ratings
    )


def test_workbooks_are_staged_once_and_logged_by_utc_date(follow, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    job, run_batch = follow(WorkbookIntakeStream)
    valid_workbook = build_workbook(
        {"SPF Ratings 2019-2024": [["DISTRICT_NUMBER", "SCHOOL_NUMBER"], [1, 2]]}
    )

    def make_file_row(file_id, day, content):
        modified_at = datetime(2025, 1, day, 23, 59, tzinfo=UTC)
        return {
            "file_id": file_id,
            "file_path": "a.xlsx",
            "modified_at": modified_at,
            "file_bytes": content,
        }

    run_batch(
        make_file_row(1, 30, valid_workbook), make_file_row(2, 30, b"not a workbook")
    )

    assert run_batch(make_file_row(3, 1, valid_workbook)) == [
        (date(2025, 1, 1), "ok", 1, len(valid_workbook), 1),
        (date(2025, 1, 30), "ok", 1, len(valid_workbook), 1),
        (date(2025, 1, 30), "unreadable", 1, 14, 0),
    ]
    assert rows_of(
        job.workbooks().school_ratings, "row_order.file_id", "school_number"
    ) == [(1, "2"), (3, "2")]
    assert rows_of(job.workbooks().refused(), "file_id", "file_bytes") == [
        (2, b"not a workbook")
    ]


def test_intake_log_matches_batch_validation_on_sample_data(spark, medium):
    files_df = spark.read.parquet(f"{medium}/workbook_files.parquet").join(
        workbook_validation(spark, medium), "file_id"
    )
    utc_date = F.to_date(F.to_utc_timestamp("modified_at", F.current_timezone()))
    aggregations = [F.count("*"), F.sum(F.length("file_bytes")), F.sum("data_rows")]
    expected_df = files_df.fillna(0).groupBy(utc_date, "file_status").agg(*aggregations)

    assert_same_rows(stream_workbook_intake(spark, medium), expected_df)


def test_live_table_reads_from_latest_snapshot(spark, tmp_path):
    schema = "key string, n int"
    table = LiveTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"b": 0, "c": 2}, {"a": 3}, {}, {"c": 0, "b": 5}, {"d": 6}]
    ):
        table.upsert(
            create_df(spark, schema, changes.items()), batch_id, remove=F.col("n") == 0
        )
        expected = {key: n for key, n in (expected | changes).items() if n}
        assert rows_of(table.read()) == sorted(expected.items())

    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }
    (tmp_path / "batch=5" / "_SUCCESS").unlink()
    assert rows_of(table.read()) == [("a", 3), ("b", 5)]

"""Query tests on a small synthetic set of schools, with hand-calculated expected results."""

import csv
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from schoolmark.jobs.analysis import SUMMARY_HEADER, export_names
from schoolmark.jobs.ingest import load_star
from schoolmark.labels import ALL_STUDENTS, DISABILITIES, LOW_INCOME, MULTILINGUAL
from schoolmark.queries import reports
from schoolmark.queries.catalog import all_queries
from schoolmark.sources import layouts
from tests.helpers import assert_same_rows, cell, rows_of, write_inputs

QUERIES = all_queries()
DISTINCTION = "Accredited w/ Distinction"
PLAN = "Accredited: Improvement Plan"
DISTRICT_BY_SCHOOL = {
    "a": ("d", "Elm"),
    "b": ("d", "ELM"),
    "c": ("e", "Oak"),
    "n": ("d", "Elm"),
}


def detail(school, score=None, group=ALL_STUDENTS, indicator="ACH", **overrides):
    district, district_name = DISTRICT_BY_SCHOOL[school]
    identifiers = {
        "dist_number": district,
        "dist_name": district_name,
        "sch_number": school,
        "sch_name": school.upper(),
    }
    return (
        identifiers
        | {"indicator": indicator, "subcategory": group, "pct_pts_earn": cell(score)}
        | overrides
    )


def total(school, score, earned, eligible):
    points = {
        "pct_pts_earn_weighted": cell(score),
        "pts_earn_weighted": earned,
        "pts_elig_weighted": eligible,
    }
    return {"dist_number": "d", "sch_number": school, "subindicator": "TOTAL"} | points


def make_rating_row(school, district, scores, ratings=("Performance",) * 3):
    row = {"school_number": school, "district_number": district}
    for year, score, rating in zip((2022, 2023, 2024), scores, ratings, strict=True):
        row |= {
            layouts.rating_column(year): rating,
            layouts.score_column(year): cell(score),
        }
    return row


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


INPUTS = {
    "indicator_detail": [
        detail("a", 60, ach_n_valid="30", ach_percentile=cell("1%")),
        detail("a", 39, LOW_INCOME, ach_n_valid="25"),
        detail("a", 40, MULTILINGUAL),
        detail("a", 30, DISABILITIES),
        detail("a", indicator="GRO", gro_median_sgp="50", gro_n_valid="30"),
        detail(
            "a",
            group=LOW_INCOME,
            indicator="GRO",
            gro_median_sgp="55",
            gro_n_valid="10",
        ),
        detail("b", "1%"),
        detail("b", 50, ach_n_valid="10"),
        detail("b", "-", LOW_INCOME),
        detail("c", ach_n_valid="40"),
        detail("c", 20, LOW_INCOME),
        detail("c", group="4 YEAR", indicator="PWR", pwr_grad_rate_4yr=cell(90)),
    ],
    "detail_reissue": [detail("a", 65, ach_n_valid="30"), detail("n", 70)],
    "indicator_totals": [
        total("a", 58, "29", "50"),
        total("b", 40, "1", "3"),
        total("ALL", 55, "11", "20"),
    ],
    # In both years, only one of the five changes is nonzero, so it is exactly two standard deviations from the mean.
    "school_ratings_wide": [
        make_rating_row(
            "a",
            "d",
            (50, 50, 60),
            ("Improvement", "Improvement", "Priority Improvement"),
        ),
        make_rating_row(
            "b", "d", (50, 40, 40), ("Improvement", "Improvement", "Turnaround")
        ),
        make_rating_row("c", "e", (70, 70, 70)),
        make_rating_row("0c", "e", (80, 80, 80)),
        make_rating_row("gone", "f", (90, 90, 90)),
    ],
    "district_ratings_wide": make_records(
        "district_number y2024_final_rating y2023_final_rating",
        ("d", DISTINCTION),
        ("e", PLAN),
        ("d", "Turnaround", " accredited"),
        ("g", "Not Accredited"),
    ),
    "district_directory": make_records(
        "district_code district_name locale_type", ("d", "Elm", "Urban"), ("e",)
    ),
    "school_directory": make_records(
        "school_code school_name district_code school_type",
        ("a", "A", "d", "Charter"),
        ("b", "B", "d"),
        ("a", "A", "nowhere", "Traditional"),
    ),
    "school_indicators": make_records(
        "school_code district_code academic_year achievement_pts performance_tier growth_mgp graduation_rate "
        "dropout_rate postsecondary_rate",
        ("a", "d", 2023, 50),
        ("a", "d", 2024, 60, "Turnaround", 40, 90, 10, 50),
        ("b", "d", 2023, 50),
        ("b", "d", 2024, 50, "Accredited", float("nan")),
        *((school, "e", year, 50) for school in "vwx" for year in (2023, 2024)),
    ),
    "subgroup_scores": make_records(
        "school_code academic_year subgroup achievement_pts n_students",
        ("a", 2023, "All", 50, 100),
        ("a", 2023, "FRL", 40, 30),
        ("a", 2024, "All", 60, 100),
        ("a", 2024, "FRL", 35, 10),
        ("a", 2024, "White", 70, 50),
        ("b", 2024, "All", 50, 15),
    ),
}

# For these queries, the expected results cover only the rows that match the filter.
REPORT_FILTERS = {
    "ratings_report": "district_code = 'd' AND academic_year = 2024",
    "suppression_profile": f"subgroup = '{LOW_INCOME}'",
    "district_overview": "academic_year = 2024",
    "dashboard_run": "district_code = 'd'",
    "district_rollup": "district_code = 'd' AND academic_year = 2024",
    "district_composite": "district_code = 'd' AND academic_year = 2024",
    "indicator_changes": "school_code IN ('a', 'b')",
    "locale_breakdown": "academic_year = 2024",
}

EXPECTED = {
    "tier_transitions": [
        (2023, "Improvement", "Improvement", 2, 100),
        (2023, "Performance", "Performance", 3, 100),
        (2024, "Improvement", "Priority Improvement", 1, 50),
        (2024, "Improvement", "Turnaround", 1, 50),
        (2024, "Performance", "Performance", 3, 100),
    ],
    "district_tier_distribution": [
        (2023, "Accredited", 1),
        (2024, DISTINCTION, 1),
        (2024, "Improvement", 1),
        (2024, "Other", 1),
    ],
    "district_accreditation": [
        ("d", 2023, None, " accredited", "Accredited", 1, 100),
        ("d", 2024, None, DISTINCTION, DISTINCTION, 1, 100 / 3),
        ("e", 2024, None, PLAN, "Improvement", 1, 100 / 3),
        ("g", 2024, None, "Not Accredited", "Other", 1, 100 / 3),
    ],
    "anomaly_counts": [(10, 2, 1, 1, 1, 0)],
    "anomaly_points": [
        ("a", "d", 60, 10, "spike"),
        ("b", "d", 40, 0, "normal"),
        ("c", "e", 70, 0, "normal"),
        ("0c", "e", 80, 0, "normal"),
        ("gone", "f", 90, 0, "normal"),
    ],
    "anomaly_report": [
        ("a", None, "d", 2024, 60, 10, 2, 1, "spike"),
        ("b", None, "d", 2023, 40, -10, -2, 1, "drop"),
    ],
    "ratings_report": [
        (
            "SCHOOL",
            "d",
            "a",
            None,
            2024,
            "Priority Improvement",
            60,
            "Priority Improvement",
        ),
        ("SCHOOL", "d", "b", None, 2024, "Turnaround", 40, "Turnaround"),
        ("DISTRICT", "d", None, None, 2024, DISTINCTION, None, "Other/Insufficient"),
        ("DISTRICT", "d", None, None, 2024, "Turnaround", None, "Turnaround"),
    ],
    "chart_exports": [
        ("chart_tier_share", 12, 5),
        ("chart_concern_trend", 3, 6),
        ("chart_anomaly_points", 5, 5),
        ("chart_change_histogram", 40, 4),
        ("chart_sigma_band", 1, 6),
        ("chart_subgroup_means", 4, 3),
        ("chart_gap_points", 1, 4),
    ],
    "gap_counts": [(2, 1, 0, 1)],
    "subgroup_means": [
        ("All students", 2, 80),
        ("FRL eligible", 1, 39),
        ("Multilingual", 1, 40),
        ("Students w/ IEP", 1, 30),
    ],
    "gap_points": [("a", 60, 21, 1)],
    "growth_gaps": [("a", LOW_INCOME, "d", 50, 55, -5, 10, 1)],
    "suppression_profile": [
        ("d", "ACH", LOW_INCOME, 2, 1, 1, 50),
        ("d", "GRO", LOW_INCOME, 1, 0, 1, 0),
        ("e", "ACH", LOW_INCOME, 1, 0, 1, 0),
    ],
    "district_equity_gaps": [
        ("d", "Elm", 2024, "FRL", 1, 21, 21, 1, 100),
        ("d", "Elm", 2024, "ELL", 1, 20, 20, 0, 0),
        ("d", "Elm", 2024, "IEP", 1, 30, 30, 1, 100),
    ],
    "district_name_variants": [
        ("d", "Elm", 6, 1, 1),
        ("d", "ELM", 3, 7, 0),
        ("e", "Oak", 3, 10, 1),
    ],
    "duplicate_score_conflicts": [("b", 2, 100, 50)],
    "unmatched_history_codes": [
        ("SCHOOL", "0c", 3, 2024, 1, "c"),
        ("SCHOOL", "gone", 3, 2024, 0, None),
        ("DISTRICT", "g", 1, 2024, 0, None),
    ],
    "composite_reconciliation": [
        ("a", 58, 58, 60, 0, -2),
        ("b", 40, 100 / 3, 40, 6.7, 0),
    ],
    "repair_impact": [
        ("ach_percentile", 0, 1, 2),
        ("grad_rate_4yr", 1, 0, 2),
        ("rating_final", 3, 0, 0),
        *(
            (column, 0, 0, 3)
            for column in ("ach_pct_pts_earned", "grad_rate_5yr", "pwr_rate")
        ),
        *((column, 0, 0, 3) for column in ("pct_pts_earned", "pct_pts_earned_wtd")),
    ],
    "quality_report": [
        ("a", "A", "Elm", 2024, 0, 0, 1, 0, "Complete"),
        ("b", "B", "Elm", 2024, 0, 1, 1, 1, "Flag - Small N"),
        ("c", "C", "Oak", 2024, 1, 1, 1, 0, "Incomplete - No Composite"),
    ],
    "district_overview": [
        ("d", 2024, DISTINCTION, 2, 0, 0, 1, 1, 0, 50),
        ("e", 2024, PLAN, 2, 2, 0, 0, 0, 0, 75),
        ("f", 2024, None, 1, 1, 0, 0, 0, 0, 90),
        ("g", 2024, "Not Accredited", 0, 0, 0, 0, 0, 0, None),
    ],
    "high_risk_schools": [
        ("b", "B", "d", "Elm", "Turnaround", 40, 1, 1),
        ("a", "A", "d", "Elm", "Priority Improvement", 58, 0, 2),
    ],
    "anomaly_equity_watchlist": [
        ("a", "d", None, 10, 2, "spike", 21, 2, "Complete", 1)
    ],
    "dashboard_kpis": [
        (2022, 5, 0, 68, 60, 0, 0),
        (2023, 5, 1, 66, 60, 0, 1),
        (2024, 5, 3, 68, 60, 2, 1),
    ],
    "dashboard_run": [
        (2022, "d", 2, 50, 0, None, 0, 0),
        (2023, "d", 2, 45, 0, None, 1, 0),
        (2024, "d", 2, 50, 2, "b", 1, 1),
    ],
    "reissue_errata": [
        ("a", "ach_pct_pts_earned", 60, 65, "revised"),
        ("a", "ach_percentile", 100, None, "withdrawn"),
        ("a", "gro_median_sgp", 50, None, "withdrawn"),
        ("n", "ach_pct_pts_earned", None, 70, "added"),
        ("n", "ach_all", None, 70, "added"),
        ("n", "n_size_flag", None, 1, "added"),
        *(
            ("n", f"large_gap_{group}", None, 0, "added")
            for group in ("frl", "ell", "iep")
        ),
    ],
    "district_rollup": [("d", 2024, 55, 40, 90, 10, 50, 2, 1, 50)],
    "district_composite": [("d", 2024, 16.5, 12, 18, 9, 5, 60.5)],
    "indicator_anomalies": [("a", 2024, "achievement", 2023, 50, 60, 10, 2, "spike")],
    "indicator_changes": [
        ("a", 2024, "achievement", 2023, 50, 60, 10, 2, 1, "spike"),
        ("b", 2024, "achievement", 2023, 50, 50, 0, -0.5, 0, ""),
    ],
    "subgroup_gap_trend": [
        ("a", "FRL", 2023, 10, None, None, 0, 0),
        ("a", "FRL", 2024, 25, 2023, 15, 1, 1),
        ("a", "White", 2024, -10, None, None, None, 0),
    ],
    "locale_breakdown": [
        (2024, "total", "All", "All", 5, 1, 52, 40),
        (2024, "by_locale", "Urban", "All", 2, 1, 55, 40),
        (2024, "by_locale", "Unknown", "All", 3, 0, 50, None),
        (2024, "by_type", "All", "Charter", 1, 1, 60, 40),
        (2024, "by_type", "All", "Unknown", 4, 0, 50, None),
        (2024, "by_both", "Urban", "Charter", 1, 1, 60, 40),
        (2024, "by_both", "Urban", "Unknown", 1, 0, 50, None),
        (2024, "by_both", "Unknown", "Unknown", 3, 0, 50, None),
    ],
    "constraint_audit": [
        ("district_directory", 2, "not_null", "district_name"),
        ("school_directory", 3, "unique", "school_code"),
        ("school_directory", 3, "foreign_key", "district_code"),
        *(
            ("school_indicators", row_number, "foreign_key", "school_code")
            for row_number in range(5, 11)
        ),
    ],
    "declared_facts_build": [
        ("a", 2023, "d", None, None, 0, 0, None, 0, "Accredited", 0, 0, 0),
        ("a", 2024, "d", 62, "Turnaround", 0, 1, 60.5, 50, DISTINCTION, 1, 1, 0),
        ("b", 2023, "d", None, None, 0, 0, None, 0, "Accredited", 0, 0, 0),
        ("b", 2024, "d", None, "Accredited", 1, 0, 60.5, 50, DISTINCTION, 1, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("example"), **INPUTS)


@pytest.fixture(scope="module")
def results(spark, example):
    """Yield a future for each query's rows, keyed by name. Small queries mostly wait, so run them concurrently."""

    def run_query(name):
        return (
            QUERIES[name](spark.newSession(), example)
            .where(REPORT_FILTERS.get(name, "true"))
            .collect()
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


def snapshot_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("*")}


def test_district_count_kpi_matches_tier_distribution_total(spark, medium):
    tier_totals_df = (
        QUERIES["district_tier_distribution"](spark, medium)
        .groupBy("academic_year")
        .sum("n")
    )

    assert_same_rows(
        QUERIES["dashboard_kpis"](spark, medium).select("academic_year", "n_districts"),
        tier_totals_df,
    )


@pytest.mark.parametrize(
    "report", sorted(export_names().keys() - {"tier_distribution"})
)
def test_exports_report_header_and_rows_to_csv(
    spark, example, warehouse, monkeypatch, report
):
    monkeypatch.setattr(reports, "scratch_warehouse", lambda _: warehouse)

    report_df = QUERIES[report](spark, example)

    exported_rows = []
    for file in Path(warehouse.exports.path(export_names()[report])).glob("*.csv"):
        header, *rows = csv.reader(file.read_text().splitlines())
        assert header == list(
            SUMMARY_HEADER if report == "summary_stats" else report_df.columns
        )
        exported_rows += rows
    assert exported_rows
    assert_same_rows(
        exported_rows,
        [
            ["" if value is None else str(value) for value in row]
            for row in report_df.collect()
        ],
    )

"""Queries that parse, validate and load XLSX workbooks into the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.jobs.ingest import load_star
from schoolmark.jobs.intake import stage_workbooks
from schoolmark.operators.filters import drop_missing
from schoolmark.plans.reports import school_report
from schoolmark.queries.support import scratch_warehouse
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder
from schoolmark.sources.workbooks import (
    Workbooks,
    find_duplicate_files,
    scan_cells,
    parse_workbooks,
)


def workbook_validation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check each workbook for readability, known sheets and required columns, and quarantine rejected files."""
    workbooks = stage_workbooks(
        _read_workbook_files(spark, folder, rules),
        scratch_warehouse(spark),
        rules,
        tables=[],
    )
    return workbooks.verdicts().select(
        "file_id", "file_path", "file_status", "data_rows"
    )


def workbook_scan(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every cell in the known sheets of accepted workbooks, with its position and type."""
    return scan_cells(
        _read_workbook_files(spark, folder, rules), layouts.sheet_layouts(rules)
    )


def workbook_district_history(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot district rating sheets with differing year columns into a single long-format history."""
    ratings = Workbooks(
        parse_workbooks(
            _read_workbook_files(spark, folder, rules),
            rules,
            [layouts.DISTRICT_RATINGS],
        )
    ).district_ratings
    return drop_missing(ratings, ["district_code"]).select(
        "row_order.*",
        "header",
        "academic_year",
        "district_code",
        "district_name",
        "final_rating",
    )


def ingest_workbooks(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load all accepted workbooks into the star schema and return each school's results."""
    warehouse = scratch_warehouse(spark)
    star = load_star(
        stage_workbooks(_read_workbook_files(spark, folder, rules), warehouse, rules),
        warehouse,
        rules,
    )
    return school_report(star).select(
        "school_code",
        "school_name",
        "district_code",
        "district_name",
        "ach_pct_pts_earned",
        "ach_n_valid",
        "gro_median_sgp",
        "composite_score",
        "final_rating",
        "performance_tier",
        "n_size_flag",
    )


def workbook_missing_columns(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the required headers missing from each rejected workbook, so the sender knows what to resubmit."""
    rejected_df = Workbooks(
        parse_workbooks(_read_workbook_files(spark, folder, rules), rules, tables=[])
    ).refused()
    return rejected_df.select("file_id", "file_path", F.inline("missing_headers"))


def workbook_copies(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate files and pair each with the first byte-identical file."""
    return find_duplicate_files(_read_workbook_files(spark, folder, rules))


def _read_workbook_files(spark: SparkSession, folder: str, rules: Rules) -> DataFrame:
    return InputFolder(spark, folder, rules).table(layouts.WORKBOOK_FILES)

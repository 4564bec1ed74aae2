"""Individual dashboard exports and CSV read/write queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from schoolmark.jobs.analysis import SUMMARY_HEADER, export_names
from schoolmark.plans import reports
from schoolmark.plans.equity import school_gaps
from schoolmark.plans.scorecards import school_results
from schoolmark.queries.support import scratch_warehouse, resolve_star
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import cut_lineage
from schoolmark.sources import layouts
from schoolmark.sources.csv_files import read_csv
from schoolmark.sources.inputs import InputFolder
from schoolmark.sources.warehouse import CsvStore


def school_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export each school's measures, composite score, rating and tier."""
    return _exported(
        "school_report",
        reports.school_report(resolve_star(spark, folder, rules)),
        rules,
    )


def district_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export each district's rating, enrollment and demographic percentages."""
    return _exported(
        "district_report",
        reports.district_report(resolve_star(spark, folder, rules)),
        rules,
    )


def district_report_repaired(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the district report with exactly one row per district, using its own composite score."""
    return reports.district_report(resolve_star(spark, folder, rules.repaired()))


def ratings_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export the school and district rating history, including each rating's tier."""
    return _exported(
        "ratings_report",
        reports.ratings_report(resolve_star(spark, folder, rules)),
        rules,
    )


def anomaly_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export the score changes flagged as anomalies."""
    return _exported(
        "anomaly_report",
        reports.anomaly_report(resolve_star(spark, folder, rules)),
        rules,
    )


def equity_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export every school's subgroup scores, gaps and large-gap flags."""
    return _exported(
        "equity_report",
        reports.equity_report(resolve_star(spark, folder, rules)),
        rules,
    )


def equity_analysis(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export the names and achievement gaps of schools that have an all-students score."""
    equity_df = reports.equity_report(resolve_star(spark, folder, rules))
    return _exported("equity_analysis", reports.equity_analysis(equity_df), rules)


def quality_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export every school's missing-data flags and completeness status."""
    return _exported(
        "quality_report",
        reports.quality_report(resolve_star(spark, folder, rules)),
        rules,
    )


def summary_stats(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export the twelve summary statistics."""
    star = resolve_star(spark, folder, rules)
    summary_df = reports.summary_stats(
        school_results(star), reports.anomaly_report(star), school_gaps(star), rules
    )
    return _exported("summary_stats", summary_df, rules, SUMMARY_HEADER)


def csv_round_trip(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export the school directory and read it back with its schema; only empty strings change, becoming null."""
    return _export_directory(spark, folder, rules).read(layouts.SCHOOL_DIRECTORY)


def csv_inferred_scan(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export the school directory and read it back with an inferred schema."""
    return read_csv(
        spark, _export_directory(spark, folder, rules).path(layouts.SCHOOL_DIRECTORY)
    )


def _exported(
    report_name: str, rows: DataFrame, rules: Rules, header: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint, export and return a report; reading the CSV back would turn empty strings into nulls."""
    rows = cut_lineage(rows)
    exports = scratch_warehouse(rows.sparkSession).exports
    exports.replace(
        export_names(rules)[report_name], rows.toDF(*header) if header else rows
    )
    return rows


def _export_directory(spark: SparkSession, folder: str, rules: Rules) -> CsvStore:
    exports = scratch_warehouse(spark).exports
    exports.replace(
        layouts.SCHOOL_DIRECTORY,
        InputFolder(spark, folder, rules).table(layouts.SCHOOL_DIRECTORY),
    )
    return exports

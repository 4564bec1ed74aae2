"""Queries that provide the data for the dashboard pages."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.plans import dashboard, reports
from schoolmark.queries.support import resolve_star
from schoolmark.rules import DEFAULT_RULES, Rules


def district_overview(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each district's rating, school tiers and mean score per year."""
    return dashboard.district_overview(resolve_star(spark, folder, rules))


def district_accreditation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each district's yearly accreditation class and the share of all districts in that class."""
    return dashboard.district_accreditation(
        resolve_star(spark, folder, rules).district_ratings
    )


def high_risk_schools(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each district's Turnaround and Priority Improvement schools, worst first."""
    return dashboard.high_risk_schools(
        reports.school_report(resolve_star(spark, folder, rules))
    )


def anomaly_equity_watchlist(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reporting year's anomalies with each school's equity gaps and data quality."""
    return dashboard.anomaly_equity_watchlist(resolve_star(spark, folder, rules))


def dashboard_kpis(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the KPI cards for each year in the year slicer: schools, districts, scores, concern and anomalies."""
    return dashboard.yearly_kpis(resolve_star(spark, folder, rules))

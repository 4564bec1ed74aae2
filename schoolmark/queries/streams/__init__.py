"""Queries that backfill each streaming job from its full input."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import new_scratch_path
from schoolmark.sources.inputs import InputFolder
from schoolmark.streaming.history import AchievementChangeStream, TierDistributionStream
from schoolmark.streaming.indicators import (
    DistrictTotalsStream,
    EquityAlertStream,
    PerformanceStream,
)
from schoolmark.streaming.intake import WorkbookIntakeStream
from schoolmark.streaming.job import StreamJob


def stream_workbook_intake(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate and stage workbooks as they arrive, and return the daily intake log."""
    return _run_backfill(WorkbookIntakeStream, spark, folder, rules)


def stream_performance_upsert(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert each school's latest achievement and growth as rows and corrections arrive."""
    return _run_backfill(PerformanceStream, spark, folder, rules)


def stream_district_totals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update each district's composite score and summed points as totals rows arrive."""
    return _run_backfill(DistrictTotalsStream, spark, folder, rules)


def stream_equity_alerts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Track large achievement gaps as baseline and subgroup rows arrive independently."""
    return _run_backfill(EquityAlertStream, spark, folder, rules)


def stream_tier_distribution(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update yearly tier counts as rating rows arrive, without counting duplicates."""
    return _run_backfill(TierDistributionStream, spark, folder, rules)


def stream_achievement_changes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update year-over-year achievement changes, handling late-arriving data and corrections."""
    return _run_backfill(AchievementChangeStream, spark, folder, rules)


def _run_backfill(
    job_class: type[StreamJob], spark: SparkSession, folder: str, rules: Rules
) -> DataFrame:
    job = job_class(
        spark,
        new_scratch_path(spark, "inbox"),
        new_scratch_path(spark, "stream"),
        rules,
    )
    return job.backfill(InputFolder(spark, folder, rules).table(job.source))

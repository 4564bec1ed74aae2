"""Multi-year rating trend queries."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.plans import dashboard, families, trends
from schoolmark.queries.support import resolve_star
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources.inputs import InputFolder


def school_trend(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each school's tier, score change and prior rating by year."""
    return trends.school_trend(resolve_star(spark, folder, rules).school_history)


def tier_distribution(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count schools by year and tier."""
    return trends.tier_distribution(
        resolve_star(spark, folder, rules).school_history, rules
    )


def tier_share(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the percentage of each year's rated schools in each tier, ordered for the stacked chart."""
    return trends.tier_share(resolve_star(spark, folder, rules).school_history, rules)


def concern_trend(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Schools per tier with a row per year, to follow Turnaround and Priority Improvement."""
    return trends.concern_trend(
        resolve_star(spark, folder, rules).school_history, rules
    )


def tier_transitions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize schools' tier transitions between consecutive ratings."""
    return trends.tier_transitions(school_trend(spark, folder, rules))


def concern_streaks(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each school's unbroken runs of years in Turnaround or Priority Improvement."""
    return trends.concern_streaks(
        resolve_star(spark, folder, rules).school_history, rules
    )


def linked_districts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group districts connected by shared schools, so history can be aggregated without double counting."""
    return families.linked_districts(InputFolder(spark, folder, rules).school_ratings)


def district_tier_distribution(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct districts by year and accreditation class."""
    return dashboard.district_classes(resolve_star(spark, folder, rules))

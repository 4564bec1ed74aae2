"""Data quality and business rule validation queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from schoolmark.plans import facts, history, quality
from schoolmark.queries.support import resolve_star
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder


def data_quality(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each school's missing indicators, small-group flag and completeness status."""
    return quality.data_quality(resolve_star(spark, folder, rules))


def rating_tiers(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each distinct rating and its assigned tier, for validating the tier rules."""
    inputs = InputFolder(spark, folder, rules)
    return quality.rating_tiers(
        inputs.school_ratings, inputs.table(layouts.DISTRICT_RATINGS)
    )


def district_name_variants(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each district's name variants and identify the one used in the dimension table."""
    return quality.district_name_variants(InputFolder(spark, folder, rules).detail)


def duplicate_score_conflicts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find schools whose scorecard and equity report scores differ because of conflicting duplicate rows."""
    return quality.duplicate_score_conflicts(
        InputFolder(spark, folder, rules).detail, rules
    )


def unmatched_history_codes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find rating history codes that match no school or district, and suggest a likely match."""
    return quality.unmatched_history_codes(resolve_star(spark, folder, rules))


def composite_reconciliation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each school's published composite with its weighted points and rating history score."""
    inputs = InputFolder(spark, folder, rules)
    ratings_df = history.current_school_history(inputs.school_ratings, rules)
    return quality.composite_reconciliation(
        facts.school_totals(inputs.totals, rules), ratings_df
    )


def repair_impact(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count, per column, the school fact rows that change when repairs are enabled."""
    star = resolve_star(spark, folder, replace(rules, repair=False))
    return quality.repair_impact(star.fact_performance, star.fact_performance_repaired)


def approx_coverage_counts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return approximate distinct counts of schools and districts per indicator and student group."""
    return quality.coverage_counts(InputFolder(spark, folder, rules).detail)

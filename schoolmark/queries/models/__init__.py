"""Queries that fit models for score thresholds, expected scores, peer groups and risk."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.plans import feeds, models
from schoolmark.queries.support import resolve_star
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder


def rating_cut_points(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the score thresholds that best separate the published tiers in each year."""
    return models.rating_cut_points(resolve_star(spark, folder, rules).school_history)


def expected_district_score(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict each district's composite score from its demographics, to identify districts that outperform it."""
    return models.expected_district_score(
        resolve_star(spark, folder, rules).fact_district_performance
    )


def district_peer_groups(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster districts into eight peer groups by student demographics and compute each group's mean score."""
    return models.district_peer_groups(
        resolve_star(spark, folder, rules).fact_district_performance
    )


def concern_risk_model(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """From earlier years alone, each school's chance of Priority Improvement or Turnaround this year."""
    feed_df = InputFolder(spark, folder, rules).table(layouts.SCHOOL_INDICATORS)
    return models.concern_risk(feeds.corrected_school_years(feed_df), rules)

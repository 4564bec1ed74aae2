"""Queries for the star schema's dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.plans import facts
from schoolmark.queries.support import resolve_star
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources.inputs import InputFolder


def dim_district(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the district dimension, using the first name seen for each district."""
    return resolve_star(spark, folder, rules).dim_district


def dim_school(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the school dimension, using the name, district and attributes from each school's first row."""
    return resolve_star(spark, folder, rules).dim_school


def school_totals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each school's composite percentages and total weighted points."""
    return facts.school_totals(InputFolder(spark, folder, rules).totals, rules)


def fact_performance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each school's all-students achievement, growth and composite score."""
    return resolve_star(spark, folder, rules).fact_performance


def fact_performance_repaired(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the school fact table with graduation rates and ratings populated, and '1%' parsed as one percent."""
    return resolve_star(spark, folder, rules).fact_performance_repaired


def fact_district_performance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each district's composite score, points, enrollment and demographics."""
    return resolve_star(spark, folder, rules).fact_district_performance


def fact_subgroup(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return achievement and growth per school for five student groups."""
    return resolve_star(spark, folder, rules).fact_subgroup


def fact_ratings_over_time(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rating history of every school and district, with one row per year."""
    return resolve_star(spark, folder, rules).fact_ratings_over_time


def fact_subgroup_repaired(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return subgroup facts with small groups flagged by each row's own count, and '1%' parsed as one percent."""
    return resolve_star(spark, folder, rules.repaired()).fact_subgroup


def fact_ratings_over_time_repaired(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rating history with district ratings deduplicated to the first per district and year."""
    return resolve_star(spark, folder, rules.repaired()).fact_ratings_over_time

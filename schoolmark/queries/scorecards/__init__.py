"""School and district scorecard queries."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.plans import scorecards
from schoolmark.queries.support import resolve_star
from schoolmark.rules import DEFAULT_RULES, Rules


def school_performance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each school's measures, names, published rating and rating tier."""
    return scorecards.school_performance(resolve_star(spark, folder, rules))


def school_performance_stored_rating(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the scorecard from the repaired fact table, with exactly one row per school."""
    return scorecards.school_performance_stored_rating(
        resolve_star(spark, folder, rules)
    )


def indicator_breakdown(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each school's indicators, flagging bright spots and high achievement with low growth."""
    return scorecards.indicator_breakdown(resolve_star(spark, folder, rules))


def district_summary(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each district's demographics and its schools' tier counts, mean scores and Performance tier share."""
    return scorecards.district_summary(resolve_star(spark, folder, rules))


def school_performance_repaired(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one scorecard row per school, using the history rating and score recorded under its own district."""
    return scorecards.school_performance(resolve_star(spark, folder, rules.repaired()))

"""Queries for equity gaps between student subgroups."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.plans import equity
from schoolmark.queries.support import resolve_star
from schoolmark.rules import DEFAULT_RULES, Rules


def equity_gaps(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each school's achievement gaps for low-income, multilingual and disabled students."""
    return equity.equity_gaps(resolve_star(spark, folder, rules))


def gap_counts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the schools with a large gap for each subgroup."""
    return equity.gap_counts(
        equity.school_gaps(resolve_star(spark, folder, rules)), rules
    )


def subgroup_means(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean achievement for all students and for three subgroups."""
    return equity.subgroup_means(
        equity.school_gaps(resolve_star(spark, folder, rules)), rules
    )


def gap_points(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the equity scatter plot data: overall achievement versus the low-income gap."""
    return equity.gap_points(
        equity.school_gaps(resolve_star(spark, folder, rules)), rules.gap_groups[0]
    )


def growth_gaps(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each subgroup's growth with its school's overall growth."""
    return equity.growth_gaps(resolve_star(spark, folder, rules).fact_subgroup, rules)


def suppression_profile(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize suppressed and small-sample results per district and subgroup."""
    return equity.suppression_profile(
        resolve_star(spark, folder, rules).fact_subgroup, rules
    )


def equity_gaps_repaired(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute achievement gaps with '1%' parsed as one percent and each school's growth taken from its growth row."""
    return equity.equity_gaps(resolve_star(spark, folder, rules.repaired()))


def district_equity_gaps(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mean school gap and the share of schools with a large gap, per district and subgroup."""
    return equity.district_equity_gaps(resolve_star(spark, folder, rules))

"""Queries over the school and district directories and the yearly feeds."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.jobs.feeds import load_feeds, refresh_year, store_school_years
from schoolmark.jobs.yearly_facts import YEARLY_ANOMALY, build_yearly_facts
from schoolmark.plans import feeds
from schoolmark.queries.support import scratch_warehouse
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder


def weighted_composite(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each school's yearly composite score from five weighted indicators."""
    return feeds.weighted_composite(
        _school_years(InputFolder(spark, folder, rules)), rules
    )


def district_rollup(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the five indicators and the school tiers by district and year."""
    return feeds.district_rollup(_school_years(InputFolder(spark, folder, rules)))


def indicator_anomalies(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return anomalous yearly changes in each indicator, with the prior and current values."""
    return feeds.indicator_anomalies(
        _school_years(InputFolder(spark, folder, rules)), rules
    )


def subgroup_gap_trend(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each subgroup's achievement gap over time, to show where gaps widen or narrow."""
    return feeds.subgroup_gap_trend(
        InputFolder(spark, folder, rules).table(layouts.SUBGROUP_SCORES), rules
    )


def locale_breakdown(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate yearly results by district locale and school type, with subtotals."""
    inputs = InputFolder(spark, folder, rules)
    return feeds.locale_breakdown(
        _school_years(inputs),
        inputs.table(layouts.SCHOOL_DIRECTORY),
        inputs.table(layouts.DISTRICT_DIRECTORY),
    )


def constraint_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all violations of the not-null, unique and foreign key constraints."""
    inputs = InputFolder(spark, folder, rules)
    return feeds.constraint_audit(
        {name: inputs.table(name) for name in feeds.CONSTRAINTS}
    )


def declared_schema_load(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the directories and feeds with constraints enforced, and return row counts by outcome."""
    return load_feeds(InputFolder(spark, folder, rules), scratch_warehouse(spark))


def year_refresh(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the school-year rows as first reported, then overwrite only the prior year with its corrected rows."""
    feed_df = InputFolder(spark, folder, rules).table(layouts.SCHOOL_INDICATORS)
    warehouse = scratch_warehouse(spark)
    store_school_years(feed_df, warehouse)
    return refresh_year(feed_df, warehouse, rules.year - 1).select(
        "school_code",
        "academic_year",
        "district_code",
        "row_order",
        "achievement_pts",
        "growth_mgp",
        "performance_tier",
    )


def indicator_changes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write all yearly indicator changes with their z-scores, anomalous or not, and read the table back."""
    store = scratch_warehouse(spark).tables
    store.replace(
        YEARLY_ANOMALY,
        feeds.indicator_changes(
            _school_years(InputFolder(spark, folder, rules)), rules
        ),
    )
    return store.read(YEARLY_ANOMALY)


def declared_facts_build(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the feeds, write the four derived yearly fact tables, and return a summary of each school-year."""
    inputs = InputFolder(spark, folder, rules)
    warehouse = scratch_warehouse(spark)
    load_feeds(inputs, warehouse)
    return build_yearly_facts(inputs.district_ratings, warehouse, rules)


def district_composite(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each district's yearly composite score, using the same five weights as the school composite."""
    return feeds.district_composite(
        _school_years(InputFolder(spark, folder, rules)), rules
    )


def _school_years(inputs: InputFolder) -> DataFrame:
    return feeds.corrected_school_years(inputs.table(layouts.SCHOOL_INDICATORS))

"""Yearly school, district and subgroup fact tables, built from feed rows that pass their constraint checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.flags import small_n_flag
from schoolmark.functions.numeric import flag
from schoolmark.functions.tiers import accreditation_class
from schoolmark.operators.dedup import ROW_ORDER
from schoolmark.operators.filters import columns_equal
from schoolmark.operators.joins import lookup
from schoolmark.plans import feeds
from schoolmark.plans.scorecards import DISTRICT_YEAR_KEY
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources.layouts import FEED_INDICATORS

_SCHOOL_YEAR_KEY = ["school_code", "academic_year"]


def subgroup_fact(
    subgroup_scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the subgroup score fact table, flagging small subgroups."""
    return subgroup_scores.drop(ROW_ORDER).withColumn(
        "n_size_flag", small_n_flag("n_students", rules)
    )


def school_fact(
    school_years: DataFrame, subgroups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return raw and weighted indicators, composite, tier and quality flags, using the all-students size flag."""
    size_flags_df = subgroups.where(
        columns_equal(subgroup=labels.FEED_ALL_STUDENTS)
    ).select(*_SCHOOL_YEAR_KEY, "n_size_flag")
    return (
        feeds.with_composite(school_years.drop(ROW_ORDER), rules)
        .select("*", *feeds.missing_flags())
        .join(size_flags_df, _SCHOOL_YEAR_KEY, "left")
        .fillna({"n_size_flag": 0})
        .withColumn(
            "data_complete",
            flag(F.isnotnull("composite_score") & columns_equal(n_size_flag=0)),
        )
    )


def district_fact(
    school_years: DataFrame, district_ratings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return mean indicators, school counts, the composite of the means and accreditation per district and year."""
    mean_columns = {
        column: F.col(f"avg_{column}") for column in FEED_INDICATORS.values()
    }
    rollup_df = feeds.district_rollup(school_years)
    accreditation_df = district_ratings.select(
        *DISTRICT_YEAR_KEY,
        accreditation_class("final_rating").alias("accreditation_rating"),
    )
    return (
        feeds.with_composite(rollup_df.withColumns(mean_columns), rules)
        .select(*rollup_df.columns, "composite_score")
        .join(accreditation_df, list(DISTRICT_YEAR_KEY), "left")
    )


def school_standing(
    schools: DataFrame, districts: DataFrame, subgroups: DataFrame, changes: DataFrame
) -> DataFrame:
    """Enrich each school-year with its district's results and its counts of small subgroups, changes and anomalies."""
    small_groups_df = subgroups.groupBy(*_SCHOOL_YEAR_KEY).agg(
        F.sum("n_size_flag").alias("n_small_subgroups")
    )
    change_counts_df = changes.groupBy(*_SCHOOL_YEAR_KEY).agg(
        F.count("*").alias("n_changes"), F.sum("is_anomaly").alias("n_anomalies")
    )
    school_columns = [
        *_SCHOOL_YEAR_KEY,
        "district_code",
        "composite_score",
        "performance_tier",
        "n_size_flag",
        "data_complete",
    ]
    district_columns = [
        "district_composite_score",
        "pct_schools_meeting",
        "accreditation_rating",
    ]
    count_columns = ["n_small_subgroups", "n_changes", "n_anomalies"]

    joined_df = (
        schools.select(*school_columns)
        .join(small_groups_df, _SCHOOL_YEAR_KEY, "left")
        .join(change_counts_df, _SCHOOL_YEAR_KEY, "left")
        .fillna(0, count_columns)
    )
    districts = districts.withColumnRenamed(
        "composite_score", "district_composite_score"
    )
    return lookup(joined_df, districts, DISTRICT_YEAR_KEY, "left").select(
        *school_columns, *district_columns, *count_columns
    )

"""Constraints for the directories and yearly feeds, the weighted composite score and derived tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.columns import alias_columns
from schoolmark.functions.flags import large_gap_flag, missing_flag, small_n_flag
from schoolmark.functions.numeric import finite_or_null, percent_of
from schoolmark.operators.constraints import (
    Constraints,
    ForeignKey,
    deduplicate,
    find_violations,
)
from schoolmark.operators.dedup import keep_first
from schoolmark.operators.filters import drop_missing, filter_flagged, columns_equal
from schoolmark.operators.joins import lookup
from schoolmark.operators.ordered import with_previous
from schoolmark.operators.reshape import explode_records, union_all
from schoolmark.operators.statistics import group_zscore
from schoolmark.plans.anomalies import classify_anomalies
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.layouts import FEED_INDICATORS

_DISTRICT_FK = ForeignKey("district_code", layouts.DISTRICT_DIRECTORY)
_SCHOOL_FK = ForeignKey("school_code", layouts.SCHOOL_DIRECTORY)

# Parent tables are listed before child tables. Only the indicator feed contains corrections.
CONSTRAINTS = {
    layouts.DISTRICT_DIRECTORY: Constraints(
        key=("district_code",), also_required=("district_name",)
    ),
    layouts.SCHOOL_DIRECTORY: Constraints(
        key=("school_code",),
        also_required=("school_name", "district_code"),
        foreign_keys=(_DISTRICT_FK,),
    ),
    layouts.SCHOOL_INDICATORS: Constraints(
        key=("school_code", "academic_year"),
        also_required=("district_code",),
        foreign_keys=(_DISTRICT_FK, _SCHOOL_FK),
        last_wins=True,
    ),
    layouts.SUBGROUP_SCORES: Constraints(
        key=("school_code", "academic_year", "subgroup"), foreign_keys=(_SCHOOL_FK,)
    ),
}


def constraint_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all constraint violations in the raw tables. Invalid parent rows still satisfy foreign keys."""
    return union_all(
        find_violations(tables[name], constraints, tables).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, constraints in CONSTRAINTS.items()
    )


def corrected_school_years(school_indicators: DataFrame) -> DataFrame:
    """Keep the last complete feed row per school and year, replacing NaN and infinities with null."""
    return nullify_non_finite_indicators(
        deduplicate(school_indicators, CONSTRAINTS[layouts.SCHOOL_INDICATORS])
    )


def reported_school_years(school_indicators: DataFrame) -> DataFrame:
    """Keep the first (uncorrected) complete feed row per school and year, replacing NaN and infinities with null."""
    constraints = CONSTRAINTS[layouts.SCHOOL_INDICATORS]
    return nullify_non_finite_indicators(
        keep_first(
            drop_missing(school_indicators, constraints.required), constraints.key
        )
    )


def with_composite(school_years: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each indicator's weighted points and their sum, which is null if any of the five is null."""
    weighted_points = {}
    for indicator, column in FEED_INDICATORS.items():
        points = 100 - F.col(column) if indicator == "dropout" else F.col(column)
        weighted_points[f"{indicator}_weighted"] = (
            getattr(rules.weights, indicator) * points
        )
    return school_years.withColumns(
        weighted_points | {"composite_score": sum(weighted_points.values())}
    )


def weighted_composite(
    school_years: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each school-year's weighted points, composite score and missing-value flags for the main indicators."""
    return with_composite(school_years, rules).select(
        "school_code",
        "academic_year",
        "district_code",
        *[f"{indicator}_weighted" for indicator in FEED_INDICATORS],
        "composite_score",
        *missing_flags(),
    )


def missing_flags() -> list[Column]:
    """Build a missing-value flag column for each main indicator."""
    main_indicators = ("achievement", "growth", "graduation")
    return [
        missing_flag(FEED_INDICATORS[indicator]).alias(f"{indicator}_missing")
        for indicator in main_indicators
    ]


def district_rollup(school_years: DataFrame) -> DataFrame:
    """Aggregate by district and year: mean indicators, total and concern-tier counts, and percent in meeting tiers."""
    meeting_count = F.count_if(F.col("performance_tier").isin(*labels.MEETING_TIERS))
    return school_years.groupBy("district_code", "academic_year").agg(
        *[F.avg(column).alias(f"avg_{column}") for column in FEED_INDICATORS.values()],
        *_school_counts(),
        percent_of(meeting_count, F.count("*")).alias("pct_schools_meeting"),
    )


def district_composite(
    school_years: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the composite score per district and year from its schools' mean indicators.

    Averaging first includes schools without upper grades, which have no composite score of their own.
    """
    means = school_years.groupBy("district_code", "academic_year").agg(
        *[F.avg(column).alias(column) for column in FEED_INDICATORS.values()]
    )
    return with_composite(means, rules).drop(*FEED_INDICATORS.values())


def indicator_changes(
    school_years: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute indicator changes since each school's previous tested year, with z-scores per year and indicator."""
    measures = {"composite": "composite_score"} | FEED_INDICATORS
    tested_rows = with_composite(
        school_years.where(~F.col("academic_year").isin(*rules.untested_years)), rules
    )
    lag_columns = {
        f"prior_{column}": column for column in ("academic_year", *measures.values())
    }
    changes = (
        with_previous(tested_rows, ["school_code"], ["academic_year"], lag_columns)
        .select(
            "school_code",
            "academic_year",
            explode_records(
                {
                    "indicator": indicator,
                    "year_from": F.col("prior_academic_year"),
                    "prior_value": F.col(f"prior_{column}"),
                    "current_value": F.col(column),
                }
                for indicator, column in measures.items()
            ),
        )
        .withColumn("yoy_change", F.col("current_value") - F.col("prior_value"))
    )
    scored = group_zscore(
        drop_missing(changes, ["yoy_change"]),
        ["academic_year", "indicator"],
        "yoy_change",
    )
    return classify_anomalies(scored, "yoy_change", rules)


def indicator_anomalies(
    school_years: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the indicator changes flagged as anomalies."""
    return filter_flagged(indicator_changes(school_years, rules)).drop("is_anomaly")


def subgroup_gap_trend(
    subgroup_scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each subgroup's achievement gap per school and year, and its change since last measured."""
    scores = deduplicate(subgroup_scores, CONSTRAINTS[layouts.SUBGROUP_SCORES])
    achievement = finite_or_null("achievement_pts")
    is_baseline = columns_equal(subgroup=labels.FEED_ALL_STUDENTS)
    join_keys = ["school_code", "academic_year"]

    # Use a join instead of a window: subgroups are free text, so the row count per school-year is unbounded.
    baselines = scores.where(is_baseline).select(
        *join_keys, achievement.alias("baseline")
    )
    gaps = lookup(scores.where(~is_baseline), baselines, join_keys).withColumn(
        "ach_gap", F.col("baseline") - achievement
    )
    gaps_with_prior = with_previous(
        gaps,
        ["school_code", "subgroup"],
        ["academic_year"],
        {"prior_year": "academic_year", "prior_gap": "ach_gap"},
    )
    gap = F.col("ach_gap")
    gap_thresholds = {group.code: group.gap_limit for group in rules.gap_groups}
    return gaps_with_prior.select(
        "school_code",
        "subgroup",
        "academic_year",
        gap,
        "prior_year",
        (gap - F.col("prior_gap")).alias("gap_change"),
        large_gap_flag(F.col("subgroup"), gap, gap_thresholds).alias("large_gap"),
        small_n_flag("n_students", rules).alias("n_size_flag"),
    )


def locale_breakdown(
    school_years: DataFrame, school_directory: DataFrame, district_directory: DataFrame
) -> DataFrame:
    """Aggregate yearly results by district locale and school type, with subtotals for each and an overall total."""
    school_types = keep_first(school_directory, ["school_code"]).select(
        "school_code", "school_type"
    )
    locales = keep_first(district_directory, ["district_code"]).select(
        "district_code", "locale_type"
    )
    enriched = lookup(
        school_years.join(school_types, "school_code", "left"),
        locales,
        ["district_code"],
        "left",
    )

    year, locale, school_type = dimensions = [
        "academic_year",
        "locale_type",
        "school_type",
    ]
    # Ordered by grouping ID, which is used below to index the names.
    grouping_sets = {
        "by_both": [year, locale, school_type],
        "by_locale": [year, locale],
        "by_type": [year, school_type],
        "total": [year],
    }
    measures = {
        "avg_achievement_pts": F.avg("achievement_pts"),
        "avg_growth_mgp": F.avg("growth_mgp"),
    }
    return (
        enriched.fillna("Unknown", [locale, school_type])
        .groupingSets(list(grouping_sets.values()), *dimensions)
        .agg(
            F.lit(list(grouping_sets))[F.grouping_id().cast("int")].alias("breakdown"),
            *_school_counts(),
            *alias_columns(measures),
        )
        .fillna("All", [locale, school_type])
        .select(
            year,
            "breakdown",
            locale,
            school_type,
            "n_schools",
            "n_schools_priority",
            *measures,
        )
    )


def nullify_non_finite_indicators(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities in the indicator columns with null."""
    return df.withColumns(
        {column: finite_or_null(column) for column in FEED_INDICATORS.values()}
    )


def _school_counts() -> list[Column]:
    return [
        F.count("*").alias("n_schools"),
        F.count_if(F.col("performance_tier").isin(*labels.CONCERN_TIERS)).alias(
            "n_schools_priority"
        ),
    ]

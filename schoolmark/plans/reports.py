"""Report tables exported for the dashboard."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.numeric import fraction_to_percent
from schoolmark.functions.tiers import tier_bucket
from schoolmark.operators.filters import (
    drop_missing,
    filter_flagged,
    filter_period,
    filter_year,
    columns_equal,
)
from schoolmark.operators.joins import salted_left_join
from schoolmark.operators.reshape import union_all
from schoolmark.plans.equity import equity_gaps
from schoolmark.plans.quality import data_quality
from schoolmark.plans.scorecards import with_district_name_unskewed, school_performance
from schoolmark.plans.star import Star
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import cut_lineage
from schoolmark.sources.layouts import DEMOGRAPHICS


def school_report(star: Star) -> DataFrame:
    """Return the reporting year's scorecards. `composite_score` comes from the totals sheet, not the history."""
    return school_performance(star).select(
        "school_code",
        "school_name",
        "district_code",
        "district_name",
        "emh_type",
        "charter_yn",
        "ach_pct_pts_earned",
        "ach_mean_ss",
        "ach_percentile",
        "ach_n_valid",
        "gro_median_sgp",
        "grad_rate_4yr",
        "pwr_rate",
        F.col("pct_pts_earned_wtd").alias("composite_score"),
        "final_rating",
        "performance_tier",
        "tier_rank",
        "n_size_flag",
    )


def district_report(star: Star) -> DataFrame:
    """Return each district's rating, composite, enrollment and demographic percentages for the reporting year.

    With repairs disabled, the rating and composite come from the history. A district that was rated twice then
    appears twice, and the composite is null because the history has no district scores.
    """
    year = star.rules.year
    districts = with_district_name_unskewed(
        filter_year(star.fact_district_performance, year), star
    )
    if star.rules.repair:
        rated_districts = districts.withColumnsRenamed(
            {"rating_final": "district_rating", "pct_pts_earned_wtd": "composite_score"}
        )
    else:
        ratings = filter_year(star.district_history, year).select(
            "district_code",
            F.col("final_rating").alias("district_rating"),
            F.col("pct_pts_earned").alias("composite_score"),
            F.monotonically_increasing_id().alias("copy"),
        )
        # Duplicate ratings differ only in the generated ID, so salt on it. Checkpointing keeps the ID stable.
        rated_districts = salted_left_join(
            districts, cut_lineage(ratings), ["district_code"], spread_by="copy"
        )
    return rated_districts.select(
        "district_code",
        "district_name",
        "district_rating",
        "composite_score",
        "enrollment",
        *[fraction_to_percent(column).alias(column) for column in DEMOGRAPHICS],
    )


def ratings_report(star: Star) -> DataFrame:
    """Return the school and district rating history with the tier for each rating."""
    return filter_period(
        star.fact_ratings_over_time, since=star.rules.first_rated_year
    ).select(
        "entity_type",
        "district_code",
        "school_code",
        "entity_name",
        "academic_year",
        "final_rating",
        "pct_pts_earned",
        tier_bucket("final_rating").alias("tier"),
    )


def anomaly_report(star: Star) -> DataFrame:
    """Return the score changes flagged as anomalies across all years."""
    return filter_flagged(star.fact_anomaly).select(
        "school_code",
        F.col("entity_name").alias("school_name"),
        "district_code",
        F.col("year_to").alias("academic_year"),
        F.col("value_to").alias("composite_score"),
        "yoy_change",
        "zscore",
        "is_anomaly",
        "anomaly_direction",
    )


def equity_report(star: Star) -> DataFrame:
    """Return each school's subgroup scores, gaps and flags, in that column order."""
    groups = star.rules.gap_groups
    return equity_gaps(star).select(
        "school_code",
        "school_name",
        "district_name",
        "academic_year",
        "ach_all",
        *[group.score_column for group in groups],
        *[group.gap_column for group in groups],
        *[group.flag_column for group in groups],
    )


def equity_analysis(equity_rows: DataFrame) -> DataFrame:
    """Filter the equity report to schools with an all-students score and drop the school code and year columns."""
    return drop_missing(equity_rows, ["ach_all"]).drop("school_code", "academic_year")


def quality_report(star: Star) -> DataFrame:
    """Return each school's missing-data flags and completeness status."""
    return data_quality(star).drop("composite_missing", "total_missing_indicators")


def summary_stats(
    school_rows: DataFrame,
    anomaly_rows: DataFrame,
    equity_rows: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return summary metrics for the school, anomaly and equity reports as strings, in display order."""

    def count_in_tier(tier: str) -> Column:
        return F.count_if(columns_equal(performance_tier=tier))

    def format_mean(column: str) -> Column:
        return F.replace(F.format_number(F.avg(column), 1), F.lit(","))

    school_metrics = {
        f"Total schools ({rules.year})": F.count("*"),
        f"Total districts ({rules.year})": F.count_distinct("district_code"),
        "Schools - Performance Plan": count_in_tier(labels.PERFORMANCE),
        "Schools - Improvement Plan": count_in_tier(labels.IMPROVEMENT),
        "Schools - Priority Improvement": count_in_tier(labels.PRIORITY_IMPROVEMENT),
        "Schools - Turnaround": count_in_tier(labels.TURNAROUND),
        "Avg composite score": F.concat(format_mean("composite_score"), F.lit("%")),
        "Avg MGP (growth)": format_mean("gro_median_sgp"),
    }
    anomaly_metrics = {
        f"Anomalies flagged ({rules.first_scored_year}-{rules.year})": F.count("*")
    }
    equity_metrics = {
        f"Schools w/ large {group.code} gap": F.count_if(F.col(group.flag_column) == 1)
        for group in rules.gap_groups
    }
    summary = union_all(
        [
            _aggregate_findings(school_rows, school_metrics),
            _aggregate_findings(anomaly_rows, anomaly_metrics),
            _aggregate_findings(equity_rows, equity_metrics),
        ]
    )
    return summary.orderBy(
        F.array_position(
            F.lit([*school_metrics, *anomaly_metrics, *equity_metrics]), F.col("metric")
        )
    )


def _aggregate_findings(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    metric_structs = [
        F.struct(F.lit(metric).alias("metric"), value.cast("string").alias("value"))
        for metric, value in metrics.items()
    ]
    return df.agg(F.array(*metric_structs).alias("findings")).select(
        F.inline("findings")
    )

"""School and district scorecards: measures enriched with names, ratings and tiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions import flags
from schoolmark.functions.columns import alias_columns
from schoolmark.functions.numeric import (
    fraction_to_percent,
    round_one_decimal,
    percent_of,
)
from schoolmark.functions.tiers import (
    COUNT_COLUMNS,
    contains_phrase,
    tier_label,
    tier_rank,
)
from schoolmark.operators.filters import filter_year, columns_equal
from schoolmark.operators.joins import salted_left_join, lookup
from schoolmark.plans.facts import COMPOSITE_COLUMNS
from schoolmark.plans.star import Star
from schoolmark.sources.layouts import DEMOGRAPHICS

DISTRICT_YEAR_KEY = ("district_code", "academic_year")

SCORECARD_MEASURES = (
    "ach_pct_pts_earned",
    "ach_mean_ss",
    "ach_percentile",
    "ach_n_valid",
    "gro_median_sgp",
    "gro_n_valid",
    "grad_rate_4yr",
    "pwr_rate",
    *COMPOSITE_COLUMNS,
)
_IDENTITY_COLUMNS = (
    "school_code",
    "district_code",
    "school_name",
    "district_name",
    "emh_type",
)
_SCORECARD_COLUMNS = (
    *_IDENTITY_COLUMNS,
    "charter_yn",
    "academic_year",
    *SCORECARD_MEASURES,
)

# Maps each indicator breakdown column to its source school measure.
BREAKDOWN_MEASURES = {
    "ach_score": "ach_pct_pts_earned",
    "ach_mean_scale_score": "ach_mean_ss",
    "ach_percentile": "ach_percentile",
    "ach_students_tested": "ach_n_valid",
    "growth_mgp": "gro_median_sgp",
    "growth_n_valid": "gro_n_valid",
    "graduation_rate_4yr": "grad_rate_4yr",
    "graduation_rate_5yr": "grad_rate_5yr",
    "postsecondary_rate": "pwr_rate",
    "composite_pct_wtd": "pct_pts_earned_wtd",
}

# Maps each district summary average to the school measure it aggregates.
DISTRICT_MEANS = {
    "avg_ach_pct": "ach_pct_pts_earned",
    "avg_mgp": "gro_median_sgp",
    "avg_grad_rate": "grad_rate_4yr",
    "avg_school_composite": "pct_pts_earned_wtd",
}


def with_district_name(fact_df: DataFrame, star: Star) -> DataFrame:
    """Add the district name, dropping rows with no match in `dim_district`."""
    return lookup(
        fact_df,
        star.dim_district.select("district_code", "district_name"),
        ["district_code"],
    )


def with_district_name_unskewed(districts_df: DataFrame, star: Star) -> DataFrame:
    """Add the district name to a table with few rows per district, which has no skew and can keep its partitioning."""
    return districts_df.join(
        star.dim_district.select("district_code", "district_name"), "district_code"
    )


def with_school_attributes(fact_df: DataFrame, star: Star) -> DataFrame:
    """Add the school name and attributes, dropping rows with no match in `dim_school`."""
    return fact_df.join(star.dim_school.drop("district_code"), "school_code")


def join_dimensions(fact_df: DataFrame, star: Star) -> DataFrame:
    """Join the school and district dimensions, using the fact's district code, which may differ from `dim_school`'s."""
    return with_district_name(with_school_attributes(fact_df, star), star)


def school_performance(star: Star) -> DataFrame:
    """Build the reporting year's scorecard, with the rating and score from the rating history.

    With repairs disabled, the join key excludes the district, so a school rated under two districts appears twice.
    """
    schools_df = with_school_attributes(
        filter_year(star.fact_performance, star.rules.year), star
    )
    return with_district_name(_with_history_rating(schools_df, star), star).select(
        *_SCORECARD_COLUMNS,
        "final_rating",
        "rot_pct_pts_earned",
        *_tier_columns("final_rating"),
        "n_size_flag",
    )


def school_results(star: Star) -> DataFrame:
    """Return the rows of `school_performance` with only the key measures, skipping the name lookups."""
    schools_df = star.of_known_schools(
        filter_year(star.fact_performance, star.rules.year)
    )
    composite_score = F.col("pct_pts_earned_wtd").alias("composite_score")
    return _with_history_rating(schools_df, star).select(
        "school_code",
        "district_code",
        "gro_median_sgp",
        composite_score,
        *_tier_columns("final_rating"),
    )


def school_performance_stored_rating(star: Star) -> DataFrame:
    """Build the scorecard using the rating stored in the repaired fact table, giving exactly one row per school."""
    schools_df = join_dimensions(star.fact_performance_repaired, star)
    return schools_df.select(
        *_SCORECARD_COLUMNS,
        "rating_final",
        *_tier_columns("rating_final"),
        "n_size_flag",
    )


def indicator_breakdown(star: Star) -> DataFrame:
    """Return each school's indicators, flagging schools where growth and achievement diverge."""
    growth = F.col("gro_median_sgp")
    percentile = F.col("ach_percentile")
    return join_dimensions(star.fact_performance_repaired, star).select(
        *_IDENTITY_COLUMNS,
        "academic_year",
        *[
            F.col(measure).alias(column)
            for column, measure in BREAKDOWN_MEASURES.items()
        ],
        "rating_final",
        flags.growth_bright_spot(growth, percentile, star.rules).alias(
            "growth_bright_spot"
        ),
        flags.achievement_without_growth(growth, percentile, star.rules).alias(
            "achievement_without_growth"
        ),
    )


def district_summary(star: Star) -> DataFrame:
    """Compute tier counts and mean scores per district, over schools that tested enough students.

    Schools are aggregated before the join, so large districts do not skew it. The tier
    counts are not mutually exclusive: a rating that mentions two tiers counts toward both.
    """
    tier_conditions = {
        tier: contains_phrase("rating_final", tier) for tier in labels.TIERS
    }
    tier_conditions[labels.IMPROVEMENT] &= ~contains_phrase("rating_final", "Priority")
    count_exprs = {"total_schools": F.count("*")}
    count_exprs |= {
        COUNT_COLUMNS[tier]: F.count_if(condition)
        for tier, condition in tier_conditions.items()
    }

    school_stats_df = (
        star.fact_performance_repaired.where(columns_equal(n_size_flag=0))
        .groupBy(*DISTRICT_YEAR_KEY)
        .agg(
            *alias_columns(count_exprs),
            *[
                round_one_decimal(F.avg(measure)).alias(column)
                for column, measure in DISTRICT_MEANS.items()
            ],
        )
    )
    pct_at_performance = percent_of(F.col("n_performance"), F.col("total_schools"))
    return (
        with_district_name_unskewed(star.fact_district_rated, star)
        .join(school_stats_df, list(DISTRICT_YEAR_KEY), "left")
        .select(
            "district_code",
            "district_name",
            "academic_year",
            F.col("rating_final").alias("district_rating"),
            F.col("pct_pts_earned_wtd").alias("composite_pct_wtd"),
            "enrollment",
            *[fraction_to_percent(column).alias(column) for column in DEMOGRAPHICS],
            *[F.coalesce(column, F.lit(0)).alias(column) for column in count_exprs],
            *DISTRICT_MEANS,
            round_one_decimal(pct_at_performance).alias("pct_schools_at_performance"),
        )
    )


def _with_history_rating(schools_df: DataFrame, star: Star) -> DataFrame:
    ratings_df = star.current_school_history.select(
        "school_code",
        "district_code",
        "final_rating",
        F.col("pct_pts_earned").alias("rot_pct_pts_earned"),
    )
    if star.rules.repair:
        return schools_df.join(ratings_df, ["school_code", "district_code"], "left")
    return salted_left_join(
        schools_df, ratings_df, ["school_code"], spread_by="district_code"
    )


def _tier_columns(rating_column: str) -> list[Column]:
    return [
        tier_label(rating_column).alias("performance_tier"),
        tier_rank(rating_column).alias("tier_rank"),
    ]

"""Data quality checks: completeness, conflicts, unmatched codes and reconciliations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions import tiers
from schoolmark.functions.flags import data_status, missing_count, missing_flag
from schoolmark.functions.numeric import flag, round_one_decimal, percent_of
from schoolmark.operators.cleaning import clean_percent
from schoolmark.operators.dedup import ROW_ORDER
from schoolmark.operators.filters import drop_missing, school_rows, filter_indicator
from schoolmark.operators.joins import lookup
from schoolmark.operators.reshape import union_all, unpivot_by_pattern
from schoolmark.plans.dimensions import district_names
from schoolmark.plans.facts import COMPOSITE_PERCENT_COLUMNS, READINESS_COLUMNS
from schoolmark.plans.scorecards import join_dimensions
from schoolmark.plans.star import Star
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources.layouts import RATING_COLUMN_PATTERN

# Scores within this tolerance are treated as different representations of the same value.
SCORE_TOLERANCE = 1e-6

# Columns of the school fact table that repairs can affect.
REPAIRABLE_COLUMNS = (
    "ach_pct_pts_earned",
    "ach_percentile",
    *READINESS_COLUMNS,
    *COMPOSITE_PERCENT_COLUMNS,
    "rating_final",
)


def data_quality(star: Star) -> DataFrame:
    """Return each school's missing-indicator flags and completeness status."""
    indicators = {
        "ach_missing": F.col("ach_pct_pts_earned"),
        "growth_missing": F.col("gro_median_sgp"),
        "grad_missing": F.col("grad_rate_4yr"),
    }
    composite = F.col("pct_pts_earned_wtd")
    return join_dimensions(star.fact_performance, star).select(
        "school_code",
        "school_name",
        "district_name",
        "academic_year",
        *[missing_flag(value).alias(column) for column, value in indicators.items()],
        missing_flag(composite).alias("composite_missing"),
        "n_size_flag",
        missing_count(*indicators.values()).alias("total_missing_indicators"),
        data_status(composite, F.col("n_size_flag")).alias("data_status"),
    )


def rating_tiers(*wide_sheets: DataFrame) -> DataFrame:
    """Return each distinct final rating in the sheets with its count and the result of each tier mapping."""
    rating = "final_rating"
    ratings = union_all(
        unpivot_by_pattern(sheet, [], RATING_COLUMN_PATTERN, "header", rating)
        for sheet in wide_sheets
    )
    return ratings.groupBy(rating).agg(
        F.count("*").alias("cell_count"),
        tiers.tier_label(rating).alias("tier_label"),
        tiers.tier_bucket(rating).alias("tier_bucket"),
        tiers.tier_rank(rating).alias("tier_rank"),
        tiers.tier_rank_nullable(rating).alias("tier_rank_nullable"),
    )


def district_name_variants(detail: DataFrame) -> DataFrame:
    """List each district's name variants and flag the one used in the dimension table."""
    variants = district_names(detail)
    first_rows = variants.groupBy("district_code").agg(
        F.min("first_row_order").alias("kept_row")
    )
    return variants.join(
        first_rows.select("kept_row"),
        F.col("first_row_order") == F.col("kept_row"),
        "left",
    ).select(*variants.columns, flag(F.col("kept_row").isNotNull()).alias("is_kept"))


def duplicate_score_conflicts(
    detail: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find schools whose first all-students score (used for equity) differs from their last (used for scorecards)."""
    duplicates = (
        filter_indicator(
            school_rows(detail),
            indicator=labels.ACHIEVEMENT,
            subcategory=labels.ALL_STUDENTS,
        )
        .groupBy(F.col("sch_number").alias("school_code"))
        .agg(
            F.count("*").alias("row_count"),
            F.min_by("pct_pts_earn", ROW_ORDER).alias("first_score"),
            F.max_by("pct_pts_earn", ROW_ORDER).alias("last_score"),
        )
        .where(F.col("row_count") > 1)
    )
    first = F.col("first_score")
    last = F.col("last_score")
    return clean_percent(duplicates, ["first_score", "last_score"], rules.repair).where(
        (first.isNull() != last.isNull()) | (F.abs(first - last) > SCORE_TOLERANCE)
    )


def unmatched_history_codes(star: Star) -> DataFrame:
    """Find history codes missing from the dimension tables and suggest matches that differ only in padding."""
    return union_all(
        [
            _find_unmatched_codes(star.school_history, star.dim_school, "school_code"),
            _find_unmatched_codes(
                star.district_history, star.dim_district, "district_code"
            ),
        ]
    )


def composite_reconciliation(
    school_totals: DataFrame, current_school_history: DataFrame
) -> DataFrame:
    """Reconcile each school's published composite with the score recomputed from its points and its history score."""
    history_scores = current_school_history.groupBy("school_code").agg(
        F.min_by("pct_pts_earned", "district_code").alias("history_score")
    )
    published = F.col("pct_pts_earned_wtd")
    eligible = F.col("pts_eligible_wtd")
    recomputed = F.when(eligible > 0, percent_of(F.col("pts_earned_wtd"), eligible))
    return school_totals.join(history_scores, "school_code", "left").select(
        "school_code",
        published.alias("published_score"),
        recomputed.alias("points_score"),
        "history_score",
        round_one_decimal(published - recomputed).alias("points_diff"),
        round_one_decimal(published - F.col("history_score")).alias("history_diff"),
    )


def repair_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count filled, changed and unchanged values for each repairable column of the school fact table."""
    joined = before.select(
        "school_code", F.struct(*REPAIRABLE_COLUMNS).alias("before")
    ).join(
        after.select("school_code", F.struct(*REPAIRABLE_COLUMNS).alias("after")),
        "school_code",
    )
    column_counts = []
    for column in REPAIRABLE_COLUMNS:
        old = F.col("before")[column]
        new = F.col("after")[column]
        column_counts.append(
            F.struct(
                F.lit(column).alias("column_name"),
                F.count_if(old.isNull() & new.isNotNull()).alias("n_filled"),
                F.count_if(old.isNotNull() & ~old.eqNullSafe(new)).alias("n_changed"),
                F.count_if(old.eqNullSafe(new)).alias("n_unchanged"),
            )
        )
    return joined.agg(F.array(*column_counts).alias("tallies")).select(
        F.inline("tallies")
    )


def coverage_counts(detail: DataFrame, precision: int = 15) -> DataFrame:
    """Return row counts and approximate distinct school and district counts per indicator and subcategory.

    The estimates use HyperLogLog sketches with 2 ** `precision` buckets, giving a relative error of about
    0.6 percent at the default precision. Only the sketches are shuffled, not the codes.
    """

    def approx_count_distinct(column: str) -> Column:
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, precision))

    return (
        drop_missing(school_rows(detail), ["indicator", "subcategory"])
        .groupBy("indicator", "subcategory")
        .agg(
            F.count("*").alias("row_count"),
            approx_count_distinct("sch_number").alias("approx_schools"),
            approx_count_distinct("dist_number").alias("approx_districts"),
        )
    )


def _find_unmatched_codes(
    history: DataFrame, dimension: DataFrame, code_column: str
) -> DataFrame:
    unpadded = F.ltrim(F.trim(code_column), F.lit("0")).alias("unpadded")
    candidates = dimension.groupBy(unpadded).agg(
        F.count("*").alias("candidates"), F.min(code_column).alias("candidate")
    )
    unmatched = (
        history.groupBy("entity_type", code_column)
        .agg(
            F.count("*").alias("history_rows"),
            F.max("academic_year").alias("last_year"),
        )
        .join(dimension, code_column, "left_anti")
    )
    return lookup(
        unmatched.select("*", unpadded), candidates, ["unpadded"], "left"
    ).select(
        "entity_type",
        F.col(code_column).alias("entity_code"),
        "history_rows",
        "last_year",
        F.coalesce("candidates", F.lit(0)).alias("n_candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("suggested_code"),
    )

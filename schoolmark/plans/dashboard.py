"""Build the tables for the dashboard's three pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.columns import alias_columns
from schoolmark.functions.flags import data_status
from schoolmark.functions.numeric import percent_of
from schoolmark.functions.tiers import (
    COUNT_COLUMNS,
    DISPLAY_ORDER,
    accreditation_class,
    tier_bucket,
)
from schoolmark.operators.dedup import keep_first
from schoolmark.operators.filters import filter_period, filter_year
from schoolmark.operators.joins import lookup
from schoolmark.operators.ordered import with_row_numbers
from schoolmark.plans.equity import school_gaps
from schoolmark.plans.reports import anomaly_report
from schoolmark.plans.scorecards import DISTRICT_YEAR_KEY
from schoolmark.plans.star import Star


def yearly_kpis(star: Star) -> DataFrame:
    """Compute yearly counts of rated schools and districts, along with school KPIs.

    Every KPI card counts a school once per district that rates it, consistent with the tier chart.
    """
    tier = F.col("tier")
    measures = {
        "n_schools": F.count("*"),
        "avg_score": F.avg("pct_pts_earned"),
        "pct_performance": percent_of(
            F.count_if(tier == labels.PERFORMANCE), F.count("*")
        ),
        "n_concern": F.count_if(tier.isin(*labels.CONCERN_TIERS)),
    }
    ratings = star.school_history.withColumn("tier", tier_bucket("final_rating"))
    school_kpis = ratings.groupBy("academic_year").agg(*alias_columns(measures))
    district_counts = (
        district_classes(star)
        .groupBy("academic_year")
        .agg(F.sum("n").alias("n_districts"))
    )
    anomaly_counts = (
        anomaly_report(star)
        .groupBy("academic_year")
        .agg(F.count("*").alias("n_anomalies"))
    )
    return (
        school_kpis.join(district_counts, "academic_year", "full")
        .join(anomaly_counts, "academic_year", "left")
        .fillna(0, ["n_schools", "n_districts", "n_concern", "n_anomalies"])
        .select(
            "academic_year",
            "n_schools",
            "n_districts",
            "avg_score",
            "pct_performance",
            "n_concern",
            "n_anomalies",
        )
    )


def district_classes(star: Star) -> DataFrame:
    """Count districts by year and accreditation class (aliased as `tier`) for the donut chart."""
    ratings = filter_period(star.district_ratings, since=star.rules.first_rated_year)
    return (
        _class_counts(ratings)
        .toDF("academic_year", "tier", "n")
        .orderBy("academic_year", "tier")
    )


def district_accreditation(district_ratings: DataFrame) -> DataFrame:
    """Return each district's yearly accreditation class, with the count and share of districts in that class."""
    year_total = F.sum("class_districts").over(Window.partitionBy("academic_year"))
    share = percent_of(F.col("class_districts"), year_total)
    class_stats = _class_counts(district_ratings).withColumn("pct_of_year", share)
    districts = district_ratings.select(
        *DISTRICT_YEAR_KEY,
        F.col("entity_name").alias("district_name"),
        "final_rating",
        accreditation_class("final_rating").alias("accreditation_class"),
    )
    joined = lookup(districts, class_stats, ["academic_year", "accreditation_class"])
    return joined.select(*districts.columns, "class_districts", "pct_of_year")


def district_overview(star: Star) -> DataFrame:
    """Return the district rating, school counts by tier and mean school score per district and year."""
    counts = {"n_schools": F.count("*")}
    counts |= {
        COUNT_COLUMNS[tier]: F.count_if(F.col("tier") == tier) for tier in DISPLAY_ORDER
    }
    school_stats = (
        star.school_history.withColumn("tier", tier_bucket("final_rating"))
        .groupBy(*DISTRICT_YEAR_KEY)
        .agg(*alias_columns(counts), F.avg("pct_pts_earned").alias("avg_score"))
    )
    district_ratings = star.district_ratings.select(
        *DISTRICT_YEAR_KEY, F.col("final_rating").alias("district_rating")
    )
    return district_ratings.join(school_stats, list(DISTRICT_YEAR_KEY), "full").select(
        *DISTRICT_YEAR_KEY,
        "district_rating",
        *[F.coalesce(column, F.lit(0)).alias(column) for column in counts],
        "avg_score",
    )


def high_risk_schools(school_report: DataFrame) -> DataFrame:
    """The school report's Turnaround and Priority Improvement schools, ranked worst first per district."""
    high_risk = school_report.where(
        F.col("performance_tier").isin(*labels.CONCERN_TIERS)
    ).select(
        "school_code",
        "school_name",
        "district_code",
        "district_name",
        "performance_tier",
        "composite_score",
        "n_size_flag",
        "tier_rank",
    )
    # A school's rows differ only by tier, so rows with the same rank are identical and need no tiebreaker.
    deduplicated = keep_first(high_risk, ["school_code"], "tier_rank")
    order_by = [
        "tier_rank",
        F.round("composite_score", 6).asc_nulls_last(),
        "school_code",
    ]
    ranked = with_row_numbers(deduplicated, ["district_code"], order_by, "risk_rank")
    return ranked.withColumn("risk_rank", F.col("risk_rank").cast("int")).drop(
        "tier_rank"
    )


def anomaly_equity_watchlist(star: Star) -> DataFrame:
    """Return the reporting year's anomalies with school gaps, data status and district anomaly counts."""
    return filter_year(yearly_watchlist(star), star.rules.year).drop("academic_year")


def yearly_watchlist(star: Star) -> DataFrame:
    """Build the anomaly watchlist for all years. Gaps and data status are null for years with no fact rows."""
    groups = star.rules.gap_groups
    join_keys = ["school_code", "academic_year"]
    anomalies = anomaly_report(star).select(
        *join_keys,
        "district_code",
        "school_name",
        "yoy_change",
        "zscore",
        "anomaly_direction",
    )
    n_large_gaps = sum(F.col(group.flag_column) for group in groups).alias(
        "n_large_gaps"
    )
    gaps = school_gaps(star).select(*join_keys, groups[0].gap_column, n_large_gaps)
    status = star.of_known_schools(star.fact_performance).select(
        *join_keys,
        data_status(F.col("pct_pts_earned_wtd"), F.col("n_size_flag")).alias(
            "data_status"
        ),
    )
    gaps_and_status = gaps.join(status, join_keys, "full")
    counts_by_district = anomalies.groupBy(*DISTRICT_YEAR_KEY).agg(
        F.count("*").alias("district_anomalies")
    )
    return lookup(
        lookup(anomalies, gaps_and_status, join_keys, "left"),
        counts_by_district,
        DISTRICT_YEAR_KEY,
    )


def _class_counts(district_ratings: DataFrame) -> DataFrame:
    class_column = accreditation_class("final_rating").alias("accreditation_class")
    return district_ratings.groupBy("academic_year", class_column).agg(
        F.count("*").alias("class_districts")
    )

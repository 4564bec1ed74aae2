"""Denormalized school data for the dashboard's slicers, with one row per school, district and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.functions.tiers import tier_label
from schoolmark.operators.filters import drop_missing
from schoolmark.operators.joins import lookup
from schoolmark.plans.history import SCHOOL_YEAR_KEY
from schoolmark.plans.star import Star
from schoolmark.plans.trends import school_trend


def school_years(star: Star) -> DataFrame:
    """Full outer join ratings and test results by school, district and year. Columns from a missing side are null.

    Codes missing from the dimensions get null names, so closed schools are retained. Changes and anomaly flags depend
    on the full history, so rows are computed for all schools before any single school is looked up.
    """
    join_keys = list(SCHOOL_YEAR_KEY)
    ratings = school_trend(star.school_history).select(
        *join_keys, "final_rating", "pct_pts_earned", "yoy_pct_change"
    )
    anomaly_flags = star.fact_anomaly.withColumnRenamed(
        "year_to", "academic_year"
    ).select(*join_keys, "is_anomaly")
    performance = drop_missing(star.fact_performance, ["district_code"]).select(
        *join_keys,
        "ach_pct_pts_earned",
        "gro_median_sgp",
        F.col("pct_pts_earned_wtd").alias("composite_score"),
        "n_size_flag",
    )
    joined = ratings.join(anomaly_flags, join_keys, "left").join(
        performance, join_keys, "full"
    )
    for dimension, entity in [
        (star.dim_school, "school"),
        (star.dim_district, "district"),
    ]:
        joined = lookup(
            joined,
            dimension.select(f"{entity}_code", f"{entity}_name"),
            [f"{entity}_code"],
            "left",
        )
    return joined.select(
        *join_keys,
        "school_name",
        "district_name",
        "final_rating",
        tier_label("final_rating").alias("performance_tier"),
        F.col("pct_pts_earned").alias("rating_score"),
        "yoy_pct_change",
        "is_anomaly",
        *performance.columns[len(join_keys) :],
    )

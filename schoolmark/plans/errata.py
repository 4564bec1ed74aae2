"""Detect changes in published school measures between two loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.operators.filters import filter_year
from schoolmark.operators.reshape import explode_records
from schoolmark.plans.equity import school_gaps
from schoolmark.plans.star import Star

# Differences within this tolerance are treated as floating-point rounding error.
TOLERANCE = 1e-9


def errata(before: Star, after: Star) -> DataFrame:
    """Return one row per school and measure that was added, withdrawn or revised in the school or equity report."""
    return _diff_tables(_scorecard(before), _scorecard(after)).union(
        _diff_tables(_equity(before), _equity(after))
    )


def _scorecard(star: Star) -> DataFrame:
    measures = [
        "ach_pct_pts_earned",
        "ach_mean_ss",
        "ach_percentile",
        "ach_n_valid",
        "gro_median_sgp",
        "n_size_flag",
    ]
    schools = star.of_known_schools(filter_year(star.fact_performance, star.rules.year))
    return schools.select(
        "school_code", *measures, F.col("pct_pts_earned_wtd").alias("composite_score")
    )


def _equity(star: Star) -> DataFrame:
    groups = star.rules.gap_groups
    measures = [
        column
        for group in groups
        for column in (group.score_column, group.gap_column, group.flag_column)
    ]
    return filter_year(school_gaps(star), star.rules.year).select(
        "school_code", "ach_all", *measures
    )


def _diff_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two tables with one row per school, joining in wide format so only changed rows are unpivoted."""
    measures = before.columns[1:]
    measures_struct = F.struct(
        *(F.col(measure).cast("double").alias(measure) for measure in measures)
    )
    old = F.col("value_before")
    new = F.col("value_after")
    value_pairs = explode_records(
        {
            "measure": measure,
            "value_before": F.col("before")[measure],
            "value_after": F.col("after")[measure],
        }
        for measure in measures
    )
    return (
        before.select("school_code", measures_struct.alias("before"))
        .join(
            after.select("school_code", measures_struct.alias("after")),
            "school_code",
            "full",
        )
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select("school_code", value_pairs)
        .where(
            (old.isNull() != new.isNull())
            | (F.abs(new - old) > TOLERANCE) & (new != old)
        )
        .withColumn(
            "change_type",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "withdrawn")
            .otherwise("revised"),
        )
    )

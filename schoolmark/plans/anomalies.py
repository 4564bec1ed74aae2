"""Detect anomalous changes in school scores between consecutive ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.flags import anomaly_direction, anomaly_flag
from schoolmark.functions.numeric import typed_null
from schoolmark.operators.filters import (
    drop_missing,
    filter_period,
    filter_year,
    columns_equal,
)
from schoolmark.operators.reshape import explode_records
from schoolmark.operators.statistics import group_zscore, histogram, sigma_clip
from schoolmark.plans.history import SCHOOL_YEAR_KEY
from schoolmark.plans.trends import school_trend
from schoolmark.rules import DEFAULT_RULES, Rules

CHANGE_COLUMN = "yoy_pct_change"

FACT_ANOMALY_SCHEMA = """
    school_code string, district_code string, indicator string, year_to int, entity_name string,
    entity_type string, year_from int, value_from double, value_to double, yoy_change double,
    zscore double, is_anomaly int, anomaly_direction string
"""


def score_changes(school_history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the school trend rows with a non-null score change, starting from the first scored year."""
    # Earlier years have no scores, so filtering them out before the lookback does not affect the result.
    trend = school_trend(filter_period(school_history, since=rules.first_scored_year))
    return drop_missing(trend, [CHANGE_COLUMN]).select(
        "school_code",
        "school_name",
        "district_code",
        "academic_year",
        "pct_pts_earned",
        CHANGE_COLUMN,
        "final_rating",
        "tier_numeric",
    )


def classify_anomalies(
    scored: DataFrame, change_column: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `is_anomaly` and `anomaly_direction` to a DataFrame with a `zscore` column."""
    flagged = scored.withColumn("is_anomaly", anomaly_flag("zscore", rules))
    return flagged.withColumn(
        "anomaly_direction",
        anomaly_direction(F.col("is_anomaly"), F.col(change_column)),
    )


def anomaly_scores(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the z-score of each change within its academic year and flag anomalies."""
    return classify_anomalies(
        group_zscore(changes, ["academic_year"], CHANGE_COLUMN), CHANGE_COLUMN, rules
    )


def fact_anomaly(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the anomaly fact table from all scored changes, including those not flagged as anomalies."""
    return anomaly_scores(changes.drop("final_rating", "tier_numeric"), rules).select(
        "school_code",
        "district_code",
        F.lit("composite").alias("indicator"),
        F.col("academic_year").alias("year_to"),
        F.col("school_name").alias("entity_name"),
        F.lit(labels.SCHOOL).alias("entity_type"),
        typed_null("int").alias("year_from"),
        typed_null("double").alias("value_from"),
        F.col("pct_pts_earned").alias("value_to"),
        F.col(CHANGE_COLUMN).alias("yoy_change"),
        "zscore",
        "is_anomaly",
        "anomaly_direction",
    )


def anomaly_counts(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row of overall anomaly, spike and drop counts, plus the reporting year's spikes and drops."""
    is_spike = columns_equal(anomaly_direction=labels.SPIKE)
    is_drop = columns_equal(anomaly_direction=labels.DROP)
    is_reporting_year = columns_equal(academic_year=rules.year)
    return anomaly_scores(changes.select("academic_year", CHANGE_COLUMN), rules).agg(
        F.count("*").alias("n_scored"),
        F.count_if(columns_equal(is_anomaly=1)).alias("n_anomalies"),
        F.count_if(is_spike).alias("n_spikes"),
        F.count_if(is_drop).alias("n_drops"),
        F.count_if(is_spike & is_reporting_year).alias(f"n_spikes_{rules.year}"),
        F.count_if(is_drop & is_reporting_year).alias(f"n_drops_{rules.year}"),
    )


def anomaly_points(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the reporting year's scores and changes, classified as normal, spike or drop."""
    point_columns = ["school_code", "district_code", "pct_pts_earned", CHANGE_COLUMN]
    scores = anomaly_scores(
        filter_year(changes, rules.year).select("academic_year", *point_columns), rules
    )
    point_class = F.when(
        columns_equal(is_anomaly=1), F.col("anomaly_direction")
    ).otherwise("normal")
    return scores.select(*point_columns, point_class.alias("point_class"))


def sigma_band(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the reporting year's normal range of changes. Unlike the z-scores, this uses the sample stddev."""
    margin = rules.anomaly_z * F.col("sd_change")
    return (
        filter_year(changes, rules.year)
        .agg(
            F.lit(rules.year).alias("academic_year"),
            F.count("*").alias("n"),
            F.avg(CHANGE_COLUMN).alias("mean_change"),
            F.stddev_samp(CHANGE_COLUMN).alias("sd_change"),
        )
        .withColumns(
            {
                "band_low": F.col("mean_change") - margin,
                "band_high": F.col("mean_change") + margin,
            }
        )
    )


def change_histogram(
    changes: DataFrame, rules: Rules = DEFAULT_RULES, bins: int = 40
) -> DataFrame:
    """Compute a histogram of the reporting year's score changes."""
    return histogram(filter_year(changes, rules.year), CHANGE_COLUMN, bins)


def change_quantiles(
    changes: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate score change percentiles per year, using mergeable sketches with a rank error of 1 / `accuracy`."""
    yearly_quantiles = changes.groupBy("academic_year").agg(
        F.count("*").alias("changes"),
        F.percentile_approx(
            CHANGE_COLUMN, [pct / 100 for pct in percentiles], accuracy
        ).alias("values"),
    )
    return yearly_quantiles.select(
        "academic_year",
        explode_records(
            {
                "pct_level": pct,
                "n": F.col("changes"),
                "change_value": F.col("values")[index],
            }
            for index, pct in enumerate(percentiles)
        ),
    )


def clipped_anomaly_scores(
    changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute z-scores after sigma clipping the outliers that inflate each year's standard deviation."""
    clipped = sigma_clip(
        changes.select(*SCHOOL_YEAR_KEY, CHANGE_COLUMN),
        ["academic_year"],
        CHANGE_COLUMN,
        rules.outlier_z,
    )
    return clipped.select(
        *SCHOOL_YEAR_KEY,
        CHANGE_COLUMN,
        anomaly_flag("zscore", rules).alias("is_anomaly"),
        "removed_round",
        "clipped_zscore",
        anomaly_flag("clipped_zscore", rules).alias("is_clipped_anomaly"),
    )

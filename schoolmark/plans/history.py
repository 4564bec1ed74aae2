"""School and district rating history, built from the two wide-format rating sheets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.numeric import typed_null
from schoolmark.operators.cleaning import rescale_fraction
from schoolmark.operators.dedup import ROW_ORDER, keep_first
from schoolmark.operators.filters import drop_missing, filter_year
from schoolmark.operators.reshape import explode_records
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources.layouts import rating_column, score_column

SCHOOL_YEAR_KEY = ("school_code", "district_code", "academic_year")


def unpivot_school_ratings(
    school_ratings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot the school sheet to one row per rating with that year's score. Scores without a rating are dropped."""
    score_columns = {year: score_column(year) for year in rules.scored_years}
    yearly_records = explode_records(
        {
            "academic_year": year,
            "final_rating": F.col(rating_column(year)),
            "pct_pts_earned": (
                F.col(score_columns[year])
                if year in score_columns
                else typed_null("double")
            ),
        }
        for year in rules.rated_years
    )
    ratings = rescale_fraction(school_ratings, score_columns.values()).select(
        ROW_ORDER,
        F.col("school_number").alias("school_code"),
        F.col("district_number").alias("district_code"),
        F.col("school_name").alias("entity_name"),
        yearly_records,
    )
    return drop_missing(ratings, ["final_rating"])


def first_school_ratings(
    school_ratings: DataFrame, rules: Rules = DEFAULT_RULES, packed: bool = False
) -> DataFrame:
    """Keep the first rating per school, district and year; a later row can fill a year that was left unrated."""
    ratings = drop_missing(
        unpivot_school_ratings(school_ratings, rules), SCHOOL_YEAR_KEY
    )
    return keep_first(ratings, SCHOOL_YEAR_KEY, packed=packed)


def school_history(
    school_ratings: DataFrame, rules: Rules = DEFAULT_RULES, packed: bool = False
) -> DataFrame:
    """Build the school rows of the rating history."""
    return first_school_ratings(school_ratings, rules, packed).select(
        F.lit(labels.SCHOOL).alias("entity_type"),
        *SCHOOL_YEAR_KEY,
        "entity_name",
        "final_rating",
        "pct_pts_earned",
    )


def district_history(
    district_ratings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the district rows of the rating history.

    With repairs disabled, duplicates are retained. With repairs enabled, the first rated row per district and year
    is kept, and within that row a plain rating column takes precedence over an annotated one.
    """
    ratings = drop_missing(district_ratings, ["district_code"])
    if rules.repair:
        precedence = F.struct(ROW_ORDER, "is_annotated", "final_rating")
        ratings = keep_first(
            ratings.withColumn(ROW_ORDER, precedence),
            ["district_code", "academic_year"],
        )
    return ratings.select(
        F.lit(labels.DISTRICT).alias("entity_type"),
        typed_null("string").alias("school_code"),
        "district_code",
        "academic_year",
        F.col("district_name").alias("entity_name"),
        "final_rating",
        typed_null("double").alias("pct_pts_earned"),
    )


def current_school_history(
    school_ratings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the school history for the reporting year without reading the other years' columns."""
    current_rules = replace(
        rules,
        first_rated_year=rules.year,
        first_scored_year=max(rules.first_scored_year, rules.year),
    )
    return school_history(school_ratings, current_rules)


def current_district_ratings(
    district_ratings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first rating per district for the reporting year, ignoring annotated columns."""
    return (
        filter_year(district_ratings, rules.year)
        .where(~F.col("is_annotated"))
        .groupBy("district_code")
        .agg(F.min_by("final_rating", ROW_ORDER).alias("final_rating"))
    )

"""Build the district and school dimension tables from the detail sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.functions.numeric import typed_null
from schoolmark.operators.dedup import ROW_ORDER, keep_first
from schoolmark.operators.filters import drop_missing, school_rows

_ATTRIBUTES = ("emh_type", "charter_yn", "online_yn", "aec_yn")


def district_names(detail: DataFrame) -> DataFrame:
    """Return the row count and first row position of each district code and name pair in school-level rows."""
    return (
        drop_missing(school_rows(detail, keep_uncoded=True), ["dist_number"])
        .groupBy(
            F.col("dist_number").alias("district_code"),
            F.col("dist_name").alias("district_name"),
        )
        .agg(F.count("*").alias("row_count"), F.min(ROW_ORDER).alias("first_row_order"))
    )


def dim_district(detail: DataFrame) -> DataFrame:
    """Return one row per district that has schools, using the first name seen for it."""
    return keep_first(
        district_names(detail), ["district_code"], "first_row_order"
    ).select(
        "district_code",
        "district_name",
        typed_null("string").alias("setting"),
        typed_null("string").alias("region"),
    )


def dim_school(detail: DataFrame) -> DataFrame:
    """Return one row per school, using the name, district and attributes from its first row."""
    # Most of a school's rows share the same attributes. Deduplicating with a hash aggregate leaves few rows to sort.
    deduplicated = (
        school_rows(detail)
        .groupBy(
            F.col("sch_number").alias("school_code"),
            F.col("sch_name").alias("school_name"),
            F.col("dist_number").alias("district_code"),
            *_ATTRIBUTES,
        )
        .agg(F.min(ROW_ORDER).alias(ROW_ORDER))
    )
    return keep_first(deduplicated, ["school_code"]).drop(ROW_ORDER)

"""Serve district and school lookups from a single table laid out for Parquet data skipping."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.jobs.ingest import open_scored_star
from schoolmark.operators.joins import lookup
from schoolmark.plans.lookup import school_years
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources.file_layouts import Ranges
from schoolmark.sources.warehouse import Warehouse

SCHOOL_YEARS = "school_years"
DISTRICT_RANGE_LAYOUT = Ranges(
    ("district_code", "school_code", "academic_year"), searched=("school_code",)
)

_SOURCE_TABLES = (
    "dim_district",
    "dim_school",
    "fact_performance",
    "fact_ratings_over_time",
)

Codes = str | Collection[str] | DataFrame


def store_lookup(
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    layout: Ranges = DISTRICT_RANGE_LAYOUT,
) -> DataFrame:
    """Rebuild and return the lookup table for all schools in the warehouse's star schema."""
    warehouse.lookups.replace(
        SCHOOL_YEARS, school_years(open_scored_star(warehouse, rules)), layout=layout
    )
    warehouse.record_basis("lookup", _SOURCE_TABLES)
    return warehouse.lookups.read(SCHOOL_YEARS)


def look_up(
    spark: SparkSession,
    folder: str,
    districts: Codes | None = None,
    schools: Codes | None = None,
) -> DataFrame:
    """Return the lookup rows that match the given district codes or school codes.

    Unknown, null and duplicate codes are ignored. Literal codes are pushed down to the scan. For large sets, pass a
    single-column DataFrame, which is semi-joined. Raises an error if a later load has made the lookup table stale.
    """
    if (districts is None) == (schools is None):
        raise ValueError("Give either districts or schools")
    warehouse = Warehouse(spark, folder)
    warehouse.require_basis("lookup")
    df = warehouse.lookups.read(SCHOOL_YEARS)
    key_column, codes = (
        ("school_code", schools) if districts is None else ("district_code", districts)
    )
    if isinstance(codes, DataFrame):
        return lookup(df, codes.toDF(key_column).distinct(), [key_column], "left_semi")
    return df.where(
        F.col(key_column).isin(
            [codes] if isinstance(codes, str) else sorted(set(codes) - {None})
        )
    )

"""Row filters that support Parquet predicate pushdown."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark import labels


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def columns_equal(**values: object) -> Column:
    """Return a condition that checks whether each named column equals its given value exactly."""
    return all_of(F.col(column) == value for column, value in values.items())


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a condition that checks whether all the given columns are non-null."""
    return all_of(map(F.isnotnull, columns))


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike `dropna`, this is pushed down to the scan."""
    return df.where(all_not_null(columns))


def school_rows(sheet: DataFrame, keep_uncoded: bool = False) -> DataFrame:
    """Filter an indicator sheet to school-level rows. `keep_uncoded` includes rows with a null school number."""
    school_number = F.col("sch_number")
    is_school = school_number != labels.WHOLE_DISTRICT
    return sheet.where(
        is_school | school_number.isNull() if keep_uncoded else is_school
    )


def district_rows(sheet: DataFrame) -> DataFrame:
    """Filter an indicator sheet to district-level rows."""
    return sheet.where(columns_equal(sch_number=labels.WHOLE_DISTRICT))


def with_entity_level(sheet: DataFrame, keep_uncoded: bool = False) -> DataFrame:
    """Add `entity_level`: 'school' or 'district' as in `school_rows` and `district_rows`, otherwise 'dropped'."""
    school_number = F.col("sch_number")
    level = (
        F.when(school_number.isNull(), "school" if keep_uncoded else "dropped")
        .when(school_number == labels.WHOLE_DISTRICT, "district")
        .otherwise("school")
    )
    return sheet.withColumn("entity_level", level)


def filter_indicator(sheet: DataFrame, **values: str) -> DataFrame:
    """Filter to rows with the given labels, e.g. `filter_indicator(totals, subindicator="TOTAL")`."""
    return sheet.where(columns_equal(**values))


def filter_subgroups(
    detail: DataFrame, subgroups: Iterable[str], indicators: Iterable[str]
) -> DataFrame:
    """Filter detail rows to the given student subgroups and indicators."""
    return detail.where(
        F.col("subcategory").isin(*subgroups) & F.col("indicator").isin(*indicators)
    )


def filter_period(
    df: DataFrame, since: int | None = None, until: int | None = None
) -> DataFrame:
    """Filter to academic years from `since` to `until`, inclusive."""
    if since is not None:
        df = df.where(F.col("academic_year") >= since)
    if until is not None:
        df = df.where(F.col("academic_year") <= until)
    return df


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Filter to a single academic year."""
    return df.where(columns_equal(academic_year=year))


def filter_flagged(
    scores: DataFrame, flagged: bool = True, direction: str | None = None
) -> DataFrame:
    """Filter by anomaly flag and, optionally, by anomaly direction (spike or drop)."""
    filtered = scores.where(columns_equal(is_anomaly=int(flagged)))
    return (
        filtered
        if direction is None
        else filtered.where(columns_equal(anomaly_direction=direction))
    )

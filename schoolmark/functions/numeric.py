"""Flags, rounding and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolmark.functions.columns import accepts_column_name

# Digits beyond this are floating-point noise, which varies with the order in which rows are summed.
STABLE_ROUND_DECIMALS = 9


def typed_null(data_type: str) -> Column:
    """Return a null literal of the given type."""
    return F.lit(None).cast(data_type)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


@accepts_column_name
def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. For these values, `value - value` is NaN."""
    return F.when(value - value == 0, value)


def round_float_noise(value: Column) -> Column:
    """Round off floating-point noise so it cannot affect threshold comparisons."""
    return F.round(value, STABLE_ROUND_DECIMALS)


def round_one_decimal(value: Column) -> Column:
    """Round to one decimal place for reporting, with ties rounded away from zero."""
    return F.round(round_float_noise(value), 1)


@accepts_column_name
def fraction_to_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage rounded to one decimal place."""
    return round_one_decimal(fraction * 100)


def percent_of(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is 0."""
    return F.try_divide(part * 100.0, whole)

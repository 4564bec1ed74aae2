"""Row-level business rules. Flags are 0 or 1 and never null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.columns import accepts_column_name
from schoolmark.functions.numeric import flag, round_float_noise
from schoolmark.rules import DEFAULT_RULES, Rules


@accepts_column_name
def small_n_flag(students: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Flag student counts that are null or too small for a reliable result."""
    return flag(F.coalesce(students < rules.min_group_size, F.lit(True)))


def count_for_indicator(
    indicator: Column, achievement_count: Column, growth_count: Column
) -> Column:
    """Return the student count for the row's indicator."""
    return F.when(indicator == labels.ACHIEVEMENT, achievement_count).otherwise(
        growth_count
    )


def growth_bright_spot(
    growth: Column, percentile: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Flag rows with high growth and low achievement."""
    return flag((growth > rules.high_growth) & (percentile < rules.low_percentile))


def achievement_without_growth(
    growth: Column, percentile: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Flag rows with high achievement and low growth."""
    return flag((growth < rules.low_growth) & (percentile > rules.high_percentile))


@accepts_column_name
def missing_flag(value: Column) -> Column:
    """Flag null values. Zero does not count as missing."""
    return flag(value.isNull())


def missing_count(*values: Column) -> Column:
    """Count the nulls across the given columns in each row."""
    return sum(map(missing_flag, values), F.lit(0))


def data_status(composite: Column, small_n: Column) -> Column:
    """Return a school's data completeness status. A missing composite takes precedence over small N."""
    return (
        F.when(composite.isNull(), "Incomplete - No Composite")
        .when(small_n == 1, "Flag - Small N")
        .otherwise("Complete")
    )


def large_gap_flag(
    subgroup: Column, gap: Column, thresholds: Mapping[str, float]
) -> Column:
    """Flag gaps strictly above the subgroup's threshold. Unlike other flags, this is null if no threshold is set."""
    return F.coalesce(
        *[
            F.when(subgroup == name, flag(gap > threshold))
            for name, threshold in thresholds.items()
        ]
    )


@accepts_column_name
def anomaly_flag(zscore: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Flag rows whose absolute z-score is at or above the anomaly threshold."""
    return flag(round_float_noise(F.abs(zscore)) >= rules.anomaly_z)


def anomaly_direction(is_anomaly: Column, change: Column) -> Column:
    """Label anomalies as spike or drop by the sign of the change, not the z-score. Other rows get an empty string."""
    return (
        F.when(is_anomaly == 0, "")
        .when(change > 0, labels.SPIKE)
        .otherwise(labels.DROP)
    )

"""Anomaly detection queries for school score changes."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.plans import anomalies
from schoolmark.plans.star import FACT_ANOMALY
from schoolmark.queries.support import scratch_warehouse, resolve_star
from schoolmark.rules import DEFAULT_RULES, Rules


def anomaly_scores(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each school score change with its within-year z-score and anomaly flag."""
    return anomalies.anomaly_scores(_changes(spark, folder, rules), rules)


def fact_anomaly(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write all scored changes to the anomaly table and read it back."""
    store = scratch_warehouse(spark).tables
    store.replace(
        FACT_ANOMALY, anomalies.fact_anomaly(_changes(spark, folder, rules), rules)
    )
    return store.read(FACT_ANOMALY)


def anomaly_counts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count anomalies, spikes and drops across all years and in the reporting year."""
    return anomalies.anomaly_counts(_changes(spark, folder, rules), rules)


def anomaly_points(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the anomaly scatter plot data: score and change, classified as normal, spike or drop."""
    return anomalies.anomaly_points(_changes(spark, folder, rules), rules)


def sigma_band(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the reporting year's mean score change, plus or minus two standard deviations."""
    return anomalies.sigma_band(_changes(spark, folder, rules), rules)


def change_histogram(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a histogram of the reporting year's score changes with 40 equal-width bins."""
    return anomalies.change_histogram(_changes(spark, folder, rules), rules)


def approx_change_quantiles(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the approximate quartiles and 5th and 95th percentiles of score changes per year."""
    return anomalies.change_quantiles(_changes(spark, folder, rules))


def clipped_anomaly_scores(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rescore changes with extreme outliers excluded, to detect the anomalies those outliers mask."""
    return anomalies.clipped_anomaly_scores(_changes(spark, folder, rules), rules)


def _changes(spark: SparkSession, folder: str, rules: Rules) -> DataFrame:
    return anomalies.score_changes(
        resolve_star(spark, folder, rules).school_history, rules
    )

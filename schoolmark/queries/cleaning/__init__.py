"""Queries that parse raw sheet cells as numbers, preserving all rows, and audit the results per column."""

from pyspark.sql import DataFrame, SparkSession

from schoolmark.functions.sql import register_functions
from schoolmark.operators.cleaning import clean_number, clean_percent, rescale_fraction
from schoolmark.operators.dedup import ROW_ORDER
from schoolmark.plans.cell_audit import audit_sheets
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder


def clean_number_cells(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the detail sheet's numeric cells as doubles, converting suppressed and invalid values to null."""
    columns = layouts.detail_number_cells(rules.year)
    return clean_number(
        InputFolder(spark, folder, rules).detail.select(ROW_ORDER, *columns), columns
    )


def clean_percent_cells(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the detail sheet's text or numeric percent cells as percentage points."""
    columns = layouts.DETAIL_PERCENT_CELLS
    return clean_percent(
        InputFolder(spark, folder, rules).detail.select(ROW_ORDER, *columns),
        columns,
        rules.repair,
    )


def rescale_history_scores(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Normalize the school rating sheet's scores from fractions or percentages to percentage points."""
    column_mapping = {
        layouts.score_column(year): f"score_{year}" for year in rules.scored_years
    }
    scores_df = InputFolder(spark, folder, rules).school_ratings.select(
        ROW_ORDER, *column_mapping
    )
    return rescale_fraction(scores_df, column_mapping).withColumnsRenamed(
        column_mapping
    )


def sql_cell_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Register the rules as SQL functions and use them to count parsed, rescaled and discarded cells per column."""
    register_functions(spark, rules)
    return audit_sheets(spark, InputFolder(spark, folder, rules), rules)

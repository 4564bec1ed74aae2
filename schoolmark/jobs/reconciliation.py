"""Reconcile loaded row counts against the raw sheets to detect silent data loss."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.jobs.ingest import load_star, open_star
from schoolmark.operators.reshape import literal_column, union_all
from schoolmark.plans.origins import (
    HISTORY_TABLE,
    OUTCOME_COLUMNS,
    build_source_mappings,
)
from schoolmark.plans.star import SHEET_TABLES
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder
from schoolmark.sources.warehouse import Warehouse, WarehouseError

BALANCE_TABLE = "load_balance"


def load_and_reconcile(
    inputs: InputFolder, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the star schema, verifying the written row counts, then `reconcile` it."""
    load_star(inputs, warehouse, rules)
    return reconcile(inputs, warehouse, rules)


def reconcile(
    inputs: InputFolder, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that each table's input count equals the sum of its out-of-scope, missing-code, duplicate and stored rows.

    The first three counts come from the sheets and the last from the table. The report is exported even if the
    counts do not match, in which case a `WarehouseError` lists the affected tables.
    """
    open_star(warehouse, rules)
    stored_counts = warehouse.tables.sizes(
        SHEET_TABLES, "table_name"
    ).withColumnRenamed("row_count", "n_stored")
    source_counts = [
        (table, mapping.outcomes())
        for table, mappings in build_source_mappings(inputs, rules).items()
        for mapping in mappings
    ]
    source_counts += [
        (HISTORY_TABLE, blank_counts)
        for blank_counts in _get_blank_ratings(inputs, rules)
    ]
    all_counts = union_all(
        [
            *(
                counts.withColumn("table_name", F.lit(table))
                for table, counts in source_counts
            ),
            stored_counts,
        ]
    )
    sums = (
        F.sum(column).alias(column)
        for column in ("n_input", *OUTCOME_COLUMNS, "n_stored")
    )
    warehouse.exports.replace(
        BALANCE_TABLE, all_counts.groupBy("table_name").agg(*sums)
    )

    report = warehouse.exports.read(BALANCE_TABLE)
    missing_count = F.col("n_input") - sum(map(F.col, (*OUTCOME_COLUMNS, "n_stored")))
    error_message = F.when(
        missing_count != 0,
        F.format_string("%s is off by %+d rows", "table_name", -missing_count),
    )
    if errors := report.agg(F.sort_array(F.collect_list(error_message))).first()[0]:
        raise WarehouseError(
            f"The load in {warehouse.folder} does not balance: {'; '.join(errors)}"
        )
    return report


def _get_blank_ratings(inputs: InputFolder, rules: Rules) -> list[DataFrame]:
    """Count the null rating cells in both rating sheets as out-of-scope inputs to the history table."""
    district_ratings = inputs.table(layouts.DISTRICT_RATINGS)
    sheets = [
        (inputs.school_ratings, list(map(layouts.rating_column, rules.rated_years))),
        (
            district_ratings,
            [
                column
                for column in district_ratings.columns
                if re.match(layouts.RATING_COLUMN_PATTERN, column)
            ],
        ),
    ]
    counts = []
    for sheet, columns in sheets:
        null_count = sum(
            (F.count_if(literal_column(column).isNull()) for column in columns),
            F.count_if(F.lit(False)),
        )
        counts.append(
            sheet.agg(null_count.alias("n_input"), null_count.alias("n_out_of_scope"))
        )
    return counts

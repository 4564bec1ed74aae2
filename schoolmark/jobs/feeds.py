"""Load the directory tables and yearly feeds into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.jobs.run import Run
from schoolmark.operators.constraints import (
    REJECTION_OUTCOMES,
    enforce_constraints,
    find_rejected_rows,
)
from schoolmark.operators.filters import filter_year
from schoolmark.operators.reshape import union_all
from schoolmark.plans.feeds import (
    CONSTRAINTS,
    corrected_school_years,
    reported_school_years,
)
from schoolmark.sources.inputs import InputFolder
from schoolmark.sources.warehouse import Warehouse

SCHOOL_YEARS = "school_years"


def load_feeds(inputs: InputFolder, warehouse: Warehouse) -> DataFrame:
    """Overwrite the four tables with the rows that satisfy their constraints, and quarantine the rest.

    Foreign keys are checked against the loaded parent tables, so rejections cascade. Returns row counts
    per table and outcome, computed from the written data.
    """
    raw = {name: inputs.table(name) for name in CONSTRAINTS}
    run, loaded = Run(), {}
    while len(loaded) < len(raw):
        ready_tables = {
            name: enforce_constraints(raw[name], constraints, loaded)
            for name, constraints in CONSTRAINTS.items()
            if name not in loaded
            and all(fk.parent in loaded for fk in constraints.foreign_keys)
        }
        run.write(warehouse.tables, ready_tables)
        loaded |= {name: warehouse.tables.read(name) for name in ready_tables}

    rejected = {
        name: find_rejected_rows(raw[name], loaded[name], CONSTRAINTS[name], loaded)
        for name in raw
    }
    run.write(warehouse.quarantine, rejected)
    return union_all(
        _count_outcomes(name, loaded[name], warehouse.quarantine.read(name))
        for name in raw
    )


def store_school_years(school_indicators: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the `school_years` table with the feed's originally reported rows, and return the table."""
    warehouse.tables.replace(SCHOOL_YEARS, reported_school_years(school_indicators))
    return warehouse.tables.read(SCHOOL_YEARS)


def refresh_year(
    school_indicators: DataFrame, warehouse: Warehouse, year: int
) -> DataFrame:
    """Overwrite only the given year's partition of `school_years` with its corrected rows, and return the table."""
    warehouse.tables.replace_partitions(
        SCHOOL_YEARS, corrected_school_years(filter_year(school_indicators, year))
    )
    return warehouse.tables.read(SCHOOL_YEARS)


def _count_outcomes(
    name: str, loaded_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    outcomes = loaded_df.select(F.lit("loaded").alias("outcome")).union(
        rejected_df.select("outcome")
    )
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in (*REJECTION_OUTCOMES, "loaded")
    ]
    return outcomes.agg(F.lit(name).alias("table_name"), *counts).unpivot(
        "table_name", None, "outcome", "row_count"
    )

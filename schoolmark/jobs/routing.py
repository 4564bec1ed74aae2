"""Partition raw rows by entity level and quarantine the rows that cannot be loaded."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.jobs.run import Run
from schoolmark.operators.filters import drop_missing, columns_equal, with_entity_level
from schoolmark.operators.reshape import union_all
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder
from schoolmark.sources.warehouse import TableStore, Warehouse


def split_by_level(inputs: InputFolder, warehouse: Warehouse) -> DataFrame:
    """Write the indicator sheets' rows unchanged to `levels/<sheet>/entity_level=<level>` and return their counts.

    In the detail sheet, a row without a school number still identifies a district, so it counts as a school row.
    In the totals sheet, such a row is unusable and goes to the 'dropped' partition.
    """
    level_store = TableStore(
        warehouse.spark,
        os.path.join(warehouse.folder, "levels"),
        partition_by="entity_level",
    )
    sheets = {
        layouts.DETAIL: with_entity_level(inputs.detail, keep_uncoded=True),
        layouts.TOTALS: with_entity_level(inputs.totals),
    }
    Run().write(level_store, sheets)
    return (
        union_all(
            level_store.read(name).select(
                _table_name_column(name), "entity_level", "dist_number"
            )
            for name in sheets
        )
        .groupBy("table_name", "entity_level")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("dist_number").alias("n_districts"),
        )
    )


def quarantine_rejects(inputs: InputFolder, warehouse: Warehouse) -> DataFrame:
    """Quarantine rows with a missing school or district code, keeping all columns, and return a report of them."""

    def first_null_column(*columns: str) -> Column:
        return F.coalesce(
            *[F.when(F.col(column).isNull(), column) for column in columns]
        )

    indicator_reason = F.when(
        columns_equal(sch_number=labels.WHOLE_DISTRICT),
        first_null_column("dist_number"),
    ).otherwise(first_null_column("sch_number"))
    reject_reasons = {
        layouts.DETAIL: indicator_reason,
        layouts.TOTALS: indicator_reason,
        layouts.SCHOOL_RATINGS: first_null_column("school_number", "district_number"),
        layouts.DISTRICT_RATINGS: first_null_column("district_number"),
    }
    rejects = {
        name: drop_missing(
            inputs.table(name).withColumn("missing_column", reason), ["missing_column"]
        )
        for name, reason in reject_reasons.items()
    }
    Run().write(warehouse.quarantine, rejects)
    return union_all(
        warehouse.quarantine.read(name).select(
            _table_name_column(name), "row_order", "missing_column"
        )
        for name in rejects
    )


def _table_name_column(table: str) -> Column:
    return F.lit(table).alias("table_name")

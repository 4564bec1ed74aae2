"""Incrementally refresh a warehouse from its inbox, parsing only new or changed workbooks.

Parsing a workbook costs far more than copying its staged rows, so the rows of unchanged files are reused. The tables
are then rebuilt from all staged rows, because removing one file can change which rows survive deduplication.

The file listing and records are staged in two alternating slots, and a refresh commits its slot only on completion.
An interrupted refresh therefore leaves the previous slot intact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.jobs.ingest import serialize_ingest_rules
from schoolmark.jobs.intake import stage_records, get_staging_store
from schoolmark.jobs.lineage import (
    LINEAGE_COUNT_COLUMNS,
    count_rows_by_file,
    load_with_lineage,
)
from schoolmark.operators.joins import broadcast_if_small, lookup
from schoolmark.operators.reshape import empty_frame
from schoolmark.plans.star import SHEET_TABLES
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import cut_lineage
from schoolmark.sources.warehouse import Warehouse
from schoolmark.sources.workbook_source import BY_NAME
from schoolmark.sources.workbooks import Inbox, ListedFiles, parse_workbooks

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"
WITHDRAWN = "withdrawn"


def refresh_inbox(
    spark: SparkSession,
    inbox: str,
    target: str,
    rules: Rules = DEFAULT_RULES,
    order: str = BY_NAME,
) -> DataFrame:
    """Produce the same tables, lineage and quarantine in `target` as `load_inbox`, reusing previously staged records.

    A file with the same path, size and modification time is treated as unchanged and is not opened. If the ingest
    rules have changed, every file is treated as new. If neither the inbox nor the tables have changed, nothing is
    written to the target, so its anomalies and lookups stay valid.

    Returns `count_rows_by_file` with each file's `file_path` and its `change` since the last completed refresh. A
    withdrawn file has a null id, a null status and zero row counts.
    """
    warehouse = Warehouse(spark, target)
    listing = Inbox(spark, inbox, order).listing()
    staging = get_staging_store(warehouse)
    last_status = warehouse.status("inbox")
    is_reusable = last_status.get("rules") == serialize_ingest_rules(rules)
    previous_listing = (
        staging.read(f"listing_{last_status['slot']}")
        if is_reusable
        else empty_frame(spark, listing.schema)
    )
    files = cut_lineage(compare_listings(previous_listing, listing))
    changed_files = files.where(
        (F.col("change") != UNCHANGED) | (F.col("file_id") != F.col("earlier_id"))
    )

    if not (
        is_reusable
        and _is_unchanged_since_refresh(warehouse)
        and changed_files.isEmpty()
    ):
        records = parse_workbooks(
            ListedFiles(files.where(F.col("change").isin(NEW, CHANGED))), rules
        )
        if is_reusable:
            records = records.unionByName(
                _reuse_unchanged_records(
                    staging.read(f"records_{last_status['slot']}"), files
                )
            )
        slot = 1 - last_status.get("slot", 1)
        warehouse.set_status("refresh")
        staging.replace(f"listing_{slot}", listing)
        load_with_lineage(
            stage_records(f"records_{slot}", records, warehouse, rules),
            warehouse,
            rules,
        )
        warehouse.set_status("inbox", slot=slot, rules=serialize_ingest_rules(rules))
        warehouse.record_basis("refresh", SHEET_TABLES)

    report = files.select("file_id", "file_path", "change").join(
        count_rows_by_file(warehouse), "file_id", "left"
    )
    return report.fillna(0, list(LINEAGE_COUNT_COLUMNS.values()))


def compare_listings(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per path in either listing, with its current columns, `earlier_id` and `change`."""
    signature = F.struct("modified_at", "n_bytes")
    previous_files = previous.select(
        "file_path",
        F.col("file_id").alias("earlier_id"),
        signature.alias("earlier_stamp"),
    )
    change_type = (
        F.when(F.isnull("earlier_id"), NEW)
        .when(F.isnull("file_id"), WITHDRAWN)
        .when(signature == F.col("earlier_stamp"), UNCHANGED)
        .otherwise(CHANGED)
    )
    return (
        current.join(previous_files, "file_path", "full")
        .withColumn("change", change_type)
        .drop("earlier_stamp")
    )


def _is_unchanged_since_refresh(warehouse: Warehouse) -> bool:
    """Return True if no other load or reissue has started since the last refresh."""
    status = warehouse.status("ingest")
    return (
        status.get("finished", False)
        and not status.get("under_reissue")
        and warehouse.is_current("refresh")
    )


def _reuse_unchanged_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records of unchanged files with updated file ids, since adding or removing files shifts the ids."""
    unchanged_files = files.where(F.col("change") == UNCHANGED).select(
        "file_path", "file_id"
    )
    return lookup(
        records.drop("file_id"), broadcast_if_small(unchanged_files), ["file_path"]
    )

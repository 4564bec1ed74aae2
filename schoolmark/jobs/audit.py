"""Verify that every dataset in a warehouse still contains the rows written to it.

A copy, restore or retention policy can delete, duplicate or truncate files after a job finishes. Parquet and CSV
readers do not detect missing or duplicate files. The audit needs no raw sheets and reads only the footers of Parquet
files. It can optionally checksum their values too, which detects a file replaced by another with the same row count.
"""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.session import run_concurrently
from schoolmark.sources.tally import Tally
from schoolmark.sources.warehouse import Store, Warehouse, WarehouseError

AREAS = ("tables", "lookups", "lineage", "exports", "quarantine")
HEALTHY_STATES = ("ok", "uncounted")

_FINDINGS_SCHEMA = (
    "area string, dataset string, state string, rows_written long, rows_found long"
)
# Spark error classes that indicate a file problem rather than a cluster failure.
_FILE_ERROR_CLASSES = ("FAILED_READ_FILE", "PATH_NOT_FOUND")


def audit(warehouse: Warehouse, values: bool = False) -> DataFrame:
    """Return one row per dataset with its `rows_written` (including merges), `rows_found` on read, and `state`.

    The state is the first match among 'half_written', 'change_stopped', 'unreadable', 'uncounted' (interrupted
    append), 'rows_differ', 'values_differ' and 'ok'. Checksums are compared only if `values` is set, and never for CSV.
    Unavailable counts are null. A corrupt dataset does not prevent the others from being audited.
    """
    findings = []
    for area in AREAS:
        store = getattr(warehouse, area)
        audit_fn = partial(_audit_dataset, store, values and store.is_lossless)
        findings += [
            (area, *result)
            for result in run_concurrently(warehouse.spark, audit_fn, store.names())
        ]
    return warehouse.spark.createDataFrame(findings, _FINDINGS_SCHEMA)


def validate_warehouse(warehouse: Warehouse, values: bool = False) -> DataFrame:
    """Return the audit findings, or raise `WarehouseError` listing all corrupt datasets. An empty warehouse also fails."""
    findings = audit(warehouse, values)
    if findings.isEmpty():
        raise WarehouseError(f"{warehouse.folder} holds no dataset")
    error_msg = F.when(
        ~F.col("state").isin(*HEALTHY_STATES),
        F.format_string("%s/%s: %s", "area", "dataset", "state"),
    )
    if errors := findings.agg(F.sort_array(F.collect_list(error_msg))).first()[0]:
        raise WarehouseError(f"{warehouse.folder} is damaged: {'; '.join(errors)}")
    return findings


def _audit_dataset(
    store: Store, values: bool, name: str
) -> tuple[str, str, int | None, int | None]:
    if not store.holds(name):
        return name, "half_written", None, None
    if not store.is_settled(name):
        return name, "change_stopped", None, None
    expected_rows = store.rows_written(name)
    try:
        actual = (
            Tally.of(store.as_found(name)) if values else Tally(store.rows_found(name))
        )
    except (PySparkException, Py4JJavaError) as error:
        if not any(error_class in str(error) for error_class in _FILE_ERROR_CLASSES):
            raise
        return name, "unreadable", expected_rows, None
    if expected_rows != actual.rows:
        return (
            name,
            "uncounted" if expected_rows is None else "rows_differ",
            expected_rows,
            actual.rows,
        )
    return (
        name,
        "values_differ" if values and actual != store.tally_written(name) else "ok",
        expected_rows,
        actual.rows,
    )

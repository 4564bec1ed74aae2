"""Merge a batch into a stored table. Only the academic year partitions present in the batch are read or written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.session import cut_lineage
from schoolmark.sources.warehouse import TableStore

ACTION_COLUMN = "merge_action"


def upsert(
    tables: TableStore, name: str, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the batch on `keys`, replacing matched rows in full and inserting the rest.

    Returns the merged table with `merge_action`: 'replaced', 'inserted' or 'kept'. The keys must
    include `academic_year`. The upsert is idempotent, even if an earlier attempt was interrupted.
    """
    tables.recover(name)
    batch = cut_lineage(batch)
    existing = _read_affected_partitions(batch, tables, name)
    matched = existing.join(batch, list(keys), "left_semi").select(
        *keys, F.lit("replaced").alias(ACTION_COLUMN)
    )
    actions = cut_lineage(
        batch.select(*keys)
        .join(matched, list(keys), "left")
        .fillna({ACTION_COLUMN: "inserted"})
    )
    tables.replace_partitions(
        name, existing.join(batch, list(keys), "left_anti").unionByName(batch)
    )
    return _with_merge_actions(tables.read(name), actions, keys)


def insert_ignore(
    tables: TableStore, name: str, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the batch rows with new keys, leaving existing rows and files unchanged.

    Returns the merged table with `merge_action`: 'inserted' or 'kept'.
    """
    batch = cut_lineage(batch)
    new_rows = cut_lineage(
        batch.join(
            _read_affected_partitions(batch, tables, name), list(keys), "left_anti"
        )
    )
    tables.append(name, new_rows)
    return _with_merge_actions(
        tables.read(name), new_rows.withColumn(ACTION_COLUMN, F.lit("inserted")), keys
    )


def _read_affected_partitions(
    batch: DataFrame, tables: TableStore, name: str
) -> DataFrame:
    existing = tables.read(name)
    partition_column = tables.partition_by
    if partition_column not in existing.columns:
        return existing
    return existing.where(
        F.col(partition_column).isin(
            batch.agg(F.collect_set(partition_column)).first()[0]
        )
    )


def _with_merge_actions(
    df: DataFrame, actions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return df.join(actions.select(*keys, ACTION_COLUMN), list(keys), "left").select(
        *df.columns, F.coalesce(ACTION_COLUMN, F.lit("kept")).alias(ACTION_COLUMN)
    )

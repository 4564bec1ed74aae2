"""Joins on potentially skewed keys, such as a school's district."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.operators.filters import drop_missing
from schoolmark.session import cut_lineage

MAX_BROADCAST_ROWS = 10_000
NUM_SALTS = 4096


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialise a narrow table and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows.

    This avoids the shuffle that Spark would start on the other side of a join before it knows the table's size.
    Larger tables are checkpointed and joined without a hint.
    """
    head = table.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return cut_lineage(table)
    return F.broadcast(table.sparkSession.createDataFrame(head, table.schema))


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup `table` with few rows per key. Null join keys never match.

    The table can be any size. Adaptive query execution (AQE) broadcasts it if it is small, and otherwise
    splits skewed partitions across tasks. Skew handling only applies when both sides of the join read
    directly from a shuffle, and a table that was just grouped by the same keys would skip its shuffle.
    Packing the join keys into a struct keeps that shuffle in the plan.
    """
    join_key = F.struct(*keys)
    left = rows.withColumn("_key", join_key)
    right = drop_missing(table, keys).withColumn("_key", join_key).drop(*keys)
    return left.join(right, "_key", how).drop("_key")


def salted_left_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a salted one-to-many left join. `rows` must be unique on the join keys.

    Salting is needed because AQE cannot split skewed partitions on the right side of a left join. The
    `spread_by` column distinguishes right rows with the same key and is dropped from the result. Each left
    row is replicated only for the salts used by its matches, usually just one.
    """
    # Hash all columns so that both uses of the right side share a subplan and Spark computes it only once.
    salted = right.withColumn(
        "_salt", F.pmod(F.xxhash64(*right.columns), F.lit(NUM_SALTS))
    ).drop(spread_by)
    salts = salted.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"))
    replicated = rows.join(salts, list(keys), "left").withColumn(
        "_salt", F.explode_outer("_salt")
    )
    return replicated.join(salted, [*keys, "_salt"], "left").drop("_salt")

"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolmark.session import cut_lineage

MAX_BROADCAST_BYTES = 8 << 20


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_temp_column(rows: DataFrame, expr: Column) -> tuple[DataFrame, str]:
    """Add an expensive expression as a temporary column, and return the DataFrame and the column name.

    The expression is wrapped in a generator so that downstream filters and projections do not re-evaluate it.
    """
    name = unique_column_name(rows, "_result")
    return rows.select("*", F.explode_outer(F.array(expr)).alias(name)), name


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns with the same names."""
    rows, name = with_temp_column(rows, struct_expr)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` where `new_text` is not null, and update `n_chars` to match if that column exists."""
    updates = {"text": F.coalesce(new_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(new_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a reliable checkpoint and delete the upstream shuffle files, which are no longer needed.

    Spark would keep them until its next garbage collection, so a job would need disk space for all stages at once.
    """
    checkpointed = cut_lineage(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def broadcast_if_small(checkpointed: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its size as JSON is at most `MAX_BROADCAST_BYTES`."""
    n_bytes = (
        checkpointed.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return F.broadcast(checkpointed) if n_bytes <= MAX_BROADCAST_BYTES else checkpointed


def limit_per_class(
    rows: DataFrame, label_col: str, limit: int, order: Column
) -> DataFrame:
    """Return the first `limit` rows of each class, ranked by `order`."""
    row_number = F.row_number().over(Window.partitionBy(label_col).orderBy(order))
    return (
        rows.withColumn("_place", row_number)
        .where(F.col("_place") <= limit)
        .drop("_place")
    )


def sample_per_class(
    rows: DataFrame, label_col: str, limit: int, sample_hash: Column
) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows per class, selected by the 64-bit `sample_hash`.

    Each class is downsampled to about twice the limit on read, so large classes are never shuffled or sorted in full.
    """
    class_sizes = broadcast_if_small(
        cut_lineage(rows.groupBy(label_col).agg(F.count("*").alias("_class_size")))
    )
    uniform = F.shiftrightunsigned(sample_hash, 11) / 2**53
    downsampled = (
        rows.join(class_sizes, label_col)
        .where(uniform * F.col("_class_size") < 2 * limit)
        .drop("_class_size")
    )
    return limit_per_class(downsampled, label_col, limit, uniform)

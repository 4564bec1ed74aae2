"""Lags, running totals and row numbers within groups that may be too large for one task.

A standard window processes each group in a single task. These operators split each group into contiguous ranges of
its sort order, process the ranges in parallel, and exchange only one or two rows per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolmark.session import cut_lineage

MIN_SAMPLE = 1024
SAMPLE_PER_PARTITION = 16
SAMPLE_PER_BLOCK = 4


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    block: Column | None = None,
) -> DataFrame:
    """Add lagged values from the previous row in each group. `columns` maps output names to source columns.

    Unbounded groups need a `block`: any non-null expression whose equal values are contiguous when sorted
    by `order`. It only controls partitioning and does not affect the result.
    """
    if block is None:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {name: F.lag(source).over(group_window) for name, source in columns.items()}
        )

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged = df.withColumn("_block", block).withColumns(
        {
            **{
                name: F.lag(source).over(block_window)
                for name, source in columns.items()
            },
            "_opens": F.lag(F.lit(False), default=True).over(block_window),
            "_closes": F.lead(F.lit(False), default=True).over(block_window),
        }
    )
    # Only each block's first and last rows go to the group's shared partition; the rest stay partitioned by block.
    interior_block = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_block"))
    boundary_window = Window.partitionBy(*keys, interior_block).orderBy(*order)
    return lagged.withColumns(
        {
            name: F.when(
                F.col("_opens"), F.lag(source).over(boundary_window)
            ).otherwise(F.col(name))
            for name, source in columns.items()
        }
    ).drop("_block", "_opens", "_closes")


def range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], one_in: int = 64
) -> Column | None:
    """Build a `block` expression for `with_previous` that splits large groups into balanced ranges of `order`.

    Returns None if every group fits in one task. `keys` and `order` must uniquely identify a row.

    Range boundaries are quantiles of a sample of a few rows per shuffle partition. They are embedded as literals,
    so the plan holds no materialised rows and stays exact even if the table changes. The sample is drawn from
    about 1 / `one_in` of the rows, using a filter that Spark pushes below any grouping by `keys` and `order`.
    """
    sort_key = F.struct(*keys, *order).alias("position")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = max(MIN_SAMPLE, SAMPLE_PER_PARTITION * num_partitions)
    candidates = df.select(sort_key, F.xxhash64(*keys, *order).alias("draw")).where(
        F.col("draw") % one_in == 0
    )
    sample = candidates.orderBy("draw").limit(sample_size)
    groups = sample.groupBy(*(F.col("position")[key] for key in keys)).agg(
        F.collect_list("position").alias("sampled")
    )
    large_groups = groups.where(F.size("sampled") > SAMPLE_PER_PARTITION)
    quantiles = F.filter(
        F.sort_array("sampled"), lambda _, i: i % SAMPLE_PER_BLOCK == 0
    )
    boundaries_df = large_groups.agg(
        F.sort_array(F.flatten(F.collect_list(quantiles))).alias("cuts")
    )
    count, boundaries = boundaries_df.select(F.size("cuts"), F.to_json("cuts")).first()
    if not count:
        return None

    boundaries = F.from_json(F.lit(boundaries), boundaries_df.dtypes[0][1])

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(count.bit_length()))]),
        F.lit(0),
        bisect,
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each amount within its group, including the current row.

    Keys and amounts must not be null, and `order` must be unique within a group.
    """
    # Checkpoint to keep partition ids stable, because range boundaries are resampled on each evaluation.
    partitioned = cut_lineage(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]

    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        F.coalesce(F.sum(name).over(preceding_slices), F.lit(0)).alias(name)
        for name in amounts
    ]
    offsets = (
        partitioned.groupBy(*slice_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(*slice_keys, F.struct(*prefix_sums).alias("_offset"))
    )

    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col("_offset")[name] + F.sum(amount).over(slice_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(offsets, slice_keys)
        .withColumns(totals)
        .select(*df.columns, *amounts)
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, without gaps or ties."""
    return with_running_totals(df, keys, order, {output_col: F.lit(1)})

"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token ids with a separator id after each document. Files are split into
blocks that tasks scan for separators independently. A prefix sum of the per-block separator counts assigns document
indices, which are used to merge the fragments of documents that span blocks. Tokens are read once and never
shuffled, and a single large file parallelizes as well as many small ones.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.llm.batches import to_list_array
from schoolmark.operators.ordered import with_running_totals
from schoolmark.session import cut_lineage
from schoolmark.sources.arrow_files import resolve_uri

BLOCKS_PER_TASK = 32


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and `length` of the files in a directory or matching a glob, without reading their content."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count tokens per document in `files` (`path`, a URI with a PyArrow-supported scheme, and `length` in bytes).

    `token_type` is the NumPy dtype of a token id. `block_tokens` limits per-task memory and does not affect the
    result. Returns one row per document: `path`, `doc_index` and `first_token` (both 0-based within the file),
    `n_tokens` (excluding the separator) and `terminated`.

    Consecutive separators produce an empty document. Tokens after the last separator form an unterminated document,
    and a trailing partial token is ignored. Empty files and rows containing a null are skipped, duplicate paths
    are read once, and empty input returns no rows. Other columns are ignored.
    """
    file_tokens = F.floor(F.max("length") / np.dtype(token_type).itemsize)
    file_lengths = (
        files.where(F.isnotnull("path"))
        .groupBy("path")
        .agg(file_tokens.alias("length"))
        .where(F.col("length") > 0)
    )
    block_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_tokens))
    )
    blocks = cut_lineage(
        file_lengths.withColumn("first", block_starts).select(
            "path",
            "first",
            F.least(F.col("length") - F.col("first"), F.lit(block_tokens)).alias(
                "length"
            ),
        )
    )
    # Set the partition count explicitly: the rows are tiny, but each represents megabytes of input.
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(blocks.count() / BLOCKS_PER_TASK),
    )
    scanned_blocks = blocks.repartition(num_partitions, "path", "first").mapInArrow(
        partial(_find_separators, separator, token_type),
        "path string, first long, length long, separators array<long>",
    )
    blocks_with_totals = with_running_totals(
        cut_lineage(scanned_blocks), ["path"], ["first"], {"seen": F.size("separators")}
    )
    return _blocks_to_documents(blocks_with_totals)


def _find_separators(
    separator: int, token_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_per_token = np.dtype(token_type).itemsize
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            file_system, path = resolve_uri(block["path"])
            with file_system.open_input_file(path) as file:
                content = file.read_at(
                    block["length"] * bytes_per_token, block["first"] * bytes_per_token
                )
            positions = np.flatnonzero(
                np.frombuffer(content, token_type, block["length"]) == separator
            )
            yield batch[row_idx : row_idx + 1].append_column(
                "separators", to_list_array(positions, np.array([len(positions)]))
            )


def _blocks_to_documents(blocks: DataFrame) -> DataFrame:
    """Convert blocks to one row per document, using `seen`, the running separator count at the end of each block."""
    fragment_idx = F.col("nth")
    separator_count = F.col("count")
    starts = F.array_prepend(
        F.transform("separators", lambda position: position + 1), 0
    )
    ends = F.array_append("separators", F.col("length"))
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    fragments = (
        blocks.select(
            "path",
            "first",
            "seen",
            F.size("separators").alias("count"),
            spans.alias("stretches"),
        )
        .select(
            "path",
            "first",
            "seen",
            separator_count,
            F.posexplode("stretches").alias("nth", "stretch"),
        )
        .select(
            "path",
            (F.col("seen") - separator_count + fragment_idx).alias("doc_index"),
            (F.col("first") + F.col("stretch.start")).alias("first_token"),
            (F.col("stretch.end") - F.col("stretch.start")).alias("n_tokens"),
            (fragment_idx < separator_count).alias("terminated"),
            ((fragment_idx == 0) | (fragment_idx == separator_count)).alias("at_edge"),
        )
    )
    boundary_docs = (
        fragments.where("at_edge")
        .groupBy("path", "doc_index")
        .agg(
            F.min("first_token").alias("first_token"),
            F.sum("n_tokens").alias("n_tokens"),
            F.max("terminated").alias("terminated"),
        )
        .where(F.col("terminated") | (F.col("n_tokens") > 0))
    )
    return fragments.where(~F.col("at_edge")).drop("at_edge").unionByName(boundary_docs)

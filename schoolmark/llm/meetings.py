"""Plan which ordered sets a similarity join must compare, and assign them to tasks.

For two similar sets, the indexed prefix of the smaller shares a token with the prefix of the other (Xiao et al.,
WWW 2008). Each token is owned by a cell, a partition keyed by one of the sets that index it. A set is a member of
every cell that owns one of its prefix tokens, so a near-duplicate cluster is compared in a few cells instead of once
per token. Oversized cells are split into chunks, and each task joins a pair of chunks.

A join plan has one row per cell member: its `cell`, `set_id`, `leads` (its prefix tokens owned by the cell), `chunk`,
and `others` (the chunks that its chunk is joined with).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.frames import checkpoint_and_clean_shuffles
from schoolmark.operators.joins import lookup

# Minimum weight of a set, in tokens. This bounds the number of sets in a chunk.
MIN_SET_WEIGHT = 256


def assign_sets_to_cells(sets: DataFrame, chunk_tokens: int) -> DataFrame:
    """Return one row for each set in each cell it belongs to.

    Rows include the set's `weight`, its prefix tokens owned by the cell (`leads`), and whether it `indexes` any of them.
    """
    weight = F.least(
        F.greatest(F.length("tokens") / 8, F.lit(MIN_SET_WEIGHT)), F.lit(chunk_tokens)
    ).cast("long")
    exploded = sets.select(
        "set_id",
        weight.alias("weight"),
        "n_indexed",
        F.posexplode("prefix").alias("place", "token"),
    )
    prefixes = exploded.select(
        "set_id",
        "weight",
        "token",
        (F.col("place") < F.col("n_indexed")).alias("indexes"),
    )
    token_cells = (
        prefixes.groupBy("token")
        .agg(
            F.min(F.when(F.col("indexes"), F.xxhash64("set_id"))).alias("cell"),
            F.count("*").alias("holders"),
        )
        .where(F.isnotnull("cell") & (F.col("holders") > 1))
        .drop("holders")
    )
    return checkpoint_and_clean_shuffles(
        lookup(prefixes, token_cells, ["token"])
        .groupBy("cell", "set_id", "weight")
        .agg(
            F.collect_list("token").alias("leads"),
            F.bool_or("indexes").alias("indexes"),
        )
    )


def plan_initial_join_tasks(
    members: DataFrame, chunk_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return a first-pass join plan with one task per chunk, and the members of oversized cells that need more tasks.

    Sets that index a token fill a cell's first chunks (the index chunks), which are joined along the edges of a
    binary tree. The remaining sets go into non-index chunks, each joined with one index chunk. If they would fit in
    a single chunk, they are distributed among the index chunks instead.
    """
    is_indexed = F.col("indexes")
    n_index_chunks = F.col("indexing")
    chunk = F.col("chunk")
    cells = members.groupBy("cell").agg(
        F.ceil(F.sum(F.when(is_indexed, F.col("weight"))) / chunk_tokens).alias(
            "indexing"
        ),
        (F.sum(F.when(~is_indexed, F.col("weight"))) / chunk_tokens).alias("rest"),
    )
    n_non_index_chunks = F.when(F.col("rest") > 1, F.ceil("rest")).otherwise(0)
    chunk_id = F.when(
        is_indexed | (n_non_index_chunks == 0), _hash_to_chunk(n_index_chunks)
    ).otherwise(n_index_chunks + _hash_to_chunk(n_non_index_chunks))
    assigned = lookup(members, cells, ["cell"]).withColumn("chunk", chunk_id)

    tree_neighbours = F.filter(
        F.array(F.shiftright(chunk, 1), 2 * chunk, 2 * chunk + 1),
        lambda other: other < n_index_chunks,
    )
    non_index_chunks = F.array_remove(
        F.sequence(chunk, n_index_chunks + n_non_index_chunks - 1, n_index_chunks),
        chunk,
    )
    paired_chunks = F.when(
        chunk < n_index_chunks, F.array_union(tree_neighbours, non_index_chunks)
    ).otherwise(F.array(chunk % n_index_chunks))
    plan = assigned.select(
        "cell", "set_id", "leads", "chunk", paired_chunks.alias("others")
    )
    return plan, assigned.where(n_index_chunks > 1).select(members.columns)


def plan_all_join_tasks(members: DataFrame, chunk_tokens: int) -> DataFrame:
    """Return a join plan that finds every link, except those within a known `component` (null if unknown).

    A component large enough to fill a chunk in a cell gets dedicated chunks there, identified by `family`. Two chunks
    are joined unless they have the same `family` or neither contains sets that index a token.
    """
    large_components = members.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight")
    )
    large_components = (
        large_components.where(F.col("weight") >= chunk_tokens)
        .drop("weight")
        .withColumn("family", F.col("component"))
    )
    grouped = lookup(
        members, large_components, ["cell", "component"], "left"
    ).withColumn("kind", F.struct("family", "indexes"))
    cells = (
        grouped.groupBy("cell", "kind")
        .agg(F.ceil(F.sum("weight") / chunk_tokens).alias("n_chunks"))
        .groupBy("cell")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("kind", "n_chunks"))).alias(
                "n_chunks"
            )
        )
    )
    row_kind = F.col("kind")
    n_chunks = F.col("n_chunks")

    def should_join(kind: Column) -> Column:
        return (kind["indexes"] | row_kind["indexes"]) & F.coalesce(
            kind["family"] != row_kind["family"], F.lit(True)
        )

    def get_chunk_ids(kind: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), n_chunks[kind] - 1),
            lambda chunk_idx: F.xxhash64(kind, chunk_idx),
        )

    chunk = F.xxhash64(row_kind, _hash_to_chunk(n_chunks[row_kind])).alias("chunk")
    paired_chunks = F.flatten(
        F.transform(F.filter(F.map_keys(n_chunks), should_join), get_chunk_ids)
    ).alias("others")
    return (
        lookup(grouped, cells, ["cell"])
        .select("cell", "set_id", "leads", chunk, paired_chunks)
        .where(F.size("others") > 0)
    )


def deal_to_tasks(meetings: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each set to every `task` that the join plan `meetings` assigns it to.

    Within a task, a set is on the build side of the prefix tree (`is_stored`), the probe side (`is_probe`), or both.
    """
    chunk = F.col("chunk")
    other_chunk = F.col("other")
    return (
        meetings.join(sets.drop("prefix"), "set_id")
        .withColumn("other", F.explode("others"))
        .select(
            F.xxhash64(
                "cell", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
            ).alias("task"),
            (chunk <= other_chunk).alias("is_stored"),
            (chunk >= other_chunk).alias("is_probe"),
            *("set_id", "fingerprint", "copies", "size", "tokens", "leads"),
        )
    )


def _hash_to_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id", "cell"), n_chunks)

"""An exact Jaccard self-join on word shingles, using prefix trees.

1. Deduplicate identical texts, count shingles over the distinct texts, and sort each set by ascending frequency.
2. Apply prefix filtering: two similar sets must share a token in their prefixes (the first few tokens of each).
   Most sets have only unique shingles in their prefix and are pruned here. Equivalent sets, which differ only in
   their unique shingles (e.g. pages generated from one template), are collapsed into a single set.
3. Partition candidate sets into shared cells, split into chunks of bounded size (see the `meetings` module).
4. Each task builds a prefix tree from one chunk and probes it with another. A pair is counted exactly once, in the
   cell that owns its first common token. Tasks return a link count and a local component per set, never the pairs.
5. The first pass joins each chunk with only a few neighbours, which connects a cluster of near-duplicates in linear
   time. The second pass joins only sets still in different components, so no link that affects the result is missed.

Shingles are compared by 56-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    group_bounds,
    to_list_array,
    sizes_to_offsets,
    is_group_start,
    split_batches,
    explode_indices,
    align_batches_to_groups,
)
from schoolmark.llm.columns import NON_SPACE, digest, text_or_empty
from schoolmark.llm.corpus_counts import map_with_counts
from schoolmark.llm.frames import checkpoint_and_clean_shuffles, unique_column_name
from schoolmark.llm.meetings import (
    plan_all_join_tasks,
    assign_sets_to_cells,
    deal_to_tasks,
    plan_initial_join_tasks,
)
from schoolmark.llm.prefix_tree import OrderedSet, PrefixTree
from schoolmark.llm.words import shingle_hashes, split_words
from schoolmark.operators.graph import connected_components
from schoolmark.operators.joins import lookup

BYTES_PER_WORD = 6
HASH_BITS = 56
CHUNK_TOKENS = 1 << 17

_ORDERED_SETS_SCHEMA = """
    digest binary, doc_id long, copies long, size long, fingerprint binary, prefix array<long>, n_indexed long,
    tokens binary
"""
_LOCAL_COMPONENTS_SCHEMA = "fingerprint binary, set_id long, root long, links long"


class ShingleSets(NamedTuple):
    """The distinct shingles of each text, concatenated into one array, and the shingle count per text."""

    keys: np.ndarray
    sizes: np.ndarray


def link_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    chunk_tokens: int = CHUNK_TOKENS,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose sets of word shingles have at least the given Jaccard similarity.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. Each task holds about twice `chunk_tokens` shingles, or a few texts that individually exceed
    that limit. The chunk size does not affect the result.

    Adds `n_shingles` and `component_id`, the smallest `doc_id` in the row's connected component, including its own.
    `count_links` also adds `n_links`, the number of other rows linked to the row. This requires enumerating every
    link, so its cost is quadratic in the size of a near-duplicate cluster.

    Null, empty and blank texts are never linked. Duplicate rows are linked like any other identical texts. Rows with
    null ids are included, and `component_id` is null only if every id in the component is null. The threshold is
    inclusive. An empty corpus returns no rows. Existing columns with the output names are overwritten.
    """
    join_key = unique_column_name(docs, "_digest")
    result_col = unique_column_name(docs, "_found")
    texts = _link_texts(docs, shingle_words, similarity, chunk_tokens, count_links)
    results = texts.select(
        F.col("digest").alias(join_key),
        F.struct("size", "links", "keeper").alias(result_col),
    )
    result = F.col(result_col)
    new_cols = {
        "n_shingles": result["size"],
        **({"n_links": result["links"]} if count_links else {}),
        "component_id": F.when(
            result["size"] > 0, result["keeper"]["doc_id"]
        ).otherwise(F.col("doc_id")),
    }
    return (
        docs.withColumn(join_key, digest(text_or_empty()))
        .join(results, join_key)
        .withColumns(new_cols)
        .drop(join_key, result_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Keep the row with the smallest `doc_id`, unchanged, from each component found by `link_similar`.

    Null ids sort last, and a hash of the text breaks ties between equal ids. Documents without words are retained.
    Rows with the same id and text are deduplicated to the one whose remaining columns sort first as JSON.
    """
    texts = _link_texts(
        docs, shingle_words, similarity, chunk_tokens, count_links=False
    )
    join_key = unique_column_name(docs, "_identity")
    has_words = text_or_empty().rlike(NON_SPACE)
    dedup_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(text_or_empty()).alias("digest"),
    )
    deduped = (
        docs.select(dedup_key.alias(join_key), F.struct("*").alias("row"))
        .groupBy(join_key)
        .agg(F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row"))
        .select(join_key, "row.*")
    )
    canonical = texts.where(F.col("digest") == F.col("keeper.digest"))
    keep_col = unique_column_name(docs, "_stays")
    keep_flags = canonical.select(
        F.struct("keeper.doc_id", "digest").alias(join_key), F.lit(True).alias(keep_col)
    )
    return (
        deduped.join(keep_flags, join_key, "left")
        .where(F.col(keep_col) | ~has_words)
        .drop(join_key, keep_col)
    )


def _link_texts(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    chunk_tokens: int,
    count_links: bool,
) -> DataFrame:
    """Return one row per distinct text with its `digest`, `size`, `keeper` and `links`.

    `keeper` identifies the component's canonical document. `links` is exact only if `count_links` is set.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    distinct_texts = docs.groupBy(digest(text_or_empty()).alias("digest")).agg(
        F.first(text_or_empty().cast("binary")).alias("content"),
        F.count("*").alias("copies"),
        F.min("doc_id").cast("long").alias("doc_id"),
    )
    texts = map_with_counts(
        distinct_texts,
        partial(build_shingle_sets, width=shingle_words),
        partial(_order_sets, threshold),
        _ORDERED_SETS_SCHEMA,
        BYTES_PER_WORD,
    )
    sets = checkpoint_and_clean_shuffles(
        texts.where(F.size("prefix") > 0)
        .groupBy("fingerprint", "size", "n_indexed")
        .agg(
            F.sum("copies").alias("copies"),
            F.first("prefix").alias("prefix"),
            F.first("tokens").alias("tokens"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    # A set has indexed tokens if and only if it has enough shared tokens to match a set of the same size.
    equivalents_match = F.col("n_indexed") > 0
    self_linked = sets.where(equivalents_match & (F.col("copies") > 1))
    known_links = self_linked.select(
        "fingerprint", "set_id", F.col("set_id").alias("root"), F.col("copies") - 1
    )
    linked = _link_sets(sets, known_links, threshold, chunk_tokens, count_links)

    exact_duplicate_links = F.when(
        equivalents_match | (F.col("size") == 0), 0
    ).otherwise(F.col("copies") - 1)
    texts = checkpoint_and_clean_shuffles(
        lookup(texts, linked, ["fingerprint"], "left").select(
            *("digest", "size", "component"),
            (F.zeroifnull("links") + exact_duplicate_links).alias("links"),
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest").alias(
                "keeper"
            ),
        )
    )
    canonical = texts.groupBy("component").agg(F.min("keeper").alias("keeper"))
    clustered_texts = lookup(
        texts.where(F.isnotnull("component")).drop("keeper"), canonical, ["component"]
    )
    return clustered_texts.unionByName(texts.where(F.isnull("component"))).drop(
        "component"
    )


def build_shingle_sets(contents: pa.Array, width: int) -> ShingleSets:
    words = split_words(contents, NON_SPACE)
    # Zero-pad each text so that one with fewer than `width` words still forms a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, positions = explode_indices(counts)
    keys = shingle_hashes(padded, width)[
        words.offsets[text_idx] + text_idx * (width - 1) + positions
    ]
    _sort_segments(keys, counts)
    is_distinct = is_group_start(keys) | (positions == 0)
    return ShingleSets(
        keys[is_distinct], np.bincount(text_idx[is_distinct], minlength=len(counts))
    )


def _sort_segments(values: np.ndarray, sizes: np.ndarray) -> None:
    for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
        values[start:end].sort()


def _order_sets(
    threshold: Fraction, rows: pa.RecordBatch, sets: ShingleSets, magnitudes: np.ndarray
) -> pa.Table:
    """Encode shared shingles as tokens that sort by frequency. Sets that cannot match another set get no tokens.

    Equivalent sets share a `fingerprint`. They have the same overlap with any other set, and overlap each other
    only in their tokens.
    """
    text_idx = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    n_shared = np.bincount(text_idx[magnitudes > 0], minlength=len(sets.sizes))

    def get_prefix_sizes(overlap_ratio: Fraction) -> np.ndarray:
        """Return each set's prefix length guaranteed to intersect any overlap covering `overlap_ratio` of the set."""
        min_overlap = -(
            -sets.sizes * overlap_ratio.numerator // overlap_ratio.denominator
        )
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    prefix_sizes = get_prefix_sizes(threshold)
    lengths = np.where(prefix_sizes > 0, n_shared, 0)

    mask = (magnitudes > 0) & (prefix_sizes > 0)[text_idx]
    tokens = magnitudes[mask].astype(np.int64) << HASH_BITS | (
        sets.keys[mask] >> 64 - HASH_BITS
    ).view(np.int64)
    _sort_segments(tokens, lengths)
    set_idx, positions = explode_indices(prefix_sizes)
    packed = to_binary_array(tokens, sizes_to_offsets(lengths))
    hash_inputs = zip(
        packed.to_pylist(), sets.sizes.tolist(), rows["digest"].to_pylist(), strict=True
    )
    return pa.table(
        {
            **{name: rows[name] for name in ("digest", "doc_id", "copies")},
            "size": sets.sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(data or text_hash, size)
                for data, size, text_hash in hash_inputs
            ],
            "prefix": to_list_array(
                tokens[sizes_to_offsets(lengths)[set_idx] + positions], prefix_sizes
            ),
            "n_indexed": get_prefix_sizes(2 * threshold / (1 + threshold)),
            "tokens": packed,
        }
    )


def _link_sets(
    sets: DataFrame,
    known_links: DataFrame,
    threshold: Fraction,
    chunk_tokens: int,
    count_links: bool,
) -> DataFrame:
    """Return the components of all linked sets, as produced by `_merge_components`.

    `known_links` holds previously found links in the same schema as a task's output.
    """

    def run_join_tasks(plan: DataFrame, prior_links: DataFrame) -> DataFrame:
        tasks = (
            deal_to_tasks(plan, sets).repartition("task").sortWithinPartitions("task")
        )
        return _merge_components(
            tasks.mapInArrow(
                partial(_join_chunks, threshold), _LOCAL_COMPONENTS_SCHEMA
            ).union(prior_links)
        )

    members = assign_sets_to_cells(sets, chunk_tokens)
    if count_links:
        return run_join_tasks(
            plan_all_join_tasks(
                members.withColumn("component", F.lit(None).cast("long")), chunk_tokens
            ),
            known_links,
        )
    initial_plan, oversized_cell_members = plan_initial_join_tasks(
        members, chunk_tokens
    )
    linked = run_join_tasks(initial_plan, known_links)
    with_components = lookup(
        oversized_cell_members, linked.select("set_id", "component"), ["set_id"], "left"
    )
    remaining_plan = checkpoint_and_clean_shuffles(
        plan_all_join_tasks(with_components, chunk_tokens)
    )
    return (
        linked if remaining_plan.isEmpty() else run_join_tasks(remaining_plan, linked)
    )


def _join_chunks(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked set in each task, yield the lowest set id in its local component and its document link count."""
    for rows in align_batches_to_groups(split_batches(batches, "tokens"), "task"):
        bounds = pairwise(group_bounds(rows["task"].to_numpy()))
        task_results = [_join_task(threshold, rows[start:end]) for start, end in bounds]
        roots, links = (
            np.concatenate(parts) for parts in zip(*task_results, strict=True)
        )
        output = (
            rows.select(["fingerprint", "set_id"])
            .append_column("root", roots)
            .append_column("links", links)
        )
        yield output.filter(links > 0)


def _join_task(
    threshold: Fraction, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    token_bytes, offsets = get_bytes_and_offsets(rows["tokens"])
    vocabulary, tokens = np.unique(token_bytes.view(np.int64), return_inverse=True)
    is_cell_token = np.zeros(len(vocabulary), bool)
    is_cell_token[np.searchsorted(vocabulary, rows["leads"].flatten().to_numpy())] = (
        True
    )
    sets = list(
        map(OrderedSet, np.split(tokens, offsets[1:-1] // 8), rows["size"].to_pylist())
    )
    is_stored = rows["is_stored"].to_numpy(False)
    build_rows = np.flatnonzero(is_stored)
    probe_rows = np.flatnonzero(rows["is_probe"].to_numpy(False))

    copies = rows["copies"].to_numpy()
    roots = rows["set_id"].to_numpy().copy()
    links = np.zeros(len(sets), np.int64)
    if len(probe_rows):
        tree = PrefixTree([sets[row] for row in build_rows])
        for build_idx, probe_indices in tree.similar(
            [sets[row] for row in probe_rows], threshold, is_cell_token
        ):
            row, matches = build_rows[build_idx], probe_rows[probe_indices]
            # A chunk joined with itself finds every pair in both directions, so keep only one.
            matches = matches[~is_stored[matches] | (matches < row)]
            links[row] += copies[matches].sum()
            links[matches] += copies[row]
            if (roots[matches] != roots[row]).any():
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots, links


def _merge_components(task_results: DataFrame) -> DataFrame:
    """Merge task-local components and return each set's `fingerprint`, `set_id`, `component` and `links`."""
    sets = task_results.groupBy("fingerprint", "set_id").agg(
        F.sum("links").alias("links"), F.collect_set("root").alias("roots")
    )
    sets = checkpoint_and_clean_shuffles(sets.withColumn("node", F.array_min("roots")))
    components = connected_components(sets.select("node", F.explode("roots")))
    return lookup(sets, components, ["node"], "left").select(
        "fingerprint",
        "set_id",
        F.coalesce("component", "node").alias("component"),
        "links",
    )

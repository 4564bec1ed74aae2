"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, and a document can contain the window only if it contains
the window's rarest shingles. The first pass counts the benchmark's shingles over the whole corpus, and the second
joins documents to windows on those prefix shingles only. The shingle's position on each side aligns the window with
the document; if the window is within bounds, the candidate is verified word by word.

The benchmark can be any size. Only a fixed-size bitmap is sent to every task, where it filters out most non-matching
shingles before the join. A document's remaining shingles (its probes) are processed in bounded chunks, numbered by
the `stretch` column, and hits are merged within each chunk first. Items are looked up last, once per document and
set of items sharing a window, so neither repeated windows nor templates shared by many items cause a join explosion.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import (
    group_bounds,
    to_list_array,
    sizes_to_offsets,
    split_batches,
    explode_indices,
)
from schoolmark.llm.columns import ALPHANUMERIC, digest, merge_spans, text_or_empty
from schoolmark.llm.frames import (
    broadcast_if_small,
    checkpoint_and_clean_shuffles,
    unique_column_name,
)
from schoolmark.llm.words import Words, shingle_hashes, split_words
from schoolmark.operators.joins import lookup

BITMAP_BITS = 1 << 25
PROBES_PER_STRETCH = 1 << 10
PROBES_PER_BATCH = 1 << 15
PROBES_SCHEMA = (
    "array<struct<shingle:long,position:long,context_start:long,context:array<binary>>>"
)


class ShingleFilter(NamedTuple):
    """A bitmap of shingle hashes, plus the shingle widths in words. Allows false positives but no false negatives."""

    bitmap: np.ndarray
    widths: list[int]

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and positions of the shingles that pass the filter, sorted by position."""
        word_hashes = words.hashes()
        hashes = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int64)]
        for width in self.widths:
            shingles = shingle_hashes(word_hashes, width).view(np.int64)
            bits = shingles & BITMAP_BITS - 1
            candidates = np.flatnonzero(
                self.bitmap[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1
            )
            candidates = candidates[
                candidates + width <= words.offsets[words.text_at(candidates) + 1]
            ]
            hashes.append(shingles[candidates])
            positions.append(candidates)
        order = np.argsort(np.concatenate(positions), kind="stable")
        return np.concatenate(hashes)[order], np.concatenate(positions)[order]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    max_changes: int = 0,
) -> DataFrame:
    """Find every match in `docs` of a window from `benchmark` (`item_id`, `text`).

    Words are split on ASCII whitespace and punctuation, with A-Z lowercased. A window is `window_words` consecutive
    words of an item, or the whole item if it is shorter. A match may differ in up to `max_changes` words, capped so
    that at least one of the window's shingles is guaranteed to stay intact. With no changes allowed,
    `shingle_words` affects only performance.

    Returns one row per row of `docs`: `doc_id`, the `digest` of its text, `n_words`, `hits` (the merged word spans
    covered by matches) and `item_ids` (distinct and sorted).

    Null and empty texts have no words in either input. Long texts are scanned in full, however many hits they have.
    Duplicate documents and null ids each get their own row. Duplicate items count once; an item with a null id
    produces hits but is not listed. An empty benchmark produces no hits, and an empty corpus no rows. Other columns
    are ignored.
    """
    if not 1 <= shingle_words <= window_words or max_changes < 0:
        raise ValueError(
            "shingle_words must be from 1 to window_words, and max_changes not negative"
        )
    texts = docs.select(
        "doc_id", digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")
    )
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    item_id_type = items.dtypes[0][1]
    doc_id_type = texts.dtypes[0][1]

    extract_windows = partial(_extract_windows, window_words, shingle_words)
    windows = checkpoint_and_clean_shuffles(
        items.mapInArrow(
            extract_windows,
            f"item_id {item_id_type}, words array<binary>, shingles array<long>",
        )
    )
    unique_windows, owner_items = _distinct_windows(windows)
    shingles = unique_windows.select(
        "words", "owners", F.posexplode("shingles").alias("offset", "shingle")
    )
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_shingles, _build_shingle_filter(shingles, shingle_words)),
        "shingle long, n long",
    )
    prefixes = checkpoint_and_clean_shuffles(
        _select_prefix_shingles(shingles, partial_counts, shingle_words, max_changes)
    )

    extract_probes = partial(
        _extract_probes, _build_shingle_filter(prefixes, shingle_words), window_words
    )
    schema = f"doc_id {doc_id_type}, digest binary, n_words long, stretch long, probes {PROBES_SCHEMA}"
    probe_chunks = checkpoint_and_clean_shuffles(
        texts.mapInArrow(extract_probes, schema)
    )
    matches = checkpoint_and_clean_shuffles(
        _verify_candidates(
            probe_chunks.select("digest", "n_words", "stretch", F.inline("probes")),
            prefixes,
        )
    )

    hits = matches.groupBy("digest").agg(
        F.flatten(F.collect_list("hits")).alias("hits")
    )
    item_ids = (
        matches.select("digest", F.explode("owners").alias("owners"))
        .distinct()
        .join(broadcast_if_small(owner_items), "owners")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    doc_rows = probe_chunks.where(F.col("stretch") == 0).drop("stretch", "probes")
    return lookup(
        doc_rows, hits.join(item_ids, "digest"), ["digest"], "left"
    ).withColumns(
        {
            "hits": merge_spans(F.col("hits")),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` reports no hits."""
    join_key = unique_column_name(docs, "_digest")
    report = find_contamination(docs, benchmark, window_words, min(window_words, 3))
    contaminated = checkpoint_and_clean_shuffles(
        report.where(F.size("hits") > 0)
        .select(F.col("digest").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, digest(text_or_empty()))
        .join(broadcast_if_small(contaminated), join_key, "anti")
        .drop(join_key)
    )


def _distinct_windows(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated windows and a lookup table from `owners` to `item_id`.

    `owners` is a 128-bit hash of the set of items that contain a window.
    """
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
        for half in ("high", "low")
    ]
    unique_windows = checkpoint_and_clean_shuffles(
        windows.distinct()
        .groupBy("words", "shingles")
        .agg(F.struct(*hash_halves).alias("owners"))
    )
    representatives = unique_windows.groupBy("owners").agg(
        F.min("words").alias("words")
    )
    return unique_windows, checkpoint_and_clean_shuffles(
        lookup(windows, representatives, ["words"])
        .select("owners", "item_id")
        .distinct()
    )


def _build_shingle_filter(shingles: DataFrame, shingle_words: int) -> ShingleFilter:
    """Build the bitmap filter, collecting at most one aggregated row per 64 bits to the driver."""
    bit = F.pmod("shingle", F.lit(BITMAP_BITS))
    masks = shingles.groupBy(F.shiftright(bit, 6).alias("slot")).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
        ).alias("mask"),
        F.collect_set(F.least(F.size("words"), F.lit(shingle_words))).alias("widths"),
    )
    masks = masks.toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, "<i8")
    bitmap[masks["slot"].to_numpy()] = masks["mask"].to_numpy()
    return ShingleFilter(
        bitmap.view(np.uint8),
        masks["widths"].combine_chunks().flatten().unique().to_pylist(),
    )


def _select_prefix_shingles(
    shingles: DataFrame, partial_counts: DataFrame, shingle_words: int, max_changes: int
) -> DataFrame:
    """Select each window's rarest shingles, one more than the allowed word changes can affect.

    Selected shingles that never occur in the corpus are then dropped.
    """
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    ranked = (
        lookup(shingles, frequencies, ["shingle"], "left")
        .groupBy("words", "owners")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("frequency", "shingle", "offset"))
            ).alias("by_rarity")
        )
        .withColumn(
            "changes",
            F.least(
                F.lit(max_changes), F.floor((F.size("by_rarity") - 1) / shingle_words)
            ),
        )
    )
    prefix = F.slice("by_rarity", 1, (F.col("changes") * shingle_words + 1).cast("int"))
    return (
        ranked.select("words", "owners", "changes", F.inline(prefix))
        .where(F.col("frequency") > 0)
        .drop("frequency")
    )


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the `digest`, merged `hits` and distinct window `owners` for each chunk with a verified match."""
    start = F.col("position") - F.col("offset")
    end = start + F.size("words")
    in_bounds = (start >= 0) & (end <= F.col("n_words"))
    aligned_words = F.slice(
        "context", (start - F.col("context_start") + 1).cast("int"), F.size("words")
    )
    n_mismatches = F.size(
        F.array_remove(
            F.zip_with(
                aligned_words, "words", lambda actual, expected: actual == expected
            ),
            True,
        )
    )
    return (
        probes.join(broadcast_if_small(prefixes), "shingle")
        .where(F.when(in_bounds, n_mismatches <= F.col("changes")))
        .select(
            "digest",
            "stretch",
            "owners",
            F.struct(start.alias("start"), end.alias("end")).alias("hit"),
        )
        .groupBy("digest", "stretch")
        .agg(
            F.collect_set("hit").alias("hits"), F.collect_set("owners").alias("owners")
        )
        .select("digest", merge_spans(F.col("hits")).alias("hits"), "owners")
    )


def _extract_windows(
    window_words: int, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in split_batches(batches, "text"):
        words = split_words(items["text"], ALPHANUMERIC)
        word_hashes = words.hashes()
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx, window_starts = explode_indices(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            positions = (words.offsets[item_idx] + window_starts)[:, None] + np.arange(
                length
            )
            width = min(length, shingle_words)
            shingles = shingle_hashes(word_hashes, width).view(np.int64)[
                positions[:, : length - width + 1]
            ]
            yield pa.record_batch(
                {
                    "item_id": items["item_id"].take(item_idx),
                    "words": to_list_array(
                        words.spelled(positions.ravel()), np.full(len(item_idx), length)
                    ),
                    "shingles": to_list_array(
                        shingles.ravel(), np.full(len(item_idx), length - width + 1)
                    ),
                }
            )


def _count_shingles(
    screen: ShingleFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, "text"):
        hashes, _ = screen.passing(split_words(docs["text"], ALPHANUMERIC))
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), names=["shingle", "n"]
        )


def _extract_probes(
    screen: ShingleFilter, window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingles that pass the filter, in numbered chunks. Chunk 0 is emitted even if empty."""
    for docs in split_batches(batches, "text"):
        words = split_words(docs["text"], ALPHANUMERIC)
        hashes, positions = screen.passing(words)
        counts = np.bincount(words.text_at(positions), minlength=docs.num_rows)
        doc_idx, chunk_idx = explode_indices(counts // PROBES_PER_STRETCH + 1)
        sizes = np.minimum(
            counts[doc_idx] - chunk_idx * PROBES_PER_STRETCH, PROBES_PER_STRETCH
        )
        rows = docs.drop_columns(["text"]).append_column("n_words", words.counts)
        offsets = sizes_to_offsets(sizes)
        rows = rows.take(doc_idx).append_column("stretch", chunk_idx)
        for start, end in pairwise(group_bounds(offsets[:-1] // PROBES_PER_BATCH)):
            probe_slice = slice(offsets[start], offsets[end])
            probes = _with_context(
                words, hashes[probe_slice], positions[probe_slice], window_words
            )
            yield rows[start:end].append_column(
                "probes", to_list_array(probes, sizes[start:end])
            )


def _with_context(
    words: Words, hashes: np.ndarray, positions: np.ndarray, window_words: int
) -> pa.Array:
    """Pair each shingle with the surrounding words that a window containing it could cover."""
    doc_idx = words.text_at(positions)
    context_starts = np.maximum(positions - window_words + 1, words.offsets[doc_idx])
    sizes = (
        np.minimum(positions + window_words, words.offsets[doc_idx + 1])
        - context_starts
    )
    probe_idx, word_idx = explode_indices(sizes)
    fields = {
        "shingle": hashes,
        "position": positions - words.offsets[doc_idx],
        "context_start": context_starts - words.offsets[doc_idx],
        "context": to_list_array(
            words.spelled(context_starts[probe_idx] + word_idx), sizes
        ),
    }
    return pa.record_batch(fields).to_struct_array()

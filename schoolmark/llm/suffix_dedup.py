"""Remove every long substring that occurs more than once in a corpus (Lee et al., ACL 2022).

Repeated substrings are adjacent in a suffix array. A global suffix array would be many times the size of the
corpus, so suffixes are partitioned into buckets that can be sorted independently:

1. Bucket each suffix by its anchor (minimizer): the minimum hash of a shorter substring within its first
   `min_bytes` bytes. Suffixes with the same prefix share an anchor, as do long runs of consecutive suffixes,
   which are shuffled together as one piece of text.
2. Count anchors across the corpus. A piece that is alone in its bucket and does not repeat its own anchor
   cannot contain a duplicate, so it is not shuffled.
3. Sort the remaining buckets with a difference cover, about a megabyte at a time per task.
4. Process oversized buckets recursively: deduplicate their pieces, then repartition by longer anchors.
   Once the anchor covers the whole substring, each bucket holds a single distinct piece.

Anchors only determine partitioning; duplicates are detected by comparing bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import (
    get_bytes_and_offsets,
    sizes_to_offsets,
    is_group_start,
    split_batches,
    explode_indices,
    align_batches_to_groups,
)
from schoolmark.llm.columns import digest, let, merge_spans, text_or_empty
from schoolmark.llm.corpus_counts import quantize_counts, map_with_counts
from schoolmark.llm.difference_cover import SuffixSorter, has_equal_neighbor
from schoolmark.llm.frames import checkpoint_and_clean_shuffles, unique_column_name
from schoolmark.llm.words import GOLDEN_RATIO, mix64

STRIDE = 1 << 15
MAX_PIECE_SUFFIXES = 512
SORT_BYTES = 1 << 19


class SuffixPieces(NamedTuple):
    """Runs of suffixes that share an anchor: the anchor hash, text index, byte range and whether the anchor recurs."""

    keys: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    recurring: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_bucket_pieces: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including the first. They are detected on the input and may overlap or share a
    document, but never cross document boundaries. `max_bucket_pieces` limits per-task memory and does not
    affect the result.

    Adds `removed`, the maximal removed spans as byte offsets; `kept_bytes`, the remaining bytes; and `kept_text`,
    those bytes decoded with U+FFFD in place of partial characters.

    Null, empty and short texts have nothing removed. Duplicate rows count as separate occurrences and each gets a
    result, regardless of `doc_id`. Empty input returns no rows. Existing output columns are overwritten.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    anchor_lengths = [
        max(min_bytes // 3, 1),
        min_bytes - min_bytes // 12,
        min_bytes,
        min_bytes,
    ]
    texts = docs.select(
        text_or_empty().cast("binary").alias("content"), F.lit(1).alias("copies")
    )
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, anchor_lengths, max_bucket_pieces
    )

    key_col = unique_column_name(docs, "_digest")
    spans_col = unique_column_name(docs, "_spans")
    return (
        docs.withColumn(key_col, digest(text_or_empty()))
        .join(repeated_spans.toDF(key_col, spans_col), key_col, "left")
        .withColumn("removed", merge_spans(F.col(spans_col)))
        .withColumn(
            "kept_bytes",
            let(
                text_or_empty().cast("binary"),
                partial(_remove_byte_spans, F.col("removed")),
            ),
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
        .drop(key_col, spans_col)
    )


def _remove_byte_spans(spans: Column, content: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    remaining_slices = F.zip_with(
        starts,
        ends,
        lambda start, end: content.substr(start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", remaining_slices).cast("binary")


def _find_repeated_spans(
    texts: DataFrame, depth: int, anchor_lengths: Sequence[int], max_pieces: int
) -> DataFrame:
    """Return the `digest` and repeated `spans` for each of `texts` (`content`, `copies`) that contains duplicates."""
    anchor_bytes, *remaining_lengths = anchor_lengths
    distinct_texts = texts.groupBy(digest(F.col("content")).alias("digest")).agg(
        F.first("content").alias("content"), F.sum("copies").alias("copies")
    )
    pieces = map_with_counts(
        distinct_texts,
        partial(split_into_pieces, depth=depth, anchor_bytes=anchor_bytes),
        partial(_pieces_to_sort, max_pieces if remaining_lengths else np.inf),
        "digest binary, start long, copies long, anchor long, crowded boolean, content binary",
        bytes_per_key=(depth - anchor_bytes + 2) / 2,
    )

    buckets = (
        pieces.where(~F.col("crowded"))
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = buckets.mapInArrow(
        partial(_sort_buckets, depth), "digest binary, start long, end long"
    )

    skewed_pieces = pieces.where("crowded")
    if not skewed_pieces.isEmpty():
        piece_spans = _find_repeated_spans(
            skewed_pieces.select("content", "copies"),
            depth,
            remaining_lengths,
            max_pieces,
        )
        piece_offsets = skewed_pieces.select(
            "digest",
            F.col("start").alias("offset"),
            digest(F.col("content")).alias("piece"),
        )
        joined_spans = piece_offsets.join(
            piece_spans.toDF("piece", "spans"), "piece"
        ).select("digest", "offset", F.inline("spans"))
        spans = spans.union(
            joined_spans.select(
                "digest",
                F.col("offset") + F.col("start"),
                F.col("offset") + F.col("end"),
            )
        )

    spans_by_text = spans.groupBy("digest").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return checkpoint_and_clean_shuffles(
        spans_by_text.withColumn("spans", merge_spans(F.col("spans")))
    )


def split_into_pieces(
    contents: pa.Array, depth: int, anchor_bytes: int
) -> SuffixPieces:
    """Group consecutive suffixes of at least `depth` bytes into pieces that share an anchor.

    Two suffixes in the same piece can match only if the anchor recurs within it, because matching suffixes have
    their first occurrence of the anchor at the same offset.
    """
    content, offsets = get_bytes_and_offsets(contents)
    changes, anchors, recurrences = _find_anchor_changes(content, depth, anchor_bytes)
    run_starts = np.sort(
        np.concatenate([changes, offsets[:-1][np.diff(offsets) >= depth]])
    )
    text_idx = np.searchsorted(offsets, run_starts, "right") - 1
    stops = np.minimum(
        np.append(run_starts[1:], len(content)), offsets[text_idx + 1] - depth + 1
    )

    run_idx, piece_idx = explode_indices(
        -(-np.maximum(stops - run_starts, 0) // MAX_PIECE_SUFFIXES)
    )
    starts = run_starts[run_idx] + piece_idx * MAX_PIECE_SUFFIXES
    text_idx = text_idx[run_idx]
    stops = np.minimum(stops[run_idx], starts + MAX_PIECE_SUFFIXES)
    return SuffixPieces(
        keys=mix64(anchors[np.searchsorted(changes, starts, "right") - 1]),
        texts=text_idx,
        starts=starts - offsets[text_idx],
        ends=stops - offsets[text_idx] + depth - 1,
        recurring=np.searchsorted(recurrences, starts)
        < np.searchsorted(recurrences, stops),
    )


def _find_anchor_changes(
    content: np.ndarray, depth: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return anchor change positions, the new anchors, and positions where an anchor leaves the window but recurs.

    Computes polynomial rolling hashes from prefix sums, one cache-sized chunk at a time.
    """
    powers = np.cumprod(np.full(STRIDE + depth, GOLDEN_RATIO))
    inverse_powers = (
        np.cumprod(
            np.full(STRIDE + depth, pow(int(GOLDEN_RATIO), -1, 2**64), np.uint64)
        )
        * GOLDEN_RATIO
    )
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    ]
    for chunk_start in range(0, len(content) - depth + 1, STRIDE):
        chunk = content[chunk_start : chunk_start + STRIDE + depth]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        ) * inverse_powers[: len(prefix_sums) - anchor_bytes]
        min_hashes = _sliding_minimum(hashes, depth - anchor_bytes + 1)
        # Chunks overlap by one suffix, which the previous chunk has already handled.
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        changes = np.flatnonzero(np.append(chunk_start == 0, ~is_unchanged))
        recurrences = np.flatnonzero(
            is_unchanged & (hashes[: len(is_unchanged)] == min_hashes[:-1])
        )
        chunk_results.append(
            (chunk_start + changes, min_hashes[changes], chunk_start + recurrences)
        )
    return [np.concatenate(parts) for parts in zip(*chunk_results, strict=True)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _pieces_to_sort(
    max_pieces: float,
    rows: pa.RecordBatch,
    pieces: SuffixPieces,
    magnitudes: np.ndarray,
) -> pa.Table:
    is_candidate = (
        (magnitudes > 0)
        | (rows["copies"].to_numpy()[pieces.texts] > 1)
        | pieces.recurring
    )
    keys, text_idx, starts, ends, _ = (values[is_candidate] for values in pieces)
    contents = rows["content"].to_pylist()
    byte_ranges = zip(text_idx.tolist(), starts.tolist(), ends.tolist(), strict=True)
    return pa.table(
        {
            "digest": rows["digest"].take(text_idx),
            "start": starts,
            "copies": rows["copies"].take(text_idx),
            "anchor": keys.view(np.int64),
            "crowded": magnitudes[is_candidate] > quantize_counts(max_pieces),
            "content": pa.array(
                [contents[index][start:end] for index, start, end in byte_ranges],
                pa.binary(),
            ),
        }
    )


def _sort_buckets(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete buckets and yield the byte spans covered by duplicates."""
    for pieces in align_batches_to_groups(
        split_batches(batches, "content", SORT_BYTES), "anchor"
    ):
        encoded = pieces["content"].dictionary_encode()
        dictionary_idx = encoded.indices.to_numpy()
        content, offsets = get_bytes_and_offsets(encoded.dictionary)
        piece_idx, positions = explode_indices(np.diff(offsets) - depth + 1)
        starts = offsets[piece_idx] + positions

        is_repeated = np.zeros(len(content), bool)
        is_repeated[starts] = (
            np.bincount(dictionary_idx, pieces["copies"].to_numpy()) > 1
        )[piece_idx]
        for suffixes, is_run_start in SuffixSorter(content, depth).buckets(starts):
            is_repeated[suffixes[has_equal_neighbor(is_run_start)]] = True

        # Emit each run of repeated suffixes in a distinct piece once per occurrence of that piece.
        repeated_idx = np.flatnonzero(is_repeated[starts])
        is_run_start = is_group_start(
            repeated_idx - np.arange(len(repeated_idx))
        ) | is_group_start(piece_idx[repeated_idx])
        first_idx = repeated_idx[is_run_start]
        last_idx = repeated_idx[np.roll(is_run_start, -1)]
        run_counts = np.bincount(
            piece_idx[first_idx], minlength=len(encoded.dictionary)
        )
        row_idx, local_run_idx = explode_indices(run_counts[dictionary_idx])
        run_idx = sizes_to_offsets(run_counts)[dictionary_idx[row_idx]] + local_run_idx
        piece_starts = pieces["start"].to_numpy()[row_idx]
        yield pa.record_batch(
            {
                "digest": pieces["digest"].take(row_idx),
                "start": piece_starts + positions[first_idx[run_idx]],
                "end": piece_starts + positions[last_idx[run_idx]] + depth,
            }
        )

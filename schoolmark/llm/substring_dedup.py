"""Remove duplicate passages from a corpus, keeping the first occurrence of each.

1. Merge the count-min sketches of all blocks. A sketch never underestimates, so a word window with an estimated
   count of 1 is unique. This filters out most windows.
2. Group the remaining candidate windows by their words to find the first occurrence of each. A block emits only
   its local first occurrence, so passages shared by many documents are pre-aggregated before the shuffle.
3. Subtract each document's first occurrences from its candidates. This avoids joining windows back to their groups.

The grouping key is 128 bits: the hash used by the sketch, plus a second one built from differently seeded word hashes.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import to_list_array, is_group_start, explode_indices
from schoolmark.llm.columns import (
    NON_SPACE,
    SPANS_SCHEMA,
    total_span_length,
    let,
    merge_spans,
    text_or_empty,
    word_count,
)
from schoolmark.llm.count_min import (
    DEFAULT_SKETCH_CONFIG,
    SketchConfig,
    map_with_estimates,
)
from schoolmark.llm.frames import (
    checkpoint_and_clean_shuffles,
    unique_column_name,
    replace_text,
)
from schoolmark.llm.words import GOLDEN_RATIO, Words, split_words, window_hashes

_CANDIDATES_SCHEMA = """
    doc_id long, text_hash long, starts array<int>, ends array<int>, high array<long>, low array<long>, start array<int>
"""
_SECOND_SEED = int(GOLDEN_RATIO)
_WORD_WITH_SPACE = rf"\G\s*+{NON_SPACE}++\s*+"


class Windows(NamedTuple):
    """Sliding word windows over a batch of texts: each window's hash, text index and starting word index."""

    keys: np.ndarray
    text: np.ndarray
    start: np.ndarray
    words: Words


def remove_duplicate_passages(
    docs: DataFrame,
    window_words: int = 20,
    sketch_config: SketchConfig = DEFAULT_SKETCH_CONFIG,
) -> DataFrame:
    """Remove every word covered by a window that also occurs under a smaller id or earlier in the same text.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the input, so windows may
    overlap and removals never cascade. `sketch_config` does not affect the result.

    Adds `removed`, the maximal spans of removed words (0-based), and `kept_text`, the text without those words and
    their trailing whitespace.

    Texts that are null, empty or shorter than a window have nothing removed, and long texts are never truncated.
    Rows with the same id and text are treated as one document and get the same result. Null ids sort last, and the
    text hash breaks ties between equal ids. Empty input returns no rows. Existing output columns are overwritten.
    """
    docs, spans_col = _with_duplicate_spans(docs, window_words, sketch_config)
    output_columns = {
        "removed": F.coalesce(spans_col, F.array().cast(SPANS_SCHEMA)),
        "kept_text": F.coalesce(_deduplicated_text(spans_col), text_or_empty()),
    }
    return docs.withColumns(output_columns).drop(spans_col)


def deduplicate_corpus_passages(
    docs: DataFrame,
    window_words: int = 20,
    sketch_config: SketchConfig = DEFAULT_SKETCH_CONFIG,
) -> DataFrame:
    """Deduplicate as in `remove_duplicate_passages`, but update `text` and any `n_chars` instead of adding columns.

    Documents with every word removed are dropped. Those with no duplicates are unchanged, even if null or empty.
    """
    docs, spans_col = _with_duplicate_spans(docs, window_words, sketch_config)
    should_keep = F.isnull(spans_col) | (
        total_span_length(F.col(spans_col)) < word_count(text_or_empty())
    )
    return replace_text(docs.where(should_keep), _deduplicated_text(spans_col)).drop(
        spans_col
    )


def _with_duplicate_spans(
    docs: DataFrame, window_words: int, sketch_config: SketchConfig
) -> tuple[DataFrame, str]:
    """Add a temporary column of word spans to remove (null if none), and return the DataFrame and the column name."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    id_columns = [
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]
    texts = docs.select(*id_columns, text_or_empty().cast("binary").alias("content"))
    extract_windows = partial(build_windows, width=window_words)
    list_candidates = partial(_list_candidates, window_words)
    candidates = checkpoint_and_clean_shuffles(
        map_with_estimates(
            texts, extract_windows, list_candidates, _CANDIDATES_SCHEMA, sketch_config
        )
    )

    key_col = unique_column_name(docs, "_identity")
    spans_col = unique_column_name(docs, "_spans")
    duplicate_spans = checkpoint_and_clean_shuffles(
        _find_duplicate_spans(candidates, window_words)
    ).toDF(key_col, spans_col)
    return (
        docs.withColumn(key_col, _document_key(*id_columns))
        .join(duplicate_spans, key_col, "left")
        .drop(key_col),
        spans_col,
    )


def build_windows(contents: pa.Array, width: int) -> Windows:
    words = split_words(contents, NON_SPACE, fold_case=False)
    text_idx, starts = explode_indices(np.maximum(words.counts - width + 1, 0))
    return Windows(
        window_hashes(words.hashes(), width)[words.offsets[text_idx] + starts],
        text_idx,
        starts,
        words,
    )


def _list_candidates(
    width: int, rows: pa.RecordBatch, windows: Windows, suspected: np.ndarray
) -> pa.Table:
    """Return each text's candidate runs [`starts`, `ends`) and the hash and start of block-local first occurrences."""
    text_idx = windows.text[suspected]
    starts = windows.start[suspected].astype(np.int32)
    is_run_start = is_group_start(text_idx) | is_group_start(
        starts - np.arange(len(starts))
    )
    run_counts = np.bincount(text_idx[is_run_start], minlength=rows.num_rows)

    hash_high = windows.keys[suspected].view(np.int64)
    hash_low = window_hashes(windows.words.hashes(_SECOND_SEED), width)[
        windows.words.offsets[text_idx] + starts
    ].view(np.int64)
    doc_ranks = np.argsort(
        pc.sort_indices(
            rows, [("doc_id", "ascending"), ("text_hash", "ascending")]
        ).to_numpy()
    )
    order = np.lexsort((doc_ranks[text_idx], hash_low, hash_high))
    first_idx = np.sort(
        order[is_group_start(hash_high[order]) | is_group_start(hash_low[order])]
    )
    fields = {"high": hash_high, "low": hash_low, "start": starts}
    first_counts = np.bincount(text_idx[first_idx], minlength=rows.num_rows)
    return pa.table(
        {
            **{name: rows[name] for name in ("doc_id", "text_hash")},
            "starts": to_list_array(starts[is_run_start], run_counts),
            "ends": to_list_array(starts[np.roll(is_run_start, -1)] + 1, run_counts),
            **{
                name: to_list_array(values[first_idx], first_counts)
                for name, values in fields.items()
            },
        }
    ).filter(run_counts > 0)


def _document_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a document key that sorts by id (nulls last), then by text hash."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def _find_duplicate_spans(candidates: DataFrame, width: int) -> DataFrame:
    """Return each `document` that contains duplicates, with the word `spans` to remove."""
    candidates = candidates.withColumn(
        "document", _document_key(F.col("doc_id"), F.col("text_hash"))
    )
    # Blocks are pre-aggregated. Shuffled in input order, a document's windows compress to little more than their hashes.
    first_occurrences = (
        candidates.select("document", F.inline(F.arrays_zip("high", "low", "start")))
        .repartition("high", "low")
        .groupBy("high", "low")
        .agg(F.min(F.struct("document", "start")).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.start").alias("firsts"))
    )
    runs = candidates.select("document", "starts", "ends").dropDuplicates(["document"])

    # Split runs at first occurrences: each one ends a run of duplicates, and the next window starts a new run.
    split_points = F.coalesce("firsts", F.array())
    starts = F.sort_array(
        F.concat("starts", F.transform(split_points, lambda position: position + 1))
    )
    ends = F.sort_array(F.concat("ends", split_points))
    word_spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.when(start < end, F.struct(start, end + width - 1)),
    )
    merged_spans = let(
        F.array_compact(word_spans.cast(SPANS_SCHEMA)), merge_spans
    ).alias("spans")
    return (
        runs.join(first_occurrences, "document", "left")
        .select("document", merged_spans)
        .where(F.size("spans") > 0)
    )


def _deduplicated_text(spans_col: str) -> Column:
    """Return the text without its duplicate spans, or null if it has none."""
    return F.when(
        F.isnotnull(spans_col), _remove_word_spans(text_or_empty(), F.col(spans_col))
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
        ends = F.array_append(spans["start"].cast("array<int>"), F.size(words))
        remaining_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(remaining_slices), "")

    return let(
        F.regexp_extract_all(text, F.lit(_WORD_WITH_SPACE), 0), join_remaining_words
    )

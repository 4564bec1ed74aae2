"""Text column expressions that use only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word character classes: NON_SPACE excludes ASCII whitespace; ALPHANUMERIC excludes all ASCII but letters and digits.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

SPANS_SCHEMA = "array<struct<start:long,end:long>>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`; inside a lambda Spark would evaluate it for every element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column, char_class: str = NON_SPACE) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def word_count(text: Column) -> Column:
    return count_matches(text, f"{NON_SPACE}+")


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def digest(content: Column) -> Column:
    """Return a SHA-256 hash truncated to 16 bytes, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open `(start, end)` spans into a sorted array. Null is treated as empty.

    With starts and ends sorted separately, a merged span ends exactly where the next start exceeds the current end.
    """

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: F.struct(start, end)
        ).cast(SPANS_SCHEMA)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return F.coalesce(
        let(starts, lambda a: let(ends, lambda b: merge_sorted_bounds(a, b))),
        F.array().cast(SPANS_SCHEMA),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return total(F.transform(spans, lambda span: span["end"] - span["start"]))

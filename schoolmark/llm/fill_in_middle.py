"""Fill-in-the-middle (FIM) transform for training left-to-right models to infill (Bavarian et al., arXiv:2207.14255).

A text is split at two random unit boundaries, such as line ends, and the middle part is moved to the end. Random
values are hashes of the document id, so reruns and task retries produce the same splits. Split points are computed
per batch with 64-bit word arithmetic on the raw bytes, without splitting texts into units. No shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import get_bytes_and_offsets, map_texts
from schoolmark.llm.byte_marks import (
    MarkIndex,
    to_uint64_words,
    mark_character_ends,
    mark_character_starts,
    mark_line_ends,
    add_marks,
    mark_whitespace_ends,
)
from schoolmark.llm.columns import text_or_empty
from schoolmark.llm.frames import with_struct_fields

PLAIN, PSM, SPM = "plain", "psm", "spm"
UNIT_BOUNDARY_MARKERS = {
    "line": mark_line_ends,
    "word": mark_whitespace_ends,
    "character": mark_character_ends,
}

_PREFIX, _SUFFIX, _MIDDLE = range(3)
_PART_ORDER = {PSM: (_PREFIX, _SUFFIX, _MIDDLE), SPM: (_SUFFIX, _PREFIX, _MIDDLE)}
_SPLITS_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_units", "prefix_chars", "middle_chars")]
)


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: `percent` of texts are split at `unit` boundaries, and `suffix_first_percent` of those use SPM.

    The `sentinels` precede the prefix, suffix and middle, respectively. They must not be able to overlap, or the
    output would be ambiguous to parse.
    """

    unit: str = "line"
    seed: int = 0
    percent: int = 50
    suffix_first_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BOUNDARY_MARKERS:
            raise ValueError(f"unit must be one of {', '.join(UNIT_BOUNDARY_MARKERS)}")
        is_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        can_overlap = any(
            b.startswith(a[start:])
            for a, b in product(self.sentinels, repeat=2)
            for start in range(1, len(a))
        )
        if is_nested or can_overlap:
            raise ValueError("No sentinel may hold another, or end as one begins")


DEFAULT_FIM_CONFIG = FimConfig()


def apply_fim(docs: DataFrame, config: FimConfig = DEFAULT_FIM_CONFIG) -> DataFrame:
    """Apply FIM, adding `n_units`, `form`, `output` and the code point lengths `prefix_chars` and `middle_chars`.

    The "psm" form is prefix, suffix and middle, each preceded by its sentinel; "spm" puts the suffix first. A line
    includes its line feed and a word its trailing ASCII whitespace; the last unit needs no terminator. Leading
    whitespace counts as a word. Equal split points produce an empty middle.

    A text that is not sampled, is null or empty, or contains a sentinel is "plain": its output is the text and its
    lengths are null. Texts are never truncated, and invalid UTF-8 is replaced with U+FFFD. Duplicate ids get the same
    random values, as do null ids. An empty corpus produces no rows. Existing columns with these names are replaced.
    """
    text = F.make_valid_utf8(text_or_empty())
    first_split_hash, second_split_hash, sample_hash, form_hash = _seeded_hashes(
        config.seed
    )
    splits = map_texts(
        text,
        lambda: partial(find_split_points, UNIT_BOUNDARY_MARKERS[config.unit]),
        _SPLITS_TYPE,
        first_split_hash,
        second_split_hash,
    )
    is_plain = (text == "") | (sample_hash % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, PLAIN)
        .when(form_hash % 100 < config.suffix_first_percent, SPM)
        .otherwise(PSM)
    )

    prefix_len = F.col("prefix_chars").cast("int")
    middle_len = F.col("middle_chars").cast("int")
    parts = (
        F.left(text, prefix_len),
        F.substr(text, prefix_len + middle_len + 1),
        F.substr(text, prefix_len + 1, middle_len),
    )
    output = F.when(F.col("form") == PLAIN, text)
    for name, part_order in _PART_ORDER.items():
        segments = [
            segment
            for part in part_order
            for segment in (F.lit(config.sentinels[part]), parts[part])
        ]
        output = output.when(F.col("form") == name, F.concat(*segments))
    lengths = {
        name: F.when(F.col("form") != PLAIN, F.col(name))
        for name in ("prefix_chars", "middle_chars")
    }
    return (
        with_struct_fields(docs, splits)
        .withColumn("form", form)
        .withColumns(lengths | {"output": output})
    )


def invert_fim(
    output: Column, form: Column, config: FimConfig = DEFAULT_FIM_CONFIG
) -> Column:
    """Reconstruct the original text from the output of `apply_fim`."""
    text = F.when(form == PLAIN, output)
    for name, part_order in _PART_ORDER.items():
        sentinels = [config.sentinels[part] for part in part_order]
        sentinel_positions = [F.instr(output, sentinel) for sentinel in sentinels]
        starts = [
            position + len(sentinel)
            for position, sentinel in zip(sentinel_positions, sentinels, strict=True)
        ]
        bounds = zip(
            part_order,
            starts,
            [*sentinel_positions[1:], F.length(output) + 1],
            strict=True,
        )
        parts = {
            part: F.substr(output, start, end - start) for part, start, end in bounds
        }
        text = text.when(
            form == name, F.concat(parts[_PREFIX], parts[_MIDDLE], parts[_SUFFIX])
        )
    return text


def find_split_points(
    mark_ends: Callable[[np.ndarray], np.ndarray], texts: pa.Array, *draws: pa.Array
) -> pa.Array:
    """Return each text's unit count and its prefix and middle lengths, using `draws` to pick the two boundaries."""
    content, offsets = get_bytes_and_offsets(texts)
    words = to_uint64_words(content)
    # The last byte of a text always ends a unit.
    unit_ends = MarkIndex(add_marks(mark_ends(words), offsets[offsets > 0] - 1))
    unit_offsets = unit_ends.rank(offsets)
    unit_counts = np.diff(unit_offsets)

    split_units = np.sort(
        [draw.to_numpy() % (unit_counts + 1) for draw in draws], axis=0
    )
    split_offsets = np.tile(offsets[:-1], (len(draws), 1))
    split_offsets[split_units > 0] = (
        unit_ends.select((unit_offsets[:-1] + split_units - 1)[split_units > 0]) + 1
    )
    lengths = np.diff(
        MarkIndex(mark_character_starts(words)).rank(
            np.vstack([offsets[:-1], split_offsets])
        ),
        axis=0,
    )
    return pa.StructArray.from_arrays(
        [unit_counts, *lengths], fields=list(_SPLITS_TYPE)
    )


def _seeded_hashes(seed: int) -> list[Column]:
    """Derive four 32-bit values from the SHA-256 of the seed and the document id."""
    hex_digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(hex_digest, 1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(4)
    ]

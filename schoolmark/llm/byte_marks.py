"""Mark, count and locate bytes in UTF-8 text eight at a time, using broadword (SWAR) operations on 64-bit words.

A byte is marked by setting its high bit. Rank and select follow Vigna, "Broadword implementation of rank/select
queries" (WEA 2008).
"""

import numpy as np

from schoolmark.llm.batches import sizes_to_offsets

WORD_DTYPE = np.dtype("<u8")
LOW_BITS_MASK = np.uint64(0x0101010101010101)
HIGH_BITS_MASK = np.uint64(0x8080808080808080)


def to_uint64_words(content: np.ndarray) -> np.ndarray:
    """Pack bytes into little-endian 64-bit words, padded with at least one zero byte."""
    words = np.zeros(len(content) // 8 + 1, WORD_DTYPE)
    words.view(np.uint8)[: len(content)] = content
    return words


def mark_line_ends(words: np.ndarray) -> np.ndarray:
    """Mark the line feeds."""
    return _mark_ascii_range(words, "\n", "\n")


def mark_whitespace_ends(words: np.ndarray) -> np.ndarray:
    """Mark the last byte of every run of ASCII whitespace."""
    whitespace_marks = _mark_ascii_range(words, " ", " ") | _mark_ascii_range(
        words, "\t", "\r"
    )
    return whitespace_marks & ~_shift_marks_back(whitespace_marks)


def mark_character_starts(words: np.ndarray) -> np.ndarray:
    """Mark the first byte of every code point, i.e. every byte that is not a continuation byte (10xxxxxx)."""
    return (~words | words << 1) & HIGH_BITS_MASK


def mark_character_ends(words: np.ndarray) -> np.ndarray:
    """Mark the last byte of every code point."""
    return _shift_marks_back(mark_character_starts(words))


def add_marks(marks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a copy of `marks` with the bytes at `positions` also marked."""
    marks = marks.astype(WORD_DTYPE)
    marks.view(np.uint8)[positions] = 0x80
    return marks


class MarkIndex:
    """Rank/select index over marked bytes, backed by a prefix sum of the mark counts per word."""

    def __init__(self, marks: np.ndarray) -> None:
        self._marks = marks
        self._before = sizes_to_offsets(np.bitwise_count(marks))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of marked bytes before each position."""
        word_index = positions >> 3
        prefix_mask = (np.uint64(1) << (positions % 8 * 8).astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & prefix_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the marked byte with each zero-based rank."""
        word_index = np.searchsorted(self._before, ranks, "right") - 1
        rank_in_word = (ranks - self._before[word_index]).astype(np.uint64)
        # Each byte of the product holds an inclusive prefix count of the marks. The target byte's offset is the
        # number of bytes whose count is at most `rank_in_word`.
        prefix_counts = (self._marks[word_index] >> 7) * LOW_BITS_MASK
        return 8 * word_index + np.bitwise_count(
            (rank_in_word * LOW_BITS_MASK | HIGH_BITS_MASK) - prefix_counts
            & HIGH_BITS_MASK
        )


def _mark_ascii_range(words: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    """Mark the bytes in an inclusive ASCII range.

    Adding 128 - n to a byte's low seven bits sets its high bit if they are >= n, and never carries into the next byte.
    """
    low_bits = words & ~HIGH_BITS_MASK
    at_least_min, above_max = (
        low_bits + LOW_BITS_MASK * np.uint64(128 - code)
        for code in (ord(min_char), ord(max_char) + 1)
    )
    return at_least_min & ~(above_max | words) & HIGH_BITS_MASK


def _shift_marks_back(marks: np.ndarray) -> np.ndarray:
    """Shift every mark to the preceding byte."""
    return marks >> 8 | np.append(marks[1:], np.uint64(0)) << 56

"""Vectorised word tokenisation and shingle hashing for batches of texts."""

import re
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from schoolmark.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Flattened, dictionary-encoded words of a batch. Text `i` has the word ids `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spelled(self, positions: np.ndarray) -> pa.Array:
        return self.vocabulary.take(self.ids[positions])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False), repeat(seed)
        )
        return np.fromiter(hashes, np.uint64)[self.ids]


def split_words(texts: pa.Array, char_class: str, fold_case: bool = True) -> Words:
    """Tokenise texts into runs of characters matching `char_class`, lowercasing A-Z by default.

    `char_class` is a regex character class that must match all non-ASCII characters.
    """
    is_word_byte = bytes(bool(re.match(char_class, chr(code))) for code in range(256))
    separators = bytes(code for code in range(256) if not is_word_byte[code])
    content, offsets = get_bytes_and_offsets(texts)
    content = content.tobytes()

    in_word = np.frombuffer(b"\0" + content.translate(is_word_byte) + b"\0", bool)
    is_continuation = in_word[:-1] & in_word[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word[1:] > is_continuation)
    ends = np.flatnonzero(in_word[:-1] > is_continuation)

    word_bytes = np.frombuffer(
        content.translate(bytes(range(256)).lower() if fold_case else None, separators),
        np.uint8,
    )
    encoded = to_binary_array(
        word_bytes, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that distributes 64-bit values uniformly."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO
    return values ^ (values >> 29)


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` consecutive words."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = mix64(hashes) + word_hashes[offset : offset + num_shingles]
    return hashes


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of `width` words by recursively combining the hashes of its halves. Suited to long windows."""
    if width == 1:
        return word_hashes
    half_hashes = window_hashes(word_hashes, width - width // 2)
    offset = width // 2
    return mix64(mix64(half_hashes[:-offset]) + half_hashes[offset:])

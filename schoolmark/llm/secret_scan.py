"""Detect credentials in text using regex signatures and entropy.

Signatures match assignments to sensitive names, access key ids and long hexadecimal strings. In addition, every
long run of one character class is a candidate, and is flagged if any sliding window reaches the Shannon entropy
threshold for that class. Spans that match the allow-list are excluded before the entropy check.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import map_texts
from schoolmark.llm.columns import text_or_empty
from schoolmark.llm.frames import with_struct_fields, with_temp_column, replace_text


class Signature(NamedTuple):
    """A regex whose matches are secrets if the `value` capture group has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A rule that flags runs of `characters` if any `window` consecutive ones reach `min_bits` of entropy per character."""

    characters: str
    window: int
    min_bits: float


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Signature("access", r"(?P<value>AKIA[A-Z0-9]+)", 18),
    Signature("hex", r"(?P<value>[0-9a-f]{16,})", 16),
)

# Broadest class first, so secrets are reported in full: base64, base62, lower and upper base36, base32, hexadecimal.
CHARACTER_CLASSES = (
    CharacterClass(r"[A-Za-z0-9+/_=-]", 32, 4.3),
    CharacterClass(r"[A-Za-z0-9]", 20, 3.7),
    CharacterClass(r"[a-z0-9]", 20, 3.5),
    CharacterClass(r"[A-Z0-9]", 20, 3.5),
    CharacterClass(r"[A-Z2-7]", 20, 3.4),
    CharacterClass(r"[0-9A-Fa-f]", 24, 3.0),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # Candidates made of words, names, paths and numbers, unless they contain six consecutive uppercase consonants.
    r"^(?!.*[B-DF-HJ-NP-TV-XZ]{6})(?:[A-Za-z][a-z]{2,}+|[A-Z]{3,}(?![a-z])|[a-z]{1,2}(?=[-_/])|\d++|[-_/+=])++$",
    # UUIDs.
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Alphanumeric runs that contain a placeholder or sequential letters or digits.
    r"(?i)(?<![a-z0-9])(?=[a-z0-9]*?(?:example|sample|dummy|placeholder|changeme|xxxxx))[a-z0-9]+",
    r"(?i)(?<![a-z0-9])(?=[a-z0-9]*?(?:abcdefgh|01234567|12345678))[a-z0-9]+",
    # Subresource Integrity (SRI) hashes.
    r"^sha(?:256|384|512)-.*",
)

REDACTION_MARKER = "[REDACTED]"

_SECRET_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("secrets", pa.list_(_SECRET_TYPE)), ("redacted_text", pa.string())]
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan the full text of each document for secrets.

    Adds `secrets`, an array of `kind` (a signature's kind, or "entropy") with `start` and `end` code point offsets,
    sorted by start and then by kind in that order; and `redacted_text`, which is null if no secrets are found. Allow-list
    patterns are searched for within each candidate. They exclude only the matched span and never override a signature.

    Null and empty texts have no secrets. Rows are scanned independently, so duplicate rows and null ids need no
    special handling, and empty input returns no rows. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(docs, _scan_text_column(classes, allow_list))


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the secrets found by `scan_secrets` with a redaction marker. No rows or columns are added or dropped."""
    docs, temp_col = with_temp_column(docs, _scan_text_column(classes, allow_list))
    return replace_text(docs, F.col(temp_col)["redacted_text"]).drop(temp_col)


def window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, computed incrementally."""
    n_log_n = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, n_log_n_sum = Counter(), 0.0
    for end, incoming in enumerate(candidate, start=1):
        counts[incoming] += 1
        n_log_n_sum += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        if end >= window_size:
            # Round so that floating-point error cannot change the result for a window exactly at a threshold.
            yield round(math.log2(window_size) - n_log_n_sum / window_size, 9)
            outgoing = candidate[end - window_size]
            n_log_n_sum -= n_log_n[counts[outgoing]] - n_log_n[counts[outgoing] - 1]
            counts[outgoing] -= 1


def find_secrets(
    text: str,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> list[Secret]:
    """Return the secrets in one text, skipping candidates already flagged or allow-listed as part of a broader match."""
    secrets, secret_mask = [], bytearray(len(text))

    def record_secret(kind: str, start: int, end: int) -> None:
        secrets.append(Secret(kind, start, end))
        secret_mask[start:end] = b"\1" * (end - start)

    for kind, pattern, min_length in SIGNATURES:
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match["value"]) >= min_length:
                record_secret(kind, *match.span())
    allowed_mask = bytearray(len(text))
    for characters, window_size, min_bits in classes:
        for candidate in re.finditer(f"{characters}{{{window_size},}}", text):
            candidate_start, candidate_end = candidate.span()
            for pattern in allow_list:
                for match in re.finditer(pattern, candidate[0]):
                    allowed_mask[
                        candidate_start + match.start() : candidate_start + match.end()
                    ] = b"\1" * len(match[0])
            for segment in re.finditer(
                b"\0+", allowed_mask[candidate_start:candidate_end]
            ):
                start, end = (
                    candidate_start + segment.start(),
                    candidate_start + segment.end(),
                )
                entropies = window_entropies(text[start:end], window_size)
                if secret_mask.find(0, start, end) >= 0 and any(
                    bits >= min_bits for bits in entropies
                ):
                    record_secret("entropy", start, end)
    return sorted(secrets, key=lambda secret: secret.start)


def _redact(text: str, secrets: Sequence[Secret]) -> str:
    segments, cursor = [], 0
    for _, start, end in secrets:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return REDACTION_MARKER.join([*segments, text[cursor:]])


def _scan_text_column(
    classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    return map_texts(
        text_or_empty(), partial(_make_scanner, classes, allow_list), _SCAN_RESULT_TYPE
    )


def _make_scanner(
    classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Callable[[pa.Array], pa.Array]:
    # Prefilter the batch with a single vectorized regex so that most texts skip the Python scan.
    run_patterns = [
        f"{characters}{{{window_size}}}" for characters, window_size, _ in classes
    ]
    prefilter = "|".join(
        [
            *run_patterns,
            *(signature.pattern.replace("?P<value>", "?:") for signature in SIGNATURES),
        ]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[row_index].as_py()
            if secrets := find_secrets(text, classes, allow_list):
                results[row_index] = (secrets, _redact(text, secrets))
        return pa.array(results, _SCAN_RESULT_TYPE)

    return scan_batch

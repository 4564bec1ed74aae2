"""Naive pure-Python reference implementations of the operators, run on lists of texts."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from schoolmark.llm import quality

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def sliding_windows(items: Sequence, width: int) -> list[Sequence]:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def merge_into_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    positions = set(positions)
    starts, ends = (
        sorted(p for p in positions if p + step not in positions) for step in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends, strict=True)]


def find_repeated_spans(
    sequences: Sequence[Sequence], width: int
) -> list[list[tuple[int, int]]]:
    """Return, for each sequence, the spans covered by windows that occur more than once across all sequences."""
    window_counts = Counter(
        window for items in sequences for window in sliding_windows(items, width)
    )
    results = []
    for items in sequences:
        start_spans = merge_into_spans(
            start
            for start, window in enumerate(sliding_windows(items, width))
            if window_counts[window] > 1
        )
        results.append(
            merge_into_spans(
                position
                for first, end in start_spans
                for position in range(first, end + width - 1)
            )
        )
    return results


def compute_quality_metrics(text: str | None) -> tuple:
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_repeated_words = sum(
        end - start for start, end in find_repeated_spans([words], 8)[0]
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def first_failed_line_rule(line: str) -> str | None:
    """Return the name of the first default quality rule that the line fails, if any."""

    def exceeds_density(pattern: str, chars_per_match: int) -> bool:
        return len(re.findall(pattern, line, re.ASCII)) * chars_per_match > len(line)

    short_line = line.lower() if len(line) <= 200 else ""
    is_menu_entry = any(
        re.fullmatch(rf"\W*({entry})\W*", short_line) for entry in quality.MENU_ENTRIES
    )
    is_noisy = exceeds_density(quality.SYMBOL, 8) or exceeds_density(
        quality.REPEATED_PUNCTUATION, 30
    )
    violations = {
        "navigation": is_menu_entry or exceeds_density(quality.MENU_SEPARATOR, 30),
        "boilerplate": any(
            re.search(rf"\b({phrase})\b", short_line)
            for phrase in quality.BOILERPLATE_PHRASES
        ),
        "punctuation": is_noisy or not re.search(quality.SENTENCE_END, line, re.ASCII),
        "stutter": exceeds_density(quality.REPEATED_WORD, 120),
    }
    return next(
        (rule for rule in violations if violations[rule] and split_on_whitespace(line)),
        None,
    )


def compute_similarity_components(
    rows: Sequence[tuple], width: int, threshold: float
) -> list[tuple]:
    """Return each (id, text) row's id, shingle count, link count and the minimum id in its connected component."""
    shingle_sets = []
    for _, text in rows:
        words = tuple(
            split_on_whitespace((text or "").translate(ASCII_LOWERCASE_TABLE))
        )
        shingle_sets.append(
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
    link_counts = Counter()
    components = [{index} for index in range(len(rows))]
    threshold = Fraction(str(threshold))
    for a, b in combinations(
        [index for index, shingles in enumerate(shingle_sets) if shingles], 2
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update([a, b])
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for index in merged:
                    components[index] = merged
    component_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[index]), link_counts[index], component_ids[index])
        for index, (doc_id, _) in enumerate(rows)
    ]


def contamination(
    texts: Iterable[str | None], benchmark_items: Iterable[tuple], width: int
) -> list[tuple]:
    """Return each text's word count, the word spans matching benchmark windows, and the matched item ids."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tuple(tokenize_normalized(text))
        for window in sliding_windows(words, min(width, len(words))) if words else []:
            item_ids_by_window[window].add(item_id)
    results = []
    window_lengths = set(map(len, item_ids_by_window))
    for text in texts:
        words = tuple(tokenize_normalized(text))
        matched_positions = set()
        matched_ids = set()
        for length in window_lengths:
            for start, window in enumerate(sliding_windows(words, length)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        results.append(
            (
                len(words),
                merge_into_spans(matched_positions),
                sorted(matched_ids - {None}),
            )
        )
    return results


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, budget: float = 1.0, max_repeats: int = 3
) -> dict:
    """Allocate the budget by weight, iteratively redistributing the excess from sources capped by `max_repeats`."""
    fixed_targets = {source: 0.0 for source in sizes if not weights[source]}
    while remaining := sizes.keys() - fixed_targets.keys():
        budget_per_weight = (
            budget * sum(sizes.values()) - sum(fixed_targets.values())
        ) / sum(weights[source] for source in remaining)
        shares = {source: budget_per_weight * weights[source] for source in remaining}
        capped = {
            source: float(max_repeats * sizes[source])
            for source in remaining
            if shares[source] > max_repeats * sizes[source]
        }
        if not capped:
            return fixed_targets | shares
        fixed_targets |= capped
    return fixed_targets


def find_signature_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    signatures = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in signatures
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_seen_passages(
    texts: Iterable[str | None], width: int
) -> list[tuple[list, list[str]]]:
    """Return, for each text in priority order, the spans covered by previously seen windows and the remaining words."""
    seen_windows, results = set(), []
    for text in texts:
        words, removed = tuple(split_on_whitespace(text)), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen_windows:
                removed.update(range(start, start + width))
            seen_windows.add(window)
        results.append(
            (
                merge_into_spans(removed),
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed
                ],
            )
        )
    return results


def apply_fill_in_middle(
    doc_id: int | None, text: str | None, unit: str, seed: int, percent: int
) -> tuple:
    """Apply fill-in-the-middle and return the unit count, form, prefix length, middle length and output text."""
    text = text or ""
    patterns = {"line": r"[^\n]*\n|[^\n]+", "word": r"\S+\s*|\s+", "character": "."}
    units = re.findall(patterns[unit], text, re.ASCII | re.DOTALL)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= percent:
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        split_hash % (len(units) + 1) for split_hash in split_hashes
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if form_hash % 100 < 50:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )

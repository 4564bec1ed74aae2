"""Blockwise suffix sorting with a difference cover (Kärkkäinen, Theoretical Computer Science 387, 2007).

The sample consists of the positions whose residue modulo `PERIOD` is in `COVER`. For any two positions, some common
offset below `PERIOD` moves both into the sample. Once the sample is ranked, two suffixes that share their first
`PERIOD` bytes can therefore be ordered by comparing two ranks, however long their common prefix is. Only those ranks
and one bucket of suffixes are in memory at a time.
"""

from collections.abc import Iterator

import numpy as np

from schoolmark.llm.batches import is_group_start

PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 1 << 15

_SAMPLE_MASK = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
_LOOKAHEAD_MASKS = np.lib.stride_tricks.sliding_window_view(_SAMPLE_MASK, PERIOD)[
    :PERIOD
]
# For each pair of residues, the smallest offset that moves both into the cover.
COVER_OFFSETS = np.argmax(_LOOKAHEAD_MASKS[:, None] & _LOOKAHEAD_MASKS[None, :], axis=2)
# Maps each residue in the cover to its index in `COVER`.
COVER_INDICES = np.cumsum(_SAMPLE_MASK[:PERIOD]) - 1


class SuffixSorter:
    """Sorts suffixes of `text` by their first `depth` bytes."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._text = np.concatenate([text, np.zeros(3 * PERIOD, np.uint8)])
        self._depth = depth
        # Ranks span only the whole periods that fit within `depth` after any cover offset.
        self._ranked_periods = max(depth - PERIOD + 1, 0) // PERIOD
        self._ranks = self._rank_sample(len(text) // PERIOD + 2)

    def buckets(
        self, starts: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of `starts` by bucket, with a mask of the suffixes that differ from their predecessor.

        At least `depth` bytes of text must remain at every start position.
        """
        bucket_keys = np.ndarray(len(self._text) - 3, ">u4", self._text, strides=1)[
            starts
        ] >> 8 * max(4 - self._depth, 0)
        bucket_ids = np.searchsorted(
            np.sort(bucket_keys)[size::size], bucket_keys
        ).astype(np.uint16)
        for suffixes in np.split(
            starts[np.argsort(bucket_ids, kind="stable")],
            np.cumsum(np.bincount(bucket_ids))[:-1],
        ):
            prefixes = self._strings(suffixes, min(PERIOD, self._depth))
            order = np.argsort(prefixes)
            yield self._resolve_ties(suffixes[order], is_group_start(prefixes[order]))

    def _strings(self, starts: np.ndarray, length: int) -> np.ndarray:
        return np.ndarray(
            len(self._text) - length + 1, f"S{length}", self._text, strides=1
        )[starts]

    def _rank_sample(self, n_periods: int) -> np.ndarray:
        """Rank the sample by prefix doubling. The result has one row per period and one column per cover residue."""
        sample = PERIOD * np.arange(n_periods)[:, None] + COVER
        if not self._ranked_periods:
            return np.zeros_like(sample)
        ranks = np.unique(self._strings(sample, PERIOD), return_inverse=True)[
            1
        ].reshape(sample.shape)
        prefix_periods = 1
        while prefix_periods < self._ranked_periods:
            step = min(prefix_periods, self._ranked_periods - prefix_periods)
            rank_pairs = ranks * sample.size
            rank_pairs[:-step] += ranks[step:]
            ranks = np.unique(rank_pairs, return_inverse=True)[1].reshape(sample.shape)
            prefix_periods = prefix_periods + step
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first `PERIOD` bytes are equal, returning -1, 0 or 1 for each."""
        offsets = COVER_OFFSETS[left % PERIOD, right % PERIOD]
        ranks = [
            self._ranks[positions // PERIOD, COVER_INDICES[positions % PERIOD]]
            for positions in (left + offsets, right + offsets)
        ]
        signs = np.sign(ranks[0] - ranks[1])

        tied = np.flatnonzero((signs == 0) & (left != right))
        ranked_bytes = PERIOD * self._ranked_periods
        tails = [
            self._strings(starts[tied] + ranked_bytes, self._depth - ranked_bytes)
            for starts in (left, right)
        ]
        signs[tied] = (tails[0] > tails[1]).astype(np.int8) - (tails[0] < tails[1])
        return signs

    def _resolve_ties(
        self, suffixes: np.ndarray, is_run_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort all runs of tied suffixes at once by three-way quicksort. Suffixes equal to their pivot are final."""
        rng = np.random.default_rng(0)
        tied = np.flatnonzero(has_equal_neighbor(is_run_start))
        while len(tied):
            run_ids = np.cumsum(is_run_start[tied]) - 1
            run_starts = np.flatnonzero(is_run_start[tied])
            tied_suffixes = suffixes[tied]
            pivots = tied_suffixes[
                run_starts + rng.integers(np.diff(run_starts, append=len(tied)))
            ]
            signs = self._compare(tied_suffixes, pivots[run_ids])
            order = np.argsort(3 * run_ids + signs, kind="stable")
            suffixes[tied], is_run_start[tied] = tied_suffixes[order], is_group_start(
                3 * run_ids + signs[order]
            )
            tied = tied[(signs[order] != 0) & has_equal_neighbor(is_run_start[tied])]
        return suffixes, is_run_start


def has_equal_neighbor(is_run_start: np.ndarray) -> np.ndarray:
    """Return whether each sorted item equals a neighbor, given a mask of items that differ from their predecessor."""
    return ~(is_run_start & np.roll(is_run_start, -1))

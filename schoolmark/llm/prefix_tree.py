"""A prefix tree of ordered sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Maximum size of a traversal's token-by-probe membership matrix. Probes are batched to stay within it.
MAX_FLAGS = 1 << 25


class OrderedSet(NamedTuple):
    """A set's `tokens` in ascending order, excluding those unique to it, and its full `size`, including them."""

    tokens: np.ndarray
    size: int


def _meets_jaccard_threshold(
    threshold: Fraction, overlap: np.ndarray, size_sum: np.ndarray
) -> np.ndarray:
    """Check whether two sets have a Jaccard similarity of at least `threshold`, given their overlap and summed sizes."""
    return (
        threshold.numerator + threshold.denominator
    ) * overlap >= threshold.numerator * size_sum


class Node:
    """A token sequence shared by all sets in a subtree, with their maximum token count and minimum set size."""

    def __init__(self, edge: np.ndarray, longest: int, smallest: int) -> None:
        self.edge = edge
        self.longest = longest
        self.smallest = smallest
        self.children: dict[int, Node] = {}
        self.ending_here: list[tuple[int, int]] = []


class PrefixTree:
    """A radix tree of sets keyed by their tokens. Non-branching paths are compressed into single edges."""

    def __init__(self, sets: Sequence[OrderedSet]) -> None:
        self._roots: dict[int, Node] = {}
        for index, (tokens, size) in enumerate(sets):
            self._insert(tokens, size).ending_here.append((index, size))

    def _insert(self, tokens: np.ndarray, size: int) -> Node:
        children, suffix = self._roots, tokens
        while True:
            node = children.setdefault(suffix[0], Node(suffix, len(tokens), size))
            prefix_len = min(len(node.edge), len(suffix))
            mismatches = np.flatnonzero(node.edge[:prefix_len] != suffix[:prefix_len])
            prefix_len = mismatches[0] if len(mismatches) else prefix_len
            if prefix_len < len(node.edge):
                child = node
                node = Node(node.edge[:prefix_len], node.longest, node.smallest)
                child.edge = child.edge[prefix_len:]
                children[suffix[0]], node.children[child.edge[0]] = node, child
            node.longest, node.smallest = max(node.longest, len(tokens)), min(
                node.smallest, size
            )
            children = node.children
            suffix = suffix[prefix_len:]
            if not len(suffix):
                return node

    def similar(
        self,
        probes: Sequence[OrderedSet],
        threshold: Fraction,
        first_token_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) for pairs with a Jaccard similarity of at least `threshold`.

        Tokens index into `first_token_mask`, and a pair matches only if the mask is true for its first common token.
        An edge's overlap with a probe is computed once for the whole subtree. A probe is pruned from a subtree as soon
        as the remaining tokens on either side cannot reach the overlap required by the subtree's smallest set.
        """
        batch_size = max(1, MAX_FLAGS // len(first_token_mask))
        for offset in range(0, len(probes), batch_size):
            for index, matches in self._traverse(
                probes[offset : offset + batch_size], threshold, first_token_mask
            ):
                yield index, offset + matches

    def _traverse(
        self,
        probes: Sequence[OrderedSet],
        threshold: Fraction,
        first_token_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        sizes = np.array([probe.size for probe in probes])
        lengths = np.array([len(probe.tokens) for probe in probes])
        tokens = np.concatenate([probe.tokens for probe in probes])
        probe_ids = np.repeat(np.arange(len(probes)), lengths)
        membership = np.zeros((len(first_token_mask), len(probes)), bool)
        membership[tokens, probe_ids] = True
        sorted_keys = probe_ids * len(first_token_mask) + tokens
        end_offsets = np.cumsum(lengths)

        stack = [
            (node, 0, np.arange(len(probes)), np.zeros(len(probes), int))
            for node in self._roots.values()
        ]
        while stack:
            node, depth, active, parent_overlap = stack.pop()
            edge_matches = membership[node.edge].take(active, axis=1)
            overlap, depth = parent_overlap + edge_matches.sum(
                axis=0, dtype=np.int32
            ), depth + len(node.edge)
            remaining = end_offsets[active] - np.searchsorted(
                sorted_keys, active * len(first_token_mask) + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(remaining, node.longest - depth)
            is_candidate = _meets_jaccard_threshold(
                threshold, max_overlap, sizes[active] + node.smallest
            )

            newly_matched = np.flatnonzero(
                is_candidate & (parent_overlap == 0) & (overlap > 0)
            )
            is_candidate[newly_matched] = first_token_mask[
                node.edge[edge_matches.take(newly_matched, axis=1).argmax(axis=0)]
            ]

            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for index, size in node.ending_here:
                    yield index, active[
                        _meets_jaccard_threshold(
                            threshold, overlap, sizes[active] + size
                        )
                    ]
                stack += [
                    (child, depth, active, overlap) for child in node.children.values()
                ]

"""Set-similarity self-join within a single block, using a prefix tree."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from highseason.llm.jaccard import JaccardThreshold


@dataclass
class _Node:
    """A node covering the sets in the range [`first`, `last`), which share a prefix up to the end of `label`.

    Sets before `continuing` end at this node. `smallest` is the minimum set size in the range, and `most_left`
    is the maximum number of elements that any of the sets has after the label.
    """

    first: int
    last: int
    continuing: int
    label: np.ndarray
    smallest: int
    most_left: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A compressed trie of sets. Sets with a common prefix share a path, and each non-branching run is one node.

    Args:
        sets: The elements of each set, sorted ascending in the same global order. Elements known to be
            unique to one set may be omitted, as long as `sizes` still counts them.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, jaccard: JaccardThreshold
    ):
        vocabulary, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        ranked_sets = np.split(
            ranks, np.cumsum([len(elements) for elements in sets])[:-1]
        )
        self._order = sorted(
            range(len(sets)), key=lambda i: ranked_sets[i].astype(">u4").tobytes()
        )
        self._sets = sets = [ranked_sets[i] for i in self._order]
        self._sizes = sizes[self._order].tolist()
        self._jaccard = jaccard
        self._in_probe = np.zeros(len(vocabulary), bool)
        self._root = self._node(0, len(sets), 0)
        stack = [(self._root, len(self._root.label))]
        while stack:
            node, depth = stack.pop()
            for _, (first, *rest) in groupby(
                range(node.continuing, node.last), lambda i: sets[i][depth]
            ):
                node.children.append(
                    child := self._node(first, first + len(rest) + 1, depth)
                )
                stack.append((child, depth + len(child.label)))

    def merged(self, groups: np.ndarray) -> np.ndarray:
        """Merge the groups of similar sets and return the smallest group ID in each set's connected component."""
        groups = groups[self._order]
        for probe_idx in range(1, len(groups)):
            for match_idx, _ in self._similar_before(probe_idx, groups):
                groups[groups == max(groups[probe_idx], groups[match_idx])] = min(
                    groups[probe_idx], groups[match_idx]
                )
        return groups[np.argsort(self._order)]

    def pairs(self, groups: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the input indices and the overlap of each pair of similar sets from different groups."""
        groups = groups[self._order]
        for probe_idx in range(1, len(groups)):
            for match_idx, overlap in self._similar_before(probe_idx, groups):
                yield self._order[probe_idx], self._order[match_idx], overlap

    def _similar_before(
        self, probe_idx: int, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the index and overlap of each earlier set from another group that is similar to the probe set.

        The overlap along a path is computed once for all sets below it. A subtree is pruned as soon as
        the elements remaining on either side cannot raise the overlap to the threshold.
        """
        probe = self._sets[probe_idx]
        size = self._sizes[probe_idx]
        jaccard = self._jaccard
        self._in_probe[probe] = True
        stack = [(self._root, 0, len(probe))]
        while stack:
            node, overlap, remaining = stack.pop()
            if (
                groups[node.first : min(node.last, probe_idx)] == groups[probe_idx]
            ).all():
                continue
            if len(node.label):
                overlap += int(np.count_nonzero(self._in_probe[node.label]))
                remaining = len(probe) - int(
                    probe.searchsorted(node.label[-1], "right")
                )
            max_overlap = overlap + min(remaining, node.most_left)
            if jaccard.reached(max_overlap, size, max(node.smallest, max_overlap)):
                for other_idx in range(node.first, min(node.continuing, probe_idx)):
                    if groups[other_idx] != groups[probe_idx] and jaccard.reached(
                        overlap, size, self._sizes[other_idx]
                    ):
                        yield other_idx, overlap
                stack += [
                    (child, overlap, remaining)
                    for child in node.children
                    if child.first < probe_idx
                ]
        self._in_probe[probe] = False

    def _node(self, first: int, last: int, depth: int) -> _Node:
        first_set = self._sets[first]
        last_set = self._sets[last - 1]
        prefix_len = min(len(first_set), len(last_set))
        if len(
            mismatches := np.flatnonzero(
                first_set[depth:prefix_len] != last_set[depth:prefix_len]
            )
        ):
            prefix_len = depth + int(mismatches[0])
        lengths = [len(elements) for elements in self._sets[first:last]]
        min_size = min(self._sizes[first:last])
        return _Node(
            first,
            last,
            first + lengths.count(prefix_len),
            first_set[depth:prefix_len],
            min_size,
            max(lengths) - prefix_len,
        )

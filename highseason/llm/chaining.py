"""Build approximate passage matches from exact matches between two texts, using collinear chaining and alignment.

Chaining follows Abouelhoda and Ohlebusch (2005), with a linear gap penalty per skipped word.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Chaining penalty per skipped word in either text. Each matched word scores 1.
_GAP_COST = 0.1
# Alignment scores 1 per word, minus `_EDIT_COST` per edit, and stops once the score falls by `_DROP` (X-drop).
_EDIT_COST, _DROP = 3, 20
# Minimum number of matching words after the last edit for an extension to improve the score.
MIN_FINAL_RUN = _EDIT_COST
# Number of consecutive edits that terminates an alignment.
_DROPOFF_EDITS = _DROP // (_EDIT_COST - 1) + 1
# Resulting exclusive upper bound on the number of consecutive source words an alignment can skip.
MAX_SKIP = 2 * _DROPOFF_EDITS
# Maximum number of words aligned in a single step.
_EXTENSION_WINDOW = 100
# Number of text words needed to rule out most extensions, and the maximum number of source words they can align with.
_LOOKAHEAD = _DROPOFF_EDITS + 2 * MIN_FINAL_RUN
_SOURCE_LOOKAHEAD = _LOOKAHEAD + (_LOOKAHEAD + _DROP) // _EDIT_COST + 1


class Match(NamedTuple):
    """An alignment of the word range [`start`, `end`) of a text to a range of its source, with `edits` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def length(self) -> int:
        return self.end - self.start


class _MaxFenwickTree:
    """Fenwick tree supporting prefix-maximum queries and point updates in logarithmic time."""

    def __init__(self, size: int, min_value: tuple):
        self._tree = [min_value] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def up_to(self, index: int) -> tuple:
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index -= index & -index
        return best


def condense_seeds(seeds: Iterable[Match], min_length: int) -> list[Match]:
    """Merge and prune seeds into fewer exact matches covering the same words, sorted by both start and end.

    A word covered by a match of at least `min_length` words remains covered by such a match.
    """
    runs = []
    for seed in sorted(
        seeds, key=lambda seed: (seed.start - seed.source_start, seed.start)
    ):
        if (
            runs
            and seed.start - runs[-1].end
            == seed.source_start - runs[-1].source_end
            <= 0
        ):
            runs[-1] = max(
                runs[-1], runs[-1]._replace(end=seed.end, source_end=seed.source_end)
            )
        else:
            runs.append(seed)
    condensed = []
    for run in sorted(runs, key=lambda run: (run.start, -run.end)):
        if not condensed or run.end > condensed[-1].end:
            if (
                len(condensed) > 1
                and condensed[-2].end >= run.start
                and min(condensed[-2].length, run.length) >= min_length
            ):
                condensed.pop()
            condensed.append(run)
    return condensed


def build_chains(anchors: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition the output of `condense_seeds` into collinear chains, yielding the highest-scoring chain first.

    The gap penalty separates into one term for the gap's start and one for its end, so the best
    predecessor is found by a prefix-maximum query over the matches that have ended in both texts.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    tree = _MaxFenwickTree(len(source_ends), (0.0, -1))
    scores = []
    predecessors = []
    n_inserted = 0
    for anchor in anchors:
        while (previous := anchors[n_inserted]).end <= anchor.start:
            open_score = scores[n_inserted] + _GAP_COST * (
                previous.end + previous.source_end
            )
            tree.raise_to(
                bisect_right(source_ends, previous.source_end), (open_score, n_inserted)
            )
            n_inserted += 1
        open_score, predecessor = tree.up_to(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = open_score - _GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)

    unassigned = set(range(len(anchors)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def passages(
    text: np.ndarray,
    source: np.ndarray,
    chains: Iterable[Sequence[Match]],
    min_words: int,
    min_identity: float,
) -> list[Match]:
    """Align chains across gaps, extend both ends, and return passages that meet the length and identity thresholds.

    If a full alignment is below `min_identity`, fall back to its individual anchors. Each is extended by up to
    `flank_length` words per side, or left unextended if that extension is also below the threshold.
    """

    def meets_min_identity(match: Match) -> bool:
        return match.length - match.edits >= min_identity * match.length

    def extend_anchor(anchor: Match) -> Match:
        return (
            flanked
            if meets_min_identity(
                flanked := _extend_match(text, source, anchor, flank_length(min_words))
            )
            else anchor
        )

    accepted, covered = [], np.zeros(len(text), bool)
    for chain in chains:
        for core, anchors in _bridge_gaps(text, source, chain):
            if covered[core.start : core.end].all():
                continue
            extended = _extend_match(text, source, core)
            for passage in (
                [extended]
                if meets_min_identity(extended)
                else map(extend_anchor, anchors)
            ):
                if (
                    passage.length >= min_words
                    and not covered[passage.start : passage.end].all()
                ):
                    accepted.append(passage)
                    covered[passage.start : passage.end] = True
    return accepted


def flank_length(min_words: int) -> int:
    """Return how many words beside a seed are needed to cover a minimum-length passage and the drop-off after it."""
    return min_words + _DROP // (_EDIT_COST - 1) + MIN_FINAL_RUN


def max_extension_edits(words: np.ndarray) -> np.ndarray:
    """Return an upper bound on the number of edits in an extension of `words` words."""
    return words // _EDIT_COST


def extension_bounds(texts: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Return a cheap upper bound on the number of words that `extensions` aligns.

    A word counts as an edit if no nearby source word shares even the low byte of its hash.
    """
    texts, sources = (
        matrix.T.astype(np.uint8, order="C") for matrix in (texts, sources)
    )
    has_match = texts == sources
    dtype = np.min_scalar_type(-_EDIT_COST * len(texts))
    exact_length = np.zeros(texts.shape[1], dtype)
    is_exact = True
    for row in has_match:
        exact_length += (is_exact := is_exact & row)
    shifted = np.empty_like(has_match)
    for shift in range(1, max_extension_edits(len(texts)) + 1):
        has_match[shift:] |= np.equal(
            texts[shift:], sources[:-shift], out=shifted[shift:]
        )
        has_match[:-shift] |= np.equal(
            texts[:-shift], sources[shift:], out=shifted[shift:]
        )
    bound = exact_length
    score = np.zeros_like(exact_length)
    for length, gain in enumerate(1 - ~has_match * dtype.type(_EDIT_COST), 1):
        score += gain
        bound = np.maximum(bound, (score > exact_length) * dtype.type(length))
    return bound


def extensions(
    texts: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align two word matrices by row. Return the best prefix lengths, their edits, and whether each may extend further."""
    rows = np.arange(len(texts))
    max_length = texts.shape[1]
    n_aligned = np.pad(texts == sources, ((0, 0), (0, 1))).argmin(axis=1)
    lookahead, source_lookahead = (
        sliding_window_view(np.pad(matrix, ((0, 0), (0, width))), width, axis=1)[
            rows, n_aligned
        ].T.copy()
        for matrix, width in ((texts, _DROPOFF_EDITS), (sources, MAX_SKIP))
    )
    edits = np.zeros_like(n_aligned)
    may_extend = n_aligned + _DROPOFF_EDITS > max_length
    may_resume = (n_aligned < max_length) & (
        lookahead[:, None] == source_lookahead
    ).any(axis=(0, 1))
    n_aligned[may_resume], edits[may_resume], may_extend[may_resume] = (
        _best_extension_steps(texts[may_resume], sources[may_resume])
    )
    return n_aligned, edits, may_extend


def exact_extensions(
    text: np.ndarray, source: np.ndarray, places: np.ndarray, limit: int
) -> np.ndarray:
    """Return each extension's length up to its first edit, or `limit` if it reaches `limit` or may pass the edit.

    The rows of `places` hold the start offsets and remaining word counts, first for the text and then for the source.
    """
    offset, remaining, source_offset, source_remaining = places
    n_aligned = np.zeros_like(offset)
    active = np.arange(len(offset))
    max_length = np.minimum(np.minimum(remaining, source_remaining), limit)
    while len(active := active[n_aligned[active] < max_length[active]]):
        active = active[
            text[offset[active] + n_aligned[active]]
            == source[source_offset[active] + n_aligned[active]]
        ]
        n_aligned[active] += 1

    mismatched = np.flatnonzero(n_aligned < max_length)

    def get_lookahead(
        words: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
        width: int,
        fill_value: int,
    ) -> np.ndarray:
        steps = n_aligned[mismatched, None] + np.arange(width)
        return np.where(
            steps < length[mismatched, None],
            words.take(start[mismatched, None] + steps, mode="clip"),
            fill_value,
        )

    windows = get_lookahead(text, offset, remaining, _LOOKAHEAD, 0), get_lookahead(
        source, source_offset, source_remaining, _SOURCE_LOOKAHEAD, 1
    )
    n_extended, _, may_extend = _best_extension_steps(*windows)
    n_aligned[mismatched[(n_extended > 0) | may_extend]] = limit
    return n_aligned


def _best_extension_steps(
    texts: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_aligned, edits, best_score = np.zeros((3, len(texts)), np.int64)
    lengths = np.arange(
        sources.shape[1] + 1, dtype=np.min_scalar_type(-sources.shape[1] - 2)
    )[:, None]
    active = np.arange(len(texts))
    sources = sources.T.copy()
    distances = np.repeat(lengths, len(texts), axis=1)
    for length, words in enumerate(texts.T, 1):
        costs = distances + 1
        np.minimum(
            costs[1:], distances[:-1] + (sources != words[active]), out=costs[1:]
        )
        distances = costs - lengths
        for step in 1 << np.arange(len(sources).bit_length()):
            distances[step:] = np.minimum(distances[step:], distances[:-step])
        distances += lengths
        min_edits = distances.min(axis=0).astype(np.int64)
        score = length - _EDIT_COST * min_edits
        improved = score > best_score[active]
        (
            n_aligned[active[improved]],
            edits[active[improved]],
            best_score[active[improved]],
        ) = (length, min_edits[improved], score[improved])
        if not (within_dropoff := score >= best_score[active] - _DROP).all():
            active = active[within_dropoff]
            sources = sources.compress(within_dropoff, axis=1)
            distances = distances.compress(within_dropoff, axis=1)
        if not len(active):
            break
    return n_aligned, edits, np.bincount(active, minlength=len(texts)) > 0


def _extend_match(
    text: np.ndarray, source: np.ndarray, core: Match, max_flank: int | None = None
) -> Match:
    left_flanks = (
        text[: core.start][::-1][:max_flank],
        source[: core.source_start][::-1][:max_flank],
    )
    left, source_left, left_edits = _align_prefixes(*left_flanks)
    right, source_right, right_edits = _align_prefixes(
        text[core.end :][:max_flank], source[core.source_end :][:max_flank]
    )
    bounds = (
        core.start - left,
        core.end + right,
        core.source_start - source_left,
        core.source_end + source_right,
    )
    return Match(*bounds, left_edits + core.edits + right_edits)


def _bridge_gaps(
    text: np.ndarray, source: np.ndarray, chain: Sequence[Match]
) -> Iterator[tuple[Match, list[Match]]]:
    """Yield the segments of a chain with their anchors, splitting at gaps that contain new text to preserve that text."""
    core, anchors = chain[0], [chain[0]]
    for anchor in chain[1:]:
        gap = text[core.end : anchor.start]
        source_gap = source[core.source_end : anchor.source_start]
        width = max(len(gap), len(source_gap))
        edits = _edit_distance(gap, source_gap) if width <= _EXTENSION_WINDOW else width
        if _EDIT_COST * edits - width <= _DROP:
            core = core._replace(
                end=anchor.end, source_end=anchor.source_end, edits=core.edits + edits
            )
            anchors.append(anchor)
        else:
            yield core, anchors
            core, anchors = anchor, [anchor]
    yield core, anchors


def _align_prefixes(text: np.ndarray, source: np.ndarray) -> tuple[int, int, int]:
    """Return the text length, source length and edit count of the best-scoring prefix alignment."""
    offset = source_offset = edits = 0
    while True:
        window = text[offset:][:_EXTENSION_WINDOW]
        source_window = source[source_offset:][:_EXTENSION_WINDOW]
        step = _cached_extension_step(
            window.tobytes(), source_window.tobytes(), text.dtype
        )
        if not step[0]:
            return offset, source_offset, edits
        offset = offset + step[0]
        source_offset = source_offset + step[1]
        edits = edits + step[2]


@lru_cache(maxsize=1024)
def _cached_extension_step(
    words: bytes, source_words: bytes, kind: np.dtype
) -> tuple[int, int, int]:
    """Compute one extension step. Cached because repetitive text produces the same windows many times."""
    text = np.frombuffer(words, kind)
    source = np.frombuffer(source_words, kind)
    prefix_length = _common_prefix_length(text, source)
    return (
        _best_extension_step(text, source)
        if not prefix_length and _has_common_run(text, source)
        else (prefix_length, prefix_length, 0)
    )


def _has_common_run(text: np.ndarray, source: np.ndarray) -> bool:
    """Return whether an alignment can find a match before the drop-off and has a run of matching words to end on."""
    if set(text[:_DROPOFF_EDITS].tolist()).isdisjoint(source[:MAX_SKIP].tolist()):
        return False
    ngrams, source_ngrams = (
        zip(*(words[offset:] for offset in range(MIN_FINAL_RUN)))
        for words in (text.tolist(), source.tolist())
    )
    return not set(ngrams).isdisjoint(source_ngrams)


def _best_extension_step(text: np.ndarray, source: np.ndarray) -> tuple[int, int, int]:
    distances = _edit_distance_matrix(text, source)
    edits = distances.min(axis=1)
    scores = np.arange(len(edits)) - _EDIT_COST * edits
    within_dropoff = np.logical_and.accumulate(
        scores >= np.maximum.accumulate(scores) - _DROP
    )
    n_aligned = int(scores[within_dropoff].argmax())
    return n_aligned, int(distances[n_aligned].argmin()), int(edits[n_aligned])


def _common_prefix_length(text: np.ndarray, source: np.ndarray) -> int:
    length = min(len(text), len(source))
    (mismatches,) = (text[:length] != source[:length]).nonzero()
    return int(mismatches[0]) if len(mismatches) else length


def _edit_distance(text: np.ndarray, source: np.ndarray) -> int:
    if set(text.tolist()).isdisjoint(source.tolist()):
        return max(len(text), len(source))
    for _ in ("front", "back"):
        prefix_length = _common_prefix_length(text, source)
        text = text[prefix_length:][::-1]
        source = source[prefix_length:][::-1]
    return int(_edit_distance_matrix(*sorted((text, source), key=len))[-1, -1])


def _edit_distance_matrix(text: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the edit distance between every text prefix and every source prefix, including the empty ones.

    The DP table stores each alignment's savings relative to deleting one prefix and inserting the other.
    """
    savings = np.zeros((len(text) + 1, len(source) + 1), np.int64)
    for gains, diagonal, above, row in zip(
        1 + (text[:, None] == source), savings[:, :-1], savings[:, 1:], savings[1:, 1:]
    ):
        np.maximum.accumulate(np.maximum(above, diagonal + gains), out=row)
    return np.add.outer(*map(np.arange, savings.shape)) - savings

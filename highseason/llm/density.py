"""Seed density filter: find candidate regions for repeated passages using only the positions of shared seeds.

A seed that is unique to one text must overlap an edit, and each edit affects a limited number of seeds. This gives
a lower bound on the edits in any range, regardless of its source. The filter therefore has no false negatives, and
prunes most seeds that are shared by chance before their words are shuffled.

Both public functions take non-overlapping runs of seeds in any order, with different texts offset by `DOC_STRIDE`.
"""

import math

import numpy as np

from highseason.llm.words import coverage_mask, lengths_to_offsets

DOC_STRIDE = 1 << 32

# Seed weights are fixed-point integers, rounded conservatively to avoid false negatives.
_FIXED_POINT_SCALE = 1024


def may_be_source(search, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return whether each run may be part of a passage's source, which can be shorter than the passage itself."""
    run_starts, run_ends = _merge_runs(starts, lengths)
    return _in_ranges(
        run_starts, *_find_dense_ranges(search, run_starts, run_ends), starts
    )


def may_be_repeat(search, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return whether each run may be part of a passage. Edits are placed as late as possible to maximise its length."""
    run_starts, run_ends = _merge_runs(starts, lengths)
    range_starts, range_ends = _find_dense_ranges(search, run_starts, run_ends)
    start = position = max_end = run_starts[range_starts]
    for edits in range(2 * math.ceil((1 - search.min_identity) * search.min_words) + 1):
        next_unshared = np.maximum(
            position, run_ends[np.searchsorted(run_starts, position, "right") - 1]
        )
        length = next_unshared - start + search.seed_words - 1
        position = next_unshared + search.seed_words
        meets_thresholds = (length >= search.min_words) & (
            length - edits >= search.min_identity * length
        )
        max_end = np.where(meets_thresholds, next_unshared, max_end)
    is_fully_scanned = run_ends[range_ends - 1] <= next_unshared
    return _in_ranges(
        run_starts,
        range_starts,
        np.where(is_fully_scanned, np.searchsorted(run_starts, max_end), range_ends),
        starts,
    )


def _merge_runs(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent runs and return their start and end positions in ascending order."""
    run_starts = np.sort(starts)
    run_ends = np.sort(starts + lengths)
    is_new_run = run_starts != np.roll(run_ends, 1)
    return run_starts[is_new_run], run_ends[np.roll(is_new_run, -1)]


def _find_dense_ranges(
    search, run_starts: np.ndarray, run_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest ranges of runs that contain enough seeds for their length to satisfy the q-gram lemma."""
    max_loss_rate = (1 - search.min_identity) * search.seed_words
    cumulative_seeds = lengths_to_offsets(run_ends - run_starts)
    min_density = int((1 - max_loss_rate) * _FIXED_POINT_SCALE)
    slack = math.ceil(max_loss_rate * search.seed_words * _FIXED_POINT_SCALE)
    start_scores = cumulative_seeds[:-1] * _FIXED_POINT_SCALE - run_starts * min_density
    end_scores = (cumulative_seeds[1:] - 1) * _FIXED_POINT_SCALE - (
        run_ends - 1
    ) * min_density
    range_ends = len(run_starts) - np.searchsorted(
        np.maximum.accumulate(end_scores[::-1]), start_scores - slack
    )
    range_starts = np.flatnonzero(
        cumulative_seeds[range_ends] - cumulative_seeds[:-1] >= search.least_seeds
    )
    return range_starts, range_ends[range_starts]


def _in_ranges(
    run_starts: np.ndarray,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    return coverage_mask(range_starts, range_ends, len(run_starts))[
        np.searchsorted(run_starts, starts, "right") - 1
    ]

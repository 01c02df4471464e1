"""Compare the context window of a seed with those of all its earlier occurrences, without joining full texts.

Seeds whose first occurrences are adjacent form a hub. A document that contains some of them at the same relative
offsets is a member of that hub and carries their context window. A passage starts and ends with a short run of
matching words, so a per-task n-gram index identifies the members that can share one. Only those candidates are
aligned, and only pairs that would remove additional words are emitted as rows.

Where one or two words repeat continuously, every position has the same seed and would become a separate member. Such
a periodic seed gets its own hub, and a single member holds all its adjacent positions.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from highseason.llm.chaining import (
    MIN_FINAL_RUN,
    MAX_SKIP,
    extension_bounds,
    extensions,
    max_extension_edits,
    flank_length,
)
from highseason.llm.density import DOC_STRIDE, may_be_repeat, may_be_source
from highseason.llm.occurrences import SEEDS_PER_MATCH, SOURCE_KEY, Matches
from highseason.llm.rows import DOC_KEY
from highseason.llm.words import (
    Words,
    as_bytes,
    group_start_mask,
    iter_chunks,
    coverage_mask,
    from_bytes,
    chunked_udf,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_hashes,
)
from highseason.sources.staging import Stage

# Members are shuffled one slice of the hubs at a time, and a task compares about _BLOCK x _BLOCK members.
_SLICES, _BLOCK = 4, 8192
# Approximate batch sizes for expanding index entries and for evaluating candidate pairs.
_LISTED, _BATCH = 1 << 19, 32768
# Approximate number of seeds extended per batch, chosen to keep their words in the CPU cache.
_EXTENSION_BATCH_SIZE = 4096
# A seed is periodic if it repeats every _PERIOD words. The _LOOPS bit of a member's `seeds` flags this.
_PERIOD, _LOOPS = 2, 1 << SEEDS_PER_MATCH

_POSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "hub": pa.int64(),
            "origin": pa.int32(),
            "seeds": pa.int64(),
            "is_open": pa.bool_(),
        }
    )
)
# `words` holds 16-bit hashes, 0 outside the text. A member is open if its seeds may be in a passage with an uncut word.
_DIGEST_TYPE = pa.struct(
    {"words": pa.binary(), "uncut": pa.binary(), "places": _POSITIONS_TYPE}
)
_MEMBERS_SCHEMA = "doc long, variant int, hub long, origin int, seeds long, is_open boolean, words binary, uncut binary"
_ANCHORS_SCHEMA = "doc long, variant int, anchor array<long>"


def find_additional_anchors(search, texts: DataFrame, stage: Stage) -> DataFrame:
    """Return an `anchor` (source key, start, end, shift) wherever a passage with uncut words occurs in an earlier document.

    Args:
        search: Passage matching criteria (`substring_dedup.SearchConfig`).
        texts: Each `text` with the `matches` of its shared seeds and its existing `cuts` as start and end word offsets.
    """
    digest = chunked_udf(
        lambda *columns: _build_digests(search, *columns), _DIGEST_TYPE
    )(struct(*DOC_KEY), "text", "matches", "cuts")
    digests = stage(
        texts.select(*DOC_KEY, digest.alias("digest")).select(*DOC_KEY, "digest.*")
    )
    positions = digests.select(inline("places"))
    hub_sizes = positions.groupBy("hub").agg(
        ceil(count_if("is_open") / _BLOCK).alias("own_blocks"),
        ceil(F.count("*") / _BLOCK).alias("blocks"),
    )
    large_hubs = stage(hub_sizes.filter("blocks > 1"))
    num_buckets = max(
        2 * positions.count() // (_SLICES * _BLOCK),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    slice_anchors = []
    for slice_id in range(_SLICES):
        members = _in_tiles(
            digests.mapInArrow(
                partial(_extract_members, search, slice_id), _MEMBERS_SCHEMA
            ),
            large_hubs,
            num_buckets,
        )
        slice_anchors.append(
            stage(
                members.groupBy("bucket").applyInArrow(
                    lambda rows: _compare_tile_members(search, rows), _ANCHORS_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, slice_anchors)


def _context_length(search) -> int:
    """Return the number of words in a member's context window."""
    return 2 * flank_length(search.min_words) + SEEDS_PER_MATCH + search.seed_words - 1


def _build_digests(
    search,
    keys: pa.StructArray,
    texts: pa.Array,
    packed_matches: pa.Array,
    cuts: pa.ListArray,
) -> pa.StructArray:
    """Return each text's positions where shared seeds are dense enough for a passage and, if there are any, its word hashes."""
    words = Words(texts, lower=True)
    matches = Matches(packed_matches)
    width = search.seed_words
    hashes = (words.fingerprints() % 65534 + 2).astype(np.uint16)
    cut_starts, cut_ends = (
        cuts.flatten().flatten().to_numpy().reshape(-1, 2).T
        + words.first[parent_indices(cuts)]
    )
    is_uncut = ~coverage_mask(cut_starts, cut_ends, len(hashes))

    text_idx = matches.owner[matches.match]
    lengths = matches.lengths
    strided_starts = text_idx * DOC_STRIDE + matches.starts
    is_candidate = matches.is_foreign(keys)[matches.match]
    is_candidate[is_candidate] = may_be_repeat(
        search, strided_starts[is_candidate], lengths[is_candidate]
    )
    start = words.first[text_idx] + matches.starts
    flank = flank_length(search.min_words)
    context_bounds = np.clip(
        [start - flank, start + lengths + width - 1 + flank],
        *words.first[[text_idx, text_idx + 1]],
    )
    is_candidate &= np.less(*lengths_to_offsets(is_uncut)[context_bounds])

    dense_runs = np.flatnonzero(
        is_candidate | may_be_source(search, strided_starts, lengths)
    )
    run_idx = dense_runs.repeat(lengths[dense_runs])
    seed_pos = concat_ranges(start[dense_runs], lengths[dense_runs])
    is_periodic = np.full(len(seed_pos), width > _PERIOD)
    for offset in range(_PERIOD, width):
        is_periodic &= hashes[seed_pos + offset] == hashes[seed_pos + offset - _PERIOD]
    text_idx, positions = _places(
        matches,
        matches.match[run_idx],
        seed_pos - words.first[text_idx[run_idx]],
        is_periodic,
        is_candidate[run_idx],
    )
    has_positions = words.per_text(text_idx) > 0
    packed_columns = (
        as_bytes(values[has_positions[words.owner]], words.counts * has_positions)
        for values in (hashes, is_uncut)
    )
    return pa.StructArray.from_arrays(
        [*packed_columns, words.listed(text_idx, positions)], _DIGEST_TYPE.names
    )


def _places(
    matches: Matches,
    match: np.ndarray,
    seed_pos: np.ndarray,
    is_periodic: np.ndarray,
    is_open: np.ndarray,
) -> tuple[np.ndarray, pa.StructArray]:
    """Group the given seeds into position records. Return their text indices, in ascending order, and the records."""
    hub = row_hashes(*(matches.records[name] for name in (*SOURCE_KEY, "source_at")))[
        match
    ]
    text_idx = matches.owner[match]
    origin = matches.records["origin"][match]
    periodic_idx = np.flatnonzero(is_periodic)
    hub[periodic_idx] = row_hashes(
        hub[periodic_idx], seed_pos[periodic_idx] - origin[periodic_idx]
    )
    periodic_idx = periodic_idx[
        np.lexsort((seed_pos[periodic_idx], hub[periodic_idx], text_idx[periodic_idx]))
    ]
    is_run_start = group_start_mask(text_idx[periodic_idx], hub[periodic_idx]) | (
        np.diff(seed_pos[periodic_idx], prepend=0) > _PERIOD
    )
    run_start = seed_pos[periodic_idx][is_run_start][np.cumsum(is_run_start) - 1]
    origin[periodic_idx] = (
        seed_pos[periodic_idx] - (seed_pos[periodic_idx] - run_start) % SEEDS_PER_MATCH
    )

    order = np.concatenate([np.flatnonzero(~is_periodic), periodic_idx])
    seed_masks = 1 << (seed_pos - origin) | is_periodic * _LOOPS
    group_starts = np.flatnonzero(
        group_start_mask(text_idx[order], hub[order], origin[order])
    )
    first_rows = order[group_starts]
    merged = (
        np.bitwise_or.reduceat(values[order], group_starts)
        for values in (seed_masks, is_open)
    )
    positions = pa.StructArray.from_arrays(
        [hub[first_rows].view(np.int64), origin[first_rows], *merged],
        _POSITIONS_TYPE.value_type.names,
    )
    text_order = np.argsort(text_idx[first_rows], kind="stable")
    return text_idx[first_rows][text_order], positions.take(text_order)


def _extract_members(
    search, part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the position records for one slice of the hubs, with their context windows."""
    window_size = _context_length(search)

    def build_windows(values: pa.Array, dtype: type) -> np.ndarray:
        padding = np.zeros(window_size, dtype).tobytes()
        return sliding_window_view(
            np.frombuffer(padding.join([b"", *values.to_pylist(), b""]), dtype),
            window_size,
        )

    for digests in (
        batch[rows] for batch in batches for rows in iter_chunks(batch["words"])
    ):
        words = build_windows(digests["words"], np.uint16)
        uncut = build_windows(digests["uncut"], bool)
        text_offsets = (
            lengths_to_offsets(
                pc.binary_length(digests["uncut"]).to_numpy() + window_size
            )
            + window_size
        )
        text_idx = parent_indices(digests["places"])
        positions = pa.RecordBatch.from_struct_array(digests["places"].flatten())
        start = (
            text_offsets[text_idx]
            + positions["origin"].to_numpy()
            - flank_length(search.min_words)
        )
        slice_rows = np.flatnonzero(positions["hub"].to_numpy() % _SLICES == part)
        for batch_rows in np.split(slice_rows, range(_BATCH, len(slice_rows), _BATCH)):
            keys, ones = digests.select(DOC_KEY).take(
                text_idx[batch_rows]
            ), np.ones_like(batch_rows)
            contexts = words[start[batch_rows]], np.packbits(
                uncut[start[batch_rows]], axis=1
            )
            columns = [
                *keys.columns,
                *positions.take(batch_rows).columns,
                *(as_bytes(context, ones) for context in contexts),
            ]
            yield pa.record_batch(
                columns, [*DOC_KEY, *positions.column_names, "words", "uncut"]
            )


def _in_tiles(members: DataFrame, large: DataFrame, buckets: int) -> DataFrame:
    """Assign members to tiles so that each open member is compared with every other member of its hub in exactly one `tile`.

    A small hub is a single tile and shares a `bucket` with others. A `large` hub gets a tile and a bucket for each
    pairing of a block of its open members with a block of all its members. There is at most one large hub per block.
    """
    with_sizes = (
        members.join(broadcast(large), "hub", "left")
        .fillna(1, ["own_blocks", "blocks"])
        .filter("own_blocks > 0")
    )
    member_hash = xxhash64(*DOC_KEY, "origin")
    blocks = col("blocks")
    tile_number = col("number")
    row_start = pmod(member_hash, col("own_blocks")) * blocks
    column = pmod(member_hash, blocks)
    source_tiles = sequence(column, col("own_blocks") * blocks - 1, blocks)
    source_and_target_tiles = array_union(
        source_tiles, sequence(row_start, row_start + blocks - 1)
    )
    tile_numbers = when(
        col("is_open") & (blocks > 1), source_and_target_tiles
    ).otherwise(source_tiles)
    tile = xxhash64("hub", tile_number)
    return with_sizes.withColumn("number", explode(tile_numbers)).select(
        when(blocks > 1, tile).otherwise(pmod(tile, lit(buckets))).alias("bucket"),
        tile.alias("tile"),
        *DOC_KEY,
        "origin",
        "seeds",
        "words",
        "uncut",
        (col("is_open") & (tile_number - tile_number % blocks == row_start)).alias(
            "is_own"
        ),
        (tile_number % blocks == column).alias("is_source"),
    )


class _TileMembers:
    """Tile members that have a comparison partner, stored as flat arrays sorted by tile and document.

    `tile` is a sequential tile index and `rank` is the dense rank of (tile, document). Identical sources are
    deduplicated, keeping the first.
    """

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by(
            [(name, "ascending") for name in ("tile", *DOC_KEY, "origin")]
        )
        tile, doc, variant, seeds, is_target = (
            rows[name].to_numpy() for name in ("tile", *DOC_KEY, "seeds", "is_own")
        )
        tile, rank = np.cumsum(group_start_mask(tile)) - 1, np.cumsum(
            group_start_mask(tile, doc, variant)
        )
        sources = rows.append_column("row", pa.array(np.arange(len(rows)))).filter(
            rows["is_source"]
        )
        distinct_sources = sources.group_by(
            ["tile", "seeds", "words"], use_threads=False
        ).aggregate([("row", "min")])
        is_source = np.zeros_like(is_target)
        tile_starts = np.flatnonzero(group_start_mask(tile))
        is_source[distinct_sources["row_min"].to_numpy()] = True
        is_target = is_target & (
            rank
            > np.minimum.reduceat(np.where(is_source, rank, len(rows)), tile_starts)[
                tile
            ]
        )
        is_source &= rank < np.maximum.reduceat(rank * is_target, tile_starts)[tile]
        is_source &= (
            seeds & np.bitwise_or.reduceat(seeds * is_target, tile_starts)[tile] != 0
        )

        keep_mask = is_target | is_source
        self.tile = tile[keep_mask]
        self.rank = rank[keep_mask]
        self.is_own = is_target[keep_mask]
        self.is_source = is_source[keep_mask]
        numeric_columns = (
            rows[name].to_numpy()[keep_mask] for name in (*DOC_KEY, "origin", "seeds")
        )
        self.doc, self.variant, self.origin, self.seeds = numeric_columns
        self.words, uncut = (
            from_bytes(rows[name], dtype).reshape(len(rows), -1)[keep_mask]
            for name, dtype in (("words", np.uint16), ("uncut", np.uint8))
        )
        # Position of the first uncut word at or after each word, or the window size if there is none.
        window_size = self.words.shape[1]
        uncut_positions = np.where(
            np.unpackbits(uncut, axis=1, count=window_size).view(bool),
            np.arange(window_size, dtype=np.int32),
            window_size,
        )
        self.next_uncut = np.minimum.accumulate(uncut_positions[:, ::-1], axis=1)[
            :, ::-1
        ]


def _compare_tile_members(search, rows: pa.Table) -> pa.Table:
    """Return anchors for the shared seeds in each tile that extend to a passage with an uncut word."""
    members = _TileMembers(rows)
    width = search.seed_words
    flank = flank_length(search.min_words)
    words = members.words
    source_words = np.maximum(members.words, 1)
    windows, source_windows = (
        sliding_window_view(matrix, flank, axis=1) for matrix in (words, source_words)
    )

    def iter_flanks(seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        target, source, bit, source_bit = seeds
        yield windows[target, bit][:, ::-1], source_windows[source, source_bit][:, ::-1]
        yield windows[target, bit + flank + width], source_windows[
            source, source_bit + flank + width
        ]

    def compute_spans(
        seeds: np.ndarray, left_length: np.ndarray, right_length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start = seeds[2] + flank - left_length
        end = seeds[2] + flank + width + right_length
        return (
            start,
            end,
            (end - start >= search.min_words)
            & (members.next_uncut[seeds[0], start] < end),
        )

    def prune_seeds(seeds: np.ndarray) -> np.ndarray:
        return seeds[
            :, compute_spans(seeds, *starmap(extension_bounds, iter_flanks(seeds)))[2]
        ]

    passages = [np.zeros((7, 0), np.int64)]
    boundary_seeds = (
        _find_run_boundaries(words, source_words, seeds, flank, width)
        for seeds in _common_seeds(search, members)
    )
    for seeds in _rebatch(
        map(prune_seeds, _rebatch(boundary_seeds, _EXTENSION_BATCH_SIZE)),
        _EXTENSION_BATCH_SIZE,
    ):
        (left_length, left_edits, continues_left), (
            right_length,
            right_edits,
            continues_right,
        ) = starmap(extensions, iter_flanks(seeds))
        start, end, adds_coverage = compute_spans(seeds, left_length, right_length)
        is_similar = end - start - left_edits - right_edits >= search.min_identity * (
            end - start
        )
        passages.append(
            _select_widest_passages(
                np.array([*seeds, start, end, is_similar])[
                    :, adds_coverage & (is_similar | continues_left | continues_right)
                ]
            )
        )

    target, source, bit, source_bit = _select_widest_passages(
        np.concatenate(passages, axis=1)
    )[:4]
    target_pos = members.origin[target] + bit
    source_pos = members.origin[source] + source_bit
    anchors = np.transpose(
        [
            members.doc[source],
            members.variant[source],
            target_pos,
            target_pos + width,
            source_pos - target_pos,
        ]
    ).tolist()
    columns = [
        members.doc[target],
        members.variant[target],
        pa.array(anchors, pa.list_(pa.int64())),
    ]
    return pa.table(columns, [*DOC_KEY, "anchor"])


def _rebatch(tables: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup the columns of the input arrays into batches of about `size` columns."""
    buffer, count = [], 0
    for table in tables:
        buffer.append(table)
        if (count := count + table.shape[1]) >= size:
            yield from np.array_split(
                np.concatenate(buffer, axis=1), count // size, axis=1
            )
            buffer, count = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _common_seeds(search, members: _TileMembers) -> Iterator[np.ndarray]:
    """Yield batches of (target, source, bit, source bit) for shared seeds that may start or end a run of matching words."""
    periodic_members = _PeriodicMembers(search, members)
    for target, source in _pairs(search, members):
        shared_mask = members.seeds[target] & members.seeds[source]
        is_periodic = shared_mask >= _LOOPS
        boundary_mask = np.where(
            is_periodic, 0, shared_mask & ~(shared_mask << 1 & shared_mask >> 1)
        )
        pair, bit = np.divmod(
            np.flatnonzero(_unpack_bits(boundary_mask)), SEEDS_PER_MATCH
        )
        yield np.array([target[pair], source[pair], bit, bit])
        yield from periodic_members.common_seeds(
            target[is_periodic], source[is_periodic]
        )


def _unpack_bits(masks: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(masks.astype("<u4").view(np.uint8), bitorder="little")
        .view(bool)
        .reshape(-1, SEEDS_PER_MATCH)
    )


class _PeriodicMembers:
    """Members with periodic seeds. Any seed position in one matches any in another, until either periodic run ends."""

    def __init__(self, search, members: _TileMembers):
        is_periodic = members.seeds >= _LOOPS
        flank = flank_length(search.min_words)
        words = members.words[is_periodic]
        self._row = np.cumsum(is_periodic) - 1
        self._seeds = _unpack_bits(members.seeds[is_periodic])
        breaks = np.pad(
            words[:, _PERIOD:] != words[:, :-_PERIOD],
            ((0, 0), (1, 1)),
            constant_values=True,
        )
        start = flank - breaks[:, flank::-1].argmax(axis=1, keepdims=True)
        end = flank + _PERIOD + breaks[:, flank + 1 :].argmax(axis=1, keepdims=True)
        seed_pos = flank + np.arange(SEEDS_PER_MATCH)
        self._edges = self._seeds & (
            (seed_pos == start) | (seed_pos + search.seed_words == end)
        )
        self._is_long = (end - start >= search.min_words).ravel()

        def build_bitmap(offset: np.ndarray, count: int) -> np.ndarray:
            hashes = np.take_along_axis(
                words, np.clip(offset + np.arange(count), 0, words.shape[1] - 1), axis=1
            )
            return np.bitwise_or.reduce(
                (hashes > 0).astype(np.uint64) << hashes % 64, axis=1
            )

        self._inside = build_bitmap(start, _PERIOD)
        self._beside = build_bitmap(start - MAX_SKIP, MAX_SKIP), build_bitmap(
            end, MAX_SKIP
        )

    def common_seeds(
        self, target: np.ndarray, source: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Pair each run's boundary seeds with all seeds of the other, if both runs are long or an alignment can extend past one."""
        target_row = self._row[target]
        source_row = self._row[source]
        is_candidate = self._is_long[target_row] & self._is_long[source_row]
        for flank_bitmap in self._beside:
            is_candidate |= (
                flank_bitmap[target_row] & flank_bitmap[source_row]
                | (flank_bitmap[target_row] | flank_bitmap[source_row])
                & self._inside[target_row]
                != 0
            )
        pairs = np.flatnonzero(is_candidate)
        batch_size = _BATCH // (2 * SEEDS_PER_MATCH)
        for batch in (
            pairs[start : start + batch_size]
            for start in range(0, len(pairs), batch_size)
        ):
            rows = (target_row[batch], slice(None), None)
            columns = (source_row[batch], None)
            pair_mask = (
                self._edges[rows] & self._seeds[columns]
                | self._seeds[rows] & self._edges[columns]
            )
            pair, *bits = np.nonzero(pair_mask)
            yield np.array([target[batch][pair], source[batch][pair], *bits])


def _find_run_boundaries(
    words: np.ndarray,
    source_words: np.ndarray,
    seeds: np.ndarray,
    flank: int,
    width: int,
) -> np.ndarray:
    """Return the shared seeds that start a run of matching words or end a long one."""
    (target, source), (target_pos, source_pos), lookback = (
        seeds[:2],
        seeds[2:] + flank,
        np.arange(1, flank // 2 + 1),
    )
    keep_mask = words[target, target_pos - 1] != source_words[source, source_pos - 1]
    run_ends = np.flatnonzero(
        ~keep_mask
        & (
            words[target, target_pos + width]
            != source_words[source, source_pos + width]
        )
    )
    for offsets in (lookback[-1:], lookback):
        preceding_words = words[
            target[run_ends, None], target_pos[run_ends, None] - offsets
        ]
        run_ends = run_ends[
            (
                preceding_words
                == source_words[
                    source[run_ends, None], source_pos[run_ends, None] - offsets
                ]
            ).all(axis=1)
        ]
    keep_mask[run_ends] = True
    return seeds[:, keep_mask]


def _select_widest_passages(passages: np.ndarray) -> np.ndarray:
    """For each seed, keep the two passages that cover all the others, plus any that need verifying against the full texts."""
    target, source, bit, source_bit, start, end, is_similar = passages
    seed_id = target * SEEDS_PER_MATCH + bit
    keep_mask = is_similar == 0
    for boundary in (start, -end):
        order = np.lexsort(
            (
                source * SEEDS_PER_MATCH + source_bit,
                start - end,
                boundary,
                -is_similar,
                seed_id,
            )
        )
        keep_mask[order[np.diff(seed_id[order], prepend=-1) != 0]] = True
    return passages[:, keep_mask]


class _NgramIndex(NamedTuple):
    """Inverted index with one entry per word n-gram and `member`. `low` and `high` are its first and last start positions.

    The entries of earlier sources with the same n-gram are `sources[first : first + count]`.
    """

    member: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    count: np.ndarray
    sources: np.ndarray


def _pairs(search, members: _TileMembers) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (target, earlier source) pairs that share a seed and may share a passage with an uncut word."""
    ngram_size = min(MIN_FINAL_RUN, search.seed_words)
    flank = flank_length(search.min_words)
    index = _build_ngram_index(members, ngram_size)
    probes = _select_probes(index, members, ngram_size, search.min_words)
    posting_offsets = lengths_to_offsets(index.count[probes])[:-1]
    batch_ids = (
        np.maximum.accumulate(posting_offsets * group_start_mask(index.member[probes]))
        // _LISTED
    )
    for target_entries in np.split(probes, np.flatnonzero(group_start_mask(batch_ids)))[
        1:
    ]:
        counts = index.count[target_entries]
        source_entries = index.sources[
            concat_ranges(index.first[target_entries], counts)
        ]
        # The offset between an n-gram and its match is bounded by the number of edits between it and the seed.
        low = index.low[target_entries]
        high = index.high[target_entries]
        max_shift = max_extension_edits(
            np.maximum(
                high + ngram_size - flank - search.seed_words,
                flank + SEEDS_PER_MATCH - 1 - low,
            )
        )
        max_shift += (members.seeds[index.member[target_entries]] >= _LOOPS) * (
            SEEDS_PER_MATCH - 1
        )
        is_candidate = (
            index.high[source_entries] >= (low - max_shift).repeat(counts)
        ) & (index.low[source_entries] <= (high + max_shift).repeat(counts))
        target = index.member[target_entries].repeat(counts)[is_candidate]
        source = index.member[source_entries[is_candidate]]
        is_candidate = (members.tile[target] == members.tile[source]) & (
            members.seeds[target] & members.seeds[source] != 0
        )
        pairs = np.sort(
            target[is_candidate] * len(members.words) + source[is_candidate]
        )
        pairs = pairs[group_start_mask(pairs)]
        for start in range(0, len(pairs), _BATCH):
            yield np.divmod(pairs[start : start + _BATCH], len(members.words))


def _build_ngram_index(members: _TileMembers, ngram_size: int) -> _NgramIndex:
    """Index the n-grams that occur more than once in a tile. Hash, member and position are packed into one integer sort key."""
    words = members.words
    num_positions = members.words.shape[1] - ngram_size + 1
    position_bits = num_positions.bit_length()
    member_bits = len(words).bit_length()
    keys = np.repeat(members.tile[:, None], num_positions, axis=1)
    for offset in range(ngram_size):
        keys <<= 16
        keys |= words[:, offset : offset + num_positions]
    is_indexed = (words[:, :num_positions] != 0) & (words[:, ngram_size - 1 :] != 0)
    differs = keys[:, 1:] != keys[:, :-1]
    is_indexed[:, 1:-1] &= differs[:, 1:] | differs[:, :-1]
    keys *= 0x5851F42D4C957F2D
    keys &= -1 << (member_bits + position_bits)
    keys |= np.arange(len(words))[:, None] << position_bits
    keys |= np.arange(num_positions)
    keys = keys[is_indexed]
    keys.sort()

    is_group_start = group_start_mask(keys >> (member_bits + position_bits))
    keys = keys[~(is_group_start & np.roll(is_group_start, -1))]
    is_entry_start = group_start_mask(keys >> position_bits)
    low, high = (
        keys[mask] & ((1 << position_bits) - 1)
        for mask in (is_entry_start, np.roll(is_entry_start, -1))
    )
    entries = keys[is_entry_start] >> position_bits
    ngram_hash = entries >> member_bits
    member = entries & ((1 << member_bits) - 1)
    is_source = members.is_source[member]
    source_offsets = lengths_to_offsets(is_source)[:-1]
    first = np.maximum.accumulate(source_offsets * group_start_mask(ngram_hash))
    count = (
        np.maximum.accumulate(
            source_offsets * group_start_mask(ngram_hash, members.rank[member])
        )
        - first
    )
    return _NgramIndex(member, low, high, first, count, np.flatnonzero(is_source))


def _select_probes(
    index: _NgramIndex, members: _TileMembers, ngram_size: int, min_words: int
) -> np.ndarray:
    """Return index entries, sorted by member, that include the first or last n-gram of every passage with an uncut word.

    Such a passage extends beyond any span that is too short to contain it or is already cut. Each member can
    therefore skip the one such span whose n-grams have the most sources, such as a common boilerplate line.
    """
    num_members, window_size = members.words.shape
    probes = np.flatnonzero(members.is_own[index.member] & (index.count > 0))
    start = np.full(num_members, window_size - 1)
    end = np.zeros(num_members, np.int64)
    np.minimum.at(start, index.member[probes], index.low[probes])
    np.maximum.at(end, index.member[probes], index.high[probes] + ngram_size)
    is_candidate = (end - start >= min_words) & (
        members.next_uncut[np.arange(num_members), start] < end
    )
    probes = probes[is_candidate[index.member[probes]]]
    row = (np.cumsum(is_candidate) - 1)[index.member[probes]]
    low = index.low[probes]
    high = index.high[probes]
    # For each word, the earliest position of the last n-gram of a passage that starts at or after it.
    last_ngram_pos = np.minimum(
        np.maximum(
            np.arange(window_size) + min_words, members.next_uncut[is_candidate] + 1
        )
        - ngram_size,
        window_size - 1,
    )

    def count_sources(positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            row * window_size + positions, index.count[probes], last_ngram_pos.size
        ).reshape(last_ngram_pos.shape)

    low_counts = count_sources(low)
    suffix_counts = count_sources(high)[:, ::-1].cumsum(axis=1)[:, ::-1]
    skip_start = (
        low_counts.cumsum(axis=1)
        - low_counts
        + np.take_along_axis(suffix_counts, last_ngram_pos, axis=1)
    ).argmin(axis=1)[row]
    probes = probes[(low < skip_start) | (high >= last_ngram_pos[row, skip_start])]
    return probes[np.argsort(index.member[probes])]

"""Duplicate seed detection for a corpus in which every word starts a seed and most seeds are unique.

Seeds are shuffled as packed records, one slice of the hash space at a time. Within a chunk of texts, only a seed's
first occurrence (the leader) goes to the seed's bucket. The others (its followers) are salted across all buckets so
that a hot seed does not skew a single task. A chunk's repeated seeds are then regrouped in the chunk's `home` bucket,
where followers inherit their leader's first occurrence and adjacent seeds are merged into one match. Each document's
matches also stay packed.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, collect_list, concat, lit

from highseason.llm.rows import DOC_KEY
from highseason.llm.words import (
    as_bytes,
    group_start_mask,
    iter_chunks,
    from_bytes,
    parent_indices,
    packed_parent_indices,
    concat_ranges,
    row_hashes,
)
from highseason.sources.staging import Stage

SOURCE_KEY = ["source_doc", "source_variant"]
SEEDS_PER_MATCH = 32

_SLICES, _TEXT_BYTES_A_BUCKET = 2, 8 << 20
_PLACE = [*DOC_KEY, "at"]
_FIRST = [*SOURCE_KEY, "source_at"]
_RECORD_DTYPE = np.dtype(
    [("seed", "i8"), ("doc", "i8"), ("variant", "i4"), ("role", "i1"), ("at", "i4")]
)
_RESOLVED_DTYPE = np.dtype(
    [
        *_RECORD_DTYPE.descr,
        ("source_at", "i4"),
        ("source_doc", "i8"),
        ("source_variant", "i4"),
    ]
)
_ALONE, _LEADER, _FOLLOWER = range(3)
_MATCH_DTYPE = np.dtype(
    [
        ("origin", "i4"),
        ("source_doc", "i8"),
        ("source_variant", "i4"),
        ("source_at", "i4"),
        ("seeds", "u4"),
    ]
)
_MATCHES_SCHEMA = "doc long, variant int, n_shared long, matches binary"


def with_first_occurrence(
    texts: DataFrame, total_bytes: int, seeds_of: Callable, stage: Stage
) -> DataFrame:
    """Return each document's count of repeated seeds (`n_shared`) and their packed `matches`.

    Use `Matches` to unpack them. If a document has several rows, its seeds may be counted more than once.

    `total_bytes` is the combined size of the texts. `seeds_of` receives the columns after the document key and
    returns a list of (`seed`, `at`) structs for each row.
    """
    spark, slice_results = texts.sparkSession, []
    buckets = max(
        total_bytes // _TEXT_BYTES_A_BUCKET, 4 * spark.sparkContext.defaultParallelism
    )
    for part in range(_SLICES):
        partitioned = texts.mapInArrow(
            partial(_partition_seeds, seeds_of, part, buckets),
            "bucket long, records binary, home long",
        )
        resolved = partitioned.groupBy("bucket").applyInArrow(
            _resolve_first_occurrences, "home long, records binary"
        )
        slice_results.append(
            stage(
                resolved.groupBy("home").applyInArrow(_build_matches, _MATCHES_SCHEMA)
            )
        )
    combined = reduce(DataFrame.union, slice_results).repartition(*DOC_KEY)
    all_matches = aggregate(
        collect_list("matches"), lit(b""), lambda acc, part: concat(acc, part)
    )
    return combined.groupBy(DOC_KEY).agg(
        F.sum("n_shared").alias("n_shared"), all_matches.alias("matches")
    )


class Matches:
    """The matches of a batch of documents, unpacked into flat arrays.

    Attributes:
        records, owner: Each match and the index of its document. Bit n of `seeds` means that the seed at word
            `origin` + n first occurs at word `source_at` + n of the source, which may be the same position.
            `source_at` is a multiple of `SEEDS_PER_MATCH`.
        match, starts, lengths: The match index, first word offset and seed count of each contiguous run of seeds.
    """

    def __init__(self, packed: pa.Array):
        self.records, self.owner = _merge_matches(
            from_bytes(packed, _MATCH_DTYPE),
            packed_parent_indices(packed, _MATCH_DTYPE),
        )
        self.match, start_bits, self.lengths = _find_bit_runs(self.records["seeds"])
        self.starts = self.records["origin"][self.match] + start_bits

    def places(self, text_offsets: np.ndarray) -> np.ndarray:
        """Return the sorted word positions of the matched seeds, given the offset of each text's first word."""
        starts = text_offsets[self.owner[self.match]] + self.starts
        order = np.argsort(starts)
        return concat_ranges(starts[order], self.lengths[order])

    def is_foreign(self, keys: pa.StructArray) -> np.ndarray:
        """Return a mask of the matches whose source is a different document."""
        doc, variant = (keys.field(name).to_numpy()[self.owner] for name in DOC_KEY)
        return (self.records["source_doc"] != doc) | (
            self.records["source_variant"] != variant
        )


def _find_bit_runs(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mask index, lowest bit and length of each contiguous run of set bits."""
    masks = masks.astype(np.int64)
    edges = np.unpackbits(
        (masks ^ masks << 1).astype("<i8").view(np.uint8), bitorder="little"
    )
    starts, ends = np.flatnonzero(edges.view(bool)).reshape(-1, 2).T
    return starts >> 6, starts & 63, ends - starts


def _partition_seeds(
    seeds_of: Callable, part: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(*batch.columns[len(DOC_KEY) :]):
            doc, variant, *columns = (column[chunk] for column in batch.columns)
            seed_lists = seeds_of(*columns)
            seeds, positions = (
                column.to_numpy() for column in seed_lists.flatten().flatten()
            )
            selected = np.flatnonzero(seeds.astype(np.uint8) % _SLICES == part)
            doc_idx = parent_indices(seed_lists)[selected]
            records = np.zeros(len(selected), _RECORD_DTYPE)
            records["seed"], records["at"] = seeds[selected], positions[selected]
            records["doc"], records["variant"] = (
                doc.to_numpy()[doc_idx],
                variant.to_numpy()[doc_idx],
            )
            repeated_idx, earliest_idx = _find_repeated_seeds(records)
            records["role"][repeated_idx] = np.where(
                repeated_idx == earliest_idx, _LEADER, _FOLLOWER
            )
            salt = np.where(records["role"] == _FOLLOWER, np.arange(len(records)), 0)
            bucket, packed = _pack_by_bucket(
                records, ((records["seed"] >> 8) + salt) % buckets
            )
            home = hash((doc[0].as_py(), variant[0].as_py(), chunk.start)) % buckets
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    "records": packed,
                    "home": np.full_like(bucket, home),
                }
            )


def _resolve_first_occurrences(bucket: pa.Table) -> pa.Table:
    """Group a bucket's repeated seeds by home bucket, resolving the first occurrence of all but the followers."""
    records = from_bytes(bucket["records"], _RECORD_DTYPE)
    home = bucket["home"].to_numpy()[
        packed_parent_indices(bucket["records"], _RECORD_DTYPE)
    ]
    non_followers = np.flatnonzero(records["role"] != _FOLLOWER)
    source_idx = np.where(records["role"] == _ALONE, -1, np.arange(len(records)))
    repeated_idx, earliest_idx = _find_repeated_seeds(records.take(non_followers))
    source_idx[non_followers[repeated_idx]] = non_followers[earliest_idx]
    selected = np.flatnonzero(source_idx >= 0)
    repeated = records.take(selected)
    sources = records.take(source_idx[selected])
    resolved = np.empty(len(selected), _RESOLVED_DTYPE)
    for name, source_name in zip(_PLACE, _FIRST):
        resolved[name], resolved[source_name] = repeated[name], sources[name]
    # Only leaders and followers still need their hash. Zero the rest so they compress well.
    resolved["role"], resolved["seed"] = repeated["role"], repeated["seed"] * (
        repeated["role"] != _ALONE
    )
    return pa.table(_pack_by_bucket(resolved, home[selected]), ["home", "records"])


def _build_matches(home: pa.Table) -> pa.Table:
    records = from_bytes(home["records"], _RESOLVED_DTYPE)
    leaders, followers = (
        np.flatnonzero(records["role"] == role) for role in (_LEADER, _FOLLOWER)
    )
    resolved_idx = np.arange(len(records))
    seeds = records["seed"]
    resolved_idx[followers] = leaders[
        pc.index_in(seeds[followers], pa.array(seeds[leaders])).to_numpy()
    ]
    matches = np.empty(len(records), _MATCH_DTYPE)
    for name in _FIRST:
        matches[name] = records[name][resolved_idx]
    bit = matches["source_at"] % SEEDS_PER_MATCH
    matches["source_at"] -= bit
    matches["origin"], matches["seeds"] = records["at"] - bit, np.int64(1) << bit

    is_doc_start = group_start_mask(*(records[name] for name in DOC_KEY))
    keys = np.transpose([records[name][is_doc_start] for name in DOC_KEY])
    encoded_keys = as_bytes(keys, np.ones(len(keys), np.int64)).dictionary_encode()
    matches, doc_idx = _merge_matches(
        matches, encoded_keys.indices.to_numpy()[np.cumsum(is_doc_start) - 1]
    )
    doc, variant = (
        from_bytes(encoded_keys.dictionary, keys.dtype).reshape(-1, len(DOC_KEY)).T
    )
    n_shared = np.bincount(doc_idx, np.bitwise_count(matches["seeds"])).astype(np.int64)
    columns = [
        doc,
        variant.astype(np.int32),
        n_shared,
        as_bytes(matches, np.bincount(doc_idx)),
    ]
    return pa.table(columns, [*DOC_KEY, "n_shared", "matches"])


def _merge_matches(
    matches: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each document's matches that differ only in their `seeds` bitmask, and sort them by document index."""
    position_key = (doc_idx.astype(np.int64) << 32) + matches["origin"]
    source_position_key = (matches["source_variant"].astype(np.int64) << 32) + matches[
        "source_at"
    ]
    hashes = row_hashes(position_key, matches["source_doc"], source_position_key)
    order = np.argsort(hashes)
    starts = np.flatnonzero(group_start_mask(hashes[order]))
    seed_masks = np.bitwise_or.reduceat(matches["seeds"][order], starts)
    unique_idx = order[starts]
    position_order = np.argsort(position_key[unique_idx])
    merged = matches.take(unique_idx[position_order])
    merged["seeds"] = seed_masks[position_order]
    return merged, doc_idx[unique_idx[position_order]]


def _pack_by_bucket(records: np.ndarray, bucket: np.ndarray) -> list:
    """Return the IDs of the non-empty buckets and the serialized records of each."""
    sizes = np.bincount(bucket)
    order = np.argsort(bucket.astype(np.min_scalar_type(len(sizes))), kind="stable")
    return [np.flatnonzero(sizes), as_bytes(records.take(order), sizes[sizes > 0])]


def _find_repeated_seeds(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of records with a repeated seed and, for each, the index of that seed's first occurrence."""
    # sort is much faster than argsort, so replace each seed's low bits with its record index.
    seeds = records["seed"].copy()
    index_bits = len(records).bit_length()
    sort_keys = np.sort(seeds >> index_bits << index_bits | np.arange(len(seeds)))
    candidate_idx = sort_keys[_is_duplicated(sort_keys >> index_bits)] & (
        (1 << index_bits) - 1
    )
    candidate_idx = candidate_idx[np.argsort(seeds[candidate_idx], kind="stable")]
    repeated_idx = earliest_idx = candidate_idx[_is_duplicated(seeds[candidate_idx])]
    group_ids = earliest_group_ids = (
        np.cumsum(group_start_mask(seeds[repeated_idx])) - 1
    )
    for name in _PLACE:
        values = records[name][earliest_idx]
        group_min = np.full(
            len(earliest_group_ids), np.iinfo(values.dtype).max, values.dtype
        )
        np.minimum.at(group_min, earliest_group_ids, values)
        min_idx = np.flatnonzero(values == group_min[earliest_group_ids])
        earliest_idx = earliest_idx[min_idx]
        earliest_group_ids = earliest_group_ids[min_idx]
    return repeated_idx, earliest_idx[group_start_mask(earliest_group_ids)][group_ids]


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    is_group_start = group_start_mask(sorted_values)
    return ~(is_group_start & np.roll(is_group_start, -1))

"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Use every word n-gram as a short seed, with n small enough that edits cannot break all seeds of a passage. Join each
   seed to its first occurrence in the corpus, so a passage in a million documents yields only a million matches.
2. A short seed's first occurrence may be in just a fragment of the passage. Wherever all short seeds are shared,
   also use every n-gram of the full passage length as a long seed, so no exact duplicate is missed.
3. Chain the matches of each document-source pair and align the chains against both texts (`chaining`).
4. A near duplicate's source may not be the first document containing its seeds. Compare the seeds near words not
   yet removed with all their earlier occurrences (`surroundings`) and align those matches too.

Steps 3 and 4 skip seeds that are too sparse to form a passage (`density`).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from highseason.llm.chaining import (
    Match,
    build_chains,
    condense_seeds,
    exact_extensions,
    passages,
)
from highseason.llm.density import DOC_STRIDE, may_be_repeat
from highseason.llm.occurrences import SOURCE_KEY, Matches, with_first_occurrence
from highseason.llm.rows import (
    DOC_KEY,
    hint_shuffle_hash,
    document_key,
    doc_id_from_key,
    select_keyed_texts,
    pack_row,
    unpack_row,
)
from highseason.llm.surroundings import find_additional_anchors
from highseason.llm.words import (
    Words,
    as_bytes,
    group_start_mask,
    from_bytes,
    chunked_udf,
    parent_indices,
    packed_parent_indices,
    window_hashes,
)
from highseason.sources.staging import Stage, materialize, workspace


def _int64_struct(*names: str) -> pa.StructType:
    return pa.struct([(name, pa.int64()) for name in names])


_SEEDS_TYPE = pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))
# A pair's chains are packed as integers: for each match, its chain id and its start and end in both texts.
_CHAINS = pa.binary()
_LINK = np.dtype((np.int32, 5))
_SOURCE_CHAINS_TYPE = pa.list_(
    pa.struct(
        [
            ("source_doc", pa.int64()),
            ("source_variant", pa.int32()),
            ("chains", _CHAINS),
        ]
    )
)
_PASSAGE_FIELDS = ["start", "end", "source_start", "source_end", "n_words", "n_edits"]
_PASSAGES_TYPE = pa.list_(_int64_struct(*_PASSAGE_FIELDS, "at"))
_REMAINDER_TYPE = pa.struct(
    [("text", pa.string()), *_int64_struct("n_words", "n_removed_words")]
)
# Each text is shuffled once per source, so align one slice of the texts at a time.
_NUM_SLICES = 2
# Number of matches to extend per batch.
_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SearchConfig:
    """Thresholds that define a duplicate passage, and the seed parameters derived from them.

    Attributes:
        min_words: Minimum passage length in words.
        min_identity: Minimum similarity. Single-word edits may total at most 1 - `min_identity` of the passage length.
    """

    min_words: int = 50
    min_identity: float = 0.8

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "a passage needs at least one word, and an identity above 0 and up to 1"
            )

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the largest n for which every passage has an unedited n-gram, wherever its edits fall."""
        return min(length // (edits + 1) for length, edits in self._loosest())

    @cached_property
    def least_seeds(self) -> int:
        """Minimum number of unedited seeds in a passage, by the q-gram lemma (Jokinen and Ukkonen 1991)."""
        width = self.seed_words
        return min(
            length + 1 - width * (edits + 1) for length, edits in self._loosest()
        )

    def _loosest(self) -> list[tuple[int, int]]:
        """Return (length, max edits) for lengths below 2 * `min_words`. Any longer passage has a qualifying half."""
        lengths = range(self.min_words, 2 * self.min_words)
        return [
            (length, length - math.ceil(self.min_identity * length))
            for length in lengths
        ]


def remove_repeated_passages(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove from each document the passages that also appear in an earlier document (see `rows`).

    Text is split on ASCII whitespace, with A to Z lowercased. Every sequence of `min_words` words that appears
    verbatim in an earlier document is removed. First occurrences and repeats within one document are kept.

    Returns the rows of `docs` with the remaining `text`, the original `n_words`, `n_removed_words` and
    `passages`, which may overlap. Each passage has `start` and `end` in code points of the original text, the
    matching offsets in document `source_id`, `n_words` and `n_edits`. Null text stays null and has zero words.
    """
    texts = select_keyed_texts(docs)
    size = octet_length("text").alias("size")

    def apply_udf(
        func: Callable, return_type: pa.DataType, *columns: Column | str
    ) -> Column:
        return chunked_udf(lambda *values: func(search, *values), return_type)(*columns)

    def align_chains(
        df: DataFrame, source_chains: Column, doc_texts: DataFrame, stage: Stage
    ) -> DataFrame:
        alignments = apply_udf(_align, _PASSAGES_TYPE, "text", "source_text", "chains")
        with workspace(docs.sparkSession) as temp_stage:
            pairs = temp_stage(df.select(*DOC_KEY, inline(source_chains)))
            slices = []
            source_keys = temp_stage(pairs.select(SOURCE_KEY).distinct())
            sources = temp_stage(
                doc_texts.toDF(*SOURCE_KEY, "source_text").join(
                    source_keys, SOURCE_KEY, "semi"
                )
            )
            for slice_id in range(_NUM_SLICES):
                slice_pairs = pairs.filter(
                    pmod("variant", lit(_NUM_SLICES)) == slice_id
                )
                text_pairs = (
                    hint_shuffle_hash(slice_pairs)
                    .join(doc_texts, DOC_KEY)
                    .join(sources, SOURCE_KEY)
                )
                slices.append(
                    stage(text_pairs.select(*DOC_KEY, "source_doc", inline(alignments)))
                )
        return reduce(DataFrame.union, slices)

    with workspace(docs.sparkSession) as stage:
        with workspace(docs.sparkSession) as temp_stage:
            digests = temp_stage(
                texts.select(*DOC_KEY, xxhash64("text").alias("digest"), size)
            )
            short_matches = with_first_occurrence(
                texts, _total_bytes(digests), partial(_short_seeds, search), temp_stage
            )
            shared = short_matches.filter(col("n_shared") >= search.least_seeds)
            candidates = stage(
                texts.dropDuplicates(DOC_KEY)
                .join(shared, DOC_KEY)
                .join(_find_exact_duplicates(digests, temp_stage), DOC_KEY, "left")
            )
        # Skip long seeds for exact duplicates, which match in full, and where short seeds are too sparse.
        is_dense = apply_udf(_has_dense_run, pa.bool_(), "matches")
        has_enough_seeds = col("n_shared") > search.min_words - search.seed_words
        dense_candidates = candidates.filter(
            isnull("original") & has_enough_seeds & is_dense
        )
        with workspace(docs.sparkSession) as temp_stage:
            dense_texts = temp_stage(
                dense_candidates.select(*DOC_KEY, "text", "matches", size)
            )
            long_matches = with_first_occurrence(
                dense_texts.drop("size"),
                _total_bytes(dense_texts),
                partial(_long_seeds, search),
                stage,
            )

        matched = candidates.join(
            hint_shuffle_hash(
                long_matches.select(*DOC_KEY, col("matches").alias("long"))
            ),
            DOC_KEY,
            "left",
        )
        source_chains = apply_udf(
            _chain_matches,
            _SOURCE_CHAINS_TYPE,
            struct(*DOC_KEY, "original"),
            "matches",
            "long",
        )
        doc_texts = candidates.select(*DOC_KEY, "text")
        initial_passages = align_chains(matched, source_chains, doc_texts, stage)

        removed_spans = initial_passages.groupBy(DOC_KEY).agg(
            collect_list(array("at", col("at") + col("n_words"))).alias("cuts")
        )
        originals = candidates.filter(isnull("original")).join(
            hint_shuffle_hash(removed_spans), DOC_KEY, "left"
        )
        anchors = find_additional_anchors(search, originals, stage)
        anchor_doc_keys = (
            anchors.select(DOC_KEY)
            .union(anchors.selectExpr("anchor[0]", "int(anchor[1])"))
            .distinct()
        )
        doc_texts = stage(doc_texts.join(stage(anchor_doc_keys), DOC_KEY, "semi"))
        anchors_by_doc = anchors.groupBy(DOC_KEY).agg(
            collect_list("anchor").alias("anchors")
        )
        additional_passages = align_chains(
            anchors_by_doc,
            apply_udf(_chain_anchors, _SOURCE_CHAINS_TYPE, "anchors"),
            doc_texts,
            stage,
        )
        passage = struct(
            *_PASSAGE_FIELDS, doc_id_from_key(col("source_doc")).alias("source_id")
        )
        grouped = initial_passages.union(additional_passages).groupBy(DOC_KEY)
        passages_by_doc = materialize(
            grouped.agg(sort_array(collect_set(passage)).alias("found"))
        )

    joined = pack_row(docs, *document_key()).join(
        hint_shuffle_hash(passages_by_doc), DOC_KEY, "left"
    )
    joined = joined.withColumn(
        "left",
        chunked_udf(_remove_spans, _REMAINDER_TYPE)(
            "row.text", "found.start", "found.end"
        ),
    )
    remainder = {name: col("left")[name] for name in _REMAINDER_TYPE.names}
    return unpack_row(joined, **remainder, passages=coalesce("found", array()))


def _total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum("size")).first()[0] or 0


def _find_exact_duplicates(digests: DataFrame, stage: Stage) -> DataFrame:
    """Return the keys of documents whose full text duplicates an earlier one, with the earliest id as `original`."""
    distinct_digests = digests.select(*DOC_KEY, "digest").distinct()
    content_key = ["variant", "digest"]
    originals = (
        distinct_digests.groupBy(content_key)
        .agg(F.min("doc").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        distinct_digests.join(stage(originals), content_key)
        .filter("doc > original")
        .select(*DOC_KEY, "original")
    )


def _dense_starts(search: SearchConfig, positions: np.ndarray) -> np.ndarray:
    """Return the start of each `min_words` window whose short seeds are all in `positions` (sorted ascending)."""
    last_offset = search.min_words - search.seed_words
    starts = positions[: len(positions[last_offset:])]
    return starts[positions[last_offset:] - starts == last_offset]


def _has_dense_run(search: SearchConfig, matches: pa.Array) -> np.ndarray:
    """Return whether each document has enough consecutive shared seeds for an exact duplicate passage."""
    positions = Matches(matches).places(np.arange(len(matches)) * DOC_STRIDE)
    return (
        np.bincount(
            _dense_starts(search, positions) // DOC_STRIDE, minlength=len(matches)
        )
        > 0
    )


def _short_seeds(search: SearchConfig, texts: pa.Array) -> pa.ListArray:
    words = Words(texts, lower=True)
    width = search.seed_words
    return _build_seed_lists(
        words, window_hashes(words.fingerprints(), width), words.window_starts(width)
    )


def _long_seeds(
    search: SearchConfig, texts: pa.Array, matches: pa.Array
) -> pa.ListArray:
    """Return a seed for each `min_words` window in which every short seed is shared."""
    words = Words(texts, lower=True)
    starts = _dense_starts(search, Matches(matches).places(words.first))
    return _build_seed_lists(
        words, window_hashes(words.fingerprints(), search.min_words), starts
    )


def _build_seed_lists(
    words: Words, hashes: np.ndarray, starts: np.ndarray
) -> pa.ListArray:
    doc_idx = words.owner[starts]
    columns = [
        hashes[starts].view(np.int64),
        (starts - words.first[doc_idx]).astype(np.int32),
    ]
    return words.listed(
        doc_idx, pa.StructArray.from_arrays(columns, _SEEDS_TYPE.value_type.names)
    )


def _extract_anchors(
    keys: pa.StructArray, packed_matches: pa.Array, width: int
) -> np.ndarray:
    """Return (document index, source key, start, end, shift) for each contiguous seed run matching another document."""
    matches = Matches(packed_matches)
    is_cross_doc = matches.is_foreign(keys)[matches.match]
    match_idx = matches.match[is_cross_doc]
    starts = matches.starts[is_cross_doc]
    records = matches.records.take(match_idx)
    ends = starts + matches.lengths[is_cross_doc] + width - 1
    return np.c_[
        matches.owner[match_idx],
        *(records[name] for name in SOURCE_KEY),
        starts,
        ends,
        records["source_at"] - records["origin"],
    ]


def _exact_duplicate_anchors(
    keys: pa.StructArray, short_anchors: np.ndarray
) -> np.ndarray:
    """Return a full-length anchor for each document with an `original`. Its last seed is shared, so it marks the end."""
    ends = np.zeros(len(keys), np.int64)
    duplicate_idx = np.flatnonzero(keys.field("original").is_valid())
    np.maximum.at(ends, short_anchors[:, 0], short_anchors[:, 4])
    source_key = (
        keys.field(name).take(duplicate_idx).to_numpy()
        for name in ("original", "variant")
    )
    zeros = 0 * duplicate_idx
    return np.c_[duplicate_idx, *source_key, zeros, ends[duplicate_idx], zeros]


def _chain_matches(
    search: SearchConfig, keys: pa.StructArray, short: pa.Array, long: pa.Array
) -> list[list[tuple]]:
    """Build chains for document-source pairs with enough seeds for a passage, at least one of them in a dense region."""
    width = search.seed_words
    short_anchors = _extract_anchors(keys, short, search.seed_words)
    anchors = np.concatenate(
        [
            short_anchors,
            _extract_anchors(keys, long, search.min_words),
            _exact_duplicate_anchors(keys, short_anchors),
        ]
    )
    n_seeds = anchors[:, 4] - anchors[:, 3] - width + 1
    is_candidate = np.ones(len(anchors), bool)
    is_candidate[: len(short_anchors)] = may_be_repeat(
        search,
        short_anchors[:, 0] * DOC_STRIDE + short_anchors[:, 3],
        n_seeds[: len(short_anchors)],
    )
    pair_idx = (
        as_bytes(anchors[:, :3], np.ones_like(n_seeds))
        .dictionary_encode()
        .indices.to_numpy()
    )
    keep_pair = (np.bincount(pair_idx, n_seeds) >= search.least_seeds) & (
        np.bincount(pair_idx, is_candidate) > 0
    )
    return _build_source_chains(search, anchors[keep_pair[pair_idx]], len(keys))


def _chain_anchors(
    search: SearchConfig, anchor_lists: pa.ListArray
) -> list[list[tuple]]:
    anchors = np.c_[
        parent_indices(anchor_lists),
        anchor_lists.flatten().flatten().to_numpy().reshape(-1, 5),
    ]
    return _build_source_chains(search, anchors, len(anchor_lists))


def _build_source_chains(
    search: SearchConfig, anchors: np.ndarray, n_documents: int
) -> list[list[tuple]]:
    """Group anchors by document and source, and build the chains for each pair."""
    doc_idx, source_doc, source_variant, start, end, shift = anchors[
        np.lexsort(anchors.T[3::-1])
    ].T
    links = np.c_[np.arange(len(start)), start, end, start + shift, end + shift].astype(
        _LINK.base
    )
    pair_starts = np.flatnonzero(group_start_mask(doc_idx, source_doc, source_variant))
    min_words = search.min_words
    source_span_ids = np.cumsum(group_start_mask(start + shift, end + shift))
    chains_by_doc = [[] for _ in range(n_documents)]
    for first, stop in pairwise([*pair_starts.tolist(), len(links)]):
        pair_links = links[first:stop]
        # Short anchors that all match the same source span need no chaining: each is already its own chain.
        if len(pair_links) > 1 and (
            source_span_ids[first] < source_span_ids[stop - 1]
            or end[first] - start[first] >= min_words
        ):
            chains = build_chains(
                condense_seeds(
                    [Match(*link) for link in pair_links[:, 1:].tolist()], min_words
                )
            )
            pair_links = np.array(
                [
                    (chain_id, *match[:4])
                    for chain_id, chain in enumerate(chains)
                    for match in chain
                ],
                pair_links.dtype,
            )
        chains_by_doc[doc_idx[first]].append(
            (int(source_doc[first]), int(source_variant[first]), pair_links.tobytes())
        )
    return chains_by_doc


def _may_reach_min_words(
    search: SearchConfig, links: np.ndarray, chain_ids: np.ndarray, *sides: tuple
) -> np.ndarray:
    """Return whether each chain could span `min_words`. Each side is (word hashes, per-link text offsets, word counts)."""
    (text, offset, count), (source, source_offset, source_count) = sides
    _, start, end, source_start, source_end = links.T
    backward = np.array(
        [
            len(text) - offset - start,
            start,
            len(source) - source_offset - source_start,
            source_start,
        ]
    )
    forward = np.array(
        [
            offset + end,
            count - end,
            source_offset + source_end,
            source_count - source_end,
        ]
    )

    def measure_extensions(direction: int, ranges: np.ndarray) -> np.ndarray:
        extend = partial(
            exact_extensions,
            text[::direction].copy(),
            source[::direction].copy(),
            limit=search.min_words,
        )
        return np.concatenate(
            [
                extend(batch)
                for batch in np.array_split(
                    ranges, len(links) // _BATCH_SIZE + 1, axis=1
                )
            ]
        )

    chain_starts = np.flatnonzero(group_start_mask(chain_ids))
    low = start - measure_extensions(-1, backward)
    high = end + measure_extensions(1, forward)
    return (
        np.maximum.reduceat(high, chain_starts) - np.minimum.reduceat(low, chain_starts)
        >= search.min_words
    )


def _align(
    search: SearchConfig, texts: pa.Array, sources: pa.Array, packed_chains: pa.Array
) -> pa.ListArray:
    encoded_sources = sources.dictionary_encode()
    words = Words(texts, lower=True)
    source_words = Words(encoded_sources.dictionary, lower=True)
    hashes = words.fingerprints()
    source_hashes = source_words.fingerprints()
    source_idx = encoded_sources.indices.to_numpy()
    links = from_bytes(packed_chains, _LINK)
    pair_idx = packed_parent_indices(packed_chains, _LINK)
    chain_ids = np.cumsum(group_start_mask(pair_idx, links[:, 0])) - 1
    doc_side = hashes, words.first[pair_idx], words.counts[pair_idx]
    source_side = (
        source_hashes,
        source_words.first[source_idx[pair_idx]],
        source_words.counts[source_idx[pair_idx]],
    )
    keep_link = _may_reach_min_words(search, links, chain_ids, doc_side, source_side)[
        chain_ids
    ]

    alignments = []
    for row_idx, chains in groupby(
        np.c_[pair_idx, links][keep_link].tolist(), itemgetter(0)
    ):
        chains = [
            [Match(*link[2:]) for link in matches]
            for _, matches in groupby(chains, itemgetter(1))
        ]
        text = hashes[words.first[row_idx] : words.first[row_idx + 1]]
        source = source_hashes[
            source_words.first[source_idx[row_idx]] : source_words.first[
                source_idx[row_idx] + 1
            ]
        ]
        alignments += [
            (row_idx, *passage)
            for passage in passages(
                text, source, chains, search.min_words, search.min_identity
            )
        ]
    row_idx, start, end, source_start, source_end, edits = (
        np.array(alignments, np.int64).reshape(-1, 6).T
    )
    offset = words.first[row_idx]
    source_offset = source_words.first[source_idx[row_idx]]
    positions = [
        *words.code_points(offset + start, offset + end - 1),
        *source_words.code_points(
            source_offset + source_start, source_offset + source_end - 1
        ),
    ]
    columns = [
        pa.array(column, pa.int64())
        for column in (*positions, end - start, edits, start)
    ]
    return words.listed(
        row_idx, pa.StructArray.from_arrays(columns, _PASSAGES_TYPE.value_type.names)
    )


def _remove_spans(
    texts: pa.Array, start_lists: pa.ListArray, end_lists: pa.ListArray
) -> pa.StructArray:
    """Remove the given spans from each text, keeping the surrounding whitespace so adjacent words do not merge."""
    words = Words(texts)
    remainders = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(remainders), np.int64)
    for i, (starts, ends) in enumerate(
        zip(start_lists.to_pylist(), end_lists.to_pylist())
    ):
        if starts:
            text, keep_starts = remainders[i].decode(
                errors="replace"
            ), np.maximum.accumulate([0, *ends])
            remainders[i] = "".join(
                text[start:stop] for start, stop in zip(keep_starts, [*starts, None])
            ).encode()
            n_removed[i] = words.counts[i] - len(remainders[i].split())
    columns = [
        pa.array(remainders, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, _REMAINDER_TYPE.names)

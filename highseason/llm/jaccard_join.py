"""Group near-duplicate documents using an exact Jaccard similarity join on their word n-grams.

1. Deduplicate identical shingle sets.
2. Prune sets that have too many globally unique shingles to meet the threshold. This removes most sets.
3. Sort the remaining sets' shingles in one global order, rarest first. Similar sets share a prefix shingle,
   so for each of its prefix shingles, a set is assigned to the first set with that prefix shingle: its leader.
4. Join each leader's followers using prefix trees, in blocks of bounded size.
5. Compute connected components from the resulting edges.

Shingles are compared by hash. Grouping skips comparisons between sets that are already connected,
so the running time for a large group of near duplicates is linear in its size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from highseason.llm.components import find_component_roots
from highseason.llm.jaccard import JaccardThreshold
from highseason.llm.prefix_tree import PrefixTree
from highseason.llm.rows import (
    DOC_KEY,
    hint_shuffle_hash,
    document_key,
    doc_id_from_key,
    select_keyed_texts,
    pack_row,
    unpack_row,
)
from highseason.llm.words import Words, chunked_udf, window_hashes
from highseason.sources.staging import Stage, materialize, workspace

_SHINGLES_TYPE = pa.list_(pa.int64())
_SUMMARY_TYPE = pa.struct(
    [("size", pa.int64()), ("digest", pa.binary()), ("lowest", _SHINGLES_TYPE)]
)

# Minimum weight of a set, in shingles, when sizing blocks. Even small sets add overhead in a prefix tree.
_MIN_SET_WEIGHT = 2000
# About one in this many sets is replicated to a second block, to connect a leader's blocks.
_BRIDGE_INTERVAL = 16


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Group documents connected by a similarity of at least `threshold`, adding `n_shingles`, `component_id` and `is_first`.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's shingle set contains its distinct
    `width`-word n-grams; a shorter document forms a single shingle. A null or blank text has an empty set and
    matches nothing. `component_id` is the smallest id in the connected component, including the document's own,
    and is null only if all of those ids are null. `is_first` marks the earliest document (see `rows`).

    Args:
        block_shingles: Approximate number of shingles per prefix tree. Does not affect the result.
    """
    jaccard = JaccardThreshold(threshold)
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as stage:
        members, sets, candidates = _deduplicate_sets(texts, width, jaccard, stage)
        ordered = _order_shingles_by_frequency(candidates, texts, width, jaccard, stage)
        edges = _find_component_links(ordered, jaccard, block_shingles, stage)

        grouped = stage(_with_groups(sets, edges))
        first_by_group = stage(
            grouped.groupBy("group").agg(F.min(struct(*DOC_KEY)).alias("first"))
        )
        first_by_digest = stage(
            grouped.join(first_by_group, "group").select("digest", "first")
        )
        assignments = materialize(
            members.join(first_by_digest, "digest", "left").drop("digest")
        )

    first_key = coalesce("first", struct(*DOC_KEY))
    rows = pack_row(docs, *document_key()).join(
        hint_shuffle_hash(assignments), DOC_KEY, "left"
    )
    return unpack_row(
        rows,
        n_shingles=col("size"),
        component_id=doc_id_from_key(first_key["doc"]),
        is_first=first_key == struct(*DOC_KEY),
    )


def deduplicate_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row for the earliest document in each group of near duplicates, with the same columns as `docs`."""
    grouped = group_near_duplicates(
        pack_row(docs, col("doc_id"), col("text")), width, threshold
    )
    first_docs = grouped.filter("is_first").select("row.*")
    return unpack_row(pack_row(first_docs, *document_key()).dropDuplicates(DOC_KEY))


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1_000_000,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each set's members. A set's first document represents it.

    Pairs have `doc_id`, `earlier_id` and `jaccard`. Members have `doc_id` and `representative_id`, and exclude
    documents with no words. Unlike the grouped output, the number of pairs is quadratic in group size.
    """
    jaccard = JaccardThreshold(threshold)
    texts = select_keyed_texts(docs)

    def find_block_pairs(block: pa.Table) -> pa.Table:
        pairs = _tree(block, jaccard).pairs(block["group"].to_numpy())
        left, right, overlap = np.fromiter(pairs, (np.int64, 3)).T
        ids = block["set_id"].to_numpy()
        sizes = block["size"].to_numpy()
        return pa.table(
            [ids[left], ids[right], overlap / (sizes[left] + sizes[right] - overlap)],
            ["a", "b", "jaccard"],
        )

    with workspace(docs.sparkSession) as stage:
        members, sets, candidates = _deduplicate_sets(texts, width, jaccard, stage)
        ordered = _order_shingles_by_frequency(candidates, texts, width, jaccard, stage)
        # Compare each pair of a leader's blocks once. Sets in the same block are compared only in its self-join.
        replicated = _assign_to_leaders(ordered, block_shingles, stage).withColumn(
            "visited", _explode_block_ids("blocks")
        )
        block_id = _assign_block("blocks")
        other_block_id = col("visited")
        group = when(block_id == other_block_id, col("set_id")).otherwise(block_id)
        assignments = replicated.select(
            "leader", "set_id", sort_array(array(block_id, other_block_id)), group
        )
        edges = (
            _group_by_block(assignments, ordered)
            .applyInArrow(find_block_pairs, "a long, b long, jaccard double")
            .distinct()
        )

        set_keys = sets.select("set_id", struct(*DOC_KEY))
        edges = (
            stage(edges)
            .join(set_keys.toDF("a", "one"), "a")
            .join(set_keys.toDF("b", "other"), "b")
        )
        later_id, earlier_id = (
            doc_id_from_key(selector("one", "other")["doc"])
            for selector in (greatest, least)
        )
        members = members.join(sets.selectExpr("digest", "doc AS first"), "digest")
        return (
            materialize(
                edges.select(
                    later_id.alias("doc_id"), earlier_id.alias("earlier_id"), "jaccard"
                )
            ),
            materialize(
                members.select(
                    doc_id_from_key(col("doc")), doc_id_from_key(col("first"))
                ).toDF("doc_id", "representative_id")
            ),
        )


def _deduplicate_sets(
    texts: DataFrame, width: int, jaccard: JaccardThreshold, stage: Stage
) -> tuple[DataFrame, ...]:
    """Return documents with their set digests, distinct sets with their first documents, and candidate sets to join.

    Counting only the shingles in the lower part of the hash range is usually enough to show that a set has too
    many globally unique shingles. Sets that cannot be pruned this way are kept, so there are no false negatives.
    """
    sample_fraction = min(1.0, 1.15 - jaccard.part / jaccard.whole)
    summary_udf = chunked_udf(
        partial(_summarise, width, int(sample_fraction * (2**63 - 1024))), _SUMMARY_TYPE
    )
    with workspace(texts.sparkSession) as temp_stage:
        summaries = temp_stage(
            texts.select(*DOC_KEY, summary_udf("text").alias("set")).select(
                *DOC_KEY, "set.*"
            )
        )
        members = stage(summaries.drop("lowest").distinct())
        sets = (
            members.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min(struct(*DOC_KEY)).alias("first"))
        )
        sets = stage(
            sets.select(
                "digest",
                "size",
                "first.*",
                monotonically_increasing_id().alias("set_id"),
            )
        )

        sampled_postings = summaries.join(hint_shuffle_hash(sets), DOC_KEY).select(
            "set_id", explode("lowest").alias("shingle")
        )
        set_id_ranges = sampled_postings.groupBy("shingle").agg(
            F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
        )
        unique_counts = set_id_ranges.filter("set_id = last").groupBy("set_id").count()
        max_overlap = col("size") - coalesce("count", lit(0))
        candidates = sets.join(unique_counts, "set_id", "left").filter(
            jaccard.reachable(max_overlap, col("size"))
        )
        return members, sets, stage(candidates.select(*DOC_KEY, "set_id"))


def _order_shingles_by_frequency(
    sets: DataFrame,
    texts: DataFrame,
    width: int,
    jaccard: JaccardThreshold,
    stage: Stage,
) -> DataFrame:
    """Return each set's `size`, its shingles `shared` with other sets (rarest first), and its `prefix` shingles."""
    shingles_udf = chunked_udf(partial(_shingle_sets, width), _SHINGLES_TYPE)
    with workspace(texts.sparkSession) as temp_stage:
        candidate_texts = texts.join(hint_shuffle_hash(sets), DOC_KEY).dropDuplicates(
            [*DOC_KEY, "set_id"]
        )
        full_sets = temp_stage(
            candidate_texts.select("set_id", shingles_udf("text").alias("all"))
        )
        postings = full_sets.select(
            "set_id",
            size("all").cast("long").alias("size"),
            explode("all").alias("shingle"),
        )
        counts = temp_stage(postings.groupBy("shingle").count().filter("count > 1"))
        # Replace the hash's top byte with a frequency bucket, so that a numeric sort puts rare shingles first.
        rank = shiftleft(floor(2 * log2("count")), 56) + col("shingle") % 2**56
        ordered = postings.join(counts, "shingle").groupBy("set_id", "size")
        ordered = ordered.agg(sort_array(collect_list(rank)).alias("shared"))
        prefix_length = expr(
            f"int({jaccard.prefix_length('size')} - (size - size(shared)))"
        )
        return stage(
            ordered.filter(prefix_length > 0).withColumn(
                "prefix", F.slice("shared", 1, prefix_length)
            )
        )


def _assign_to_leaders(
    ordered: DataFrame, block_shingles: int, stage: Stage
) -> DataFrame:
    """Return one row per (leader, set), with the set's fraction of a block (`fills`) and the leader's number of `blocks`."""
    block_fraction = least(
        greatest(size("shared"), lit(_MIN_SET_WEIGHT)) / block_shingles, lit(0.5)
    )
    postings = ordered.select(
        "set_id", block_fraction.alias("fills"), explode("prefix").alias("shingle")
    )
    leaders = (
        postings.groupBy("shingle")
        .agg(F.min("set_id").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    followers = stage(
        postings.join(stage(leaders), "shingle")
        .select("leader", "set_id", "fills")
        .distinct()
    )
    return stage(followers.join(stage(_count_blocks(followers, "blocks")), "leader"))


def _find_component_links(
    ordered: DataFrame, jaccard: JaccardThreshold, block_shingles: int, stage: Stage
) -> DataFrame:
    """Return an edge from each matched set to the smallest set id in its connected component."""

    def merge_block_groups(block: pa.Table) -> pa.Table:
        merged = _tree(block, jaccard).merged(groups := block["group"].to_numpy())
        return pa.table({"node": groups, "root": merged}).filter(groups != merged)

    def find_merge_edges(assignments: DataFrame) -> DataFrame:
        return (
            _group_by_block(assignments, ordered)
            .applyInArrow(merge_block_groups, "node long, root long")
            .distinct()
        )

    followers = _assign_to_leaders(ordered, block_shingles, stage)
    block_id = _assign_block("blocks")
    bridge_block_id = when(
        pmod(F.hash("set_id"), lit(_BRIDGE_INTERVAL)) == 0, shiftright(block_id, 1)
    ).otherwise(block_id)
    assignments = followers.select(
        "leader",
        "set_id",
        explode(array_distinct(array(block_id, bridge_block_id))),
        "set_id",
    )
    edges = find_component_roots(stage(find_merge_edges(assignments)), stage)

    # For leaders with multiple blocks, sets outside the largest group must still be compared with the other blocks.
    if (multi_block := followers.filter("blocks > 1")).isEmpty():
        return edges
    multi_block = stage(_with_groups(multi_block, edges))
    largest_groups = (
        multi_block.groupBy("leader", "group")
        .count()
        .groupBy("leader")
        .agg(max_by("group", "count").alias("group"))
    )
    if (
        remaining := stage(
            multi_block.join(stage(largest_groups), ["leader", "group"], "anti")
        )
    ).isEmpty():
        return edges
    batch_counts = stage(_count_blocks(remaining, "batches"))
    probe_sets = remaining.join(batch_counts, "leader").withColumns(
        {"batch": _assign_block("batches"), "block": _explode_block_ids("blocks")}
    )
    target_sets = multi_block.join(batch_counts, "leader").withColumns(
        {"batch": _explode_block_ids("batches"), "block": block_id}
    )
    cross_block_assignments = probe_sets.unionByName(target_sets).select(
        "leader", "set_id", array("batch", "block"), "group"
    )
    return find_component_roots(
        stage(edges.union(find_merge_edges(cross_block_assignments))), stage
    )


def _count_blocks(followers: DataFrame, output_col: str) -> DataFrame:
    return followers.groupBy("leader").agg(ceil(F.sum("fills")).alias(output_col))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("leader", "set_id"), col(block_count_col))


def _explode_block_ids(block_count_col: str) -> Column:
    return explode(sequence(lit(0), col(block_count_col) - 1))


def _group_by_block(assignments: DataFrame, ordered: DataFrame) -> GroupedData:
    """Join shingles onto (leader, set id, block, current group) rows, then group by leader and block."""
    sets = assignments.toDF("leader", "set_id", "block", "group").join(
        ordered.drop("prefix"), "set_id"
    )
    return sets.groupBy("leader", "block")


def _tree(block: pa.Table, jaccard: JaccardThreshold) -> PrefixTree:
    return PrefixTree(
        [shingles.values.to_numpy() for shingles in block["shared"]],
        block["size"].to_numpy(),
        jaccard,
    )


def _with_groups(sets: DataFrame, edges: DataFrame) -> DataFrame:
    joined = sets.join(edges.toDF("set_id", "group"), "set_id", "left")
    return joined.withColumn("group", coalesce("group", "set_id"))


def _shingle_sets(width: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct, non-negative shingle hashes of each text."""
    words = Words(texts, lower=True)
    word_hashes, sets = words.hashes(), []
    ngram_hashes = window_hashes(word_hashes, width)
    for first, count in zip(words.first.tolist(), words.counts.tolist()):
        shingles = (
            ngram_hashes[first:][: count - width + 1]
            if count >= width
            else window_hashes(word_hashes[first:][:count], count)
        )
        shingles = np.sort(shingles >> 1).view(np.int64)
        sets.append(shingles[np.diff(shingles, prepend=-1) != 0])
    return sets


def _summarise(width: int, low: int, texts: pa.Array) -> list[tuple]:
    sets = _shingle_sets(width, texts)
    return [
        (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            shingles[: shingles.searchsorted(low)],
        )
        for shingles in sets
    ]

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from highseason.llm import queries
from highseason.llm.components import find_component_roots
from highseason.llm.jaccard import JaccardThreshold
from highseason.llm.jaccard_join import group_near_duplicates, find_similar_pairs
from highseason.llm.prefix_tree import PrefixTree
from highseason.sources.staging import workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    lower_ascii,
    split,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, query_expected_rows, collect_rows


def shingles(text, width):
    tokens = split(lower_ascii(text))
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def all_links(sets, threshold):
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    similarities = {
        (i, j): Fraction(overlap, total_size - overlap)
        for i, j, overlap, total_size in overlaps
        if overlap
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def brute_force_components(sets, threshold):
    """Return, for each set, the smallest index in its connected component."""
    component_ids = np.arange(len(sets))
    for i, j in all_links(sets, threshold):
        component_ids[component_ids == max(component_ids[[i, j]])] = min(
            component_ids[[i, j]]
        )
    return component_ids.tolist()


def test_sample_matches_reference_query(spark, sample_data):
    expected = query_expected_rows(sample_data, "near_duplicate_groups")
    assert any(row["component_id"] != row["doc_id"] for row in expected)
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, sample_data)), expected
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(3, "0.9", 1_000_000), (5, "0.8", 8000)]
)
def test_join_matches_brute_force(spark, width, threshold, block_shingles):
    rng = random.Random(width)
    texts = [words(rng, count) for count in (1, 2, 3, 4, 5, 11, 12, 60, 150)]
    texts += [
        texts[6][:11],
        texts[6][:9],
        texts[6][:8],
        [word.upper() for word in texts[1]],
    ]
    texts += [texts[8] + words(rng, rng.randrange(40)) for _ in range(40)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    texts += [long_text := words(rng, 30_000), apply_random_edits(rng, long_text, 50)]
    rng.shuffle(texts)
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(text))
        for doc_id, text in enumerate(texts)
    ]
    rows += [*EDGE_CASE_ROWS, (None, " ".join(long_text))]
    shingle_sets = [shingles(text, width) for _, text in rows]
    root_rows = [
        rows[component_id]
        for component_id in brute_force_components(shingle_sets, threshold)
    ]
    docs, extra_columns = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "'stale' AS component_id")
    )

    actual = group_near_duplicates(
        docs, width, float(threshold), block_shingles
    ).collect()

    assert len(actual) == len(rows) and all(
        row[name] == name for row in actual for name in extra_columns
    )
    expected = {
        row: (len(shingle_set), root_row[0], root_row == row)
        for row, shingle_set, root_row in zip(rows, shingle_sets, root_rows)
    }
    assert {
        (row.doc_id, row.text): (row.n_shingles, row.component_id, row.is_first)
        for row in actual
    } == expected


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "0.75", "1"])
def test_prefix_tree_matches_brute_force(threshold):
    rng = random.Random(threshold)
    for _ in range(60):
        shared_tokens = [
            sorted(rng.sample(range(10), rng.randint(1, 8)))
            for _ in range(rng.randint(1, 25))
        ]
        full_sets = [
            {*tokens, *((i, extra) for extra in range(rng.randrange(2)))}
            for i, tokens in enumerate(shared_tokens)
        ]
        sizes, component_ids = np.array(
            [len(tokens) for tokens in full_sets]
        ), np.arange(len(full_sets))
        tree = PrefixTree(
            [np.array(tokens) for tokens in shared_tokens],
            sizes,
            JaccardThreshold(float(threshold)),
        )
        assert tree.merged(component_ids).tolist() == brute_force_components(
            full_sets, threshold
        )
        assert sorted(
            tuple(sorted(pair)) for *pair, _ in tree.pairs(component_ids)
        ) == sorted(all_links(full_sets, threshold))


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(4)
    original = words(rng, 90)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(4))) for _ in range(40)
    ]
    shingle_sets = [shingles(text, 5) for text in texts]
    representative_ids = [
        shingle_sets.index(shingle_set) for shingle_set in shingle_sets
    ]

    pairs, members = find_similar_pairs(
        documents(spark, [*enumerate(texts), (99, None)]), block_shingles=20_000
    )

    expected = [
        (b, a, float(similarity))
        for (a, b), similarity in all_links(shingle_sets, "0.8").items()
        if {a, b} <= set(representative_ids)
    ]
    assert expected and sorted(pairs.collect()) == sorted(expected)
    assert sorted(members.collect()) == list(enumerate(representative_ids))


def test_connected_components_converge_quickly_on_long_chain(spark):
    nodes = random.Random(1).sample(range(60), 60)
    stage_calls = []
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    with workspace(spark) as stage:
        roots = find_component_roots(
            spark.createDataFrame(edges, "node long, root long"),
            lambda df: stage_calls.append(1) or stage(df),
        )
        assert sorted(roots.collect()) == [(node, 0) for node in range(1, 60)] + [
            (101, 100)
        ]
    assert len(stage_calls) <= 24


def test_empty_table_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []

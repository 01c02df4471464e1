import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from highseason.llm import chaining, density, queries, surroundings
from highseason.llm.chaining import Match, build_chains, condense_seeds
from highseason.llm.substring_dedup import SearchConfig, remove_repeated_passages
from highseason.llm.words import Words
from highseason.sources import staging
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    lower_ascii,
    split,
    with_conflicting_columns,
    words,
)
from tests.support import collect_by_key


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def assert_duplicate_spans_removed(texts, rows_by_id):
    """Assert that every 50-word span seen in an earlier document is removed and removals match reported passages."""
    seen_ngrams = set()
    for doc_id, text in sorted(texts.items()):
        row, tokens = rows_by_id[doc_id], split(lower_ascii(text))
        starts = [word.start() for word in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        is_removed = [
            any(passage.start <= start < passage.end for passage in row.passages)
            for start in starts
        ]
        ngrams = [hash(tuple(tokens[i : i + 50])) for i in range(len(tokens) - 49)]
        assert all(
            all(is_removed[i : i + 50])
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
        )
        assert split(lower_ascii(row.text)) == [
            word for word, removed in zip(tokens, is_removed) if not removed
        ]
        assert (row.n_words, row.n_removed_words) == (len(tokens), sum(is_removed))
        assert row.passages or row.text == text
        seen_ngrams.update(ngrams)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(1)
    passage = words(rng, 120)
    boilerplate = words(rng, 60)
    fragmented = words(rng, 51)
    long_passage = words(rng, 40_000)
    near_duplicate = [
        word
        for i in range(0, 120, 20)
        for word in apply_random_edits(rng, passage[i : i + 20], 1)
    ]
    bodies = [
        [passage, boilerplate],
        [passage],
        [near_duplicate],
        [passage[:49]],
        [[word.upper() if word.isascii() else word for word in passage[10:60]]],
        [passage[:60], words(rng, 40), passage[60:]],
        [boilerplate, passage],
        [fragmented[:49]],
        [fragmented[2:]],
        [fragmented],
        [fragmented],
        [repeated_line := words(rng, 70), repeated_line],
        [["la"] * 60],
        [["la"] * 5000],
        [long_passage],
        [apply_random_edits(rng, long_passage, 200)],
        *([boilerplate] for _ in range(200)),
    ]
    padded = ([words(rng, 30, 6), *body, words(rng, 30, 6)] for body in bodies)
    texts = {
        doc_id: "\n".join(map(" ".join, lines)) for doc_id, lines in enumerate(padded)
    }
    rows = [
        *texts.items(),
        *EDGE_CASE_ROWS,
        (None, " ".join(boilerplate)),
        (1, texts[1]),
    ]
    docs, extra_cols = with_conflicting_columns(documents(spark, rows))
    actual = remove_repeated_passages(
        docs.selectExpr("*", "'stale' AS passages", "text AS before")
    ).collect()
    assert len(actual) == len(rows) and all(
        row[name] == name for row in actual for name in extra_cols
    )
    return texts, {row.doc_id: row for row in actual}, actual


def test_removes_all_exact_duplicate_passages(planted):
    assert_duplicate_spans_removed(*planted[:2])


def test_removes_only_later_occurrences_that_meet_min_length(planted):
    texts, rows_by_id, _ = planted
    removed = {doc_id: rows_by_id[doc_id].n_removed_words for doc_id in texts}
    assert removed.pop(2) > 110 and removed.pop(15) > 39_900
    expected = {
        0: 0,
        1: 120,
        3: 0,
        4: 50,
        5: 120,
        6: 180,
        7: 0,
        8: 0,
        9: 0,
        10: 51,
        11: 0,
        12: 0,
        13: 5000,
        14: 0,
    }
    assert removed == expected | dict.fromkeys(range(16, 216), 60)


def test_reported_edit_count_bounds_edit_distance_to_source(planted):
    texts, rows_by_id, _ = planted
    for doc_id in range(12):
        for passage in rows_by_id[doc_id].passages:
            tokens = split(lower_ascii(texts[doc_id][passage.start : passage.end]))
            source_tokens = split(
                lower_ascii(
                    texts[passage.source_id][passage.source_start : passage.source_end]
                )
            )
            assert passage.source_id < doc_id and passage.n_words == len(tokens) >= 50
            assert (
                distance(tokens, source_tokens) <= passage.n_edits <= 0.2 * len(tokens)
            )


def test_edge_case_rows_are_unchanged_and_null_ids_sort_last(planted):
    edge_rows = [row for row in planted[2] if row.doc_id not in planted[0]]
    assert [(row.text, row.n_removed_words) for row in edge_rows if row.passages] == [
        ("", 60)
    ]
    assert all(
        row.text == row.before and row.n_words == len(split(row.text))
        for row in edge_rows
        if not row.passages
    )


def test_removes_exact_duplicates_from_sample_and_leaves_most_documents_unchanged(
    spark, sample_data
):
    actual = collect_by_key(queries.deduplicated_passages(spark, sample_data), "doc_id")
    rows = queries.read(spark, sample_data, "documents").collect()
    assert_duplicate_spans_removed({row.doc_id: row.text for row in rows}, actual)
    assert 0.05 < np.mean([bool(row.passages) for row in actual.values()]) < 0.3


def substitute_words(rng, passage, positions):
    return [
        words(rng, 1, 5)[0] if i in positions else word
        for i, word in enumerate(passage)
    ]


def run_substring_dedup(spark, rng, bodies):
    """Deduplicate one document per word list, each padded with unique words, and return the rows in input order."""
    texts = (
        " ".join([*words(rng, 30, 6), *body, *words(rng, 30, 6)]) for body in bodies
    )
    return (
        remove_repeated_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def test_removes_near_duplicates_down_to_min_identity(spark):
    rng, bodies = random.Random(4), []
    for length in (50, 60, 75, 100):
        interior = range(3, length - 3)
        edit_patterns = [
            interior[::step][: length // 5]
            for step in (4, 5, 6, 7, 8, 10)
            for _ in range(5)
        ]
        edit_patterns += [
            rng.sample(interior[::4], length // divisor)
            for divisor in (5, 7, 10)
            for _ in range(10)
        ]
        for positions in edit_patterns:
            bodies += [
                passage := words(rng, length),
                substitute_words(rng, passage, positions),
            ]
        bodies += [
            passage := words(rng, length * 5 // 4),
            [word for i, word in enumerate(passage) if i % 6 != 5],
        ]
        del bodies[-1][length:]
    removed = [row.n_removed_words for row in run_substring_dedup(spark, rng, bodies)]
    assert removed[1::2] == [len(duplicate) for duplicate in bodies[1::2]] and not any(
        removed[::2]
    )


def test_removes_near_duplicate_when_fragments_precede_its_source(spark):
    rng = random.Random(5)
    halved, shingled, extended, common = (words(rng, 90) for _ in range(4))
    cases = [
        (halved[:45], 0),
        (halved[45:], 0),
        (halved, 0),
        (substitute_words(rng, halved, [44]), 90),
    ]
    cases += [(shingled[i : i + 12], 0) for i in range(0, 84, 6)]
    cases += [(shingled, 0), (substitute_words(rng, shingled, range(4, 86, 5)), 90)]
    cases += [
        (extended[:60], 0),
        (extended[60:], 0),
        (extended, 60),
        (substitute_words(rng, extended, [60]), 90),
    ]
    cases += [(common[:45], 0), (common[45:], 0)] * 600
    cases += [
        (common, 0),
        *((substitute_words(rng, common, [44]), 90) for _ in range(40)),
    ]

    actual = run_substring_dedup(spark, rng, [body for body, _ in cases])

    assert [row.n_removed_words for row in actual] == [
        n_removed for _, n_removed in cases
    ]
    assert [
        (passage.source_id, passage.n_words, passage.n_edits)
        for passage in actual[3].passages
    ] == [(2, 90, 1)]


def test_duplicates_are_not_staged_per_word_and_hot_key_splitting_preserves_matches(
    spark, monkeypatch
):
    rng = random.Random(7)
    staged_row_counts = []
    original_write = staging._written
    passage, common = words(rng, 2000), words(rng, 90)
    cases = [
        (passage, 0),
        *[(passage, 2000)] * 30,
        *[(common[:45], 0), (common[45:], 0)] * 30,
        (common, 0),
    ]
    cases += [(substitute_words(rng, common, [44]), 90) for _ in range(30)]

    def write_spy(df, path):
        written_df = original_write(df, path)
        staged_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(staging, "_written", write_spy)
    monkeypatch.setattr(surroundings, "_BLOCK", 16)
    actual = run_substring_dedup(spark, rng, [body for body, _ in cases])
    assert [row.n_removed_words for row in actual] == [
        n_removed for _, n_removed in cases
    ]
    assert max(staged_row_counts) < sum(row.n_words for row in actual) / 20


def test_removes_periodic_text_without_a_tile_member_per_position(spark, monkeypatch):
    rng = random.Random(10)
    member_counts = []
    original_in_tiles = surroundings._in_tiles
    periodic = ["la"] * 20 + ["ti", "do"] * 10 + ["mi"] * 20
    cases = [(["fa", "so"] * 160, 0), *[(["fa", "so"] * 160, 320)] * 40]
    cases += [
        (periodic[:20], 0),
        (periodic[20:40], 0),
        (periodic[40:], 0),
        (periodic, 0),
    ]
    cases += [(substitute_words(rng, periodic, [19, 20, 39, 40]), 60)]

    def in_tiles_spy(*args):
        members = original_in_tiles(*args)
        member_counts.append(members.count())
        return members

    monkeypatch.setattr(surroundings, "_in_tiles", in_tiles_spy)
    monkeypatch.setattr(surroundings, "_BLOCK", 512)
    actual = run_substring_dedup(spark, rng, [body for body, _ in cases])
    assert [row.n_removed_words for row in actual] == [
        n_removed for _, n_removed in cases
    ]
    assert sum(member_counts) < sum(row.n_words for row in actual) / 10


def make_single_tile(tokens, retained_mask):
    """Build a tile with one member per row of `tokens`, overwriting words 70 to 81 in place with shared seeds."""
    shared = {
        "tile": 0,
        "variant": 0,
        "origin": 0,
        "seeds": 0b111111111 << 7,
        "is_own": True,
        "is_source": True,
    }
    tokens[:, 70:82] = np.arange(2, 14)
    rows = enumerate(zip(tokens.astype(np.uint16), np.packbits(retained_mask, axis=1)))
    return pa.Table.from_pylist(
        [
            shared | {"doc": n, "words": bytes(a), "uncut": bytes(b)}
            for n, (a, b) in rows
        ]
    )


def test_documents_that_only_share_a_line_are_not_paired():
    tokens = np.random.default_rng(8).integers(2, 60_000, size=(5000, 161))
    tokens[4000, 20:] = tokens[10, 20:]
    members = surroundings._TileMembers(make_single_tile(tokens, tokens > 0))
    assert [
        pair
        for batch in surroundings._pairs(SearchConfig(), members)
        for pair in zip(*batch)
    ] == [(4000, 10)]


@pytest.mark.parametrize("vocabulary", [6, 60_000])
def test_indexed_search_matches_all_pairs_alignment(monkeypatch, vocabulary):
    rng = np.random.default_rng(9)
    offsets = np.arange(161)
    originals = rng.integers(2, vocabulary, size=(30, 300))[rng.integers(30, size=300)]
    positions = rng.choice(3, size=(300, 161), p=[0.03, 0.94, 0.03]).cumsum(axis=1)
    tokens = np.take_along_axis(originals, positions - positions[:, [75]] + 150, axis=1)
    is_edited = rng.random(tokens.shape) < rng.random((300, 1)) / 5
    tokens[is_edited] = rng.integers(2, vocabulary, size=is_edited.sum())
    tokens *= (offsets >= rng.integers(-70, 70, size=(300, 1))) & (
        offsets < rng.integers(82, 240, size=(300, 1))
    )
    is_removed = (offsets >= rng.integers(-40, 120, size=(300, 1))) & (
        offsets < rng.integers(40, 200, size=(300, 1))
    )
    tile = make_single_tile(tokens, ~is_removed & (tokens > 0))

    actual = surroundings._compare_tile_members(SearchConfig(), tile).to_pylist()
    monkeypatch.setattr(
        surroundings,
        "_pairs",
        lambda _, members: [np.tril_indices(len(members.words), -1)],
    )
    expected = surroundings._compare_tile_members(SearchConfig(), tile).to_pylist()
    assert len(expected) > 50 and sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("refrain", [[2], [2, 3]])
def test_periodic_text_search_matches_alignment_at_all_positions(monkeypatch, refrain):
    rng, rows = np.random.default_rng(11), []
    for doc in range(80):
        prefix, suffix = rng.integers(2, 40, size=(2, 100)).repeat(
            rng.integers(1, 25, size=100), axis=1
        )
        periodic = np.resize(refrain, rng.choice([8, 30, 45, 120]) + rng.integers(5))
        text = np.pad(
            np.concatenate(
                [
                    prefix := prefix[: rng.integers(90)],
                    periodic,
                    suffix[: rng.integers(90)],
                ]
            ),
            161,
        )
        for origin in range(0, len(periodic) - 3, 32):
            window = text[161 + len(prefix) + origin - 63 :][:161].astype(np.uint16)
            seeds = sum(
                1 << bit
                for bit in range(0, min(32, len(periodic) - 3 - origin), len(refrain))
            )
            location = {
                "tile": 0,
                "doc": doc,
                "variant": 0,
                "origin": origin,
                "seeds": seeds | surroundings._LOOPS,
            }
            roles = {"is_own": True, "is_source": True}
            rows.append(
                location
                | roles
                | {"words": bytes(window), "uncut": bytes(np.packbits(window > 0))}
            )

    def get_all_seed_pairs(_, members):
        member, bit = np.nonzero(surroundings._unpack_bits(members.seeds))
        target, source = np.nonzero(members.doc[member, None] > members.doc[member])
        seeds = np.array([member[target], member[source], bit[target], bit[source]])
        return [seeds[:, members.is_source[seeds[1]]]]

    actual = surroundings._compare_tile_members(
        SearchConfig(), pa.Table.from_pylist(rows)
    ).to_pylist()
    monkeypatch.setattr(surroundings, "_common_seeds", get_all_seed_pairs)
    expected = surroundings._compare_tile_members(
        SearchConfig(), pa.Table.from_pylist(rows)
    ).to_pylist()
    assert len(expected) > 50 and sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(20, 0.9), SearchConfig(30, 0.7), SearchConfig(8, 1)],
)
def test_density_filter_keeps_all_intact_seeds_of_passage_and_source(search):
    rng, width = random.Random(12), search.seed_words
    for _ in range(500):
        length = rng.randrange(search.min_words, rng.choice([2, 5]) * search.min_words)
        source = list(range(length))
        positions = range(rng.randrange(width), length, rng.choice([1, width]))
        for i in sorted(
            rng.sample(positions, int(length - search.min_identity * length)),
            reverse=True,
        ):
            source[i : i + 1] = rng.choice([[], [-1], [-1, i]])
        intact = [
            i
            for i, word in enumerate(source)
            if source[i : i + width] == list(range(word, word + width))
        ]
        intact = [i for i in intact if source[i] >= 0]
        for predicate, seeds in (
            (density.may_be_source, intact),
            (density.may_be_repeat, [source[i] for i in intact]),
        ):
            starts = np.array(
                [
                    *seeds,
                    *set(rng.sample(range(-50, length + 50), rng.choice([0, 5])))
                    - set(seeds),
                ]
            )
            assert predicate(search, starts + 50, np.ones_like(starts))[
                : len(seeds)
            ].all()


def test_density_filter_prunes_sparse_seeds():
    starts = np.concatenate(
        [
            np.arange(0, 1000, 10),
            *(doc * density.DOC_STRIDE + np.arange(6) for doc in (1, 2)),
        ]
    )
    for predicate in (density.may_be_source, density.may_be_repeat):
        assert not predicate(SearchConfig(), starts, np.ones_like(starts)).any()


def test_exact_extensions_match_full_alignment():
    rng = np.random.default_rng(13)
    text = rng.integers(2, 40, size=30_000).astype(np.uint64)
    edited = np.where(rng.random(30_000) < rng.random(300).repeat(100), 50, text)
    source = np.delete(edited, rng.integers(30_000, size=3))
    starts, remaining, source_remaining = rng.integers(
        29_000, size=2000
    ), *rng.integers(150, size=(2, 2000))
    spans = np.array(
        [
            starts,
            remaining,
            np.maximum(starts - rng.integers(4, size=2000), 0),
            source_remaining,
        ]
    )
    lengths = chaining.exact_extensions(text, source, spans, 50)
    expected = np.array(
        [
            chaining._align_prefixes(text[a:][:n], source[b:][:m])[0]
            for a, n, b, m in spans.T
        ]
    )
    assert (
        0.2 < np.mean(lengths < 50) < 0.8 and (lengths == expected)[lengths < 50].all()
    )


def test_fingerprints_match_only_for_equal_words_of_any_length():
    base_words = ["a" * length for length in range(1, 42)]
    distinct = base_words + [
        f"{word[:i]}\0{word[i + 1 :]}" for word in base_words for i in range(len(word))
    ]
    hashes = (
        Words(pa.array([" ".join(distinct), None, "\t".join(distinct[::-1])]))
        .fingerprints()
        .tolist()
    )
    assert hashes == hashes[::-1] and len(set(hashes)) == len(distinct)


def test_batched_extensions_match_per_pair_results():
    rng = np.random.default_rng(6)
    texts = rng.integers(2, 200, size=(500, 100))
    edited = np.where(rng.random(texts.shape) < rng.random((500, 1)) ** 2, 1, texts)
    sources = np.array(
        [np.delete(row, rng.integers(60, size=rng.integers(4)))[:63] for row in edited]
    )
    lengths, edits, _ = chaining.extensions(texts[:, :63], sources)
    assert list(zip(lengths, edits)) == [
        chaining._best_extension_step(*pair)[::2]
        for pair in zip(texts[:, :63], sources)
    ]


@pytest.mark.parametrize("vocabulary", [4, 60_000])
def test_extensions_do_not_exceed_upper_bounds(vocabulary):
    rng = np.random.default_rng(14)
    texts = rng.integers(2, vocabulary, size=(3000, 100))
    edited = np.where(rng.random(texts.shape) < rng.random((3000, 1)) ** 4, 1, texts)
    sources = np.array(
        [
            np.delete(row, rng.integers(60) + np.arange(rng.integers(25)))[:63]
            for row in edited
        ]
    )
    for pair in ((texts[:, :63], sources), (sources, texts[:, :63])):
        assert (chaining.extensions(*pair)[0] <= chaining.extension_bounds(*pair)).all()
    assert not chaining.extension_bounds(2 * texts, 2 * texts + 1).any()


def test_first_chain_has_highest_score():
    def gap_cost(prev, current):
        return chaining._GAP_COST * (
            current.start - prev.end + current.source_start - prev.source_end
        )

    rng = random.Random(2)
    for _ in range(200):
        seeds = [
            (rng.randrange(200), rng.randrange(200), rng.randint(6, 12))
            for _ in range(25)
        ]
        anchors = condense_seeds(
            [
                Match(pos, pos + size, src_pos, src_pos + size)
                for pos, src_pos, size in seeds
            ],
            50,
        )

        @cache
        def best_score_ending_at(last):
            predecessors = [
                prev
                for prev in anchors
                if prev.end <= last.start and prev.source_end <= last.source_start
            ]
            return last.length + max(
                [
                    0,
                    *(
                        best_score_ending_at(prev) - gap_cost(prev, last)
                        for prev in predecessors
                    ),
                ]
            )

        first_chain, *other_chains = build_chains(anchors)
        score = sum(anchor.length for anchor in first_chain) - sum(
            map(gap_cost, first_chain, first_chain[1:])
        )
        assert score == pytest.approx(max(map(best_score_ending_at, anchors)))
        assert sorted(sum(other_chains, first_chain)) == anchors


def test_edit_distance_matches_reference_levenshtein():
    rng = np.random.default_rng(3)
    for _ in range(200):
        left, right = (rng.integers(3, size=rng.integers(12)) for _ in range(2))
        assert chaining._edit_distance(left, right) == distance(left, right)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []

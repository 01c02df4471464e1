import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import first

from highseason.llm import line_dedup
from highseason.llm.jaccard import JaccardThreshold
from highseason.llm.line_dedup import remove_repeated_lines
from highseason.llm.rows import select_keyed_texts
from highseason.operators.skew import GROUP_ROWS_SETTING
from highseason.session import configured
from highseason.sources import staging
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    passes_columns_through,
    split,
    words,
)


def deduplicate(docs, threshold=0.8):
    return remove_repeated_lines(docs, threshold, counter_bits=9)


def brute_force_line_dedup(rows, threshold):
    seen, removed = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        removed[doc_id, text] = []
        for line_no, line in enumerate((text or "").split("\n")):
            if tokens := set(split(line.lower())):
                if any(
                    Fraction(len(tokens & other), len(tokens | other)) >= threshold
                    for other in seen
                ):
                    removed[doc_id, text].append(line_no)
                seen.append(tokens)
    return removed


@pytest.mark.parametrize(("threshold", "group_rows"), [("0.8", "50000"), ("0.5", "1")])
def test_similarity_join_matches_brute_force(spark, threshold, group_rows):
    rng = random.Random(1)
    originals = [
        words(rng, rng.choice([1, 2, 4, 5, 9, 10, 20, 45, 300]), 2) for _ in range(60)
    ]
    lines = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(5)))
        for _ in range(600)
    ]
    lines += [
        " ".join(rng.choices(["the", "of", "and", "to", "a"], k=rng.randint(1, 9)))
        for _ in range(400)
    ]
    rows = [
        (doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)
    ] + EDGE_CASE_ROWS
    expected = brute_force_line_dedup(rows, Fraction(threshold))

    with configured(spark, {GROUP_ROWS_SETTING: group_rows}):
        actual = deduplicate(
            documents(spark, rows).selectExpr("*", "text AS before"), float(threshold)
        ).collect()

    assert len(actual) == len(rows)
    assert {(row.doc_id, row.before): row.removed_lines for row in actual} == expected
    for row in actual:
        retained_lines = [
            line
            for i, line in enumerate((row.before or "").split("\n"))
            if i not in row.removed_lines
        ]
        assert row.text == (None if row.before is None else "\n".join(retained_lines))


def test_handles_threshold_ties_chained_matches_blank_lines_and_long_texts(spark):
    long_line = words(random.Random(2), 20_000, 5)
    rows = [
        (1, "a b c d\n\nA  b\tc d\r\n"),
        (2, "a b c d e\n\nb c d e\na b c x"),
        (3, " ".join(long_line)),
        (4, " ".join(long_line[1000:]) + "\nmore" * 20_000),
        (5, None),
    ]
    actual = deduplicate(documents(spark, rows)).collect()
    assert {row.doc_id: (row.text, row.n_lines, row.n_removed) for row in actual} == {
        1: ("a b c d\n\n", 4, 1),
        2: ("\na b c x", 4, 2),
        3: (rows[2][1], 1, 0),
        4: ("more", 20_001, 20_000),
        5: (None, 0, 0),
    }


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_write = staging._written
    original = words(rng, 60)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, doc_id % 7)))
        for doc_id in range(1000)
    ]

    def write_spy(df, path):
        written_df = original_write(df, path)
        pair_counts.append(written_df.count() if "partner" in df.columns else 0)
        return written_df

    monkeypatch.setattr(staging, "_written", write_spy)
    assert (
        remove_repeated_lines(documents(spark, rows), counter_bits=14)
        .filter("n_removed = 0")
        .count()
        == 1
    )
    assert 0 < sum(pair_counts) < 5 * len(rows)


def test_orders_tokens_by_rarity_without_copying_frequency_masks_per_line(spark):
    text = "a\n" * 4 + "b\n" * 3 + "c\n" * 2 + "d"
    lines = staging.materialize(
        line_dedup._hash_lines(select_keyed_texts(documents(spark, [(1, text)])))
    )
    masks = staging.materialize(
        line_dedup._build_frequency_masks(lines, 9).selectExpr("masks AS counted")
    )
    token_sets = lines.groupBy("line_no").agg(first("hashes").alias("hashes"))
    signatures = line_dedup._with_signatures(
        token_sets, masks, 9, JaccardThreshold(0.8)
    )
    tokens = [row.prefix[0] for row in sorted(signatures.collect())]
    assert tokens == sorted(tokens, reverse=True) and len(set(tokens)) == 4
    plan = signatures._jdf.queryExecution().optimizedPlan().toString()
    assert "masks#" not in plan and plan.count("sort_array") == 1


def test_matches_lines_across_short_bitmap_boundary_without_staging_token_hashes(
    spark, monkeypatch
):
    rng = random.Random(4)
    staged_columns = []
    original_write = staging._written
    originals = [words(rng, size, 5) for size in range(60, 86)]
    lines = [
        part
        for line in originals
        for part in (line, line[len(line) // 5 :], line[: -(len(line) // 5) - 1])
    ]
    rows = [
        (doc_id, " \t\v\f\r"[doc_id % 5].join(line))
        for doc_id, line in enumerate(lines)
    ]

    def write_spy(df, path):
        staged_columns.extend(df.columns)
        return original_write(df, path)

    monkeypatch.setattr(staging, "_written", write_spy)
    actual = deduplicate(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.n_removed for row in actual] == [0, 1, 0] * len(originals)
    assert "prefix" in staged_columns and "hashes" not in staged_columns


def test_other_columns_pass_through(spark):
    assert passes_columns_through(
        deduplicate, documents(spark, EDGE_CASE_ROWS), "n_lines", "removed_lines"
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate(documents(spark, [])).collect() == []

import random
import re

import pytest

from highseason.llm import queries
from highseason.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    passes_columns_through,
    words,
)
from tests.support import assert_same_rows, query_expected_rows, collect_rows


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def brute_force_contamination(text, benchmark):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    doc_words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in benchmark
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                matched_positions |= set(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


def test_sample_matches_reference_query(spark, sample_data):
    expected = query_expected_rows(sample_data, "benchmark_overlap")
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_rows(queries.benchmark_overlap(spark, sample_data)), expected
    )


@pytest.mark.parametrize("benchmark_bytes", [1 << 20, 200])
def test_single_and_multiple_automata_match_brute_force(spark, benchmark_bytes):
    rng = random.Random(1)
    item_words = [words(rng, count, 1) for count in (1, 2, 3, 9, 10, 11, 25, 25)]
    benchmark = [(i * 3, " ".join(item)) for i, item in enumerate(item_words)]
    benchmark += [(100, benchmark[6][1].upper()), benchmark[5], (None, "without any")]
    benchmark += [(7, None), (8, "?!"), (8, "école")]

    def make_document():
        fragments = [
            rng.choice(item_words)[rng.randrange(3) :][: rng.randrange(30)]
            + words(rng, 2, 1)
            for _ in range(3)
        ]
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_"])
            for fragment in fragments
            for word in fragment
        ).capitalize()

    rows = [(doc_id, make_document()) for doc_id in range(150)] + EDGE_CASE_ROWS
    rows += [
        (200, " ".join(item_words[4][:5])),
        (201, " ".join(item_words[4][5:])),
        (202, "é " * 50_000 + benchmark[6][1]),
    ]
    docs = documents(spark, rows)
    actual = find_contamination(
        docs, items(spark, benchmark), benchmark_bytes=benchmark_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force_contamination(
            row.text, benchmark
        )
        assert (
            row.contaminated == (row.n_hit > 0)
            and sum(span.n_words for span in row.spans) == row.n_hit
        )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "🙂 Ünd so: WHAT is   the café's name?! Nobody knows. (Chez Zoé)"
    benchmark = spark.createDataFrame(
        [("q1", "What is the café's name", "chez Zoé")],
        ["item_id", "question", "answer"],
    )
    row = find_contamination(
        documents(spark, [(0, "ééé"), (1, text)]), benchmark, ["question", "answer"]
    ).collect()[1]
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is   the café's name",
        "Chez Zoé",
    ]
    assert row["items"] == ["q1"]


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), items(spark, [(1, "a b")])).collect()
        == []
    )
    actual = find_contamination(
        documents(spark, EDGE_CASE_ROWS), items(spark, [])
    ).collect()
    assert [row.contaminated for row in actual] == [False] * len(EDGE_CASE_ROWS)


def test_other_columns_pass_through(spark):
    benchmark = items(spark, [(1, "the same row")])
    assert passes_columns_through(
        lambda docs: find_contamination(docs, benchmark),
        documents(spark, EDGE_CASE_ROWS),
        "n_hit",
    )

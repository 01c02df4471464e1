import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from highseason.llm import queries
from highseason.llm.quality_rules import (
    _choose_cutoff,
    calibrate_cutoffs,
    apply_quality_rules,
    compute_quality_metrics,
    max_allowed_rejections,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    passes_columns_through,
    split,
    words,
)
from tests.support import collect_by_key

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_metrics(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = Counter(zip(tokens, tokens[1:], tokens[2:]))
    repeated = {
        i + offset
        for i in range(len(tokens))
        if trigrams[tuple(tokens[i : i + 3])] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


def without_labels(docs):
    metrics = compute_quality_metrics(docs)
    return apply_quality_rules(
        metrics,
        calibrate_cutoffs(metrics, make_labels_df(docs.sparkSession, []), "doc_id"),
        "doc_id",
    )


def test_sample_metrics_match_brute_force_and_good_documents_are_kept(
    spark, sample_data
):
    actual = collect_by_key(queries.quality_verdicts(spark, sample_data), "doc_id")
    for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        result, expected = actual[row["doc_id"]], brute_force_metrics(row["text"])
        assert [result[name] for name in BASE_METRICS] == expected
        assert result.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert result.kept == (not result.base_failed and not result.failed_rules)
    labels = pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    good_docs = [actual[row["doc_id"]] for row in labels if row["quality"]]
    assert np.mean([row.kept for row in good_docs if not row.base_failed]) >= 0.95


def test_base_rules_handle_edge_cases_and_boundary_values(spark):
    unique = [f"w{i}" for i in range(50)]
    texts = [
        unique,
        unique[:49],
        unique[:30] + ["x"] * 30,
        unique[:30] + ["x"] * 31,
        ["a\nb\n \n \na\na\r\n#<é>|"],
    ]
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in enumerate([*texts, words(random.Random(1), 300_000, 2)])
    ]
    actual = without_labels(documents(spark, rows + EDGE_CASE_ROWS)).collect()
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    assert all(
        [row[name] for name in BASE_METRICS] == brute_force_metrics(row.text)
        for row in actual
    )
    assert {row.doc_id for row in actual if row.kept} == {0, 2, 5}


def test_cutoffs_are_calibrated_per_stratum(spark):
    rng, rows = random.Random(2), []
    # Symbols indicate low quality in two strata and are normal in one. The last has too few labels to bound the risk.
    strata = [
        ("prose", 300, False),
        (None, 300, False),
        ("code", 300, True),
        ("rare", 20, False),
    ]
    for stratum, n_good, has_symbols in strata:
        for label, suffix in [(1, "##" * has_symbols)] * n_good + [(0, "##")] * 30:
            rows.append(
                (
                    len(rows),
                    " ".join(word + suffix for word in words(rng, 60)),
                    stratum,
                    label,
                )
            )
    metrics = compute_quality_metrics(
        spark.createDataFrame(
            rows, "doc_id long, text string, kind string, truth int"
        ).coalesce(2)
    )
    labels = [(row[0], row[3]) for row in rows] + [(0, 1), (None, 0), (1, None), (2, 0)]

    cutoffs = calibrate_cutoffs(
        metrics, make_labels_df(spark, labels), "kind", risk=0.15
    )

    rejected = Counter(
        (row.kind, row.truth)
        for row in apply_quality_rules(metrics, cutoffs, "kind")
        .where("NOT kept")
        .collect()
    )
    assert rejected == {("prose", 0): 30, (None, 0): 30}
    assert collect_by_key(cutoffs, "stratum", "rule")['["prose"]', "symbols"][3:] == (
        299,
        0,
        30,
        30,
    )


@pytest.mark.parametrize("good", [0, 1, 58, 59, 200, 1500])
def test_binomial_bound_is_exact(good):
    risk, alpha = Fraction(1, 20), Fraction(1, 20)
    pmf = [
        math.comb(good, k) * risk**k * (1 - risk) ** (good - k)
        for k in range(good // 10 + 1)
    ]
    assert (
        max_allowed_rejections(good, 0.05, 0.05)
        == sum(cdf <= alpha for cdf in np.cumsum(pmf)) - 1
    )


def test_chosen_cutoff_meets_risk_bound_at_stated_confidence():
    rng = np.random.default_rng(3)
    probabilities = np.full(100, 0.01)

    def simulate_true_risk():
        counts = {
            "percent": range(1, 101),
            "good": rng.multinomial(400, probabilities),
            "bad": 1000,
        }
        return (
            1
            - _choose_cutoff(
                pd.DataFrame({"stratum": "", "rule": "", **counts}), 0.105, 0.05
            ).iloc[0, 2]
            / 100
        )

    risks = np.array([simulate_true_risk() for _ in range(400)])
    assert (risks > 0.105).mean() <= 0.05 < risks.mean()


def test_other_columns_pass_through(spark):
    assert passes_columns_through(
        without_labels, documents(spark, EDGE_CASE_ROWS), "n_words", "kept"
    )


def test_empty_input_returns_no_rows(spark):
    assert without_labels(documents(spark, [])).collect() == []

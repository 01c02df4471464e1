import hashlib
import random
import re

import pyarrow.parquet as pq

from highseason.llm import queries
from highseason.llm.secret_scan import BASE_RULES, Ledger, Rule, find_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, passes_columns_through
from tests.support import collect_by_key, get_executed_plan

# All credentials in this file are fake test values.
KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_secret_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_spans_match_brute_force(spark, sample_data):
    actual = collect_by_key(queries.secret_findings(spark, sample_data), "doc_id")
    assert any(row.n_assign for row in actual.values())
    for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        result, spans = actual[row["doc_id"]], [
            ":".join(map(str, span)) for span in brute_force_secret_spans(row["text"])
        ]
        assert result[1:4] == tuple(
            sum(span.startswith(rule.kind) for span in spans) for rule in BASE_RULES
        )
        assert (
            result.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(result.spans.split(","))


def test_edge_case_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        KEY,
        KEY[:17],
        KEY[:18],
        HEX,
        HEX[1:],
        "Token",
        "API_KEY",
        "secret",
        "ſecret",
    ]
    fragments += [*"=: \"'\né🙂", " = ", "x" * 11]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    rows += [(400, "token=secret: not-found-after-a-failing-match")]
    rows += [(401, f"{HEX} 🙂 " * 20_000), (402, HEX), (403, HEX)]
    result = find_secrets(documents(spark, rows), rules=BASE_RULES)
    actual = result.collect()
    assert len(actual) == len(rows)
    assert all(
        list(map(tuple, row.secrets)) == brute_force_secret_spans(row.text)
        for row in actual
    )
    assert "Python" not in get_executed_plan(result)


def test_default_rules_detect_private_keys_url_passwords_and_jwts(spark):
    text = "-----BEGIN RSA PRIVATE KEY----- db://user:made-up@host eyJaaaaaaaa.eyJbbbbbbbb.cccccccc"
    (row,) = find_secrets(documents(spark, [(1, text)])).collect()
    assert list(map(tuple, row.secrets)) == [
        ("private_key", 0, 31),
        ("url_password", 34, 50),
        ("web_token", 55, 87),
    ]


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    history = [
        ("a.py", 1, f"key {KEY}"),
        ("a.py", 2, "clean"),
        ("copy.py", 1, f"key {KEY}"),
    ]
    access_rule, hex_rule = BASE_RULES[1:]

    def scan(versions, *rules):
        ledger = Ledger(spark, str(tmp_path / "ledger"))
        df = find_secrets(
            spark.createDataFrame(versions, ["path", "commit", "text"]).coalesce(1),
            ledger,
            rules,
        )
        findings = {
            key: [secret.kind for secret in row.secrets]
            for key, row in collect_by_key(df, "path", "commit").items()
        }
        total_scans = sum(len(entry.rules) for entry in ledger.entries().collect())
        return {key: kinds for key, kinds in findings.items() if kinds}, total_scans

    leaks = {("a.py", 1): ["access"], ("copy.py", 1): ["access"]}
    assert scan(history, access_rule, hex_rule) == (leaks, 4)
    history += [("a.py", 3, f"key {KEY}"), ("b.py", 3, HEX)]
    leaks[("a.py", 3)] = ["access"]
    assert scan(history, access_rule, hex_rule) == (leaks | {("b.py", 3): ["hex"]}, 6)
    assert scan(history, access_rule, Rule("hex", "[0-9a-f]{32,}")) == (leaks, 9)
    assert scan(history, hex_rule) == ({("b.py", 3): ["hex"]}, 9)


def test_other_columns_pass_through(spark):
    assert passes_columns_through(
        find_secrets, documents(spark, EDGE_CASE_ROWS), "secrets"
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []

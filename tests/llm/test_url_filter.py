import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, sort_array

from highseason.llm import queries, url_filter
from highseason.llm.url_filter import classify_urls, mine_rules, tokenize_url
from tests.llm.corpus import lower_ascii, passes_columns_through, words
from tests.support import collect_by_key


def reference_url_filter(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean").coalesce(2)


def generate_urls(rng, count):
    """Yield synthetic (url, blocked) pairs: `casino` is always spam; `free` and `pills` are spam only together."""
    for _ in range(count):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        page = rng.choice(["pills", "maps", "about"])
        url = f"https://{host}-{words(rng, 1)[0]}.example.com/{page}/{rng.randrange(999)}?ref=x"
        yield url, host == "casino" or (host, page) == ("free", "pills")


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(make_urls_df(spark, []))


def test_sample_verdicts_match_site_rules(spark, sample_data):
    actual = collect_by_key(queries.url_verdicts(spark, sample_data), "page_id")
    for page in pq.read_table(
        f"{sample_data}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist():
        row, (*expected_fields, verdict) = actual.pop(
            page["page_id"]
        ), reference_url_filter(page["url"])
        assert row[1:5] == (
            *expected_fields,
            "block" if row.mined_rule and not row.rule else verdict,
        )
    assert not actual


def test_edge_case_urls_match_reference_filter(spark, no_rules):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "x://a.Example.NET/en/1?u=y://b.org/fr/",
    ]
    urls += [
        "http://badexample.net/en/",
        "http://example.net/EN/",
        "http://example.com/de",
        "http://example.net:80/en/",
    ]
    urls += [
        "http://É.org/fr/\n#x",
        "http://a.org?/fr/",
        "http://a.example.com/de/" + "é/" * 50_000,
        None,
    ]
    actual = classify_urls(
        make_urls_df(spark, [(url, None) for url in urls]), no_rules, queries.SITE_RULES
    ).collect()
    assert len(actual) == len(urls)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == reference_url_filter(row.url)
        for row in actual
    )


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    labelled = list(dict(generate_urls(rng, 600)).items())
    counts = [Counter(), Counter()]
    for tokens, blocked in (
        make_urls_df(spark, labelled)
        .select(tokenize_url(col("url")), "blocked")
        .collect()
    ):
        counts[blocked].update(
            items
            for size in range(1, 9)
            for items in combinations(sorted(tokens), size)
        )
    stats = {
        items: (count, count / (count + counts[0][items]))
        for items, count in counts[1].items()
        if count >= 10
    }
    confident = [items for items, (_, confidence) in stats.items() if confidence >= 0.9]
    expected = {
        items: stats[items]
        for items in confident
        if not any(set(other) < set(items) for other in confident)
    }

    mined = mine_rules(
        make_urls_df(
            spark, labelled * 2 + [(None, True), ("http://news.example.com/", None)]
        )
    )

    assert {
        tuple(rule["items"]): (rule.support, rule.confidence)
        for rule in mined.collect()
    } == expected
    assert set(expected) == {("host:casino",), ("host:free", "path:pills")}
    held_out = classify_urls(
        make_urls_df(spark, list(generate_urls(rng, 200))), mined
    ).collect()
    assert all(
        (row.verdict == "block") == row.blocked == (row.mined_rule is not None)
        for row in held_out
    )
    allowlisted = classify_urls(
        make_urls_df(spark, [("http://casino.org/fr/", None)]),
        mined,
        queries.SITE_RULES,
    ).first()
    assert (allowlisted.verdict, allowlisted.mined_rule) == ("allow", "host:casino")


def test_long_common_path_does_not_cause_itemset_explosion(spark):
    path = "/".join(words(random.Random(2), 60))
    mined = mine_rules(
        make_urls_df(spark, [(f"http://a.com/{path}/{i}", True) for i in range(20)])
    )
    tokens = {
        "host:a",
        "host:com",
        "path:0",
        *(f"path:{word}" for word in path.split("/")),
    }
    assert sorted(rule["items"] for rule in mined.collect()) == [
        [token] for token in sorted(tokens)
    ]


@pytest.mark.parametrize("listed_itemsets", [0, 10**9])
def test_mined_rules_match_brute_force_for_long_urls(
    spark, monkeypatch, listed_itemsets
):
    monkeypatch.setattr(url_filter, "_LISTED_ITEMSETS", listed_itemsets, raising=False)
    # Synthetic data: spam URLs share an eight-word template, which must not mask weaker tokens that also predict spam.
    template = "/".join(words(random.Random(3), 8))
    cases = [(f"casino.com/{template}", True, 19), ("casino.com/help", False, 1)]
    cases += [
        (f"free.com/pills/{template}", True, 12),
        ("free.com/maps", False, 9),
        ("shop.com/pills", False, 9),
    ]
    cases += [(f"win.com/big/now/{template}", True, 11)]
    cases += [
        (prefix, False, 8)
        for prefix in ("win.com/big", "win.com/now", "shop.com/big/now")
    ]
    labelled = make_urls_df(
        spark,
        [
            (f"http://{prefix}/{n}", blocked)
            for prefix, blocked, count in cases
            for n in range(count)
        ],
    )
    counts = [Counter(), Counter()]
    for tokens, blocked in labelled.select(
        sort_array(tokenize_url(col("url"))), "blocked"
    ).collect():
        counts[blocked].update(
            items
            for size in range(len(tokens))
            for items in combinations(tokens, size + 1)
        )
    expected = {}
    for items in sorted(counts[1], key=len):
        support = counts[1][items]
        confidence = counts[1][items] / (counts[1][items] + counts[0][items])
        if (
            support >= 10
            and confidence >= 0.9
            and not any(set(other) < set(items) for other in expected)
        ):
            expected[items] = support, confidence

    mined = mine_rules(labelled)

    assert {
        tuple(rule["items"]): (rule.support, rule.confidence)
        for rule in mined.collect()
    } == expected
    assert {
        ("host:casino",),
        ("host:free", "path:pills"),
        ("host:win", "path:big", "path:now"),
    } < set(expected)
    pages = make_urls_df(
        spark,
        [
            ("http://casino.com/", True),
            ("http://free.com/pills", True),
            ("http://free.com/", False),
        ],
    )
    assert all(
        (row.verdict == "block") == row.blocked
        for row in classify_urls(pages, mined).collect()
    )


def test_long_path_of_individually_benign_tokens_yields_a_rule_per_pair(spark):
    path = sorted(set(words(random.Random(4), 40)))
    labelled = [(f"http://a.com/{'/'.join(path)}/{i}", True) for i in range(20)]
    labelled += [(f"http://a.com/{word}/{i}", False) for word in path for i in range(5)]
    mined = sorted(
        tuple(rule["items"])
        for rule in mine_rules(make_urls_df(spark, labelled)).collect()
    )
    assert mined == list(combinations((f"path:{word}" for word in path), 2))


def test_other_columns_pass_through_and_empty_input_returns_no_rows(spark, no_rules):
    pages = make_urls_df(spark, [("http://a.net/", True), (None, None)])
    assert passes_columns_through(
        lambda df: classify_urls(df, no_rules), pages, "host", "verdict"
    )
    assert classify_urls(pages.limit(0), no_rules).collect() == []

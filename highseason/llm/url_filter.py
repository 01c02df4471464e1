"""Allow or block URLs using hand-written site rules and association rules mined from labelled URLs.

Uses only native Spark expressions and Spark's built-in FP-growth.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from highseason.llm.rows import pack_row, unpack_row
from highseason.sources.staging import Stage, materialize, workspace

_RULE_COLUMNS = ["items", "rarest", "support", "confidence"]
_MAX_BROADCAST_RULES = 100_000
# Use FP-growth only when it cannot produce more itemsets than this. The limit does not affect the mined rules.
_LISTED_ITEMSETS = 1_000_000


@dataclass(frozen=True)
class SiteRule:
    """An allow or block `verdict` for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters. Empty if there is no host."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column) -> Column:
    """Return the distinct tokens of a URL's host, path and query, such as `host:casino`. Numbers are normalized to `0`."""

    def tokenize_component(component: str, text: Column) -> Column:
        words = regexp_extract_all(
            regexp_replace(lower(text), r"\p{N}+", "0"), lit(r"\p{L}{1,40}|0"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    query = regexp_extract(coalesce(url, lit("")), "://[^?#]*([^#]*)", 1)
    return array_distinct(
        concat(
            tokenize_component("host", extract_host(url)),
            tokenize_component("path", extract_path(url)),
            tokenize_component("query", query),
        )
    )


def match_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule, or null if none matches. Ties go to the first rule."""

    def when_matches(rule: SiteRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(when_matches, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 10,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine token combinations associated with blocked URLs from rows with a `url` and a boolean `blocked`.

    `support` is the number of distinct blocked URLs that contain all of a rule's `items`. It must be at least
    `min_urls` and at least the fraction `min_support` of all blocked URLs. `confidence` is the blocked fraction of
    URLs with those items. Supersets of other rules are dropped. Rows with nulls are skipped, and a URL with both
    labels counts toward both.

    A token that is a rule by itself appears in no other rule, so only low-confidence tokens are combined. FP-growth
    enumerates every subset of a long, frequent URL; if that could produce too many itemsets, the same rules are
    mined level-wise instead.
    """
    spark = labelled_urls.sparkSession
    with workspace(spark) as stage:
        distinct_urls = labelled_urls.select("url", "blocked").dropna().distinct()
        urls = stage(distinct_urls.withColumn("tokens", tokenize_url(col("url"))))
        min_count = max(
            min_urls, math.ceil(min_support * urls.filter("blocked").count())
        )
        is_confident = col("confidence") >= min_confidence
        tokens = urls.select("url", "blocked", explode("tokens").alias("token"))
        frequent_tokens = stage(
            _compute_support_and_confidence(tokens, "token").filter(
                col("support") >= min_count
            )
        )
        singletons = frequent_tokens.withColumns(
            {"items": array("token"), "rarest": col("token")}
        ).drop("token")
        weak_tokens = frequent_tokens.filter(~is_confident).select(
            "token", col("n_urls").alias("token_urls")
        )

        per_url = tokens.join(weak_tokens, "token").groupBy("url", "blocked")
        baskets = stage(
            per_url.agg(collect_list("token").alias("tokens"))
            .filter("size(tokens) > 1")
            .drop("url")
        )
        num_subsets = (
            baskets.filter("blocked").agg(F.sum(F.pow(2.0, size("tokens")))).first()[0]
        )
        if not num_subsets:
            return materialize(singletons.filter(is_confident).select(*_RULE_COLUMNS))
        if num_subsets <= _LISTED_ITEMSETS * min_count:
            candidates = singletons.unionByName(
                _enumerate_frequent_itemsets(baskets, weak_tokens, min_count, stage)
            )
        else:
            candidates = current_level = singletons
            while not (weak_itemsets := current_level.filter(~is_confident)).isEmpty():
                current_level = stage(
                    _extend_itemsets(baskets, weak_tokens, min_count, weak_itemsets)
                )
                candidates = candidates.unionByName(current_level)

        rules = stage(candidates.filter(is_confident).select(*_RULE_COLUMNS))
        supersets = _match_rules(
            rules.select(col("items").alias("tokens")), rules
        ).filter("size(rule.items) < size(tokens)")
        return materialize(
            rules.join(supersets.select(col("tokens").alias("items")), "items", "anti")
        )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `mined_rule` and `verdict` to rows with a `url`.

    A matching site rule takes precedence. Otherwise a page is blocked if it contains all items of a mined rule,
    and allowed if not. `mined_rule` reports the match with the highest confidence. A null URL or one without
    `://` has an empty host and path and no tokens, so it is allowed.
    """
    urls = pages.select("url").distinct().withColumn("tokens", tokenize_url(col("url")))
    best_rule_items = F.max(struct("rule.confidence", "rule.support", "rule.items"))[
        "items"
    ]
    matched_urls = materialize(
        _match_rules(urls, mined_rules)
        .groupBy("url")
        .agg(best_rule_items.alias("items"))
    )
    rows = pack_row(pages, col("url")).join(matched_urls, "url", "left")
    rows = rows.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    site_match = match_site_rule(col("host"), col("path"), site_rules)
    return unpack_row(
        rows,
        host=col("host"),
        path=col("path"),
        rule=site_match["rule"],
        verdict=coalesce(
            site_match["verdict"],
            when(col("items").isNull(), "allow").otherwise("block"),
        ),
        mined_rule=array_join("items", " "),
    )


def _compute_support_and_confidence(df: DataFrame, *keys: str | Column) -> DataFrame:
    counts = df.groupBy(*keys).agg(
        count_if("blocked").alias("support"), count("*").alias("n_urls")
    )
    return counts.withColumn("confidence", col("support") / col("n_urls"))


def _rarest_token() -> Column:
    return min_by("token", struct("token_urls", "token")).alias("rarest")


def _enumerate_frequent_itemsets(
    baskets: DataFrame, weak_tokens: DataFrame, min_count: int, stage: Stage
) -> DataFrame:
    """Return all multi-token itemsets found in at least `min_count` blocked baskets, with support and confidence."""
    blocked_baskets = baskets.filter("blocked").select(col("tokens").alias("items"))
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_support = min((min_count - 0.5) / blocked_baskets.count(), 1.0)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(blocked_baskets)
        .freqItemsets
    )
    multi_token_itemsets = itemsets.filter(
        (size("items") > 1) & (col("freq") >= min_count)
    )
    itemset_tokens = multi_token_itemsets.select(
        sort_array("items").alias("items"), explode("items").alias("token")
    )
    candidates = stage(
        itemset_tokens.join(weak_tokens, "token").groupBy("items").agg(_rarest_token())
    )
    return _compute_support_and_confidence(
        _match_rules(baskets, candidates), "rule.items", "rule.rarest"
    )


def _extend_itemsets(
    baskets: DataFrame, weak_tokens: DataFrame, min_count: int, weak_itemsets: DataFrame
) -> DataFrame:
    """Return the frequent itemsets one token larger that can be a rule or part of one, with support and confidence.

    Every subset with one token removed must be in `weak_itemsets` and match more URLs. A token that excludes no URL
    leaves both metrics unchanged, so any rule containing it is a redundant superset of another.
    """
    extension_tokens = F.filter(
        "tokens", lambda token: token > element_at("rule.items", -1)
    )
    extended = _match_rules(baskets, weak_itemsets).select(
        "blocked", "rule.items", explode(extension_tokens).alias("added")
    )
    frequent_itemsets = _compute_support_and_confidence(
        extended, concat("items", array("added")).alias("items")
    ).filter(col("support") >= min_count)
    itemset_tokens = frequent_itemsets.withColumn("token", explode("items"))
    subsets = itemset_tokens.withColumn("part", array_except("items", array("token")))
    valid_subsets = subsets.join(
        weak_itemsets.selectExpr("items AS part", "n_urls AS wider"), "part"
    ).filter("n_urls < wider")
    candidates = (
        valid_subsets.join(weak_tokens, "token")
        .groupBy(frequent_itemsets.columns)
        .agg(_rarest_token(), count("*").alias("n_parts"))
    )
    return candidates.filter("n_parts = size(items)").drop("n_parts")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every `rule` whose items are a subset of its `tokens`, using the rule's rarest item as the join key."""
    rule_index = rules.select(col("rarest").alias("token"), struct("*").alias("rule"))
    if rules.count() <= _MAX_BROADCAST_RULES:
        rule_index = broadcast(rule_index)
    candidates = df.withColumn("token", explode("tokens")).join(rule_index, "token")
    return candidates.filter(size(array_except("rule.items", "tokens")) == 0)

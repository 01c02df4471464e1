"""Queries that run each operator on a full table from a data folder, using production settings."""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, sha2, size, transform

from highseason.llm import bpe, quality_rules, url_filter
from highseason.llm.decontamination import find_contamination
from highseason.llm.jaccard_join import group_near_duplicates
from highseason.llm.line_dedup import remove_repeated_lines
from highseason.llm.quality_classifier import score_quality
from highseason.llm.secret_scan import BASE_RULES, find_secrets
from highseason.llm.substring_dedup import remove_repeated_passages
from highseason.llm.toxicity import score_toxicity
from highseason.llm.url_filter import SiteRule
from highseason.llm.words import chunked_udf
from highseason.sources.staging import materialize

SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


@dataclass(frozen=True)
class Holdout:
    """A label column of the `labels` table, and the fold of documents held out from training."""

    column: str
    folds: int
    fold: int

    def is_held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(self.fold)

    def training_labels(self, spark: SparkSession, folder: str) -> DataFrame:
        labels = read(spark, folder, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", col(self.column).alias("label"))


QUALITY = Holdout("quality", folds=5, fold=0)
TOXICITY = Holdout("toxic", folds=3, fold=1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that have a Jaccard similarity of at least 0.8 with an earlier line in the corpus."""
    return remove_repeated_lines(_read_texts(spark, folder))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report their positions."""
    return remove_repeated_passages(_read_texts(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be high quality. A fifth of the labels is held out for evaluation."""
    return _score_with_holdout(spark, folder, score_quality, QUALITY)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linked by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    grouped = group_near_duplicates(_read_texts(spark, folder), width=3, threshold=0.9)
    return grouped.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be toxic. A third of the labels is held out for evaluation."""
    return _score_with_holdout(spark, folder, score_toxicity, TOXICITY)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of the secrets in each document, with counts and a digest of those found by the base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to each document, using cutoffs calibrated per language."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    metrics = materialize(quality_rules.compute_quality_metrics(docs).drop("text"))
    labels = read(spark, folder, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    results = quality_rules.apply_quality_rules(
        metrics, quality_rules.calibrate_cutoffs(metrics, labels, "lang"), "lang"
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return results.select(
        "doc_id",
        *base_cols,
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matching items."""
    return find_contamination(
        _read_texts(spark, folder), read(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Rules are mined from two label sources: the verdict of a matching site rule or, if none matches, whether
    the document with the page's ID is labelled toxic or low quality.
    """
    pages = read(spark, folder, "pages").select("page_id", "url")
    url = col("url")
    doc_labels = read(spark, folder, "labels").selectExpr(
        "doc_id AS page_id", "quality = 0 OR toxic = 1 AS is_bad"
    )
    site_verdict = url_filter.match_site_rule(
        url_filter.extract_host(url), url_filter.extract_path(url), SITE_RULES
    )["verdict"]
    labelled = pages.join(doc_labels.distinct(), "page_id", "left")
    mined_rules = url_filter.mine_rules(
        labelled.select(
            "url", coalesce(site_verdict == "block", "is_bad").alias("blocked")
        )
    )
    return url_filter.classify_urls(pages, mined_rules, SITE_RULES).drop("url")


def token_digests(
    spark: SparkSession, folder: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and of the decoded text."""

    def compute_digests(id_lists: pa.ListArray) -> list[tuple]:
        id_arrays = [id_list.values.to_numpy().astype("<u4") for id_list in id_lists]
        texts = vocabulary.decode(id_lists).cast(pa.binary()).to_pylist()
        return [
            (len(ids), sha256(ids).hexdigest(), sha256(text).hexdigest())
            for ids, text in zip(id_arrays, texts)
        ]

    vocabulary = bpe.Vocabulary(vocabulary_file)
    return_type = pa.struct(
        [
            ("n_tokens", pa.int64()),
            ("ids_sha256", pa.string()),
            ("decoded_sha256", pa.string()),
        ]
    )
    digests = chunked_udf(compute_digests, return_type)(bpe.encode("text", vocabulary))
    return (
        _read_texts(spark, folder)
        .select("doc_id", digests.alias("found"))
        .select("doc_id", "found.*")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents").select("doc_id", "text")


def _score_with_holdout(
    spark: SparkSession,
    folder: str,
    score_fn: Callable[..., DataFrame],
    holdout: Holdout,
) -> DataFrame:
    scored = score_fn(
        _read_texts(spark, folder), holdout.training_labels(spark, folder)
    )
    return scored.select(
        "doc_id", holdout.is_held_out().alias("held_out"), "score", "predicted"
    )

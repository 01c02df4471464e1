"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is a blob keyed by its SHA-256. A ledger records which rule versions have scanned each
blob, along with their findings. Only native Spark expressions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from highseason.llm.rows import pack_row, unpack_row
from highseason.sources.staging import shuffle_cleanup, materialize
from highseason.sources.storage import Folder, new_work_folder_path

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """Finds leftmost non-overlapping Java regex matches, then drops those whose `group` is shorter than `min_length`.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A version derived from a hash of the rule's fields, so it never needs a manual bump."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, min_length=12, group=2),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


class Ledger:
    """An append-only Parquet log of scan results. The path defaults to a new directory in the shared folder.

    Each entry stores a scan together with its findings, so interrupted or concurrent runs
    cause at worst repeated work and duplicate entries.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path or new_work_folder_path(spark))
        self._folder.make_folder(".")

    def entries(self) -> DataFrame:
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder.path)

    def catch_up(self, versions: DataFrame, rules: Sequence[Rule]) -> None:
        """Scan each blob in `versions` with the rules not yet applied to it and append the results."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        blobs = versions.select(
            _content_hash(), coalesce("text", lit("")).alias("text")
        ).dropDuplicates(["blob"])
        new_rules = array_except(
            lit([rule.version for rule in rules]), coalesce("seen", array())
        )
        pending = (
            blobs.join(scanned, "blob", "left")
            .select("blob", "text", new_rules.alias("rules"))
            .filter("size(rules) > 0")
        )
        with shuffle_cleanup(self._spark):
            _scan_blobs(pending, rules).write.mode("append").parquet(self._folder.path)


def find_secrets(
    versions: DataFrame, ledger: Ledger | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a `secrets` column based on `text`, preserving any other columns such as a path or commit.

    Each secret has a `kind`, a `start` and an exclusive `end`, in code points. The array is sorted by
    start, then by rule order. The matched value is neither extracted into the result nor stored. Null text is
    treated as empty, and rows with identical text get the same array.
    """
    ledger = ledger or Ledger(versions.sparkSession)
    ledger.catch_up(versions, rules)

    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule")
    ).cast("int")
    findings = (
        ledger.entries()
        .select("blob", inline("findings"))
        .withColumn("rule", rule_position)
        .filter("rule > 0")
    )
    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
    findings_by_blob = findings.groupBy("blob").agg(sorted_findings.alias("found"))

    def format_finding(finding: Column) -> Column:
        kind = element_at(lit([rule.kind for rule in rules]), finding["rule"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    joined = pack_row(versions, _content_hash()).join(
        materialize(findings_by_blob), "blob", "left"
    )
    return unpack_row(
        joined, secrets=coalesce(transform("found", format_finding), array())
    )


def _content_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("blob")


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build ledger entries. Spark returns matches without offsets, so use a running sum of match and gap lengths."""

    def extract_matches(rule: Rule) -> Column:
        return when(
            array_contains("rules", rule.version),
            regexp_extract_all("text", lit(rule.pattern), 0),
        )

    matched = blobs.select(
        "*",
        *(extract_matches(rule).alias(f"matches_{i}") for i, rule in enumerate(rules)),
    )
    lengths = concat(
        *(
            _match_and_gap_lengths(rule, col(f"matches_{i}"))
            for i, rule in enumerate(rules)
        )
    )
    exploded = matched.select("blob", "rules", inline_outer(lengths))
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("blob", "rule").orderBy("number")
    )
    finding = when(
        col("counts"),
        struct("rule", (end - col("length")).alias("start"), end.alias("end")),
    )
    return (
        exploded.withColumn("finding", finding)
        .groupBy("blob", "rules")
        .agg(collect_list("finding").alias("findings"))
    )


def _match_and_gap_lengths(rule: Rule, matches: Column) -> Column:
    """Return the length of each match and of the gap before it. Only texts with a match are rescanned."""

    def measure_match(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(segment["group"]) >= rule.min_length).alias("counts"),
        )

    groups = (
        regexp_extract_all("text", lit(rule.pattern), rule.group)
        if rule.group
        else matches
    )
    segments = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        matches.alias("match"),
        groups.alias("group"),
    )
    return when(array_size(matches) > 0, transform(segments, measure_match)).otherwise(
        array()
    )

"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate.

`compute_quality_metrics` scans the texts once. `calibrate_cutoffs` derives cutoffs from labelled documents
using "Learn then Test" (Angelopoulos et al., 2021), and `apply_quality_rules` applies them.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    to_json,
    xxhash64,
)

from highseason.llm.rows import pack_row, unpack_row, with_labels
from highseason.llm.words import Words, coverage_mask, chunked_udf, window_hashes
from highseason.sources.staging import materialize, workspace

# Each rule is a ratio of two metrics (numerator, denominator) that is high in low-quality text.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The byte values that each metric counts. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        value
        for value in range(256)
        if value >> 6 != 2 and not bytes([value]).isspace()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_non_letters": bytes(
        value for value in range(ord("!"), ord("~") + 1) if not chr(value).isalpha()
    ),
}
_METRIC_COLUMNS = [
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
_CUTOFFS_SCHEMA = "stratum string, rule string, max_percent int, good long, good_rejected long, bad long, bad_rejected long"
_MAX_BROADCAST_STRATA = 100_000


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the rules, and a `text_hash`. A null text is counted as empty.

    Words are split on ASCII whitespace. `n_lines` counts the non-blank lines, `n_dup_lines` those that
    duplicate an earlier line, and `n_repeat_words` the words covered by a trigram that repeats in the text.
    """
    counts_udf = chunked_udf(
        _compute_text_counts,
        pa.struct([(name, pa.int64()) for name in _METRIC_COLUMNS]),
    )
    metric_cols = {name: col("found")[name] for name in _METRIC_COLUMNS}
    return unpack_row(
        pack_row(docs, counts_udf("text").alias("found")),
        **metric_cols,
        text_hash=xxhash64("row.text"),
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum_col: str,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """For each stratum and rule, choose the `max_percent` above which a document is rejected.

    With probability `confidence`, simultaneously for all strata, the combined rules reject at most a fraction
    `risk` of the good documents that pass the base rules. This assumes the labelled documents are an unbiased
    sample; nothing else is fitted on them. If there are too few to certify a cutoff, it defaults to 100,
    which rejects nothing. Duplicate texts count once, and null is treated as its own stratum.

    Args:
        labels: `doc_id` and `label`, which is 1 for a good document and 0 for a bad one.
    """
    passing = metrics.where(~_fails_base_rules(col))
    percentages = passing.select(
        "doc_id",
        "text_hash",
        _stratum_key(col(stratum_col)),
        _rule_percentages(col).alias("percentages"),
    )
    with workspace(metrics.sparkSession) as stage:
        calibration_set = (
            with_labels(percentages, labels, stage).drop("doc_id").distinct()
        )
        histograms = stage(
            calibration_set.select("stratum", "label", inline("percentages"))
            .groupBy("stratum", "rule", "percent")
            .agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad"))
        )
        # Two Bonferroni corrections: split the risk across rules, and the significance level across (stratum, rule) pairs.
        n_families = max(1, histograms.select("stratum", "rule").distinct().count())
        choose_cutoff = partial(
            _choose_cutoff, risk=risk / len(RULES), error=(1 - confidence) / n_families
        )
        return materialize(
            histograms.groupBy("stratum", "rule").applyInPandas(
                lambda pdf: choose_cutoff(pdf), _CUTOFFS_SCHEMA
            )
        )


def apply_quality_rules(
    metrics: DataFrame, cutoffs: DataFrame, stratum_col: str
) -> DataFrame:
    """Add `base_failed`, `failed_rules` and `kept`. In a stratum without cutoffs, only the base rules apply.

    The base rules reject a document with fewer than 50 words, or with more than half of them in repeated trigrams.
    """
    stratum_cutoffs = cutoffs.groupBy("stratum").agg(
        map_from_entries(collect_list(struct("rule", "max_percent")))
    )
    stratum_cutoffs = materialize(stratum_cutoffs.toDF("stratum", "limits"))
    if stratum_cutoffs.count() <= _MAX_BROADCAST_STRATA:
        stratum_cutoffs = broadcast(stratum_cutoffs)
    get_metric = col("row").getField
    failed_rules = F.filter(
        _rule_percentages(get_metric),
        lambda entry: entry["percent"] > col("limits")[entry["rule"]],
    )["rule"]
    return unpack_row(
        pack_row(metrics, _stratum_key(col(stratum_col))).join(
            stratum_cutoffs, "stratum", "left"
        ),
        base_failed=_fails_base_rules(get_metric),
        failed_rules=failed_rules,
        kept=~_fails_base_rules(get_metric) & (size(failed_rules) == 0),
    )


def max_allowed_rejections(n_good: int, risk: float, error: float) -> int:
    """Return the largest k with P(Binomial(n_good, risk) <= k) <= error, or -1 if there is none up to the mean."""
    k = np.arange(int(n_good * risk))
    log_ratios = np.log(n_good - k) - np.log(k + 1) + np.log(risk) - np.log1p(-risk)
    log_pmf = n_good * np.log1p(-risk) + np.concatenate(([0], np.cumsum(log_ratios)))
    return (
        int(np.searchsorted(np.logaddexp.accumulate(log_pmf), np.log(error), "right"))
        - 1
    )


def _choose_cutoff(histogram: pd.DataFrame, risk: float, error: float) -> pd.DataFrame:
    """Choose the certified cutoff with the fewest misclassifications, taking the middle one on ties.

    Rejections grow monotonically as the cutoff falls, so this is fixed-sequence testing and needs no further correction.
    """
    good, bad = (
        np.bincount(histogram["percent"], histogram[label], 101).astype(int)
        for label in ("good", "bad")
    )
    good_rejected = good.sum() - good.cumsum()
    bad_rejected = bad.sum() - bad.cumsum()
    gain = np.where(
        good_rejected <= max_allowed_rejections(good.sum(), risk, error),
        bad_rejected - good_rejected,
        0,
    )
    best_cutoffs = np.flatnonzero(gain == gain.max())
    cutoff = best_cutoffs[len(best_cutoffs) // 2] if gain.max() > 0 else 100
    stats = [cutoff, good.sum(), good_rejected[cutoff], bad.sum(), bad_rejected[cutoff]]
    return pd.DataFrame([[histogram["stratum"][0], histogram["rule"][0], *stats]])


def _stratum_key(stratum: Column) -> Column:
    """Serialize a stratum of any type to JSON, giving a join key that is never null."""
    return to_json(array(stratum)).alias("stratum")


def _fails_base_rules(get_metric) -> Column:
    return (get_metric("n_words") < MIN_WORDS) | (
        100 * get_metric("n_repeat_words")
        > MAX_REPEATED_PERCENT * get_metric("n_words")
    )


def _rule_percentages(get_metric) -> Column:
    """Return an array of (`rule`, `percent`) structs, with each rule's ratio rounded up to a whole percentage."""
    percentages = {
        rule: 100 * get_metric(num) / greatest(get_metric(denom), lit(1))
        for rule, (num, denom) in RULES.items()
    }
    return array(
        *(
            struct(lit(rule).alias("rule"), ceil(percentages[rule]).alias("percent"))
            for rule in RULES
        )
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    counts = {"n_words": words.counts}
    for name, byte_values in _COUNTED_BYTES.items():
        counts[name] = [
            len(text) - len(text.translate(None, byte_values)) for text in words.texts
        ]

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    ]
    counts["n_lines"] = [len(lines) for lines in lines_per_text]
    counts["n_dup_lines"] = [len(lines) - len(set(lines)) for lines in lines_per_text]

    starts = words.window_starts(3)
    text_word_keys = (words.owner + 1) << 32 | words.encoded()[0]
    trigram_hashes = pd.Series(
        window_hashes(text_word_keys.astype(np.uint64), 3)[starts]
    )
    dup_starts = starts[trigram_hashes.duplicated(keep=False).to_numpy()]
    counts["n_repeat_words"] = words.per_text(
        words.owner[coverage_mask(dup_starts, dup_starts + 3, len(words.owner))]
    )
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in _METRIC_COLUMNS],
        _METRIC_COLUMNS,
    )

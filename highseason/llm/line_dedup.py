"""Near-duplicate line removal across a corpus, using an exact set-similarity join.

1. Hash the words of every line and count their frequencies.
2. Collapse identical lines into one token set with a compact signature: its size, its rarest tokens and a bitmap.
3. Semi-join the signatures with themselves to find sets with at least one candidate match. Most sets have none.
4. Fetch the text of the candidate sets only, and verify their candidate pairs.

Only native Spark expressions are used.
"""

from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from highseason.llm.jaccard import JaccardThreshold
from highseason.llm.rows import (
    DOC_KEY,
    hint_shuffle_hash,
    document_key,
    select_keyed_texts,
    pack_row,
    unpack_row,
)
from highseason.operators.skew import max_group_rows
from highseason.session import cached, configured
from highseason.sources.staging import Stage, materialize, workspace

_LINE_KEY = [*DOC_KEY, "line_no"]
_DIGEST_COLUMNS = ["digest", "check"]
_SIGNATURE_COLUMNS = ["size", "low_bits", "all_bits"]
_OTHER_WHITESPACE = "\t\v\f\r"
# A 64-bit bitmap is selective enough for sets with up to this many tokens.
_SMALL_SET_SIZE = 64
# By default, Spark's fast aggregation hash map holds only the first 2^16 keys of a task.
_LARGE_HASH_MAP_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 20
) -> DataFrame:
    """Remove every line whose token set has a Jaccard similarity of at least `threshold` with an earlier line's.

    Lines are split on line feeds. A line's tokens are its distinct lowercased words, split on ASCII
    whitespace. Lines are ordered by document (see `rows`), then by line number, and an earlier line
    counts as a match even if it is removed itself. Blank lines are always kept.

    Returns the rows of `docs` with the deduplicated `text`, the original `n_lines`, `n_removed`, and
    the zero-based line numbers in `removed_lines`. A null text stays null and has no lines.

    Args:
        counter_bits: Number of hash bits used to bucket tokens for frequency counting. Each counter costs four
            bytes per task. More bits identify rare tokens more accurately but do not change the result.
    """
    jaccard = JaccardThreshold(threshold)
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as stage:
        # The cache stores each array as a single value, whereas Parquet encodes every element.
        with cached(_hash_lines(texts), StorageLevel.DISK_ONLY) as lines:
            with configured(docs.sparkSession, _LARGE_HASH_MAP_CONF):
                frequency_masks = stage(_build_frequency_masks(lines, counter_bits))
            distinct_lines = lines.groupBy(_DIGEST_COLUMNS).agg(
                F.min(struct(*_LINE_KEY)).alias("place"),
                first("hashes").alias("hashes"),
                count("*").alias("n"),
            )
            sets = stage(
                _with_signatures(
                    distinct_lines,
                    frequency_masks.select("masks"),
                    counter_bits,
                    jaccard,
                )
            )
            repeats = lines.join(
                sets.filter("n > 1 AND size > 0"), _DIGEST_COLUMNS
            ).filter(struct(*_LINE_KEY) > col("place"))
            exact_dups = stage(repeats.select(*_LINE_KEY))

        candidates = stage(
            _find_candidate_sets(
                sets, frequency_masks.select("crowded_from").first()[0], jaccard
            )
        )
        near_dups = _find_sets_with_earlier_match(
            stage(
                _with_lines(sets.join(hint_shuffle_hash(candidates), "set_id"), texts)
            ),
            jaccard,
            stage,
        )
        dup_keys = exact_dups.union(near_dups.select("place.*"))
        removed = materialize(
            dup_keys.groupBy(DOC_KEY).agg(
                sort_array(collect_set("line_no")).alias("removed")
            )
        )
    return _drop_lines(docs, removed)


def _words(line_col: str) -> Column:
    """Split a line into lowercased words; extra whitespace yields empty strings. A one-character split avoids a regex."""
    has_other_whitespace = reduce(
        or_, (col(line_col).contains(char) for char in _OTHER_WHITESPACE)
    )
    normalized = when(
        has_other_whitespace, regexp_replace(line_col, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(col(line_col))
    return split(lower(normalized), " ")


def _hash_lines(texts: DataFrame) -> DataFrame:
    hashes = array_remove(
        array_distinct(transform(_words("line"), lambda word: F.hash(word))),
        F.hash(lit("")),
    )
    lines = texts.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.select(*_LINE_KEY, xxhash64("line"), F.hash("line"), hashes).toDF(
        *_LINE_KEY, *_DIGEST_COLUMNS, "hashes"
    )


def _build_frequency_masks(lines: DataFrame, counter_bits: int) -> DataFrame:
    """Build a single-row lookup that maps 32-bit word hashes to integer tokens ordered by ascending frequency.

    The leading bits of a hash select a counter. XOR with that counter's entry in `masks` replaces those bits with
    its frequency rank. Tokens at or above `crowded_from` are hot keys whose lines may not fit in one task.
    """
    n_counters = 1 << counter_bits
    shift = 32 - counter_bits
    observed = (
        lines.select(explode("hashes").alias("hash"))
        .groupBy(shiftrightunsigned("hash", shift))
        .count()
    )
    counts = (
        lines.sparkSession.range(n_counters)
        .withColumn("count", lit(0))
        .union(observed)
        .groupBy("id")
        .sum("count")
    )
    by_count = sort_array(
        collect_list(
            least("sum(count)", lit(2**62 >> counter_bits)) * n_counters + col("id")
        )
    )
    by_counter = f"sort_array(transform(by_count, (entry, rank) -> entry % {n_counters} * {n_counters} + rank))"
    mask = f"int((((entry % {n_counters}) ^ counter) << {shift}) - {2**31})"
    skew_threshold = f"greatest({max_group_rows(lines.sparkSession)}, 4 * (by_count[{n_counters // 2}] >> {counter_bits}))"
    return counts.agg(by_count.alias("by_count")).selectExpr(
        f"transform({by_counter}, (entry, counter) -> {mask}) AS masks",
        f"(bigint(size(filter(by_count, entry -> (entry >> {counter_bits}) <= {skew_threshold}))) << {shift}) - {2**31} AS crowded_from",
    )


def _with_signatures(
    sets: DataFrame, masks: DataFrame, counter_bits: int, jaccard: JaccardThreshold
) -> DataFrame:
    """Replace each set's hashes with an ID and a signature: its size, a bitmap and a prefix of its rarest tokens.

    Each token flips one of 128 bits, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference. The upper half is stored XORed with the lower half, as `all_bits`. This needs a
    simpler lambda, which matters because Spark interprets higher-order functions. Small sets use only `all_bits`.
    """

    def hash_to_token(word_hash: Column) -> Column:
        # Coalesce makes the elements non-nullable, so Spark sorts the array as primitive integers.
        return coalesce(
            col("masks")[shiftrightunsigned(word_hash, 32 - counter_bits)], lit(0)
        ).bitwiseXOR(word_hash)

    tokens = sort_array(transform("hashes", hash_to_token))
    passthrough_cols = sets.drop("hashes").columns
    tokenized = sets.withColumn("masks", masks.scalar()).select(
        *passthrough_cols, tokens.alias("tokens")
    )
    low_bits = (
        "aggregate(tokens, 0L, (bits, t) -> if((t & 64) = 0, bits ^ (1L << t), bits))"
    )
    return tokenized.selectExpr(
        *passthrough_cols,
        "monotonically_increasing_id() AS set_id",
        "bigint(size(tokens)) AS size",
        f"if(size(tokens) > {_SMALL_SET_SIZE}, {low_bits}, 0L) AS low_bits",
        "aggregate(tokens, 0L, (bits, t) -> bits ^ (1L << t)) AS all_bits",
        f"slice(tokens, 1, {jaccard.prefix_length('size(tokens)')}) AS prefix",
    )


def _build_postings(sets: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each prefix into one row per `token`. `remaining` counts the set's tokens from that position onward."""
    tokens = sets.select(
        "set_id",
        *_SIGNATURE_COLUMNS,
        *passthrough_cols,
        posexplode("prefix").alias("position", "token"),
    )
    return tokens.withColumn("remaining", col("size") - col("position")).drop(
        "position"
    )


def _passes_filters(jaccard: JaccardThreshold) -> Column:
    """Build the join condition that applies the prefix, positional, length and bitmap filters to postings `x` and `y`.

    The 64-bit bitmap filter runs first because it rejects nearly every pair on its own.
    """
    sizes = col("x.size"), col("y.size")
    low_xor = (
        f"if(least(x.size, y.size) > {_SMALL_SET_SIZE}, x.low_bits ^ y.low_bits, 0L)"
    )
    hamming_distance = expr(
        f"bigint(bit_count({low_xor}) + bit_count({low_xor} ^ x.all_bits ^ y.all_bits))"
    )
    return (
        (col("x.token") == col("y.token"))
        & jaccard.tolerates(expr("bigint(bit_count(x.all_bits ^ y.all_bits))"), *sizes)
        & jaccard.reached(least("x.remaining", "y.remaining"), *sizes)
        & jaccard.reachable(least(*sizes), greatest(*sizes))
        & jaccard.tolerates(hamming_distance, *sizes)
    )


def _find_candidate_sets(
    sets: DataFrame, min_hot_token: int, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the IDs of the sets that may be similar to another set.

    A semi-join cannot split a skewed key, so every set with a hot token in its prefix is treated as a candidate.
    For both sets of a pair, the required overlap lies between the set's minimum overlap and its remaining token
    count. Postings are therefore joined only within the power-of-two bands that this range intersects.
    """
    min_band, max_band = (
        floor(log2(bound + 0.5)).cast("int")
        for bound in (jaccard.least_overlap("size"), col("size"))
    )
    postings = _build_postings(
        sets.filter("size > 0").withColumn(
            "band", explode(sequence(min_band, max_band))
        ),
        "band",
    )
    banded = postings.filter(
        (col("token") < min_hot_token) & expr("remaining >= (1L << band)")
    )
    x, y = (
        banded.withColumn("token", expr("token * 64L + band")).drop("band").alias(side)
        for side in "xy"
    )
    matched = x.join(y, _passes_filters(jaccard) & expr("x.set_id != y.set_id"), "semi")
    hot_sets = sets.filter(array_max("prefix") >= min_hot_token)
    return matched.select("set_id").union(hot_sets.select("set_id")).distinct()


def _with_lines(sets: DataFrame, texts: DataFrame) -> DataFrame:
    sets_by_doc = sets.groupBy(*(f"place.{name}" for name in DOC_KEY))
    sets_by_doc = sets_by_doc.agg(
        collect_list(struct("set_id", "place", *_SIGNATURE_COLUMNS, "prefix")).alias(
            "wanted"
        )
    )
    joined = (
        texts.join(hint_shuffle_hash(sets_by_doc), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .withColumn("lines", split("text", "\n"))
    )
    return (
        joined.select("lines", inline("wanted"))
        .withColumn("line", expr("lines[place.line_no]"))
        .drop("lines")
    )


def _find_sets_with_earlier_match(
    sets: DataFrame, jaccard: JaccardThreshold, stage: Stage
) -> DataFrame:
    """Return the `set_id` and `place` of each set whose words are similar to those of an earlier set.

    One match is enough, so the first pass compares a set only with the earliest set for each of its prefix tokens.
    This resolves large near-duplicate groups without comparing all pairs. A second pass checks the unmatched sets
    against all earlier sets.
    """

    def is_similar(words: Column) -> Column:
        intersection, union = (
            set_op(words["line"], words["other"])
            for set_op in (array_intersect, array_union)
        )
        return jaccard.reachable(
            size(intersection).cast("long"), size(union).cast("long")
        )

    def find_matches(probes: DataFrame, index: DataFrame) -> DataFrame:
        candidates = probes.alias("x").join(
            index.alias("y"), _passes_filters(jaccard) & expr("x.place > y.place")
        )
        pairs = stage(
            candidates.selectExpr("x.set_id", "y.set_id AS partner").distinct()
        )
        line_pairs = pairs.join(sets, "set_id").join(
            sets.selectExpr("set_id AS partner", "line AS other"), "partner"
        )
        # Passing the word arrays as a lambda argument evaluates them once, however often they are referenced.
        words = array(
            struct(
                *(
                    array_remove(_words(name), "").alias(name)
                    for name in ("line", "other")
                )
            )
        )
        return line_pairs.filter(exists(words, is_similar)).select("set_id", "place")

    postings = _build_postings(sets, "place")
    earliest = postings.groupBy("token").agg(
        F.min(struct("place", "set_id", *_SIGNATURE_COLUMNS, "remaining")).alias(
            "first"
        )
    )
    matched = stage(find_matches(postings, stage(earliest.select("token", "first.*"))))
    return matched.union(
        find_matches(
            _build_postings(sets.join(matched, "set_id", "anti"), "place"), postings
        )
    )


def _drop_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    removed_line_nos = coalesce("removed", array().cast("array<int>"))
    rows = pack_row(docs, *document_key()).join(
        hint_shuffle_hash(removed), DOC_KEY, "left"
    )
    rows = rows.select(
        "row", removed_line_nos.alias("gone"), split("row.text", "\n").alias("lines")
    )
    retained_line_nos = array_except(sequence(lit(0), array_size("lines") - 1), "gone")
    return unpack_row(
        rows,
        text=array_join(
            transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
        ),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_removed=size("gone").cast("long"),
        removed_lines=col("gone"),
    )

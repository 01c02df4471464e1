"""Detect benchmark contamination in documents, using an Aho-Corasick automaton over benchmark word n-grams.

The automaton is broadcast, so documents are scanned without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    explode,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from highseason.llm.rows import pack_row, unpack_row
from highseason.llm.words import ALPHANUMERIC, Words, chunked_udf, lengths_to_offsets
from highseason.sources.staging import materialize

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "n_words")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    width: int = 10,
    benchmark_bytes: int = 1 << 20,
) -> DataFrame:
    """Flag the words in each document that are part of a `width`-word n-gram from a benchmark item.

    Words are runs of letters and digits, with A to Z lower-cased. An item shorter than `width` words is
    treated as a single n-gram. An item with no words or a null text never matches.

    Adds `n_words`, `n_hit`, `contaminated`, `items` (distinct matched item ids as sorted strings; an item with
    a null id produces hits but is not listed) and `spans` (each run of matched words, with `start` and `end` as
    code point offsets into the original text). A null text has no words.

    Args:
        benchmark: DataFrame with an `item_id` and the text columns named in `fields`, such as question and answer.
        benchmark_bytes: Maximum bytes of benchmark text per automaton. An automaton uses about 500 times this
            much memory. Larger benchmarks are split into partitions, each requiring its own scan of the documents.
    """
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    rows = pack_row(
        docs, lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE)).alias("found")
    )
    for partition_index, items in enumerate(
        _parts(texts.where("text != ''").distinct(), benchmark_bytes)
    ):
        automaton = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(items, width)
        )
        scan_udf = chunked_udf(partial(_scan, automaton), _SCAN_RESULT_TYPE)
        rows = (materialize(rows) if partition_index else rows).select(
            "row", scan_udf("row.text", "found").alias("found")
        )
    result = col("found")
    return unpack_row(
        rows,
        **{name: result[name] for name in _SCAN_RESULT_TYPE.names},
        contaminated=result["n_hit"] > 0,
    )


def _parts(items: DataFrame, limit: int, bit: int = 0) -> Iterator[pa.Table]:
    """Recursively hash-partition the items until each partition has a single item or at most `limit` bytes of text."""
    count, total_bytes = items.agg(F.count("*"), F.sum(octet_length("text"))).first()
    if count <= 1 or total_bytes <= limit:
        yield items.toArrow()
        return
    for bit_value in (0, 1):
        yield from _parts(
            items.where(bit_get(xxhash64("item_id", "text"), lit(bit)) == bit_value),
            limit,
            bit + 1,
        )


def _normalise_words(words: Words) -> tuple[str, np.ndarray]:
    """Return the words joined and surrounded by single spaces (one character per byte), and the offsets of the spaces."""
    spaced = np.where(words.in_word, words.data, ord(" "))
    keep_mask = words.in_word.copy()
    keep_mask[words.ends] = True
    return " " + spaced[keep_mask].tobytes().decode("latin-1"), lengths_to_offsets(
        words.ends - words.starts + 1
    )


def _build_automaton(items: pa.Table, width: int) -> ahocorasick.Automaton | None:
    """Build an automaton mapping each space-padded n-gram to its word count and the ids of the items containing it."""
    words = Words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
    text, space_offsets = _normalise_words(words)
    item_ids_by_ngram = defaultdict(set)
    for item_id, first, count in zip(
        items["item_id"].to_pylist(), words.first.tolist(), words.counts.tolist()
    ):
        length = min(count, width)
        for start in range(first, first + count - length + 1) if count else ():
            item_ids_by_ngram[
                text[space_offsets[start] : space_offsets[start + length] + 1], length
            ].add(item_id)
    if not item_ids_by_ngram:
        return None
    automaton = ahocorasick.Automaton()
    for (ngram, length), item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (length, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan(
    automaton: Broadcast, texts: pa.Array, earlier: pa.StructArray
) -> list[tuple]:
    """Scan the texts with the automaton and merge the matches with the results from earlier benchmark partitions."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    is_hit = np.zeros(len(words.owner), bool)
    item_sets = defaultdict(set)
    for doc_index, result in enumerate(earlier.to_pylist()):
        if result:
            item_sets[doc_index].add(frozenset(result["items"]))
            for span in result["spans"]:
                is_hit[words.first[doc_index] + span["first_word"] :][
                    : span["n_words"]
                ] = True

    text, space_offsets = _normalise_words(words)
    for trailing_space, (length, item_ids) in (
        automaton.value.iter(text) if automaton.value else ()
    ):
        end = space_offsets.searchsorted(trailing_space)
        if (doc_index := words.owner[end - 1]) == words.owner[end - length]:
            is_hit[end - length : end] = True
            item_sets[doc_index].add(item_ids)

    continues_span = is_hit[1:] & is_hit[:-1] & (words.owner[1:] == words.owner[:-1])
    first_words = np.flatnonzero(is_hit & ~np.r_[False, continues_span])
    last_words = np.flatnonzero(is_hit & ~np.r_[continues_span, False])
    spans = defaultdict(list)
    for first, last, start, end in zip(
        first_words, last_words, *words.code_points(first_words, last_words)
    ):
        spans[words.owner[first]].append(
            (start, end, first - words.first[words.owner[first]], last - first + 1)
        )
    counts = zip(words.counts.tolist(), words.per_text(words.owner[is_hit]).tolist())
    return [
        (*doc_counts, sorted(set().union(*item_sets[doc_index])), spans[doc_index])
        for doc_index, doc_counts in enumerate(counts)
    ]

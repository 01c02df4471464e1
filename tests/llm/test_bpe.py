import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from highseason.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_by_key

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_TEXTS = [
    "a<|endoftext|> b <|endoftext|><|endoftext|>\n<|endoftext",
    "it's   we'LL\t\tdon't \n\n 12,345.6  \x1c\x1f\x85\xa0\u2028\u180e\u200b end  ",
    "a" * 30_001 + " " * 999 + "ab" * 5000 + "=" * 777,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_encoding_and_decoding_match_tokenizers_library(
    spark, sample_data, library
):
    actual = collect_by_key(queries.token_digests(spark, sample_data), "doc_id")
    for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        ids = expected_ids(library, row["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        assert actual.pop(row["doc_id"])[1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
    assert not actual


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS))
    encoded = documents(spark, rows).withColumn("ids", bpe.encode("text", vocabulary))
    actual = encoded.withColumn("again", bpe.decode("ids", vocabulary)).collect()
    assert [(row.ids, row.again) for row in actual] == [
        (expected_ids(library, text), text or "") for _, text in rows
    ]
    assert encoded.filter("doc_id = -1").collect() == []


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text(st.characters(exclude_categories=["Cs"]))
        | st.text(" \n\u2003elrs't0="),
        max_size=8,
    )
)
def test_arbitrary_text_encoding_matches_tokenizers_library(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == [
        expected_ids(library, t) for t in texts
    ]


def test_token_pair_is_compatible_iff_reencoding_yields_same_pair(vocabulary):
    rng = random.Random(1)
    token_bytes = vocabulary.spellings.to_pylist()
    repeated_char_ids = [
        token_id
        for token_id, token in enumerate(token_bytes)
        if set(token) in ({ord("a")}, {ord("=")}, {ord("0")})
    ]
    pairs = [
        [rng.randrange(id_limit), rng.randrange(id_limit)]
        for id_limit in (600, 50_256)
        for _ in range(5000)
    ]
    pairs += [
        [left, right] for left in repeated_char_ids for right in repeated_char_ids
    ]
    expected = [
        vocabulary.merged(token_bytes[left] + token_bytes[right]) == [left, right]
        for left, right in pairs
    ]
    assert vocabulary.compatible(*np.array(pairs).T).tolist() == expected
    assert 100 < expected.count(False) < expected.count(True)


def test_falls_back_to_bpe_merges_only_when_greedy_encoding_is_wrong(
    vocabulary, monkeypatch
):
    def encode_greedy(word):
        end = max(
            end for end in range(len(word) + 1) if word[:end] in token_to_id or not end
        )
        return [token_to_id[word[:end]], *encode_greedy(word[end:])] if word else []

    def merge_spy(self, data, starts, lengths, slots):
        merged_words.extend(
            data[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        )
        original_merge(self, data, starts, lengths, slots)

    token_to_id = {
        token: token_id
        for token_id, token in enumerate(vocabulary.spellings.to_pylist())
    }
    words = [
        f" {word}".encode()
        for word in "the weather thanedble ererthing of Menorca enungkeit tokenize".split()
    ]
    merged_words = []
    original_merge = bpe.Vocabulary._merge_side_by_side
    monkeypatch.setattr(bpe.Vocabulary, "_merge_side_by_side", merge_spy)
    assert vocabulary.encode_words(pa.array(words)).to_pylist() == [
        vocabulary.merged(word) for word in words
    ]
    assert merged_words == [
        word for word in words if encode_greedy(word) != vocabulary.merged(word)
    ]
    assert 0 < len(merged_words) < len(words)


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None, 99_999, -1, 65],), ([64, 127, 65],)],
        "ids array<long>",
    )
    assert [row[0] for row in df.select(bpe.decode("ids", vocabulary)).collect()] == [
        "",
        "",
        "ab",
        "a\ufffdb",
    ]
    assert library.decode([64, 127, 65]) == "a\ufffdb"


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(str(TOKENIZER_DIR / "word_bpe_49k.json"))
